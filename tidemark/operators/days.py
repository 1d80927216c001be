"""Day planning and the day ledger.

The ledger has one row per archive day: its feed row count (the denominator of every
rate) and a status, ``ok`` or ``missing``. Ingest plans from it which days are still
to do; ``not_published`` marks a recent day whose archive has not landed yet and is
never stored. All frames here hold at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import DEFAULT_SPEC, IndexSpec

LEDGER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("status", T.StringType()),
])


def daily_volume(feed: DataFrame, date_column: str = "file_date") -> DataFrame:
    """Feed rows per archive day before any filter, as ledger rows with status ``ok``."""
    return (feed.groupBy(F.col(date_column).alias("date"))
            .agg(F.count(F.lit(1)).alias("total_events"))
            .withColumn("status", F.lit("ok")))


def calendar_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if ``end < start``."""
    n = max((end - start).days + 1, 0)
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def days_between(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per day between each bounds row's ``start`` and ``end`` columns, both included.

    Use when the bounds themselves come from data (say the first and last archive day).
    """
    s, e = F.col(start), F.col(end)
    return (bounds.select(F.when(e >= s, F.sequence(s, e)).alias("_d"))
            .select(F.explode("_d").alias("date")))


def day_archive_path(date: str = "date", spec: IndexSpec = DEFAULT_SPEC):
    """Landing path of a day's archive: folder + yyyyMMdd + suffix."""
    return F.concat(F.lit(spec.landing_folder), F.date_format(F.col(date), "yyyyMMdd"),
                    F.lit(spec.archive_suffix))


def readable_archive(listing: DataFrame) -> DataFrame:
    """(path, readable) per listed path: a non-empty file whose entry list is known and non-empty.

    A path listed more than once (a file seen again by a later listing) counts as its
    latest listing row, so joins on ``path`` never repeat a day.
    """
    members = F.col("members")
    readable = (F.col("size_bytes") > 0) & members.isNotNull() & (F.size(members) > 0)
    latest = F.max_by(F.coalesce(readable, F.lit(False)),
                      F.struct(F.col("modified_at"), readable))
    return listing.groupBy("path").agg(latest.alias("readable"))


def classify_days(days: DataFrame, listing: DataFrame, today: dt.date,
                  spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Status of each day from the landing listing: ok, missing or not_published.

    A day's archive is the listing row whose path is exactly its landing path. Readable:
    ``ok``. Present but unreadable: ``missing`` at any age. Absent: ``not_published`` while
    at most ``publication_grace_days`` old, else ``missing``.
    """
    files = readable_archive(listing).select(F.col("path"), F.col("readable"))
    joined = days.withColumn("path", day_archive_path("date", spec)).join(files, "path", "left")
    age = F.datediff(F.lit(today), F.col("date"))
    status = (F.when(F.col("readable"), F.lit("ok"))
              .when(F.col("readable").isNotNull(), F.lit("missing"))
              .when(age <= spec.publication_grace_days, F.lit("not_published"))
              .otherwise(F.lit("missing")))
    return joined.select(*days.columns, status.alias("status"))


def pending_days(days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Days the ledger has not recorded, whatever status recorded days carry."""
    return days.join(ledger.select("date"), "date", "left_anti")


def ready_prefix(statuses: DataFrame) -> DataFrame:
    """Pending days strictly before the first ``not_published`` one; all if there is none.

    The window spans one row per pending day, a size bounded by the ingest window.
    """
    first_blocked = F.min(F.when(F.col("status") == "not_published", F.col("date"))).over(
        Window.partitionBy())
    return (statuses.withColumn("_blocked", first_blocked)
            .where(F.col("_blocked").isNull() | (F.col("date") < F.col("_blocked")))
            .drop("_blocked"))


def dedupe_ledger(ledger: DataFrame, order: str = "commit") -> DataFrame:
    """One row per date, the row of the earliest commit winning.

    ``min`` over a (commit, values) struct is an ordinary partial aggregation, so days
    recorded by many runs still reduce map-side.
    """
    first = F.min(F.struct(F.col(order).alias("o"), F.col("total_events").alias("t"),
                           F.col("status").alias("s")))
    return (ledger.groupBy("date").agg(first.alias("_w"))
            .select("date", F.col("_w.t").alias("total_events"), F.col("_w.s").alias("status")))


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger in chronological order."""
    return ledger.orderBy("date")


def append_ledger(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """Ledger rows followed by new day records, matched by column name."""
    return ledger.unionByName(new)


def ingest_summary(window_days: DataFrame, ledger: DataFrame, store_events: DataFrame) -> DataFrame:
    """One row: days recorded, window days still pending, and collapsed events stored.

    The three counts come from one aggregation over a tagged union, with no join.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    done = ledger.select(one.alias("d"), zero.alias("p"), zero.alias("e"))
    pend = pending_days(window_days, ledger).select(zero.alias("d"), one.alias("p"),
                                                    zero.alias("e"))
    evts = store_events.select(zero.alias("d"), zero.alias("p"), one.alias("e"))
    tagged = done.unionByName(pend).unionByName(evts)
    return tagged.agg(F.coalesce(F.sum("d"), zero).alias("days_done"),
                      F.coalesce(F.sum("p"), zero).alias("days_pending"),
                      F.coalesce(F.sum("e"), zero).alias("events"))
