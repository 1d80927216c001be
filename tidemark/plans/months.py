"""Monthly totals as state: a new archive restates only the months whose events it reports.

The totals of all months and the list of the days they rest on are one small file, written anew
by every run (``months/version=<id>``). A run compares the list with the ledger, reads the reports of new and corrected days to see which months they touch, and
collapses the events of those months alone. A month's events are reported at most
``max_lateness_days`` after its end, so no store commit outside that range is opened.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import event_month, parse_yyyymmdd
from tidemark.operators import events as ev
from tidemark.operators import series as sr
from tidemark.plans.index import scored_events
from tidemark.plans.replays import ADDENDS, changes_over_time
from tidemark.sources import state as st
from tidemark.spec import DEFAULT_SPEC, IndexSpec

REVISION_COLUMNS = ("file_date", "date", "new_events", "conflict_events", "weighted_events", "avg_goldstein",
                    "total_mentions")


def totals_schema(spec: IndexSpec) -> T.StructType:
    """Rows with a ``commit`` stand for a day and the commit it was read from, the others for a month."""
    types = {"date": T.DateType(), "commit": T.StringType(), "conflict_events": T.LongType(), "weighted_events": T.DoubleType(),
             "avg_goldstein": T.DoubleType(), "total_mentions": T.DoubleType(),
             **{c: T.LongType() for c in spec.code_columns}}
    return T.StructType([T.StructField(name, t) for name, t in types.items()])


def _root(state: str, spec: IndexSpec) -> str:
    """Each index definition has totals of its own."""
    return f"{state}/totals-{hashlib.sha256(repr(spec).encode()).hexdigest()[:12]}"


def reports_of(months: set[dt.date], spec: IndexSpec) -> Callable[[dt.date], bool]:
    """A test whether events of the given months can be reported on a day."""
    def reported(day: dt.date) -> bool:
        return any(day.replace(day=1) >= month and (day - month).days <= 31 + spec.max_lateness_days
                   for month in months)
    return reported


def _month() -> Column:
    return event_month(parse_yyyymmdd("sqldate"))


def restate_months(spark: SparkSession, store: str, ledger: str, state: str,
                   spec: IndexSpec = DEFAULT_SPEC, log: bool = False) -> DataFrame:
    """Bring the monthly totals up to the ledger and return them.

    Only months with events reported on new or corrected days are worked out again, from the
    store; the others keep their totals. A run stopped halfway leaves the former totals in place.
    With ``log`` it is also recorded how each new day moved them (see ``read_revisions``).
    """
    root, new = _root(state, spec), st.new_commit_id()
    held, known = st.held_days(spark, ledger), {}
    schema = totals_schema(spec)
    saved = spark.createDataFrame([], schema)
    if version := st.latest_version(spark, f"{root}/months"):
        saved = spark.read.schema(schema).parquet(f"{root}/months/version={version}")
        known = {r["date"]: r["commit"] for r in saved.where("commit is not null").collect()}
    kept = saved.where("commit is null").drop("commit")
    if version and held == known:
        return kept

    # Days that were corrected have reports under their old commit too.
    loaded = {day for day, commit in held.items() if known.get(day) != commit}
    left = {day: commit for day, commit in known.items() if held.get(day) != commit}
    wanted, touched = (lambda day: True), F.lit(True)
    if version:
        moved = st.partials_by_day(spark, store, held, loaded.__contains__).unionByName(
            st.partials_by_day(spark, store, left))
        months = {r[0] for r in moved.select(_month()).distinct().collect()}
        wanted, touched = reports_of(months, spec), _month().isin(sorted(months))
        kept = kept.where(~F.col("date").isin(sorted(months)))
    partials = st.committed_partials(spark, store, held, wanted).where(touched)
    fresh = sr.monthly_aggregate(scored_events(ev.collapse_partials(partials), spec), spec)
    if log:
        parts = st.partials_by_day(spark, store, held, wanted).where(touched).withColumn("date", _month())
        (revisions(parts, spec).where(F.col("file_date").isin(sorted(loaded))).repartition(1)
         .write.parquet(f"{root}/revisions/version={new}"))
    days = spark.createDataFrame(sorted(held.items()), "date date, commit string")
    (kept.unionByName(fresh).unionByName(days, allowMissingColumns=True).select(*schema.names)
     .coalesce(1).write.parquet(f"{root}/months/version={new}"))
    return spark.read.schema(schema).parquet(f"{root}/months/version={new}").where(
        "commit is null").drop("commit")


def revisions(parts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """How the totals of each month stood after every day that reported events of the month.

    ``parts`` has the partials of events by arrival day, all days of a month's reports included.
    A re-report of a known event gives a row too, with no new events.
    """
    so_far = Window.partitionBy("date").orderBy("file_date")
    summed = changes_over_time(parts, "file_date", spec).select(
        "file_date", "date", F.round("events").cast("long").alias("new_events"),
        *[F.sum(c).over(so_far).alias(c) for c in ADDENDS])
    n = F.round("events").cast("long")
    none = lambda c: F.when(n > 0, F.col(c)).otherwise(F.lit(0.0))
    return summed.select(
        "file_date", "date", "new_events", n.alias("conflict_events"), none("severity").alias("weighted_events"),
        F.when(n > 0, F.col("score") / n).alias("avg_goldstein"), none("mentions").alias("total_mentions"))


def read_revisions(spark: SparkSession, state: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per archive day and month it touched, as the latest run that loaded the day found it."""
    log = spark.read.parquet(f"{_root(state, spec)}/revisions")
    latest = F.max_by(F.struct(*REVISION_COLUMNS[2:]), F.col("version").cast("string")).alias("r")
    return log.groupBy("file_date", "date").agg(latest).select("file_date", "date", "r.*")
