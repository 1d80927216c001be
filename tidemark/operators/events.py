"""From relevant feed rows to collapsed events.

Many outlets report one event, so the feed repeats it under one key (event date, directed
actor pair, full code, place). Collapsing keeps one row per key: the mean score, the summed
mentions and, per column, the first non-null value in (file_date, line_no) order.

To merge later batches exactly, the event store keeps *partials* rather than finished rows:
score sum and count, mention sum, number of reports, and for every first-value column the (file_date, line_no,
value) of its first non-null report. Partials fold with ``sum`` and ``min``, which Spark
aggregates map-side before the shuffle, so a key holding a third of all rows still sends
only one partial row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import numeric_or_null, parse_yyyymmdd, severity_of
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec

# Columns taken from the first report that carries a value.
FIRST_VALUE_COLUMNS = ("root_code", "action_lat", "action_long", "source_url")

COLLAPSED_COLUMNS = (*EVENT_KEY, "root_code", "goldstein", "num_mentions", "action_lat",
                     "action_long", "source_url", "file_date")

_FIRST = T.StructType([
    T.StructField("file_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("v", T.StringType()),
])
_SEEN = T.StructType([
    T.StructField("file_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
])

COLLAPSED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EVENT_KEY]
    + [T.StructField("root_code", T.StringType()),
       T.StructField("goldstein", T.DoubleType()),
       T.StructField("num_mentions", T.DoubleType()),
       T.StructField("action_lat", T.StringType()),
       T.StructField("action_long", T.StringType()),
       T.StructField("source_url", T.StringType()),
       T.StructField("file_date", T.DateType())]
)

# One partial per (event key, arrival day); the arrival day partitions the store.
PARTIAL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EVENT_KEY]
    + [T.StructField("score_sum", T.DoubleType()),
       T.StructField("score_n", T.LongType()),
       T.StructField("mentions", T.DoubleType()),
       T.StructField("reports", T.LongType())]
    + [T.StructField(f"first_{c}", _FIRST) for c in FIRST_VALUE_COLUMNS]
    + [T.StructField("first_seen", _SEEN),
       T.StructField("file_date", T.DateType())]
)


def coerce_measures(feed: DataFrame) -> DataFrame:
    """Score text to a number or NULL; mention text to a number, or 1 when bad or absent."""
    return (feed
            .withColumn("goldstein", numeric_or_null("goldstein"))
            .withColumn("num_mentions",
                        F.coalesce(numeric_or_null("num_mentions"), F.lit(1.0))))


def _first(column: str) -> Column:
    c = F.col(column)
    return F.when(c.isNotNull(), F.struct(F.col("file_date").alias("file_date"),
                                          F.col("line_no").alias("line_no"),
                                          c.alias("v")))


def as_partials(coerced: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each coerced feed row as a one-report partial (a projection, no shuffle).

    ``carry`` names extra columns passed through unchanged.
    """
    g = F.col("goldstein")
    return coerced.select(
        *carry,
        *[F.col(c) for c in EVENT_KEY],
        g.alias("score_sum"),
        F.when(g.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("score_n"),
        F.col("num_mentions").alias("mentions"),
        F.lit(1).cast("long").alias("reports"),
        *[_first(c).alias(f"first_{c}") for c in FIRST_VALUE_COLUMNS],
        F.struct(F.col("file_date").alias("file_date"),
                 F.col("line_no").alias("line_no")).alias("first_seen"),
        F.col("file_date"),
    )


def fold_partials(partials: DataFrame, extra_keys: Sequence[str] = (),
                  keep: Sequence[str] = ()) -> DataFrame:
    """Fold partials sharing an event key (and ``extra_keys``) into one partial each.

    NULL is a key value of its own, as ``groupBy`` groups NULLs together. ``keep`` names the
    extra keys to return beside the partial's own columns.
    """
    keys = [*EVENT_KEY, *extra_keys]
    aggs = [
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.sum("mentions").alias("mentions"),
        F.sum("reports").alias("reports"),
        *[F.min(f"first_{c}").alias(f"first_{c}") for c in FIRST_VALUE_COLUMNS],
        F.min("first_seen").alias("first_seen"),
    ]
    folded = partials.groupBy(*keys).agg(*aggs)
    if "file_date" not in extra_keys:
        folded = folded.withColumn("file_date", F.col("first_seen.file_date"))
    return folded.select(*[f.name for f in PARTIAL_SCHEMA.fields], *keep)


def day_partials(relevant_rows: DataFrame) -> DataFrame:
    """Partials of relevant feed rows per event key and arrival day, as the store holds them."""
    return fold_partials(as_partials(coerce_measures(relevant_rows)), ("file_date",))


def finish(partials: DataFrame) -> DataFrame:
    """Collapsed events from partials already folded to one row per key."""
    return partials.select(
        *[F.col(c) for c in EVENT_KEY],
        F.col("first_root_code.v").alias("root_code"),
        F.try_divide(F.col("score_sum"), F.col("score_n")).alias("goldstein"),
        F.col("mentions").alias("num_mentions"),
        F.col("first_action_lat.v").alias("action_lat"),
        F.col("first_action_long.v").alias("action_long"),
        F.col("first_source_url.v").alias("source_url"),
        F.col("first_seen.file_date").alias("file_date"),
    )


def collapse_partials(partials: DataFrame) -> DataFrame:
    """Collapsed events from any set of partials, e.g. a whole event store."""
    return finish(fold_partials(partials))


def collapse_events(relevant_rows: DataFrame) -> DataFrame:
    """One row per event key from relevant feed rows (repeats counted each time).

    goldstein: mean of non-null scores; num_mentions: sum; root_code, action_lat,
    action_long, source_url, file_date: first non-null of each column on its own in
    (file_date, line_no) order, so one row may mix values of several reports.
    """
    return finish(fold_partials(as_partials(coerce_measures(relevant_rows))))


def merge_events(stored_partials: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Collapsed events after folding a batch of relevant feed rows into stored partials.

    Means are over all underlying scores (never a mean of per-run means), mentions sum
    over both, and first values follow (file_date, line_no) order across both.
    """
    batch = day_partials(batch_rows)
    stored = stored_partials.select(*[f.name for f in PARTIAL_SCHEMA.fields])
    return collapse_partials(stored.unionByName(batch))


def weight_events(events: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Collapsed events with the severity weight of their root code."""
    return events.withColumn(
        "severity", severity_of("root_code", spec.severity, spec.default_severity))


def drop_unscored(events: DataFrame) -> DataFrame:
    """Collapsed events with a valid event date and a score; the rest count in no measure."""
    return events.where(parse_yyyymmdd("sqldate").isNotNull() & F.col("goldstein").isNotNull())


def append_events(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored events followed by new ones, matched by column name; nothing is merged."""
    return stored.unionByName(new)
