"""Continuous maintenance of day volumes and collapsed events as feed rows stream in.

Both streams keep their running aggregates in Spark's state store and emit, per
micro-batch, the keys whose aggregate changed (update mode). ``foreachBatch`` writes each
batch's changes to ``updates/batch_id=<n>``, overwriting that folder, so a batch replayed
after a restart rewrites the same rows: the checkpoint plus idempotent batch folders give
exactly-once results. Readers take, per key, the row of the latest batch.

Collapsed events use a watermark derived from the lateness bound: a report is dated at
most ``max_lateness_days`` before its arrival day, so once arrivals have moved far enough
past an event's date no report of it can still come, and its state is dropped. State
therefore holds only recent events, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import parse_yyyymmdd
from tidemark.operators import events as ev
from tidemark.operators.filters import extract_events
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec

FEED_EVENTS_SCHEMA = T.StructType(
    [T.StructField("file_date", T.DateType()), T.StructField("line_no", T.LongType()),
     T.StructField("event_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "sqldate", "a1_country", "a2_country", "event_code", "root_code", "goldstein",
        "num_mentions", "action_geo", "action_lat", "action_long", "source_url")]
)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows as a stream of Parquet files landing in ``folder``.

    ``file_glob`` may match files or folders of part files.
    """
    reader = spark.readStream.schema(FEED_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _run(frame: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _read_updates(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(out)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


# ------------------------------------------------------------------ day volume

_VOLUME_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                               T.StructField("total_events", T.LongType())])


def start_daily_volume(feed_stream: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start keeping per-day row counts (every row, repeats included) current."""
    counts = feed_stream.groupBy(F.col("file_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_events"))
    return _run(counts, out, checkpoint, available_now)


def read_daily_volume(spark: SparkSession, out: str) -> DataFrame:
    """The current day ledger from the stream's updates: latest count per day, status ok."""
    latest = _read_updates(spark, out, _VOLUME_SCHEMA).groupBy("date").agg(
        F.max(F.struct("batch_id", "total_events")).alias("_l"))
    return latest.select("date", F.col("_l.total_events").alias("total_events"),
                         F.lit("ok").alias("status"))


# ------------------------------------------------------------------ collapsed events

def _close_time(spec: IndexSpec):
    """First instant after which no report of the event can be dated on time."""
    return F.date_add(parse_yyyymmdd("sqldate"), spec.max_lateness_days + 1).cast("timestamp")


def start_collapse_events(feed_stream: DataFrame, out: str, checkpoint: str,
                          spec: IndexSpec = DEFAULT_SPEC,
                          available_now: bool = True) -> StreamingQuery:
    """Start folding relevant rows into per-event partials in the state store.

    Rows must arrive in ascending arrival-day order (in any grouping). The watermark
    trails the latest close time by ``max_lateness_days + 2`` days, which stays below
    the close time of every event a later row can still report.
    """
    partials = ev.as_partials(ev.coerce_measures(extract_events(feed_stream, spec)))
    timed = partials.withColumn("close_ts", _close_time(spec)).withWatermark(
        "close_ts", f"{spec.max_lateness_days + 2} days")
    folded = timed.groupBy(*EVENT_KEY, "close_ts").agg(
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.sum("mentions").alias("mentions"),
        F.sum("reports").alias("reports"),
        *[F.min(f"first_{c}").alias(f"first_{c}") for c in ev.FIRST_VALUE_COLUMNS],
        F.min("first_seen").alias("first_seen")).drop("close_ts")
    return _run(folded, out, checkpoint, available_now)


def read_collapsed_events(spark: SparkSession, out: str) -> DataFrame:
    """Collapsed events from the stream's updates: the latest partial of every key."""
    fields = [f for f in ev.PARTIAL_SCHEMA.fields if f.name != "file_date"]
    schema = T.StructType(fields)
    value_cols = [f.name for f in fields if f.name not in EVENT_KEY]
    updates = _read_updates(spark, out, schema)
    latest = updates.groupBy(*EVENT_KEY).agg(
        F.max(F.struct("batch_id", *value_cols)).alias("_l"))
    partials = latest.select(*EVENT_KEY, *[F.col(f"_l.{c}").alias(c) for c in value_cols])
    return ev.finish(partials)
