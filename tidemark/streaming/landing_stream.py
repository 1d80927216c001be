"""The daily ingest as a stream over the landing folder.

Each micro-batch carries newly landed archives (as listing rows, or as the zip files
themselves). The batch records them, then plans its
days from the ledger (not from the batch's rows): a stream never sees an absent file,
and a day held back behind a not-yet-published day must be taken at a later arrival.
Every batch then runs the incremental ingest and republishes the index. Both steps are
idempotent, so a batch replayed after a restart changes nothing.

"Today" is read when each batch starts (a fixed date, a callable, or by default the
current UTC date), so a stream left running on a processing-time trigger moves its
window forward day by day and takes a held-back day once a later batch finds it ready.
``start_clocked_update`` runs at planned times whether or not anything has landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.ingest import Lines, StatePaths, daily_update, ingest_increment, refresh_index
from tidemark.sources.archives import (LISTING_SCHEMA, empty_files, lines_from_files,
                                       listing_from_files)
from tidemark.sources.state import new_commit_id, read_ledger_winners
from tidemark.spec import DEFAULT_SPEC, IndexSpec


Today = dt.date | Callable[[], dt.date] | None


def today_of(today: Today) -> dt.date:
    """The processing day: a fixed date, the value of a callable, or the current UTC date."""
    if today is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return today() if callable(today) else today


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def read_listing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows of landed archives, as a stream of Parquet files in ``folder``.

    ``file_glob`` may match files or folders of part files.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def arrivals_path(state: StatePaths) -> str:
    return f"{state.root}/arrivals"


def read_arrivals(spark: SparkSession, state: StatePaths) -> DataFrame:
    """Every listing row the stream has delivered so far."""
    try:
        return (spark.read.schema(LISTING_SCHEMA).parquet(arrivals_path(state))
                .select(*LISTING_SCHEMA.fieldNames()))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise


def start_stream_ingest(spark: SparkSession, listing_stream: DataFrame, lines: Lines,
                        state: StatePaths, start: dt.date, today: Today, checkpoint: str,
                        spec: IndexSpec = DEFAULT_SPEC, available_now: bool = True,
                        interval: str = "10 minutes") -> StreamingQuery:
    """Start ingesting newly landed archives; the index is republished after each batch.

    ``lines`` is a function that reads the lines of the archives of given names, called for
    each batch, for instance with ``sources.archives.read_zip_archives``. A frame will do where
    all lines are there before the start: Spark lists a frame's files once.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrivals_path(state)}/batch_id={batch_id}")
        listing = read_arrivals(spark, state)
        ingest_increment(spark, listing, lines, state, start, today_of(today), spec)
        refresh_index(spark, state, spec)

    writer = (listing_stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def run_clock(spark: SparkSession, first_run: dt.datetime,
              every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """A stream of planned runs, one row (``timestamp``) a batch: ``first_run``, then one every so often.

    Batch n has the same time whenever it is run or repeated, so a run that comes late or again
    sees its own day. For the wall clock use Spark's ``rate`` source instead.
    """
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
            .option("startTimestamp", int(first_run.timestamp() * 1000))
            .option("advanceMillisPerBatch", int(every.total_seconds() * 1000)).load())


def runs_path(state: StatePaths) -> str:
    return f"{state.root}/runs"


def start_clocked_update(spark: SparkSession, clock: DataFrame, listing: Callable[[dt.datetime], DataFrame],
                         lines: Lines, state: StatePaths, start: dt.date, checkpoint: str,
                         spec: IndexSpec = DEFAULT_SPEC, available_now: bool = False,
                         interval: str = "1 day") -> StreamingQuery:
    """Start the daily update as a stream driven by a clock instead of by arrivals.

    A day without an archive is given up once it is old enough, and the days held back behind it
    follow, even if nothing lands that day. ``clock`` is a stream with a ``timestamp`` column (see
    ``run_clock``); a batch's latest time, in UTC, is the time of its run. ``listing`` gives the
    landing folder as it is at that time.

    Each run writes store, ledger and index, and at last its own record. A run repeated after a
    stop finds the days that it had committed in the ledger and leaves them as they are.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.unix_millis(F.max("timestamp"))).first()[0]
        if latest is None:
            return
        now = dt.datetime.fromtimestamp(latest / 1000, dt.timezone.utc)
        daily_update(spark, listing(now), lines, state, start, now.date(), spec)
        record = spark.range(1).select(F.lit(now.date()).alias("committed_on"),
                                       F.lit(new_commit_id()).alias("commit"))
        record.write.mode("overwrite").parquet(f"{runs_path(state)}/batch_id={batch_id}")

    writer = clock.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_committed_days(spark: SparkSession, state: StatePaths, start: dt.date) -> DataFrame:
    """The ledger's days from ``start`` on, each with the day of the run that recorded it.

    That is the first run whose record is younger than the day's commit. The window sees one row
    a day and one a run.
    """
    runs = spark.read.parquet(runs_path(state)).select("commit", "committed_on")
    days = read_ledger_winners(spark, state.ledger).where(F.col("date") >= start)
    next_run = Window.orderBy("commit").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    both = days.unionByName(runs, allowMissingColumns=True).withColumn(
        "committed_on", F.first("committed_on", ignorenulls=True).over(next_run))
    return both.where("date is not null").select("date", "total_events", "status", "committed_on")


LINES_SCHEMA = "file_name string, line_no long, line string, error string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def staged_lines_path(state: StatePaths) -> str:
    return f"{state.root}/lines"


def read_staged_lines(spark: SparkSession, state: StatePaths) -> DataFrame:
    """Unpacked lines of every archive the stream has delivered, partitioned by file name.

    The ingest names the ready archives in a filter on ``file_name``, so only their folders are
    read.
    """
    try:
        return (spark.read.schema(LINES_SCHEMA).parquet(staged_lines_path(state))
                .select("file_name", "line_no", "line", "error"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LINES_SCHEMA)
        raise


def start_zip_landing_ingest(spark: SparkSession, landing: str, state: StatePaths,
                             start: dt.date, today: Today, checkpoint: str,
                             prefix: str | None = None, spec: IndexSpec = DEFAULT_SPEC,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True,
                             interval: str = "10 minutes") -> StreamingQuery:
    """Start ingesting zip archives as they land in ``landing``.

    Each batch unpacks its new files once: their listing rows go to the arrivals folder
    and their lines to the staged lines (both under folders named by batch id, rewritten
    whole on a replay); then the batch runs the incremental ingest and republishes the
    index, planning from the ledger as ``start_stream_ingest`` does.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing)
    pfx = prefix if prefix is not None else spec.landing_folder

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The file stream skips empty files; they are listed with every batch.
            (listing_from_files(batch, pfx).unionByName(empty_files(spark, landing, pfx))
             .write.mode("overwrite").parquet(f"{arrivals_path(state)}/batch_id={batch_id}"))
            (lines_from_files(batch).write.mode("overwrite").partitionBy("file_name")
             .parquet(f"{staged_lines_path(state)}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
        ingest_increment(spark, read_arrivals(spark, state), read_staged_lines(spark, state),
                         state, start, today_of(today), spec)
        refresh_index(spark, state, spec)

    writer = files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
