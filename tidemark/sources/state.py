"""Durable state: the event store, the day ledger and the published index.

Event store
    Parquet partials (see ``operators.events``), one ``commit=<id>`` folder per run or
    chunk, each partial carrying its arrival day.
Day ledger
    CSV with header ``date,total_events,status``. A run commits its rows as a
    ``commit=<id>`` folder with the same id, after its store folder is complete; ids
    sort in commit order. Readers keep, per day, the row of the earliest commit, so that a
    recorded day stays as it is. Only a replacing commit, made to correct days, overrules the
    commits before it.
    Closed months can be compacted into one commit each (``compact_store``), and the ledger's
    commits into one snapshot (``snapshot_ledger``).
Published index
    One folder per version: a CSV file with header in date order, or Parquet for keyed
    indexes. The folder ``current`` names the version that readers take.

A reader takes each day's partials only from the commit that won that day in the ledger.
A run stopped after writing its store folder but before its ledger commit is therefore
invisible, and the replay under a new id counts every line once. An absent store or
ledger reads as empty, with its columns.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.days import LEDGER_SCHEMA
from tidemark.operators.events import PARTIAL_SCHEMA, collapse_partials, fold_partials
from tidemark.spec import DEFAULT_SPEC, IndexSpec

LEDGER_COMMIT_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("commit", T.StringType())])


def _read_or_empty(spark: SparkSession, schema: T.StructType, read) -> DataFrame:
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- event store

STORE_SCHEMA = T.StructType(PARTIAL_SCHEMA.fields + [T.StructField("commit", T.StringType())])
COMPACTION_SCHEMA = T.StructType([T.StructField("file_date", T.DateType()),
                                  T.StructField("commit", T.StringType()),
                                  T.StructField("month_commit", T.StringType())])


def write_store_commit(partials: DataFrame, path: str, commit_id: str | None = None) -> str:
    """Write one run's per-day partials as a new commit folder of the store; returns its id."""
    cid = commit_id or new_commit_id()
    (partials.select(*[f.name for f in PARTIAL_SCHEMA.fields])
     .write.mode("overwrite")
     .parquet(f"{path}/commit={cid}"))
    return cid


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored partials with their commit id, typed by an explicit schema.

    An absent store reads as empty.
    """
    return _read_or_empty(spark, STORE_SCHEMA,
                          lambda: spark.read.schema(STORE_SCHEMA).parquet(path))


def _months_path(store: str) -> str:
    return f"{store}-months"


def read_compactions(spark: SparkSession, store: str) -> DataFrame:
    """One row per compacted day: the commit that held it and the monthly one that does now."""
    return _read_or_empty(spark, COMPACTION_SCHEMA,
                          lambda: spark.read.schema(COMPACTION_SCHEMA).parquet(f"{store}-moves"))


# The days of the ledger, each with the id of the commit that holds it. Ledger and compactions
# have at most one row a day of the calendar, so the driver decides from them what to read.
Held = dict[dt.date, str]


def held_days(spark: SparkSession, ledger: str) -> Held:
    return {r["date"]: r["commit"] for r in read_ledger_winners(spark, ledger).collect()}


def _valid_compactions(spark: SparkSession, store: str, held: Held) -> dict[dt.date, str]:
    """The monthly commit of every compacted day.

    A month with a day corrected since is left out. It is read from its daily commits again, which
    stay on disk, until the next compaction.
    """
    moves = read_compactions(spark, store).collect()
    changed = {r["month_commit"] for r in moves if held.get(r["file_date"]) != r["commit"]}
    return {r["file_date"]: r["month_commit"] for r in moves if r["month_commit"] not in changed}


def _partials_of(spark: SparkSession, store: str, days: Held) -> DataFrame:
    """Partials of the given days from the given daily commits; no other folder is opened."""
    rows = spark.createDataFrame(list(days.items()), "file_date date, commit string")
    return (read_store(spark, store).where(F.col("commit").isin(sorted(set(days.values()))))
            .join(F.broadcast(rows), ["file_date", "commit"], "left_semi"))


def committed_partials(spark: SparkSession, store: str, held: Held,
                       wanted: Callable[[dt.date], bool] = lambda day: True) -> DataFrame:
    """Stored partials from the commit that holds each day.

    Compacted days come from their month's commit. ``wanted`` limits the reading to commits with
    such days; a compacted month comes whole.
    """
    moved = _valid_compactions(spark, store, held)
    daily = _partials_of(spark, store, {d: c for d, c in held.items() if d not in moved and wanted(d)})
    months = {month for day, month in moved.items() if wanted(day)}
    if not months:
        return daily
    monthly = read_store(spark, _months_path(store)).where(F.col("commit").isin(sorted(months)))
    return daily.unionByName(monthly)


def partials_by_day(spark: SparkSession, store: str, held: Held,
                    wanted: Callable[[dt.date], bool] = lambda day: True) -> DataFrame:
    """The committed partials of all or some days, each under its own arrival day.

    They come from the daily commits even where these are compacted.
    """
    return _partials_of(spark, store, {d: c for d, c in held.items() if wanted(d)})


def compact_store(spark: SparkSession, store: str, ledger: str, before: dt.date) -> int:
    """Fold the committed days before a date into one commit per month; returns the days moved.

    The monthly commits are written first, then one file that says which days they hold.
    Until that file exists readers use the daily commits, afterwards the monthly ones, so a run
    stopped at any point loses and doubles nothing. Days already moved are left alone. The
    replaced folders stay on disk, unread.
    """
    held, run = held_days(spark, ledger), new_commit_id()
    moved = _valid_compactions(spark, store, held)
    rows = [(day, commit, f"{run}-{day:%Y%m}") for day, commit in held.items()
            if day < before and day not in moved]
    if not rows:
        return 0
    days = spark.createDataFrame(rows, COMPACTION_SCHEMA)
    partials = (read_store(spark, store).where(F.col("commit").isin(sorted({r[1] for r in rows})))
                .join(F.broadcast(days), ["file_date", "commit"]))
    # Partials of one event from several months stay apart, one in each month's commit.
    folded = fold_partials(partials, ("month_commit",), keep=("month_commit",))
    (folded.withColumnRenamed("month_commit", "commit").hint("rebalance", "commit")
     .write.mode("append").partitionBy("commit").parquet(_months_path(store)))
    days.repartition(1).write.mode("append").parquet(f"{store}-moves")
    return len(rows)


def read_events(spark: SparkSession, store: str, ledger: str | None = None) -> DataFrame:
    """Collapsed events of the store (of committed days only when a ledger is given)."""
    partials = (committed_partials(spark, store, held_days(spark, ledger)) if ledger
                else read_store(spark, store))
    return collapse_partials(partials)


# ---------------------------------------------------------------- day ledger

REPLACING = "-replaces"  # ends the id of a commit that overrules earlier ones


def new_commit_id(replaces: bool = False) -> str:
    """A commit id that sorts after every earlier one (zero-padded nanoseconds)."""
    return f"{time.time_ns():020d}{REPLACING if replaces else ''}"


def _precedence(commit: str = "commit"):
    """Sorts a day's ledger rows, the valid one first: the latest replacing one, else the earliest."""
    at = F.substring(F.col(commit), 1, 20).cast("long")
    return F.when(F.col(commit).endswith(REPLACING), -at).otherwise(at)


def write_ledger_commit(rows: DataFrame, path: str, commit_id: str | None = None) -> str:
    """Commit ledger rows as one CSV file with header in a new commit folder; returns its id."""
    cid = commit_id or new_commit_id()
    (rows.select("date", "total_events", "status")
     .repartition(1)
     .write.mode("overwrite")
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(f"{path}/commit={cid}"))
    return cid


def _snapshots_path(ledger: str) -> str:
    return f"{ledger}-snapshots"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The highest id among folders ``version=<id>`` that hold a file, from the names alone."""
    try:
        files = spark.read.schema("value string").text(path).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return max((m[1] for f in files if (m := re.search(r"/version=([^/]+)/", f))), default=None)


def snapshot_ledger(spark: SparkSession, path: str) -> None:
    """Save the ledger as it stands as one file, which readers take in place of all commits so far.

    The file appears as a whole, so a reader sees either the old state or the new one. Commits
    made later are read beside it, and the former ones stay on disk, unread. Take snapshots
    between runs: a commit still being written would be left out.
    """
    upto = new_commit_id()
    rows = read_ledger_winners(spark, path).select(*LEDGER_COMMIT_SCHEMA.names)
    rows.repartition(1).write.parquet(f"{_snapshots_path(path)}/version={upto}")


def read_ledger_commits(spark: SparkSession, path: str) -> DataFrame:
    """The ledger rows of the latest snapshot and of every commit after it, with their commit id.

    Empty if the ledger is absent.
    """
    commits = _read_or_empty(
        spark, LEDGER_COMMIT_SCHEMA,
        lambda: spark.read.schema(LEDGER_COMMIT_SCHEMA).option("header", True)
        .option("dateFormat", "yyyy-MM-dd").csv(path))
    upto = latest_version(spark, _snapshots_path(path))
    if upto is None:
        return commits
    snapshot = spark.read.schema(LEDGER_COMMIT_SCHEMA).parquet(f"{_snapshots_path(path)}/version={upto}")
    return snapshot.unionByName(commits.where(F.col("commit") > upto))


def read_ledger_winners(spark: SparkSession, path: str) -> DataFrame:
    """One row per day with the id of the commit that holds it."""
    first = F.min(F.struct(_precedence().alias("p"), F.col("commit").alias("c"),
                           F.col("total_events").alias("t"), F.col("status").alias("s")))
    return (read_ledger_commits(spark, path).groupBy("date").agg(first.alias("_w"))
            .select("date", F.col("_w.t").alias("total_events"), F.col("_w.s").alias("status"),
                    F.col("_w.c").alias("commit")))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger, one row per day."""
    return read_ledger_winners(spark, path).drop("commit")


# ---------------------------------------------------------------- published index

def index_schema(spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> T.StructType:
    """Typed columns of the published index."""
    longs = {"conflict_events", "feed_total", *spec.code_columns}
    fields = [T.StructField(k, T.StringType()) for k in by]
    from tidemark.plans.index import index_columns

    for name in index_columns(spec, ()):
        if name == "date":
            t = T.DateType()
        elif name == "category":
            t = T.StringType()
        elif name in longs:
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(name, t))
    return T.StructType(fields)


def publish_index(index: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write the index as a new version in (series, date) order, then make it the current one.

    A single series holds one row per month, a size the calendar bounds, so it is one CSV file
    with header. Keyed indexes grow with the number of series and are Parquet, range partitioned,
    so that keys keep every space, quote and line break. The version's name is written last, as
    one file: a run that fails before leaves the former index as it was. Former versions stay.
    """
    version = new_commit_id()
    folder = f"{path}/version={version}"
    if by:
        index.repartitionByRange(*by, "date").sortWithinPartitions(*by, "date").write.parquet(folder)
    else:
        (index.repartition(1).sortWithinPartitions("date")
         .write.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(folder))
    name = index.sparkSession.range(0, 1, 1, 1).select(F.lit(version).alias("value"))
    name.write.mode("append").text(f"{path}/current")


def read_index(spark: SparkSession, path: str, spec: IndexSpec = DEFAULT_SPEC,
               by: Sequence[str] = ()) -> DataFrame:
    """The current version of the index with explicit types; empty CSV cells read as NULL."""
    names = T.StructType([T.StructField("value", T.StringType())])
    current = _read_or_empty(spark, names, lambda: spark.read.text(f"{path}/current"))
    version = current.agg(F.max("value")).first()[0]
    schema = index_schema(spec, by)
    if version is None:
        return spark.createDataFrame([], schema)
    folder, reader = f"{path}/version={version}", spark.read.schema(schema)
    return reader.parquet(folder) if by else reader.option("header", True).option(
        "dateFormat", "yyyy-MM-dd").csv(folder)
