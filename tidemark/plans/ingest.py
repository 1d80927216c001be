"""Incremental ingest, chunked backfill, state seeding and index refresh.

A run plans its days from the ledger (never from what happens to have arrived), decodes
the ready days' archives, and commits in two steps under one commit id: first a store
folder with the days' event partials, then a ledger folder naming the days. Readers take a
day's partials only from the commit that won it in the ledger, so a run stopped between
the two steps can simply be started again: nothing is counted twice and nothing committed
is lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.operators.filters import extract_events, relevance_predicate
from tidemark.plans.index import build_index, index_columns, index_of_months
from tidemark.plans.months import restate_months
from tidemark.session import shared_root
from tidemark.sources import archives as ar
from tidemark.sources import state as st
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec


@dataclass(frozen=True)
class StatePaths:
    """Where one index keeps its event store, day ledger and published index."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def index(self) -> str:
        return f"{self.root}/index"


def plan_days(spark: SparkSession, listing: DataFrame, ledger: DataFrame, start: dt.date,
              end: dt.date, today: dt.date, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """(date, status) of the days a run may commit now.

    Window days the ledger lacks, classified from the listing, up to (excluding) the first
    day whose archive is not yet published.
    """
    window = dy.calendar_spine(spark, start, end)
    statuses = dy.classify_days(dy.pending_days(window, ledger), listing, today, spec)
    return dy.ready_prefix(statuses)


def day_aggregate(feed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """One pass over decoded feed rows giving both day volume and per-day event partials.

    Every field of an irrelevant row is masked to NULL, so a first hash aggregation keyed
    by the whole masked row reduces all of a day's other rows to one counted row per
    task, with no sort and no wide buffers; relevant rows keep their ``line_no`` and so
    stay distinct (exact repeats merge, with their count). Only that small result reaches
    the sort-based fold of first values. ``n_rows`` summed per day is the day's volume and
    the relevant groups are the store partials. A relevant row always has a valid event
    date, so its key never equals the all-NULL key of the rest. Relevance is carried as an
    aggregate (``_rel``), so a filter on it stays above the aggregation instead of being
    pushed into the decode.
    """
    coerced = ev.coerce_measures(feed).withColumn("_rel", relevance_predicate(spec))
    fields = (*EVENT_KEY, "goldstein", "num_mentions", *ev.FIRST_VALUE_COLUMNS)
    masked = coerced.select(
        "file_date", "_rel",
        F.when(F.col("_rel"), F.col("line_no")).alias("line_no"),
        *[F.when(F.col("_rel"), F.col(c)).alias(c) for c in fields])
    counted = masked.groupBy(*masked.columns).agg(F.count(F.lit(1)).alias("_n"))
    n, g = F.col("_n"), F.col("goldstein")
    weighted = counted.select(
        "file_date", "_rel", "_n", "line_no", *EVENT_KEY, *ev.FIRST_VALUE_COLUMNS,
        (g * n).alias("goldstein"),
        F.when(g.isNotNull(), n).otherwise(F.lit(0)).alias("_scored"),
        (F.col("num_mentions") * n).alias("num_mentions"))
    partials = ev.as_partials(weighted, carry=("_rel", "_n", "_scored"))
    return partials.groupBy("file_date", *EVENT_KEY).agg(
        F.max("_rel").alias("_rel"),
        F.sum("_n").alias("n_rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("_scored").alias("score_n"),
        F.sum("mentions").alias("mentions"),
        F.sum(F.when(F.col("_rel"), F.col("_n"))).alias("reports"),
        *[F.min(f"first_{c}").alias(f"first_{c}") for c in ev.FIRST_VALUE_COLUMNS],
        F.min("first_seen").alias("first_seen"))


# Lines of landed archives: a frame, or a function that reads the archives of given names.
Lines = DataFrame | Callable[[list[str]], DataFrame]


def commit_days(days: DataFrame, feed: DataFrame, state: StatePaths, spec: IndexSpec = DEFAULT_SPEC,
                replace: bool = False, rows_expected: bool = False) -> None:
    """Commit days (date, status) with their decoded feed rows: first the store, then the ledger.

    A day with status ``ok`` and no rows gets a total of 0, or with ``rows_expected`` the status
    ``missing``. With ``replace`` the ledger rows take the place of those that the days have
    already.
    """
    agg = day_aggregate(feed, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        partials = agg.where(F.col("_rel")).select(*[f.name for f in ev.PARTIAL_SCHEMA.fields])
        cid = st.write_store_commit(partials, state.store, st.new_commit_id(replace))
        volume = agg.groupBy(F.col("file_date").alias("date")).agg(F.sum("n_rows").alias("n"))
        total = F.when(F.col("status") == "ok", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
        status = F.when(F.col("n").isNull() & F.lit(rows_expected), "missing").otherwise(F.col("status"))
        st.write_ledger_commit(days.join(volume, "date", "left").select(
            "date", total.cast("long").alias("total_events"), status.alias("status")), state.ledger, cid)
    finally:
        agg.unpersist()


def ingest_ready_days(spark: SparkSession, ready: Sequence[tuple[dt.date, str]], lines: Lines, state: StatePaths,
                      spec: IndexSpec = DEFAULT_SPEC, replace: bool = False) -> None:
    """Read the given ready days' archives and commit the days (see ``commit_days``).

    The names of the archives, at most one a day, are stated as literals, so they prune files and
    row groups of a frame, and a function opens no other archive. A day whose archive turns out to
    be damaged when read is recorded as missing.
    """
    names = [f"{day:%Y%m%d}{spec.archive_suffix}" for day, status in ready if status == "ok"]
    own = lines(names) if callable(lines) else lines.where(F.col("file_name").isin(names))
    from_files = "error" in own.columns
    sound = own.where("error is null") if from_files else own
    feed = ar.parse_feed(ar.stamp_arrival(sound, spec), keep=("file_date", "line_no"))
    days = spark.createDataFrame(ready, "date date, status string")
    # Archives read as files have some text unless they are damaged.
    commit_days(days, feed, state, spec, replace, rows_expected=from_files)


def ingest_increment(spark: SparkSession, listing: DataFrame, lines: Lines, state: StatePaths,
                     start: dt.date, today: dt.date, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The daily run: commit every ready day from ``start`` to yesterday; returns the ledger.

    A rerun with the same inputs finds no pending ready day and changes nothing.
    """
    return backfill(spark, listing, lines, state, start, today - dt.timedelta(days=1), today,
                    chunk_days=None, spec=spec)


def backfill(spark: SparkSession, listing: DataFrame, lines: Lines, state: StatePaths,
             start: dt.date, end: dt.date, today: dt.date, chunk_days: int | None = 200,
             spec: IndexSpec = DEFAULT_SPEC,
             after_chunk: Callable[[int], None] | None = None) -> DataFrame:
    """Commit ready days in chunks of ``chunk_days`` consecutive days; returns the ledger.

    The plan is made once from the ledger; each chunk is committed (store, then ledger)
    before the next starts, so a stopped run resumes from the ledger. The final state does
    not depend on the chunk size. ``after_chunk`` is called with the chunk number after
    each commit.
    """
    ledger = st.read_ledger(spark, state.ledger)
    # One row a day, held as rows so that later ledger commits cannot change the plan mid-run.
    ready = sorted(tuple(r) for r in plan_days(spark, listing, ledger, start, end, today, spec).collect())
    for n, first in enumerate(range(0, len(ready), chunk_days or len(ready) or 1)):
        ingest_ready_days(spark, ready[first:first + (chunk_days or len(ready))], lines, state, spec)
        if after_chunk:
            after_chunk(n)
    return st.read_ledger(spark, state.ledger)


def fold_batch(spark: SparkSession, store: str, batch_rows: DataFrame) -> DataFrame:
    """Fold relevant feed rows into an event store as a new commit; returns its events.

    The store keeps per-day partials, so later batches merge exactly.
    """
    st.write_store_commit(ev.day_partials(batch_rows), store)
    return st.read_events(spark, store)


def seed_state(feed: DataFrame, state: StatePaths, spec: IndexSpec = DEFAULT_SPEC) -> None:
    """Start a state from already-decoded feed history: its day partials and day volumes."""
    cid = st.write_store_commit(ev.day_partials(extract_events(feed, spec)), state.store)
    st.write_ledger_commit(dy.daily_volume(feed), state.ledger, cid)


def refresh_index(spark: SparkSession, state: StatePaths, spec: IndexSpec = DEFAULT_SPEC,
                  by: Sequence[str] = (), log: bool = False) -> DataFrame:
    """Restate the index from committed store and ledger, publish it, read it back.

    The single series collapses only the events of months that new or corrected days touch (see
    ``plans.months``). Base levels, smoothing, thresholds and bands follow from all months anew,
    so old bands may move. Keyed indexes are built from the whole store. ``log`` records how new
    days moved the monthly totals.
    """
    ledger = st.read_ledger(spark, state.ledger)
    if by:
        index = build_index(st.read_events(spark, state.store, state.ledger), ledger, spec, by)
    else:
        monthly = restate_months(spark, state.store, state.ledger, state.root, spec, log)
        index = index_of_months(monthly, ledger, spec).select(*index_columns(spec))
    st.publish_index(index, state.index, by)
    return st.read_index(spark, state.index, spec, by)


def compact(spark: SparkSession, state: StatePaths, today: dt.date) -> int:
    """Fold the store's commits of all months before today's into one each; returns the days moved."""
    return st.compact_store(spark, state.store, state.ledger, today.replace(day=1))


def daily_update(spark: SparkSession, listing: DataFrame, lines: Lines, state: StatePaths,
                 start: dt.date, today: dt.date, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The scheduled run: ingest new days onto the state, rebuild and publish the index."""
    ingest_increment(spark, listing, lines, state, start, today, spec)
    return refresh_index(spark, state, spec)


def ingest_archives(spark: SparkSession, archives: DataFrame, state: StatePaths,
                    spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Load every day from the earliest to the latest of archives kept as rows; returns the ledger.

    ``archives`` has ``file_name`` and ``content``, the bytes of the zip. Days without an archive
    in that range count as missing. Only the names are read to plan the run, and only the content
    of days that the ledger lacks.
    """
    names = archives.select("file_name")
    first, last = ar.stamp_arrival(names, spec).agg(F.min("file_date"), F.max("file_date")).first()
    if first is None:
        return st.read_ledger(spark, state.ledger)
    settled = last + dt.timedelta(days=spec.publication_grace_days + 1)
    return backfill(spark, ar.listing_by_name(names, spec), ar.lines_from_table(archives), state,
                    first, last, settled, chunk_days=None, spec=spec)


def day_report(spark: SparkSession, state: StatePaths) -> DataFrame:
    """The ledger with the number of relevant reports that each day brought to the store."""
    reports = (st.partials_by_day(spark, state.store, st.held_days(spark, state.ledger))
               .groupBy(F.col("file_date").alias("date")).agg(F.sum("reports").alias("n")))
    return st.read_ledger(spark, state.ledger).join(reports, "date", "left").select(
        "date", "status", "total_events", F.coalesce("n", F.lit(0)).alias("relevant_events"))


def index_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Volume, events, value and band of every month in two versions of the index, side by side."""
    columns = ("feed_total", "conflict_events", "index_value", "category")
    old, new = (df.select("date", *[F.col(c).alias(f"{c}_{name}") for c in columns])
                for df, name in ((before, "before"), (after, "after")))
    return old.join(new, "date", "full").select(
        "date", *[f"{c}_{name}" for c in columns for name in ("before", "after")])


def late_days(spark: SparkSession, listing: DataFrame, state: StatePaths,
              spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Days that the ledger has as missing though a readable archive is listed by now."""
    missing = st.read_ledger(spark, state.ledger).where("status = 'missing'").select("date")
    return ar.archive_for_days(missing, listing, spec).where("readable").select(
        "date", F.lit("ok").alias("status"))


def repair_late_days(spark: SparkSession, listing: DataFrame, lines: Lines | None, state: StatePaths,
                     spec: IndexSpec = DEFAULT_SPEC, feed: DataFrame | None = None) -> DataFrame:
    """Ingest days once recorded as missing whose archive has landed since; returns ``index_changes``.

    The days' reports join the store, then new ledger rows replace the old ones, then the index is
    restated. A run stopped in between changes nothing that readers see, and can be run again.
    Without late days nothing is written. ``feed`` gives rows that are decoded already, in place
    of ``lines``.
    """
    before = st.read_index(spark, state.index, spec)
    late = [tuple(r) for r in late_days(spark, listing, state, spec).collect()]  # one a calendar day
    if not late:
        return index_changes(before, before)
    if feed is None:
        ingest_ready_days(spark, late, lines, state, spec, replace=True)
    else:
        days = [day for day, _ in late]
        commit_days(spark.createDataFrame(late, "date date, status string"), feed.where(F.col("file_date").isin(days)), state, spec, replace=True)
    return index_changes(before, refresh_index(spark, state, spec))


def withdraw_days(spark: SparkSession, state: StatePaths, start: dt.date, end: dt.date,
                  spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Take days found faulty out of store, ledger and index; returns the events they reported.

    The days stay in the ledger as missing with a total of 0, so no later run loads them again.
    ``change`` is ``removed`` if no other day reports the event, else ``kept``, with the values
    that the other days give it. The rest of the history is not loaded again. A stopped run can be
    repeated; a second run finds no reports of these days any more.
    """
    shared_root(spark)
    own = st.partials_by_day(spark, state.store, st.held_days(spark, state.ledger),
                             lambda day: start <= day <= end).select(*EVENT_KEY)
    touched = own.distinct().checkpoint()
    days = st.read_ledger(spark, state.ledger).where(
        F.col("date").between(F.lit(start), F.lit(end))).select("date", F.lit("missing").alias("status"))
    empty = spark.createDataFrame([], ar.FEED_SCHEMA)
    commit_days(days.checkpoint(), empty, state, spec, replace=True)
    refresh_index(spark, state, spec)

    # Grouping instead of a join, as NULL is a value like others in an event's key.
    values = [c for c in ev.COLLAPSED_COLUMNS if c not in EVENT_KEY]
    rest = st.read_events(spark, state.store, state.ledger).select("*", F.lit(False).alias("_own"))
    both = rest.unionByName(touched.withColumn("_own", F.lit(True)), allowMissingColumns=True)
    merged = both.groupBy(*EVENT_KEY).agg(
        F.bool_or("_own").alias("_own"), F.count_if(~F.col("_own")).alias("_left"),
        *[F.max(c).alias(c) for c in values])
    change = F.when(F.col("_left") > 0, "kept").otherwise("removed").alias("change")
    return merged.where("_own").select(
        *EVENT_KEY, change, "goldstein", "num_mentions", "root_code", "source_url", "file_date")


def refilter_backfill(spark: SparkSession, feed: DataFrame, state: StatePaths,
                      spec: IndexSpec) -> DataFrame:
    """Re-extract all history under a changed definition into fresh state; rebuild the index."""
    seed_state(feed, state, spec)
    return refresh_index(spark, state, spec)
