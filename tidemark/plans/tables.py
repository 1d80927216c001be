"""Jobs over a folder of input tables, one per named query.

Each job takes ``(spark, tables)`` where ``tables`` is a folder holding the input tables
as ``<name>.parquet``: ``feed_events`` (decoded archive lines), ``archive_files`` (the
landing folder's listing), ``archive_lines`` (raw lines of landed archives) and
``weight_sets`` (saved component weights). Jobs return lazy DataFrames; jobs that write
state write under a fresh folder of the session's shared checkpoint root and read back.

Keyword parameters carry the standard review settings: the date range 2020-01-01 to
2021-06-01, the landing window from 2021-07-01 with processing day 2021-07-22, and so on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_yyyymmdd
from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.operators import filters as fl
from tidemark.operators import series as sr
from tidemark.operators import views as vw
from tidemark.plans import index as ix
from tidemark.plans import ingest as ing
from tidemark.plans import months as mo
from tidemark.plans import replays as rp
from tidemark.plans import scenarios as sc
from tidemark.session import fresh_location
from tidemark.sources import archives as ar
from tidemark.sources import state as st
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec, Weights

D = dt.date

REVIEW_START = D(2020, 1, 1)
REVIEW_END = D(2021, 6, 1)
HISTORY_START = D(2019, 1, 1)
LANDING_START = D(2021, 7, 1)
LANDING_TODAY = D(2021, 7, 22)

# Severity weights of the restated definition used by ``restate_severity``.
RESTATED_SEVERITY = (("13", 1.0), ("14", 1.0), ("15", 1.0), ("16", 2.0), ("17", 2.0),
                     ("18", 4.0), ("19", 8.0))


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_events")


def relevant(spark: SparkSession, tables: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    return fl.extract_events(feed(spark, tables), spec)


def collapsed(spark: SparkSession, tables: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    return ev.collapse_events(relevant(spark, tables, spec))


def ledger(spark: SparkSession, tables: str) -> DataFrame:
    return dy.daily_volume(feed(spark, tables))


def monthly_index(spark: SparkSession, tables: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    return ix.build_index(collapsed(spark, tables, spec), ledger(spark, tables), spec)


def _attached(spark, tables, spec=DEFAULT_SPEC):
    scored = ix.scored_events(collapsed(spark, tables, spec), spec)
    return sr.attach_volume(sr.resample_events(scored, spec), sr.period_volume(ledger(spark, tables)))


def _components(spark, tables, spec=DEFAULT_SPEC):
    return sr.rebase(sr.invert_score(sr.rate_per_volume(_attached(spark, tables, spec), spec)), spec)


# ----------------------------------------------------------------- feed filters

def run_filter_codes(spark: SparkSession, tables: str) -> DataFrame:
    return fl.filter_codes(feed(spark, tables))


def run_filter_dyad(spark: SparkSession, tables: str) -> DataFrame:
    return fl.filter_dyad(feed(spark, tables))


def run_filter_keywords(spark: SparkSession, tables: str) -> DataFrame:
    return fl.filter_keywords(feed(spark, tables))


def run_filter_lateness(spark: SparkSession, tables: str) -> DataFrame:
    return fl.filter_lateness(feed(spark, tables))


def run_extract_events(spark: SparkSession, tables: str) -> DataFrame:
    return relevant(spark, tables)


def run_filter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return fl.filter_funnel(feed(spark, tables))


def run_lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    return fl.lateness_profile(feed(spark, tables))


def run_keyword_review(spark: SparkSession, tables: str) -> DataFrame:
    return fl.keyword_review(feed(spark, tables))


def run_coerce_measures(spark: SparkSession, tables: str) -> DataFrame:
    return ev.coerce_measures(feed(spark, tables)).select(
        "file_date", "line_no", "goldstein", "num_mentions")


def run_collapse_events(spark: SparkSession, tables: str) -> DataFrame:
    return collapsed(spark, tables)


def run_drop_unscored(spark: SparkSession, tables: str) -> DataFrame:
    return ev.drop_unscored(collapsed(spark, tables))


def run_weight_events(spark: SparkSession, tables: str) -> DataFrame:
    return ev.weight_events(collapsed(spark, tables)).select(*EVENT_KEY, "root_code", "severity")


def run_approx_distinct_events_by_month(spark: SparkSession, tables: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated collapsed events per event month straight from relevant rows, no shuffle of keys.

    A HyperLogLog++ sketch per month over the whole event key (NULL fields included)
    replaces the collapse; only sketches cross the network.
    """
    rows = relevant(spark, tables)
    month = F.trunc(parse_yyyymmdd("sqldate"), "month")
    key = F.struct(*[F.col(c) for c in EVENT_KEY])
    return (rows.groupBy(month.alias("date"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_events")))


# ----------------------------------------------------------------- series steps

def run_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    return ledger(spark, tables)


def run_period_volume(spark: SparkSession, tables: str) -> DataFrame:
    return sr.period_volume(ledger(spark, tables))


def run_resample_events(spark: SparkSession, tables: str) -> DataFrame:
    return sr.resample_events(ix.scored_events(collapsed(spark, tables)))


def run_attach_volume(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select(
        "date", "conflict_events", "weighted_events", "avg_goldstein", "total_mentions",
        "feed_total")


def run_rate_per_volume(spark: SparkSession, tables: str) -> DataFrame:
    return sr.rate_per_volume(_attached(spark, tables)).select(
        "date", "events_per_100k", "weighted_per_100k")


def run_invert_score(spark: SparkSession, tables: str) -> DataFrame:
    return sr.invert_score(_attached(spark, tables)).select("date", "goldstein_inv")


def run_base_level(spark: SparkSession, tables: str) -> DataFrame:
    months = sr.invert_score(sr.rate_per_volume(_attached(spark, tables)))
    return sr.base_level(months)


def run_rebase(spark: SparkSession, tables: str) -> DataFrame:
    return _components(spark, tables).select("date", "idx_count", "idx_weighted", "idx_goldstein")


def run_composite_index(spark: SparkSession, tables: str) -> DataFrame:
    return sr.composite_index(_components(spark, tables)).select("date", "index_value")


def run_trailing_mean(spark: SparkSession, tables: str) -> DataFrame:
    return sr.trailing_mean(sr.composite_index(_components(spark, tables))).select(
        "date", "index_smooth")


def run_quantile_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    return sr.quantile_thresholds(sr.composite_index(_components(spark, tables)))


def run_band_by_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return sr.band_by_quantiles(sr.composite_index(_components(spark, tables))).select(
        "date", "index_value", "category")


def run_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    return sr.code_counts(ix.scored_events(collapsed(spark, tables)))


def run_attach_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-code event counts of every index month, from the aggregation that gives its totals."""
    months = ix.monthly_with_volume(collapsed(spark, tables),
                                    sr.period_volume(ledger(spark, tables)))
    return months.select("date", *DEFAULT_SPEC.code_columns)


def run_build_index(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_index(spark, tables)


def run_restate_severity(spark: SparkSession, tables: str) -> DataFrame:
    return ix.restate_with_severity(collapsed(spark, tables), ledger(spark, tables),
                                    RESTATED_SEVERITY)


def run_month_incidents(spark: SparkSession, tables: str, top: int = 5) -> DataFrame:
    return ix.month_incidents(collapsed(spark, tables), ledger(spark, tables), top)


# ----------------------------------------------------------------- index views

def run_filter_range(spark: SparkSession, tables: str, start: D = D(2019, 6, 15),
                     end: D = D(2020, 6, 30)) -> DataFrame:
    return vw.filter_range(monthly_index(spark, tables), start, end).select(
        "date", "index_value", "index_smooth", "category")


def run_smooth_components(spark: SparkSession, tables: str, start: D = REVIEW_START,
                          end: D = REVIEW_END) -> DataFrame:
    return vw.smooth_components(monthly_index(spark, tables), start, end)


def run_latest_change(spark: SparkSession, tables: str, start: D = REVIEW_START,
                      end: D = REVIEW_END) -> DataFrame:
    return vw.latest_change(monthly_index(spark, tables), start, end)


def run_band_runs(spark: SparkSession, tables: str, start: D = HISTORY_START,
                  end: D = REVIEW_END) -> DataFrame:
    return vw.band_runs(monthly_index(spark, tables), start, end)


def run_series_peak(spark: SparkSession, tables: str) -> DataFrame:
    return vw.series_peak(monthly_index(spark, tables))


def run_series_extent(spark: SparkSession, tables: str) -> DataFrame:
    return vw.series_extent(monthly_index(spark, tables))


def run_staleness(spark: SparkSession, tables: str, now: D = D(2021, 7, 17)) -> DataFrame:
    return vw.staleness(monthly_index(spark, tables), now, DEFAULT_SPEC.stale_after_days)


def run_detail_table(spark: SparkSession, tables: str, start: D = D(1900, 1, 1),
                     end: D = D(9999, 12, 31)) -> DataFrame:
    return vw.detail_table(monthly_index(spark, tables), start, end)


def run_latest_row(spark: SparkSession, tables: str) -> DataFrame:
    return vw.latest_row(monthly_index(spark, tables))


def run_headline(spark: SparkSession, tables: str, start: D = REVIEW_START, end: D = REVIEW_END,
                 weights: Weights = Weights()) -> DataFrame:
    return vw.headline(monthly_index(spark, tables), start, end, weights)


def run_code_breakdown(spark: SparkSession, tables: str, start: D = REVIEW_START,
                       end: D = REVIEW_END) -> DataFrame:
    return vw.code_breakdown(monthly_index(spark, tables), start, end)


def run_reweight_index(spark: SparkSession, tables: str,
                       weights: Weights = Weights(severity=0.2, count=0.2, goldstein=0.6)) -> DataFrame:
    return ix.reweight_index(monthly_index(spark, tables), weights).select(
        "date", "index_value", "index_smooth", "category")


# ----------------------------------------------------------------- keyed series and scenarios

DYAD = ("a1_country", "a2_country")
PLACE = ("action_geo",)
CODE = ("root_code",)


def run_keyed_index_by_dyad(spark: SparkSession, tables: str) -> DataFrame:
    return ix.keyed_index(collapsed(spark, tables), ledger(spark, tables), DYAD)


def run_keyed_index_by_place(spark: SparkSession, tables: str) -> DataFrame:
    return ix.keyed_index(collapsed(spark, tables), ledger(spark, tables), PLACE)


def run_keyed_index_by_code(spark: SparkSession, tables: str) -> DataFrame:
    return ix.keyed_index(collapsed(spark, tables), ledger(spark, tables), CODE)


def run_keyed_headline_by_dyad(spark: SparkSession, tables: str, start: D = REVIEW_START,
                               end: D = REVIEW_END) -> DataFrame:
    keyed = ix.keyed_index(collapsed(spark, tables), ledger(spark, tables), DYAD)
    return vw.headline(keyed, start, end, None, DEFAULT_SPEC, DYAD)


def run_keyed_headline_by_place(spark: SparkSession, tables: str, start: D = REVIEW_START,
                                end: D = REVIEW_END) -> DataFrame:
    keyed = ix.keyed_index(collapsed(spark, tables), ledger(spark, tables), PLACE)
    return vw.headline(keyed, start, end, None, DEFAULT_SPEC, PLACE)


def run_keyed_headline_by_code(spark: SparkSession, tables: str, start: D = REVIEW_START,
                               end: D = REVIEW_END) -> DataFrame:
    keyed = ix.keyed_index(collapsed(spark, tables), ledger(spark, tables), CODE)
    return vw.headline(keyed, start, end, None, DEFAULT_SPEC, CODE)


def run_reweight_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    return sc.reweight_scenarios(monthly_index(spark, tables),
                                 read_table(spark, tables, "weight_sets"))


def run_scenario_band_agreement(spark: SparkSession, tables: str) -> DataFrame:
    return sc.band_agreement(monthly_index(spark, tables), read_table(spark, tables, "weight_sets"))


def run_scenario_headlines(spark: SparkSession, tables: str, start: D = REVIEW_START,
                           end: D = REVIEW_END) -> DataFrame:
    return sc.scenario_headlines(monthly_index(spark, tables),
                                 read_table(spark, tables, "weight_sets"), start, end)


def run_index_vintages(spark: SparkSession, tables: str) -> DataFrame:
    return rp.index_vintages(relevant(spark, tables), ledger(spark, tables))


def run_index_without_outlet(spark: SparkSession, tables: str) -> DataFrame:
    return rp.index_without_outlet(relevant(spark, tables), ledger(spark, tables))


# ----------------------------------------------------------------- days and archives

def run_calendar_spine(spark: SparkSession, tables: str) -> DataFrame:
    """Every day from the first to the last archive day of the feed."""
    bounds = feed(spark, tables).agg(F.min("file_date").alias("start"),
                                     F.max("file_date").alias("end"))
    return dy.days_between(bounds)


def run_classify_days(spark: SparkSession, tables: str, start: D = HISTORY_START,
                      end: D = D(2021, 7, 21), today: D = LANDING_TODAY) -> DataFrame:
    days = dy.calendar_spine(spark, start, end)
    return dy.classify_days(days, read_table(spark, tables, "archive_files"), today)


def run_stamp_arrival(spark: SparkSession, tables: str) -> DataFrame:
    lines = read_table(spark, tables, "archive_lines")
    return ar.stamp_arrival(lines).select("file_name", "line_no", "file_date")


def run_parse_feed(spark: SparkSession, tables: str) -> DataFrame:
    return ar.parse_feed(read_table(spark, tables, "archive_lines"))


def run_scan_archives(spark: SparkSession, tables: str, start: D = LANDING_START,
                      end: D = D(2021, 7, 21)) -> DataFrame:
    days = dy.calendar_spine(spark, start, end)
    return ar.scan_archives(days, read_table(spark, tables, "archive_files"),
                            read_table(spark, tables, "archive_lines"))


def run_sort_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return dy.sort_ledger(ledger(spark, tables))


def run_ingest_summary(spark: SparkSession, tables: str, start: D = HISTORY_START,
                       end: D = D(2021, 7, 21)) -> DataFrame:
    window = dy.calendar_spine(spark, start, end)
    return dy.ingest_summary(window, ledger(spark, tables), collapsed(spark, tables))


# ----------------------------------------------------------------- state round trips

def run_store_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Collapsed events written as an event store at a fresh location and read back."""
    path = fresh_location(spark, "store")
    st.write_store_commit(ev.day_partials(relevant(spark, tables)), path)
    return st.read_events(spark, path)


def run_ledger_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    path = fresh_location(spark, "ledger")
    st.write_ledger_commit(ledger(spark, tables), path)
    return st.read_ledger(spark, path)


def run_publish_index(spark: SparkSession, tables: str) -> DataFrame:
    path = fresh_location(spark, "index")
    st.publish_index(monthly_index(spark, tables), path)
    return st.read_index(spark, path)


def _seeded(spark: SparkSession, tables: str, spec: IndexSpec = DEFAULT_SPEC) -> ing.StatePaths:
    state = ing.StatePaths(fresh_location(spark, "state"))
    ing.seed_state(feed(spark, tables), state, spec)
    return state


def run_refresh_index(spark: SparkSession, tables: str) -> DataFrame:
    return ing.refresh_index(spark, _seeded(spark, tables))


def run_refilter_backfill(spark: SparkSession, tables: str, max_lateness_days: int = 30,
                          extra_counterparts: tuple[str, ...] = ("KOR",)) -> DataFrame:
    spec = DEFAULT_SPEC.with_changes(
        max_lateness_days=max_lateness_days,
        counterparts=DEFAULT_SPEC.counterparts + tuple(extra_counterparts))
    state = ing.StatePaths(fresh_location(spark, "refiltered"))
    return ing.refilter_backfill(spark, feed(spark, tables), state, spec)


# ----------------------------------------------------------------- ingest

def _landing(spark: SparkSession, tables: str):
    return read_table(spark, tables, "archive_files"), read_table(spark, tables, "archive_lines")


def run_ingest_increment(spark: SparkSession, tables: str, start: D = LANDING_START,
                         today: D = LANDING_TODAY) -> DataFrame:
    listing, lines = _landing(spark, tables)
    state = ing.StatePaths(fresh_location(spark, "ingest"))
    return ing.ingest_increment(spark, listing, lines, state, start, today)


def run_ingest_zip_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Days, statuses and counts after loading the zip archives themselves into an empty state."""
    state = ing.StatePaths(fresh_location(spark, "zips"))
    ing.ingest_archives(spark, read_table(spark, tables, "archive_zips"), state)
    return ing.day_report(spark, state)


def run_withdraw_days(spark: SparkSession, tables: str, start: D = D(2020, 3, 1),
                      end: D = D(2020, 3, 31)) -> DataFrame:
    """The events that a month of withdrawn archives reported, and what is left of them."""
    state = _seeded(spark, tables)
    ing.refresh_index(spark, state)
    return ing.withdraw_days(spark, state, start, end)


def run_month_revisions(spark: SparkSession, tables: str, run_days: int = 450) -> DataFrame:
    """How every archive day changed the monthly totals, loading ``run_days`` days a run.

    The log does not depend on how many days a run takes.
    """
    rows, state = feed(spark, tables), ing.StatePaths(fresh_location(spark, "revisions"))
    first, last = rows.agg(F.min("file_date"), F.max("file_date")).first()
    while first <= last:
        end = first + dt.timedelta(days=run_days)
        ing.seed_state(rows.where(F.col("file_date").between(F.lit(first), F.lit(end - dt.timedelta(1)))), state)
        ing.refresh_index(spark, state, log=True)
        first = end
    return mo.read_revisions(spark, state.root)


def run_backfill_chunked(spark: SparkSession, tables: str, start: D = LANDING_START,
                         today: D = LANDING_TODAY, chunk_days: int = 5) -> DataFrame:
    listing, lines = _landing(spark, tables)
    state = ing.StatePaths(fresh_location(spark, "backfill"))
    return ing.backfill(spark, listing, lines, state, start, today - dt.timedelta(days=1),
                        today, chunk_days)


def run_daily_update(spark: SparkSession, tables: str, start: D = LANDING_START,
                     today: D = LANDING_TODAY) -> DataFrame:
    listing, lines = _landing(spark, tables)
    state = _seeded(spark, tables)
    return ing.daily_update(spark, listing, lines, state, start, today)


# ----------------------------------------------------------------- streams

def run_stream_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Day ledger kept current by a stream over the folder's feed files, run to completion."""
    from tidemark.streaming import feed_stream as fs

    root = fresh_location(spark, "volume-stream")
    source = fs.read_feed_stream(spark, tables, "feed_events*.parquet")
    fs.start_daily_volume(source, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    return fs.read_daily_volume(spark, f"{root}/updates")


def run_stream_collapse_events(spark: SparkSession, tables: str) -> DataFrame:
    """Collapsed events kept current by a stream over the folder's feed files."""
    from tidemark.streaming import feed_stream as fs

    root = fresh_location(spark, "collapse-stream")
    source = fs.read_feed_stream(spark, tables, "feed_events*.parquet")
    fs.start_collapse_events(source, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    return fs.read_collapsed_events(spark, f"{root}/updates")


def run_stream_ingest(spark: SparkSession, tables: str, start: D = LANDING_START,
                      today: D = LANDING_TODAY) -> DataFrame:
    """Ledger after a stream over the landing listing has ingested every landed archive."""
    from tidemark.streaming import landing_stream as ls

    state = ing.StatePaths(fresh_location(spark, "ingest-stream"))
    listing = ls.read_listing_stream(spark, tables, "archive_files*.parquet")
    lines = read_table(spark, tables, "archive_lines")
    ls.start_stream_ingest(spark, listing, lines, state, start, today,
                           f"{state.root}/checkpoint").awaitTermination()
    return st.read_ledger(spark, state.ledger)


def run_stream_daily_update(spark: SparkSession, tables: str, start: D = LANDING_START,
                            first_run: dt.datetime = dt.datetime(2021, 7, 2, 13, 15, tzinfo=dt.timezone.utc),
                            runs: int = 24) -> DataFrame:
    """Days that a stream of daily runs committed onto the feed's history, and on which day each was.

    The stream is stopped after every run and resumes from its checkpoint. A run sees the archives
    that had landed by its time.
    """
    from tidemark.streaming import landing_stream as ls

    files, lines = _landing(spark, tables)
    state = _seeded(spark, tables)
    clock = ls.run_clock(spark, first_run)
    for _ in range(runs):
        ls.start_clocked_update(
            spark, clock, lambda now: files.where(F.col("modified_at") <= now), lines, state, start,
            f"{state.root}/checkpoint", available_now=True).awaitTermination()
    return ls.read_committed_days(spark, state, start)
