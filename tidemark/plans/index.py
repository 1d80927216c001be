"""The monthly intensity index, composed from the operators.

events (collapsed) --weight, drop unscored--> one aggregation per (series, event month)
--fill empty months--> join global monthly volume --> rates, inverted score --> rebase to
the base year --> composite --> three-row smoothing --> quantile bands.

Work on event rows ends at the first aggregation; everything after it sees at most one row
per series and month, and all windows partition by the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import event_month, parse_yyyymmdd
from tidemark.operators import events as ev
from tidemark.operators import series as sr
from tidemark.spec import DEFAULT_SPEC, EVENT_KEY, IndexSpec, Weights

INDEX_COLUMNS = (
    "date", "conflict_events", "weighted_events", "avg_goldstein", "total_mentions",
    "feed_total", "events_per_100k", "weighted_per_100k", "goldstein_inv", "idx_count",
    "idx_weighted", "idx_goldstein", "index_value", "index_smooth", "category",
)


def index_columns(spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> list[str]:
    """Column order of the published index (series keys first)."""
    return [*by, *INDEX_COLUMNS, *spec.code_columns]


def scored_events(collapsed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Collapsed events that count in the index, with their severity weight."""
    return ev.drop_unscored(ev.weight_events(collapsed, spec))


def index_of_months(monthly: DataFrame, ledger: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                    by: Sequence[str] = (), null_label: str | None = None) -> DataFrame:
    """The index from the totals of every month with events (see ``series.monthly_aggregate``)."""
    filled = sr.attach_volume(sr.fill_empty_months(monthly, by), sr.period_volume(ledger))
    return finish_index(components(filled, spec, by), spec.weights, spec, by, null_label)


def monthly_with_volume(collapsed: DataFrame, volume: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                        by: Sequence[str] = ()) -> DataFrame:
    """Monthly totals and code counts per series, empty months filled, joined to volume."""
    monthly = sr.monthly_aggregate(scored_events(collapsed, spec), spec, by)
    return sr.attach_volume(sr.fill_empty_months(monthly, by), volume)


def components(monthly: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
               by: Sequence[str] = ()) -> DataFrame:
    """Rates, inverted score and the three rebased components."""
    return sr.rebase(sr.invert_score(sr.rate_per_volume(monthly, spec)), spec, by)


def finish_index(comp: DataFrame, weights: Weights, spec: IndexSpec = DEFAULT_SPEC,
                 by: Sequence[str] = (), null_label: str | None = None) -> DataFrame:
    """Composite value, smoothing and bands over each series' full history."""
    out = sr.composite_index(comp, weights)
    out = sr.trailing_mean(out, rows=spec.smoothing_rows, by=by)
    return sr.band_by_quantiles(out, spec=spec, by=by, null_label=null_label)


def build_index(collapsed: DataFrame, ledger: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                by: Sequence[str] = (), null_label: str | None = None) -> DataFrame:
    """The monthly index from collapsed events and the day ledger.

    ``by`` splits the events into keyed series (a directed actor pair, a place); each
    series gets its own month span, base levels, thresholds and smoothing, while all of
    them divide by the same global feed volume.
    """
    monthly = sr.monthly_aggregate(scored_events(collapsed, spec), spec, by)
    return index_of_months(monthly, ledger, spec, by, null_label).select(*index_columns(spec, by))


def reweight_index(index: DataFrame, weights: Weights, spec: IndexSpec = DEFAULT_SPEC,
                   by: Sequence[str] = (), null_label: str | None = None) -> DataFrame:
    """Index value, smoothing and bands recomputed for other component weights.

    Weights are scaled to sum to one (all-zero weights stay zero, giving an index of 0
    and the top band wherever the components are known). Thresholds and smoothing are
    recomputed over full history, so they do not depend on any later date range.
    """
    w = weights.normalised()
    base = index.drop("index_value", "index_smooth", "category")
    return finish_index(base, w, spec, by, null_label).select(*index.columns)


def keyed_index(collapsed: DataFrame, ledger: DataFrame, keys: Sequence[str],
                spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """One index per value of ``keys`` (NULL is a key of its own), sharing the global volume."""
    return build_index(collapsed, ledger, spec, tuple(keys))


def restate_with_severity(collapsed: DataFrame, ledger: DataFrame,
                          severity: Sequence[tuple[str, float]],
                          spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The whole index history restated under new severity weights."""
    return build_index(collapsed, ledger, spec.with_changes(severity=tuple(severity)))


def code_breakdown_long(index: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                        by: Sequence[str] = ()) -> DataFrame:
    """Per-code columns of the index as labelled (month, code, count) rows."""
    stacked = index.select(
        *by, "date",
        F.explode(F.array(*[
            F.struct(F.lit(code).alias("root_code"), F.lit(label).alias("label"),
                     F.col(f"code_{code}").cast("long").alias("event_count"))
            for code, label in spec.code_labels])).alias("_c"))
    return stacked.select(*by, "date", "_c.root_code", "_c.label", "_c.event_count")


def month_incidents(collapsed: DataFrame, ledger: DataFrame, top: int = 5) -> DataFrame:
    """The most reported events of every index month, to explain its value with an article link.

    An event's rank is one more than the number of the month's events with more mentions, so
    events tied at the cut all stay. Only events that count in the index take part. Spark keeps
    each task's best ranks before the shuffle, so a busy month does not travel whole.
    """
    months = sr.period_volume(ledger).where("feed_total > 0").select("date")
    events = ev.drop_unscored(collapsed).withColumn("date", event_month(parse_yyyymmdd("sqldate")))
    busiest = Window.partitionBy("date").orderBy(F.col("num_mentions").desc())
    ranked = (events.join(F.broadcast(months), "date", "left_semi")
              .withColumn("rank", F.rank().over(busiest)).where(F.col("rank") <= top))
    return ranked.select("date", F.col("rank").cast("bigint").alias("rank"), *EVENT_KEY,
                         "root_code", "num_mentions", "source_url")
