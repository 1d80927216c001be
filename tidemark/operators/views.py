"""Query-side views over a published monthly index.

These answer the questions a reader of the index asks: what happened in a date range,
where the latest month stands, the peak, how long each band lasted. Values computed over
full history (smoothing, thresholds, bands, peak) are computed before any range filter;
only the per-range component smoothing is computed after it. Every view accepts ``by``
so it answers for many keyed series in one job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import DEFAULT_SPEC, IndexSpec, Weights

DateLike = dt.date | str


def _d(value: DateLike) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def _ordered(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("date")


def in_range(start: DateLike, end: DateLike) -> Column:
    """Month label between ``start`` and ``end``, both included."""
    return F.col("date").between(_d(start), _d(end))


def filter_range(index: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Index months in an inclusive range; a mid-month start excludes that month."""
    return index.where(in_range(start, end))


def smooth_components(index: DataFrame, start: DateLike, end: DateLike, rows: int = 3,
                      by: Sequence[str] = ()) -> DataFrame:
    """Trailing means of the rebased components, with the range applied first."""
    frame = _ordered(by).rowsBetween(-(rows - 1), Window.currentRow)
    return filter_range(index, start, end).select(
        *by, "date",
        F.avg("idx_count").over(frame).alias("count_smooth"),
        F.avg("idx_weighted").over(frame).alias("weighted_smooth"),
        F.avg("idx_goldstein").over(frame).alias("goldstein_smooth"))


def with_change(index: DataFrame, start: DateLike, by: Sequence[str]) -> DataFrame:
    """Add ``change``: smoothed value minus the preceding row's, 0 for the first row in range.

    The range is contiguous in date order, so the preceding row in range is the preceding
    row of the full series unless this row is the first in range.
    """
    w = _ordered(by)
    prev_date = F.lag("date").over(w)
    prev_smooth = F.lag("index_smooth").over(w)
    first_in_range = prev_date.isNull() | (prev_date < _d(start))
    return index.withColumn(
        "change", F.when(first_in_range, F.lit(0.0)).otherwise(F.col("index_smooth") - prev_smooth))


def _latest_struct(start: DateLike, end: DateLike) -> Column:
    return F.max(F.when(in_range(start, end), F.struct(
        F.col("date").alias("date"), F.col("index_smooth").alias("smooth"),
        F.col("change").alias("change"), F.col("category").alias("band"),
        F.col("conflict_events").alias("events"))))


def latest_change(index: DataFrame, start: DateLike, end: DateLike,
                  by: Sequence[str] = ()) -> DataFrame:
    """Last month in range, its smoothed value and the change from the row before it."""
    latest = (with_change(index, start, by).groupBy(*by)
              .agg(_latest_struct(start, end).alias("_l")))
    return latest.where(F.col("_l").isNotNull()).select(
        *by, F.col("_l.date").alias("latest_date"), F.col("_l.smooth").alias("latest_smooth"),
        F.col("_l.change").alias("change"))


def _peak_struct() -> Column:
    v = F.col("index_value")
    return F.max(F.when(v.isNotNull(), F.struct(v.alias("v"),
                                                (-F.unix_date("date")).alias("neg_day"),
                                                F.col("date").alias("d"))))


def series_peak(index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Largest index value and the earliest month reaching it; no row if all are NULL."""
    peak = index.groupBy(*by).agg(_peak_struct().alias("_p"))
    return peak.where(F.col("_p").isNotNull()).select(
        *by, F.col("_p.v").alias("peak_value"), F.col("_p.d").alias("peak_date"))


def series_extent(index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First month, last month and number of months."""
    return index.groupBy(*by).agg(F.min("date").alias("first_date"),
                                  F.max("date").alias("last_date"),
                                  F.count(F.lit(1)).alias("months"))


def staleness(index: DataFrame, now: DateLike, max_days: int = 45,
              by: Sequence[str] = ()) -> DataFrame:
    """Age in days of the latest month's first day at ``now``; stale past ``max_days``."""
    out = index.groupBy(*by).agg(F.max("date").alias("last_date"))
    age = F.datediff(_d(now), F.col("last_date"))
    return out.select(*by, "last_date", age.alias("age_days"),
                      (age > max_days).alias("stale"))


def detail_table(index: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Monthly figures in range, newest month first."""
    return (filter_range(index, start, end)
            .select("date", "conflict_events", "weighted_events", "avg_goldstein",
                    "events_per_100k", "index_value", "index_smooth", "category")
            .orderBy(F.col("date").desc()))


def latest_row(index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The most recent month of each series, all columns unchanged."""
    others = [c for c in index.columns if c not in (*by, "date")]
    latest = index.groupBy(*by).agg(
        F.max(F.struct(F.col("date").alias("date"), *[F.col(c).alias(c) for c in others]))
        .alias("_r"))
    return latest.where(F.col("_r").isNotNull()).select(
        *by, *[F.col(f"_r.{c}").alias(c) for c in ("date", *others)]).select(*index.columns)


def band_runs(index: DataFrame, start: DateLike, end: DateLike,
              by: Sequence[str] = ()) -> DataFrame:
    """Consecutive months of one band merged into (category, start_date, end_date) runs.

    A run ends where the next begins; the final run ends at the last month in range, so
    it may start and end on the same month. NULL bands equal each other.
    """
    w = _ordered(by)
    rows = (filter_range(index, start, end)
            .withColumn("_prev", F.lag("category").over(w))
            .withColumn("_n", F.row_number().over(w))
            .withColumn("_last", F.max("date").over(Window.partitionBy(*by))))
    starts = rows.where((F.col("_n") == 1) | ~F.col("category").eqNullSafe(F.col("_prev")))
    return starts.select(
        *by, "category", F.col("date").alias("start_date"),
        F.coalesce(F.lead("date").over(w), F.col("_last")).alias("end_date"))


def headline(index: DataFrame, start: DateLike, end: DateLike, weights: Weights | None = None,
             spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """One summary row per series for a date range.

    Range values: latest month, its smoothed value (smoothed over full history), change
    from the preceding month in range, band and event count. Full-history values: peak and
    its month, extent and thresholds. One aggregation per series gives all of them; series
    without a month in range give no row.
    """
    from tidemark.plans.index import reweight_index

    if weights is not None:
        index = reweight_index(index, weights, spec, by)
    return summarise(with_change(index, start, by), start, end, spec, by)


def summarise(changed: DataFrame, start: DateLike, end: DateLike,
              spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Headline columns from index rows that already carry ``change``."""
    q = F.percentile(F.col("index_value"), list(spec.band_quantiles))
    names = [f"p{round(x * 100)}" for x in spec.band_quantiles]
    agg = changed.groupBy(*by).agg(
        _latest_struct(start, end).alias("_l"), _peak_struct().alias("_p"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("months"), q.alias("_q"))
    return agg.where(F.col("_l").isNotNull()).select(
        *by,
        F.col("_l.date").alias("latest_date"), F.col("_l.smooth").alias("latest_smooth"),
        F.col("_l.change").alias("change"), F.col("_l.band").alias("latest_band"),
        F.col("_l.events").alias("latest_events"),
        F.col("_p.v").alias("peak_value"), F.col("_p.d").alias("peak_date"),
        "first_date", "last_date", "months",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def code_breakdown(index: DataFrame, start: DateLike, end: DateLike,
                   spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Labelled (month, root code, count) rows in range, every code present."""
    from tidemark.plans.index import code_breakdown_long

    return code_breakdown_long(filter_range(index, start, end), spec, by)
