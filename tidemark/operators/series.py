"""Monthly series operators: totals, volume, rates, rebasing, composite, smoothing, bands.

Every operator takes ``by``, the columns that key a series (none for the single headline
series, a directed actor pair or a place for keyed runs). Aggregations run first, so all
windows here see at most one row per (series key, month); they partition by the series key
and share one exchange. Feed volume is global: every series divides by the same months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import event_month, parse_yyyymmdd
from tidemark.spec import DEFAULT_SPEC, IndexSpec, Weights

MONTHLY_TOTALS = ("conflict_events", "weighted_events", "avg_goldstein", "total_mentions")
COMPONENTS = (("events_per_100k", "idx_count"), ("weighted_per_100k", "idx_weighted"),
              ("goldstein_inv", "idx_goldstein"))


def _all(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by)


def _ordered(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("date")


def _code_counts(spec: IndexSpec) -> list[Column]:
    return [F.count_if(F.col("root_code") == c).alias(f"code_{c}") for c in spec.root_codes]


def monthly_aggregate(scored: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                      by: Sequence[str] = (), with_codes: bool = True,
                      with_totals: bool = True) -> DataFrame:
    """Per (series, event month): event count, severity sum, mean score, mention sum, code counts.

    ``scored`` holds collapsed, scored events with a ``severity`` column. Only months with
    at least one event appear.
    """
    aggs: list[Column] = []
    if with_totals:
        aggs += [F.count(F.lit(1)).alias("conflict_events"),
                 F.sum("severity").alias("weighted_events"),
                 F.avg("goldstein").alias("avg_goldstein"),
                 F.sum("num_mentions").alias("total_mentions")]
    if with_codes:
        aggs += _code_counts(spec)
    month = event_month(parse_yyyymmdd("sqldate")).alias("date")
    return scored.groupBy(*by, month).agg(*aggs)


def fill_empty_months(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the months missing between a series' first and last month, with zero totals.

    Each month row expands into itself plus the empty months up to the series' next
    month (one window and one ``explode``), so the monthly frame is computed once and no
    spine or join is needed; months outside a series' own span never appear. An empty
    month has count and sums 0, a NULL mean score and zero code counts.
    """
    with_next = monthly.withColumn("_next", F.lead("date").over(_ordered(by)))
    nxt = F.col("_next")
    months = F.when(nxt.isNull(), F.array(F.col("date"))).otherwise(
        F.sequence(F.col("date"), F.add_months(nxt, -1), F.expr("INTERVAL 1 MONTH")))
    exploded = with_next.select("*", F.explode(months).alias("_month"))
    real = F.col("_month") == F.col("date")
    values = []
    for f in monthly.schema.fields:
        if f.name in by or f.name == "date":
            continue
        empty = F.lit(None) if f.name == "avg_goldstein" else F.lit(0)
        values.append(F.when(real, F.col(f.name)).otherwise(empty.cast(f.dataType)).alias(f.name))
    return exploded.select(*by, F.col("_month").alias("date"), *values)


def resample_events(scored: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                    by: Sequence[str] = ()) -> DataFrame:
    """Monthly totals by event date, empty months inside each series' span filled in."""
    return fill_empty_months(monthly_aggregate(scored, spec, by, with_codes=False), by)


def code_counts(scored: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                by: Sequence[str] = ()) -> DataFrame:
    """Per (series, month with events): count of events per hostile root code, zero-filled."""
    return monthly_aggregate(scored, spec, by, with_totals=False)


def period_volume(ledger: DataFrame) -> DataFrame:
    """Monthly feed volume by arrival month: summed row counts of days whose archive was read."""
    return (ledger.where(F.col("status") == "ok")
            .groupBy(event_month("date").alias("date"))
            .agg(F.sum("total_events").cast("long").alias("feed_total")))


def attach_volume(monthly: DataFrame, volume: DataFrame) -> DataFrame:
    """Monthly totals with the month's feed volume; months without volume are dropped.

    ``volume`` holds one row per calendar month of the ledger, a size bounded by the
    calendar rather than the data, so it is broadcast to every series partition.
    """
    return (monthly.join(F.broadcast(volume), "date", "inner")
            .where(F.col("feed_total") > 0))


def rate_per_volume(df: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Event count and severity sum per ``rate_scale`` feed rows of the month."""
    total = F.col("feed_total")
    return (df
            .withColumn("events_per_100k",
                        F.try_divide(F.col("conflict_events"), total) * spec.rate_scale)
            .withColumn("weighted_per_100k",
                        F.try_divide(F.col("weighted_events"), total) * spec.rate_scale))


def invert_score(df: DataFrame) -> DataFrame:
    """Negated monthly mean score, so higher is more hostile (0 stays 0, never -0)."""
    return df.withColumn("goldstein_inv", F.lit(0.0) - F.col("avg_goldstein"))


def _base(x: Column, base_year: int, window: Window) -> Column:
    in_base = F.year("date") == base_year
    return F.coalesce(F.nullif(F.avg(F.when(in_base, x)).over(window), F.lit(0.0)),
                      F.nullif(F.avg(x).over(window), F.lit(0.0)))


def base_level(df: DataFrame, spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """One row per series: base-year mean of each component, else the whole-series mean."""
    in_base = F.year("date") == spec.base_year
    out = []
    for src, name in (("events_per_100k", "base_count"), ("weighted_per_100k", "base_weighted"),
                      ("goldstein_inv", "base_goldstein")):
        x = F.col(src)
        out.append(F.coalesce(F.nullif(F.avg(F.when(in_base, x)), F.lit(0.0)),
                              F.nullif(F.avg(x), F.lit(0.0))).alias(name))
    return df.groupBy(*by).agg(*out)


def rebase(df: DataFrame, spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Each component as a percentage of its base level, computed within the series."""
    window = _all(by)
    for src, dst in COMPONENTS:
        base = _base(F.col(src), spec.base_year, window)
        df = df.withColumn(dst, F.try_divide(F.col(src), base) * 100.0)
    return df


def composite(weights: Weights) -> Column:
    """Weighted sum of the three rebased components; NULL if any component is NULL."""
    return (F.lit(float(weights.severity)) * F.col("idx_weighted")
            + F.lit(float(weights.count)) * F.col("idx_count")
            + F.lit(float(weights.goldstein)) * F.col("idx_goldstein"))


def composite_index(df: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """The index value from the rebased components."""
    return df.withColumn("index_value", composite(weights))


def trailing_mean(df: DataFrame, column: str = "index_value", out: str = "index_smooth",
                  rows: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Mean of the non-null values of this row and the ``rows - 1`` preceding rows.

    The frame counts rows, not calendar months, so a month missing from the series is
    stepped over; partial frames at the start are allowed.
    """
    frame = _ordered(by).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg(column).over(frame))


def quantile_thresholds(df: DataFrame, column: str = "index_value",
                        spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated band thresholds per series (NULL values skipped)."""
    q = F.percentile(F.col(column), list(spec.band_quantiles))
    names = [f"p{round(x * 100)}" for x in spec.band_quantiles]
    return (df.groupBy(*by).agg(q.alias("_q"))
            .select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def band(value: Column, thresholds: Sequence[Column], labels: Sequence[str],
         null_label: str | None = None) -> Column:
    """First threshold the value is strictly below gives the label, else the top label.

    A value equal to a threshold takes the higher band. A NULL value gets ``null_label``.
    """
    expr = F.when(value.isNull(), F.lit(null_label))
    for t, label in zip(thresholds, labels):
        expr = expr.when(value < t, F.lit(label))
    return expr.otherwise(F.lit(labels[len(thresholds)]))


def band_by_quantiles(df: DataFrame, column: str = "index_value", out: str = "category",
                      spec: IndexSpec = DEFAULT_SPEC, by: Sequence[str] = (),
                      null_label: str | None = None) -> DataFrame:
    """Label each row by where its value falls among its series' full-history thresholds.

    Thresholds are a window over the very rows they classify, so a recomputed value can
    never fall on the other side of its own threshold.
    """
    q = F.percentile(F.col(column), list(spec.band_quantiles)).over(_all(by))
    thresholds = [F.col("_q")[i] for i in range(len(spec.band_quantiles))]
    return (df.withColumn("_q", q)
            .withColumn(out, band(F.col(column), thresholds, spec.band_labels, null_label))
            .drop("_q"))
