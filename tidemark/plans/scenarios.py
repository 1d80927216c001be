"""Sensitivity review: the index under every saved set of component weights at once.

A scenario pairs one weight set with every month of the index, so the result has one row
per (set, month) by definition. The months are gathered into one array value by a scalar
subquery (the index holds one row per calendar month, a size the calendar bounds) and each
weight set fans it out with ``explode``; weight sets themselves stay distributed, and
smoothing and bands are windows partitioned by ``set_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import series as sr
from tidemark.operators import views as vw
from tidemark.spec import DEFAULT_SPEC, IndexSpec

_CARRIED = ("date", "idx_weighted", "idx_count", "idx_goldstein", "conflict_events")


def normalised_weight_sets(weight_sets: DataFrame) -> DataFrame:
    """(set_id, ws, wc, wg): each set's weights scaled to sum to one; all-zero stays zero."""
    ws, wc, wg = F.col("w_severity"), F.col("w_count"), F.col("w_goldstein")
    total = ws + wc + wg

    def scale(w):
        return F.when(total > 0, w / total).otherwise(F.lit(0.0))

    return weight_sets.select("set_id", scale(ws).alias("ws"), scale(wc).alias("wc"),
                              scale(wg).alias("wg"))


def scenario_index(index: DataFrame, weight_sets: DataFrame, spec: IndexSpec = DEFAULT_SPEC,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Per (set_id, month): index value, full-history smoothing and bands for that set.

    ``carry`` names further index columns to keep on every scenario month.
    """
    carried = (*_CARRIED, *carry)
    months = index.agg(
        F.collect_list(F.struct(*[F.col(c).alias(c) for c in carried])).alias("m")).scalar()
    fanned = (normalised_weight_sets(weight_sets)
              .select("set_id", "ws", "wc", "wg", F.explode(months).alias("_m"))
              .select("set_id", "ws", "wc", "wg", *[F.col(f"_m.{c}").alias(c) for c in carried]))
    valued = fanned.withColumn(
        "index_value",
        F.col("ws") * F.col("idx_weighted") + F.col("wc") * F.col("idx_count")
        + F.col("wg") * F.col("idx_goldstein"))
    by = ("set_id",)
    smoothed = sr.trailing_mean(valued, rows=spec.smoothing_rows, by=by)
    return sr.band_by_quantiles(smoothed, spec=spec, by=by)


def reweight_scenarios(index: DataFrame, weight_sets: DataFrame,
                       spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """(set_id, date, index_value, index_smooth, category) for every weight set."""
    return scenario_index(index, weight_sets, spec).select(
        "set_id", "date", "index_value", "index_smooth", "category")


def scenario_headlines(index: DataFrame, weight_sets: DataFrame, start, end,
                       spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The headline summary of every weight set over one date range."""
    by = ("set_id",)
    scen = scenario_index(index, weight_sets, spec)
    return vw.summarise(vw.with_change(scen, start, by), start, end, spec, by)


def band_agreement(index: DataFrame, weight_sets: DataFrame,
                   spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Per weight set, how often its bands agree with the default weights' bands.

    ``months`` counts the months the default weights band (months with an index value),
    ``agreeing_months`` those of them the set puts in the same band, and ``agreement`` is
    their ratio (NULL for a series with no banded month). The default band rides along
    with each scenario month, so the comparison needs no join.
    """
    scen = scenario_index(index.withColumnRenamed("category", "default_category"), weight_sets,
                          spec, carry=("default_category",))
    same = F.col("category") == F.col("default_category")
    counts = scen.groupBy("set_id").agg(
        F.count("default_category").alias("months"),
        F.count(F.when(same, F.lit(1))).alias("agreeing_months"))
    return counts.withColumn(
        "agreement",
        F.when(F.col("months") > 0, F.col("agreeing_months") / F.col("months")))
