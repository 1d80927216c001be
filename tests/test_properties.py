"""Laws the index must obey, checked on the small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.operators import series as sr
from tidemark.plans import index as ix
from tidemark.plans import scenarios as sc
from tidemark.plans import tables
from tidemark.spec import Weights

D = dt.date


def same_rows(a, b, cols=None):
    if cols:
        a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def close_rows(a, b, key, cols, rel=1e-9):
    left = {tuple(r[k] for k in key): r for r in a.collect()}
    right = {tuple(r[k] for k in key): r for r in b.collect()}
    assert left.keys() == right.keys()
    for k, r in left.items():
        for c in cols:
            x, y = r[c], right[k][c]
            if isinstance(x, float) and y is not None:
                assert x == pytest.approx(y, rel=rel), (k, c)
            else:
                assert x == y, (k, c)


def test_keyed_run_equals_separate_runs(spark, small):
    collapsed = tables.collapsed(spark, small)
    ledger = tables.ledger(spark, small)
    keyed = ix.keyed_index(collapsed, ledger, ("a1_country", "a2_country")).cache()
    pairs = [(r["a1_country"], r["a2_country"]) for r in
             keyed.groupBy("a1_country", "a2_country").count().orderBy(F.desc("count")).limit(3).collect()]
    cols = [c for c in ix.index_columns() if c != "date"]
    for a1, a2 in pairs:
        alone = ix.build_index(collapsed.where((F.col("a1_country") == a1) & (F.col("a2_country") == a2)),
                               ledger)
        mine = keyed.where((F.col("a1_country") == a1) & (F.col("a2_country") == a2))
        close_rows(mine, alone, ["date"], cols)


def test_scaling_weights_changes_nothing(spark, small):
    index = tables.monthly_index(spark, small).cache()
    a = ix.reweight_index(index, Weights(0.2, 0.2, 0.6))
    b = ix.reweight_index(index, Weights(1.0, 1.0, 3.0))
    close_rows(a, b, ["date"], ["index_value", "index_smooth", "category"])
    default = ix.reweight_index(index, Weights())
    close_rows(default, index, ["date"], ["index_value", "index_smooth", "category"])


def test_proportional_weight_sets_give_equal_scenarios(spark, small):
    index = tables.monthly_index(spark, small)
    sets = spark.createDataFrame([(1, 0.5, 0.3, 0.2), (2, 1.0, 0.6, 0.4), (3, 0.0, 0.0, 0.0)],
                                 "set_id long, w_severity double, w_count double, w_goldstein double")
    scen = sc.reweight_scenarios(index, sets).cache()
    one = scen.where("set_id = 1").drop("set_id")
    two = scen.where("set_id = 2").drop("set_id")
    close_rows(one, two, ["date"], ["index_value", "index_smooth", "category"])
    zero = scen.where("set_id = 3 AND index_value IS NOT NULL").collect()
    assert {r["index_value"] for r in zero} == {0.0} and {r["category"] for r in zero} == {"Severe"}


def test_code_counts_and_base_year(spark, small):
    index = tables.monthly_index(spark, small)
    codes = sum(F.col(f"code_{c}") for c in ("13", "14", "15", "16", "17", "18", "19"))
    assert index.where(codes > F.col("conflict_events")).count() == 0
    base = index.where(F.year("date") == 2019).agg(
        F.avg("idx_count").alias("c"), F.avg("idx_weighted").alias("w")).collect()[0]
    assert base["c"] == pytest.approx(100.0) and base["w"] == pytest.approx(100.0)


def test_rates_scale_inversely_with_volume(spark, small):
    collapsed = tables.collapsed(spark, small)
    ledger = tables.ledger(spark, small)
    doubled = ledger.withColumn("total_events", F.col("total_events") * 2)
    a = ix.build_index(collapsed, ledger)
    b = ix.build_index(collapsed, doubled)
    ja = a.select("date", "events_per_100k").join(
        b.select("date", F.col("events_per_100k").alias("half")), "date")
    for r in ja.collect():
        assert r["half"] == pytest.approx(r["events_per_100k"] / 2)


def test_approx_distinct_within_five_percent(spark, medium):
    approx = tables.run_approx_distinct_events_by_month(spark, medium)
    exact = (tables.collapsed(spark, medium)
             .groupBy(F.trunc(F.to_date("sqldate", "yyyyMMdd"), "month").alias("date")).count())
    joined = {r["date"]: r for r in approx.join(exact, "date", "full").collect()}
    assert joined
    for r in joined.values():
        assert r["approx_events"] is not None and r["count"] is not None
        assert abs(r["approx_events"] - r["count"]) <= 0.05 * r["count"]


def test_severity_restatement_changes_only_weighted_columns(spark, small):
    base = tables.monthly_index(spark, small)
    restated = tables.run_restate_severity(spark, small)
    same = ["date", "conflict_events", "avg_goldstein", "total_mentions", "feed_total",
            "events_per_100k", "goldstein_inv", "idx_count", "idx_goldstein"]
    close_rows(base, restated, ["date"], same[1:])


def test_store_partials_fold_in_any_grouping(spark, small):
    rows = ev.coerce_measures(tables.relevant(spark, small))
    by_day = ev.fold_partials(ev.as_partials(rows), ("file_date",))
    assert same_rows(ev.collapse_partials(by_day), ev.collapse_events(tables.relevant(spark, small)))


def test_trailing_mean_matches_brute_force(spark, small):
    index = tables.monthly_index(spark, small).orderBy("date").collect()
    values = [r["index_value"] for r in index]
    for i, r in enumerate(index):
        frame = [v for v in values[max(0, i - 2):i + 1] if v is not None]
        expected = sum(frame) / len(frame) if frame else None
        assert r["index_smooth"] == (pytest.approx(expected) if expected is not None else None)


def test_month_fill_has_no_gaps(spark, small):
    scored = ix.scored_events(tables.collapsed(spark, small))
    months = [r["date"] for r in sr.resample_events(scored).orderBy("date").collect()]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1


def test_default_weights_agree_with_themselves_and_code_series_sum_to_index(spark, medium):
    index = tables.monthly_index(spark, medium).cache()
    # Made-up weight sets: the defaults, the defaults scaled, and one far from them.
    sets = spark.createDataFrame(
        [(1, 0.5, 0.3, 0.2), (2, 5.0, 3.0, 2.0), (3, 0.0, 0.0, 1.0)],
        "set_id long, w_severity double, w_count double, w_goldstein double")
    got = {r["set_id"]: r for r in sc.band_agreement(index, sets).collect()}
    banded = index.where(F.col("category").isNotNull()).count()
    for set_id in (1, 2):
        assert (got[set_id]["months"], got[set_id]["agreeing_months"]) == (banded, banded)
        assert got[set_id]["agreement"] == 1.0
    assert got[3]["months"] == banded and 0 <= got[3]["agreeing_months"] <= banded

    by_code = ix.keyed_index(tables.collapsed(spark, medium), tables.ledger(spark, medium),
                             ("root_code",))
    per_month = by_code.groupBy("date").agg(F.sum("conflict_events").alias("n"))
    joined = index.join(per_month, "date", "left").select(
        "date", "conflict_events", F.coalesce("n", F.lit(0)).alias("n"))
    assert joined.where(F.col("conflict_events") != F.col("n")).count() == 0
