"""Hand-computed cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import numeric_or_null, parse_yyyymmdd
from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.operators import filters as fl
from tidemark.operators import series as sr
from tidemark.operators import views as vw
from tidemark.plans import index as ix
from tidemark.sources import archives as ar
from tidemark.spec import Weights

D = dt.date
FEED = ("file_date date, line_no long, sqldate string, a1_country string, a2_country string, "
        "event_code string, root_code string, goldstein string, num_mentions string, "
        "action_geo string, action_lat string, action_long string, source_url string")


def feed_rows(spark, rows):
    """Feed rows from partial dicts; unspecified fields take harmless relevant defaults."""
    base = dict(file_date=D(2019, 3, 2), line_no=1, sqldate="20190302", a1_country="CHN",
                a2_country="PHL", event_code="190", root_code="19", goldstein="-10",
                num_mentions="1", action_geo="Spratly Islands", action_lat="10",
                action_long="115", source_url="http://news.example/a")
    full = []
    for i, r in enumerate(rows):
        row = dict(base, line_no=i + 1)
        row.update(r)
        full.append(tuple(row[f.split()[0]] for f in FEED.split(", ")))
    return spark.createDataFrame(full, FEED)


def kept(df):
    return sorted(r["line_no"] for r in df.select("line_no").collect())


def test_root_codes_compare_as_exact_strings(spark):
    df = feed_rows(spark, [{"root_code": c} for c in ("13", "19", "12", "20", None, " 13", "130")])
    assert kept(fl.filter_codes(df)) == [1, 2]


def test_dyad_is_symmetric_and_needs_a_counterpart(spark):
    pairs = [("CHN", "PHL"), ("USA", "CHN"), ("CHN", "CHN"), ("CHN", None), ("USA", "JPN")]
    df = feed_rows(spark, [{"a1_country": a, "a2_country": b} for a, b in pairs])
    assert kept(fl.filter_dyad(df)) == [1, 2]


def test_keywords_are_plain_substrings(spark):
    df = feed_rows(spark, [
        {"action_geo": "Whitsunday", "source_url": None},
        {"action_geo": None, "source_url": "http://x.example/Spratly"},
        {"action_geo": None, "source_url": "http://x.example/south-china-sea"},
        {"action_geo": "south china  sea", "source_url": None},
        {"action_geo": "SOUTH CHINA SEA", "source_url": None},
    ])
    assert kept(fl.filter_keywords(df)) == [1, 2, 5]


def test_lateness_bound_is_inclusive_and_relative_to_the_file(spark):
    dates = ["20190302", "20190101", "20181231", "20190303", "20190230", "2019-03-01",
             "202002 1", None]
    df = feed_rows(spark, [{"sqldate": d} for d in dates])
    assert kept(fl.filter_lateness(df)) == [1, 2]


def test_numeric_text_rules(spark):
    texts = ["-4.5", " -4.0", "1e1", "2.5", "3,5", "NaN", "-inf", "ten", "n/a", None, "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(numeric_or_null("t")).collect()]
    assert got == [-4.5, -4.0, 10.0, 2.5, None, None, None, None, None, None, None]


def test_date_text_rules(spark):
    texts = ["20190302", "20190230", "00000000", "2019-03-01", "202002 1", "20211301", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_yyyymmdd("t")).collect()]
    assert got == [D(2019, 3, 2), None, None, None, None, None, None]


def test_collapse_mixes_first_non_null_values_per_column(spark):
    df = feed_rows(spark, [
        {"goldstein": "-4", "num_mentions": "3", "action_lat": None, "action_geo": None,
         "source_url": "http://x.example/spratly"},
        {"goldstein": "-6", "num_mentions": None, "action_lat": "10", "action_geo": None,
         "source_url": "http://x.example/spratly"},
        {"goldstein": "bad", "num_mentions": "2", "action_lat": "11", "action_geo": None,
         "source_url": "http://x.example/spratly"},
    ])
    rows = ev.collapse_events(df).collect()
    assert len(rows) == 1
    assert rows[0]["goldstein"] == -5.0
    assert rows[0]["num_mentions"] == 6.0
    assert rows[0]["action_lat"] == "10"
    assert rows[0]["action_geo"] is None


def test_merge_keeps_the_mean_of_all_scores(spark):
    first = feed_rows(spark, [{"goldstein": "-4"}, {"goldstein": "-6"}])
    later = feed_rows(spark, [{"goldstein": "-8", "file_date": D(2019, 3, 3), "line_no": 9}])
    stored = ev.day_partials(first)
    rows = ev.merge_events(stored, later).collect()
    assert [r["goldstein"] for r in rows] == [-6.0]
    assert rows[0]["num_mentions"] == 3.0


def test_day_status_and_ready_prefix(spark):
    listing = spark.createDataFrame([
        ("landing/events/20190105.export.CSV.zip", 10, dt.datetime(2019, 1, 6), ["a"]),
        ("landing/events/20190107.export.CSV.zip", 0, dt.datetime(2019, 1, 8), None),
        ("landing/events/20190109.export.CSV.zip", 10, dt.datetime(2019, 1, 10), ["a"]),
        ("landing/events/20190106.export.csv.zip", 10, dt.datetime(2019, 1, 7), ["a"]),
    ], "path string, size_bytes long, modified_at timestamp, members array<string>")
    days = dy.calendar_spine(spark, D(2019, 1, 5), D(2019, 1, 9))
    status = dy.classify_days(days, listing, D(2019, 1, 10))
    got = {r["date"].day: r["status"] for r in status.collect()}
    assert got == {5: "ok", 6: "missing", 7: "missing", 8: "not_published", 9: "ok"}
    ready = sorted(r["date"].day for r in dy.ready_prefix(status).collect())
    assert ready == [5, 6, 7]


def test_calendar_spine_bounds(spark):
    assert dy.calendar_spine(spark, D(2020, 1, 2), D(2020, 1, 1)).count() == 0
    assert dy.calendar_spine(spark, D(2020, 1, 1), D(2020, 1, 1)).count() == 1
    assert dy.calendar_spine(spark, D(2020, 2, 27), D(2020, 3, 1)).count() == 4


def _months(spark, values, start=D(2019, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(start.month - 1 + i, 12)
        rows.append((D(start.year + y, m + 1, 1), v))
    return spark.createDataFrame(rows, "date date, index_value double")


def test_trailing_mean_counts_rows_and_skips_nulls(spark):
    df = sr.trailing_mean(_months(spark, [1.0, None, 5.0, None, None, None]))
    assert [r["index_smooth"] for r in df.orderBy("date").collect()] == [1, 1, 3, 5, 5, None]


@pytest.mark.parametrize("values,thresholds,bands", [
    ([1.0, 2.0, 4.0, 8.0], (1.75, 5.0, 6.8), ["Low", "Medium", "Medium", "Severe"]),
    ([1.0, 2.0, 3.0, 4.0, 5.0], (2.0, 4.0, 4.6), ["Low", "Medium", "Medium", "High", "Severe"]),
])
def test_quantile_bands(spark, values, thresholds, bands):
    df = _months(spark, values)
    q = sr.quantile_thresholds(df).collect()[0]
    assert (q["p25"], q["p75"], q["p90"]) == pytest.approx(thresholds)
    got = [r["category"] for r in sr.band_by_quantiles(df).orderBy("date").collect()]
    assert got == bands


def test_rebase_and_zero_base_fallback(spark):
    def idx(vals):
        rows = [(D(2019, 1, 1), vals[0]), (D(2019, 2, 1), vals[1]), (D(2020, 1, 1), vals[2])]
        df = spark.createDataFrame(rows, "date date, x double")
        df = df.select("date", F.col("x").alias("events_per_100k"),
                       F.col("x").alias("weighted_per_100k"), F.col("x").alias("goldstein_inv"))
        return [r["idx_count"] for r in sr.rebase(df).orderBy("date").collect()]
    assert idx([1.0, 3.0, 4.0]) == pytest.approx([50, 150, 200])
    assert idx([0.0, 0.0, 6.0]) == pytest.approx([0, 0, 300])


def _index(spark, values, events=None):
    rows = []
    for i, v in enumerate(values):
        rows.append((D(2019, 1 + i, 1), v, v, v, v, (events or [1] * len(values))[i]))
    df = spark.createDataFrame(
        rows, "date date, idx_count double, idx_weighted double, idx_goldstein double, "
              "index_value double, conflict_events long")
    df = sr.trailing_mean(df)
    return sr.band_by_quantiles(df)


def test_all_zero_weights_give_zero_and_top_band(spark):
    idx = _index(spark, [10.0, 20.0, 30.0])
    rows = ix.reweight_index(idx, Weights(0.0, 0.0, 0.0)).collect()
    assert {r["index_value"] for r in rows} == {0.0}
    assert {r["category"] for r in rows} == {"Severe"}


def test_headline_smooths_before_range_and_components_after(spark):
    idx = _index(spark, [10.0, 20.0, 30.0, 40.0])
    head = vw.headline(idx, D(2019, 3, 1), D(2019, 4, 1)).collect()[0]
    assert head["latest_smooth"] == pytest.approx(30.0)
    assert head["change"] == pytest.approx(10.0)
    comp = vw.smooth_components(idx, D(2019, 3, 1), D(2019, 4, 1)).orderBy("date").collect()
    assert [r["count_smooth"] for r in comp] == pytest.approx([30.0, 35.0])


def test_one_month_range_has_zero_change(spark):
    idx = _index(spark, [10.0, 20.0, 30.0, 40.0])
    row = vw.latest_change(idx, D(2019, 2, 1), D(2019, 2, 28)).collect()[0]
    assert row["change"] == 0.0
    assert vw.latest_change(idx, D(2021, 1, 1), D(2021, 2, 1)).count() == 0


def test_band_runs_end_where_the_next_begins(spark):
    rows = [(D(2019, m, 1), c) for m, c in zip(range(1, 5), ["Low", "Low", "High", "Low"])]
    df = spark.createDataFrame(rows, "date date, category string")
    runs = [(r["category"], r["start_date"].month, r["end_date"].month)
            for r in vw.band_runs(df, D(2019, 1, 1), D(2019, 12, 1)).orderBy("start_date").collect()]
    assert runs == [("Low", 1, 3), ("High", 3, 4), ("Low", 4, 4)]


def test_peak_takes_the_earliest_month_on_ties(spark):
    df = spark.createDataFrame([(D(2019, 1, 1), 5.0), (D(2019, 2, 1), 5.0), (D(2019, 3, 1), None)],
                               "date date, index_value double")
    row = vw.series_peak(df).collect()[0]
    assert row["peak_date"] == D(2019, 1, 1)


def test_staleness_counts_from_the_month_start(spark):
    df = spark.createDataFrame([(D(2019, 1, 1),)], "date date")
    assert vw.staleness(df, D(2019, 2, 15)).collect()[0]["stale"] is False
    assert vw.staleness(df, D(2019, 2, 16)).collect()[0]["stale"] is True


def test_empty_interior_month_has_zero_count_and_no_band(spark):
    events = spark.createDataFrame([
        ("20190110", "CHN", "PHL", "190", "Spratly", "19", -5.0, 1.0, None, None, None, D(2019, 1, 10)),
        ("20190310", "CHN", "PHL", "190", "Spratly", "19", -7.0, 1.0, None, None, None, D(2019, 3, 10)),
    ], ev.COLLAPSED_SCHEMA)
    ledger = spark.createDataFrame([(D(2019, m, 5), 1000, "ok") for m in (1, 2, 3)],
                                   dy.LEDGER_SCHEMA)
    rows = {r["date"].month: r for r in ix.build_index(events, ledger).collect()}
    assert rows[2]["conflict_events"] == 0
    assert rows[2]["index_value"] is None and rows[2]["category"] is None
    severe = ix.build_index(events, ledger, null_label="Severe").where("date = '2019-02-01'")
    assert severe.collect()[0]["category"] == "Severe"


def test_parse_feed_quotes_tokens_and_short_lines(spark):
    # Made-up archive lines, including a short one and a trailing carriage return.
    fields = [""] * 58
    fields[1], fields[7], fields[28], fields[30] = "20210701", "CHN", "13", "NA"
    fields[50], fields[57] = '"Pier 4" Quinton', "http://x.example/a"
    with_cr = "\t".join(fields) + "\r"
    long_line = "\t".join(fields + ["extra", "more"])
    short = "\t".join(["1", "20210702"] + ["x"] * 38)
    df = spark.createDataFrame([("a.zip", 1, with_cr), ("a.zip", 2, short), ("a.zip", 3, ""),
                                ("a.zip", 4, long_line)],
                               "file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in ar.parse_feed(df).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[4]["source_url"] == "http://x.example/a"
    assert rows[1]["action_geo"] == "Pier 4 Quinton"
    assert rows[1]["goldstein"] is None
    assert rows[1]["source_url"] == "http://x.example/a"
    assert rows[1]["a2_country"] is None
    assert rows[2]["sqldate"] == "20210702" and rows[2]["action_geo"] is None


def test_arrival_date_from_archive_name(spark):
    names = ["20210701.export.CSV.zip", "20210701.export.csv.zip", "20190230.export.CSV.zip",
             "2021070.export.CSV.zip", "20210701.export.CSV.zip.tmp"]
    df = spark.createDataFrame([(n, 1) for n in names], "file_name string, line_no long")
    got = [r["file_date"] for r in ar.stamp_arrival(df).collect()]
    assert got == [D(2021, 7, 1), None, None, None, None]


def test_dedupe_keeps_the_earliest_commit(spark):
    df = spark.createDataFrame([
        (D(2020, 1, 1), 5, "ok", 2), (D(2020, 1, 1), 0, "missing", 1), (D(2020, 1, 2), 7, "ok", 3),
    ], "date date, total_events long, status string, commit int")
    got = {r["date"].day: (r["total_events"], r["status"]) for r in dy.dedupe_ledger(df).collect()}
    assert got == {1: (0, "missing"), 2: (7, "ok")}


def test_ingest_summary_counts(spark):
    window = dy.calendar_spine(spark, D(2020, 1, 1), D(2020, 1, 10))
    ledger = spark.createDataFrame([(D(2020, 1, d), 1, "ok") for d in (1, 2, 3)], dy.LEDGER_SCHEMA)
    store = spark.createDataFrame([], ev.COLLAPSED_SCHEMA)
    row = dy.ingest_summary(window, ledger, store).collect()[0]
    assert (row["days_done"], row["days_pending"], row["events"]) == (3, 7, 0)
