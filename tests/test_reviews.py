"""Hand-worked results of the keyword review, the month's incidents, the funnel and the code table.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from test_edge_cases import feed_rows
from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.operators import filters as fl
from tidemark.operators import views as vw
from tidemark.plans import index as ix

D = dt.date


def test_keyword_review_counts_reports_events_and_sole_finds(spark):
    feed = feed_rows(spark, [
        {"action_geo": "Spratly Islands"}, {"action_geo": "Spratly Islands"},
        {"action_geo": "Taiwan Strait near Spratly"},
        {"action_geo": None, "source_url": "http://news.example/SPRATLY"},
        {"action_geo": "Spratly Islands", "root_code": "04"}, {"action_geo": "Manila"}])
    found = {r["keyword"]: tuple(r)[1:] for r in fl.keyword_review(feed).collect()}
    assert len(found) == 20
    assert found["spratly"] == (4, 3, 2)
    assert found["taiwan strait"] == (1, 1, 0)
    assert sum(n for n, _, _ in found.values()) == 5
    empty = fl.keyword_review(feed.where("false")).collect()
    assert len(empty) == 20 and all(tuple(r)[1:] == (0, 0, 0) for r in empty)


def test_incidents_keep_ties_at_the_cut(spark):
    mentions = ["9", "7", "7", "7", "1"]
    rows = [{"event_code": f"19{i}", "num_mentions": m} for i, m in enumerate(mentions)]
    feed = feed_rows(spark, [*rows, {"event_code": "195", "num_mentions": "50", "goldstein": None}])
    top = ix.month_incidents(ev.collapse_events(feed), dy.daily_volume(feed), top=2).collect()
    assert sorted((r["rank"], r["event_code"], r["date"]) for r in top) == [
        (1, "190", D(2019, 3, 1)), *[(2, c, D(2019, 3, 1)) for c in ("191", "192", "193")]]


def test_funnel_counts_rows_after_each_filter(spark):
    feed = feed_rows(spark, [
        {}, {"root_code": "12"}, {"root_code": "13", "a2_country": "FRA"},
        {"action_geo": "Paris"}, {"sqldate": "20181231"}, {"sqldate": "20190101"}])
    assert [tuple(r) for r in fl.filter_funnel(feed).collect()] == [(D(2019, 3, 2), 6, 5, 4, 3, 2)]


def test_code_table_has_all_seven_codes_each_month(spark):
    feed = feed_rows(spark, [{"root_code": "13", "event_code": "130"}, {}, {"event_code": "193"}])
    index = ix.build_index(ev.collapse_events(feed), dy.daily_volume(feed))
    counts = {r["root_code"]: r["event_count"]
              for r in vw.code_breakdown(index, D(2019, 3, 1), D(2019, 3, 1)).collect()}
    assert counts == {"13": 1, "14": 0, "15": 0, "16": 0, "17": 0, "18": 0, "19": 2}
