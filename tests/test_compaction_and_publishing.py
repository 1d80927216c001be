"""Compacted stores read as before, and a published index is whole or not there.

All feed rows and place names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from test_edge_cases import feed_rows
from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.plans import index as ix
from tidemark.plans import ingest as ing
from tidemark.sources import state as st

D = dt.date


def reports(spark):
    """One event reported in January, February and March, and one of each month alone."""
    days = [D(2019, 1, 30), D(2019, 1, 31), D(2019, 2, 5), D(2019, 3, 2)]
    rows = [{"file_date": d, "sqldate": "20190130", "goldstein": str(-i), "source_url": None if i == 1
             else f"http://news.example/{i}"} for i, d in enumerate(days, 1)]
    rows += [{"file_date": d, "sqldate": f"{d:%Y%m%d}", "event_code": "191"} for d in days]
    return feed_rows(spark, rows)


def commit_days(spark, feed, state):
    for day in sorted(r[0] for r in feed.select("file_date").distinct().collect()):
        ing.seed_state(feed.where(F.col("file_date") == day), state)


def events_of(spark, state):
    return sorted(map(repr, st.read_events(spark, state.store, state.ledger).collect()))


def test_compaction_changes_no_event_and_frees_the_daily_commits(spark, tmp_path):
    feed, state = reports(spark), ing.StatePaths(str(tmp_path / "state"))
    early = feed.where(F.col("file_date") < D(2019, 3, 1))
    commit_days(spark, early, state)
    before = events_of(spark, state)
    daily = list((tmp_path / "state" / "store").glob("commit=*"))
    assert ing.compact(spark, state, D(2019, 3, 9)) == 3
    assert events_of(spark, state) == before
    assert len(list((tmp_path / "state" / "store-months").glob("commit=*"))) == 2
    for folder in daily:  # nothing reads them any more
        shutil.rmtree(folder)
    assert events_of(spark, state) == before
    assert ing.compact(spark, state, D(2019, 3, 9)) == 0
    commit_days(spark, feed.where(F.col("file_date") >= D(2019, 3, 1)), state)
    assert events_of(spark, state) == sorted(map(repr, ev.collapse_events(feed).collect()))


def test_a_compaction_stopped_before_its_last_step_is_invisible(spark, tmp_path):
    feed, state = reports(spark), ing.StatePaths(str(tmp_path / "state"))
    commit_days(spark, feed, state)
    before = events_of(spark, state)
    ing.compact(spark, state, D(2019, 4, 1))
    shutil.rmtree(tmp_path / "state" / "store-moves")
    assert events_of(spark, state) == before
    assert ing.compact(spark, state, D(2019, 4, 1)) == 4
    assert events_of(spark, state) == before


def test_published_keys_keep_every_character(spark, tmp_path):
    places = ["Spratly", "Spratly ", " Spratly", 'the "Spratly"', "Spratly\nIslands", "Spratly, N", None]
    feed = feed_rows(spark, [{"action_geo": p, "source_url": "http://news.example/spratly"} for p in places])
    keyed = ix.keyed_index(ev.collapse_events(feed), dy.daily_volume(feed), ("action_geo",))
    path = str(tmp_path / "keyed")
    st.publish_index(keyed, path, ("action_geo",))
    back = st.read_index(spark, path, by=("action_geo",))
    assert {r["action_geo"] for r in back.collect()} == set(places)


def test_a_failed_rebuild_leaves_the_former_index(spark, tmp_path):
    feed, path = reports(spark), str(tmp_path / "index")
    index = ix.build_index(ev.collapse_events(feed), dy.daily_volume(feed))
    st.publish_index(index, path)
    before = st.read_index(spark, path).collect()
    assert len(before) == 3
    broken = index.withColumn("category", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        st.publish_index(broken, path)
    assert st.read_index(spark, path).collect() == before
    st.publish_index(index.where("date = '2019-01-01'"), path)
    assert st.read_index(spark, path).count() == 1
