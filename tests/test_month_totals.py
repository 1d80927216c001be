"""Monthly totals kept as state equal a rebuild, and reading them leaves old commits closed.

All feed rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from test_edge_cases import feed_rows
from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.plans import index as ix
from tidemark.plans import ingest as ing
from tidemark.plans import months as mo
from tidemark.spec import DEFAULT_SPEC

D = dt.date


def test_a_new_day_reads_no_commit_of_months_it_does_not_touch(spark, tmp_path):
    days = [D(2019, 1, 30), D(2019, 2, 3), D(2019, 6, 28), D(2019, 7, 2)]
    feed = feed_rows(spark, [
        {"file_date": days[0], "sqldate": "20190130"}, {"file_date": days[1], "sqldate": "20190130", "goldstein": "-4"},
        {"file_date": days[2], "sqldate": "20190628"}, {"file_date": days[2], "sqldate": "20190628", "goldstein": None,
                                                        "event_code": "191"},
        {"file_date": days[3], "sqldate": "20190628", "goldstein": "-2"},
        {"file_date": days[3], "sqldate": "20190628", "event_code": "191"}, {"file_date": days[3], "sqldate": "20190702"}])
    state = ing.StatePaths(str(tmp_path / "state"))
    # The first two days in one run, the others in one each; what is not needed any more is taken away.
    for run in (days[:2], days[2:3], days[3:]):
        ing.seed_state(feed.where(F.col("file_date").isin(run)), state)
        index = ing.refresh_index(spark, state, log=True)
        if run[0] == days[0]:
            for commit in (tmp_path / "state" / "store").glob("commit=*"):
                shutil.rmtree(commit)
    expected = ix.build_index(ev.collapse_events(feed), dy.daily_volume(feed))
    assert sorted(map(repr, index.collect())) == sorted(map(repr, expected.collect()))

    log = {(r["file_date"], r["date"].month): tuple(r)[2:] for r in mo.read_revisions(spark, state.root).collect()}
    assert log == {(days[0], 1): (1, 1, 3.5, -10.0, 1.0), (days[1], 1): (0, 1, 3.5, -7.0, 2.0),
                   (days[2], 6): (1, 1, 3.5, -10.0, 1.0), (days[3], 6): (1, 2, 7.0, -8.0, 4.0),
                   (days[3], 7): (1, 1, 3.5, -10.0, 1.0)}


def test_days_that_can_report_a_month():
    near = mo.reports_of({D(2019, 2, 1)}, DEFAULT_SPEC)
    assert [near(d) for d in (D(2019, 1, 31), D(2019, 2, 1), D(2019, 4, 29), D(2019, 6, 1))] == [
        False, True, True, False]
