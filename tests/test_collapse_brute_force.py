"""The Spark collapse against a plain-Python rendering of its rules, on generated rows.

All rows are generated for the test; small value sets force repeats, NULL keys and junk.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import events as ev

SCHEMA = ("file_date date, line_no long, sqldate string, a1_country string, a2_country string, "
          "event_code string, action_geo string, root_code string, goldstein string, "
          "num_mentions string, action_lat string, action_long string, source_url string")
KEY = ("sqldate", "a1_country", "a2_country", "event_code", "action_geo")
FIRST = ("root_code", "action_lat", "action_long", "source_url")

_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _NUM.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


row = st.fixed_dictionaries({
    "file_date": st.sampled_from([dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)]),
    "sqldate": st.sampled_from(["20201231", "20210101", None]),
    "a1_country": st.sampled_from(["CHN", "PHL", None]),
    "a2_country": st.sampled_from(["CHN", "USA"]),
    "event_code": st.sampled_from(["190", "0190"]),
    "action_geo": st.sampled_from(["Spratly", "spratly", None]),
    "root_code": st.sampled_from(["19", "13", None]),
    "goldstein": st.sampled_from(["-4", " -6.5", "bad", None, "1e1", "NaN"]),
    "num_mentions": st.sampled_from(["2", None, "ten", "1.5", "-1"]),
    "action_lat": st.sampled_from(["10", None]),
    "action_long": st.sampled_from(["115", "116", None]),
    "source_url": st.sampled_from(["http://x.example/a", None]),
})


def brute_force(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r["file_date"], r["line_no"])):
        groups.setdefault(tuple(r[k] for k in KEY), []).append(r)
    out = {}
    for key, members in groups.items():
        scores = [number(m["goldstein"]) for m in members]
        scores = [s for s in scores if s is not None]
        mentions = [number(m["num_mentions"]) for m in members]
        firsts = {c: next((m[c] for m in members if m[c] is not None), None) for c in FIRST}
        out[key] = dict(goldstein=sum(scores) / len(scores) if scores else None,
                        num_mentions=sum(1.0 if x is None else x for x in mentions),
                        file_date=members[0]["file_date"], **firsts)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.lists(st.integers(0, 24), max_size=5))
def test_collapse_matches_brute_force(spark, drawn, copies):
    # Positions are unique within an archive day; repeats are exact copies of a row.
    rows = [dict(r, line_no=i + 1) for i, r in enumerate(drawn)]
    rows += [dict(rows[i]) for i in copies if i < len(rows)]
    df = spark.createDataFrame([tuple(r[f.split()[0]] for f in SCHEMA.split(", ")) for r in rows],
                               SCHEMA)
    got = {tuple(r[k] for k in KEY): r for r in ev.collapse_events(df).collect()}
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    for key, exp in expected.items():
        r = got[key]
        for c in ("num_mentions", "goldstein"):
            if exp[c] is None:
                assert r[c] is None
            else:
                assert math.isclose(r[c], exp[c], rel_tol=1e-12)
        for c in (*FIRST, "file_date"):
            assert r[c] == exp[c], (key, c)


def test_hot_key_spread_over_partitions_matches_brute_force(spark):
    # Made-up feed: one event key holds a third of all rows, spread over every partition,
    # and its earliest report is placed last in the input.
    import random

    rnd = random.Random(7)
    choices = {
        "file_date": [dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)],
        "sqldate": ["20201231", "20210101", None], "a1_country": ["CHN", "PHL", None],
        "a2_country": ["CHN", "USA"], "event_code": ["190", "0190"],
        "action_geo": ["Spratly", "spratly", None], "root_code": ["19", "13", None],
        "goldstein": ["-4", " -6.5", "bad", None, "1e1"], "num_mentions": ["2", None, "ten", "1.5"],
        "action_lat": ["10", None], "action_long": ["115", "116", None],
        "source_url": ["http://x.example/a", None],
    }
    hot = {"sqldate": "20210101", "a1_country": "CHN", "a2_country": "USA", "event_code": "190",
           "action_geo": "Spratly"}
    rows = []
    for i in range(3000):
        r = {k: rnd.choice(v) for k, v in choices.items()}
        if i % 3 == 0:
            r.update(hot)
        rows.append(dict(r, line_no=i + 1))
    rows[-1].update(hot, file_date=dt.date(2020, 12, 31), line_no=1, root_code="18",
                    source_url="http://x.example/first")
    df = spark.createDataFrame([tuple(r[f.split()[0]] for f in SCHEMA.split(", ")) for r in rows],
                               SCHEMA).repartition(16)
    expected = brute_force(rows)
    direct = ev.collapse_events(df)
    stored = ev.collapse_partials(ev.day_partials(df))
    for got_df in (direct, stored):
        got = {tuple(r[k] for k in KEY): r for r in got_df.collect()}
        assert got.keys() == expected.keys()
        for key, exp in expected.items():
            r = got[key]
            for c in ("num_mentions", "goldstein"):
                assert (r[c] is None) == (exp[c] is None), (key, c)
                if exp[c] is not None:
                    assert math.isclose(r[c], exp[c], rel_tol=1e-9), (key, c)
            for c in (*FIRST, "file_date"):
                assert r[c] == exp[c], (key, c)
    hot_key = tuple(hot[k] for k in KEY)
    assert expected[hot_key]["source_url"] == "http://x.example/first"
