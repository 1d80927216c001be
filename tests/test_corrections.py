"""Archives loaded from rows, days corrected after their loading, and replays by hand-worked rows.

All feed rows, archives and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from test_edge_cases import feed_rows
from tidemark.operators import days as dy
from tidemark.operators import events as ev
from tidemark.plans import index as ix
from tidemark.plans import ingest as ing
from tidemark.plans import replays as rp
from tidemark.plans import tables
from tidemark.sources import archives as ar
from tidemark.sources import state as st

D = dt.date


def line(day: str, code: str = "190", country: str = "PHL") -> str:
    fields = [""] * 58
    for at, value in ((1, day), (7, "CHN"), (17, country), (26, code), (28, code[:2]), (30, "-9.0"),
                      (31, "2"), (50, "Spratly Islands")):
        fields[at] = value
    return "\t".join(fields)


def packed(*members: bytes, damage: bool = False) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        for n, member in enumerate(members):
            z.writestr(f"member{n}.CSV", member)
    return out.getvalue().replace(b"Spratly", b"sprATLY", 1) if damage else out.getvalue()


def archives(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(list(contents.items()), "file_name string, content binary")


def test_archives_kept_as_rows(spark, tmp_path):
    good = line("20210801").encode()
    landed = archives(spark, {
        "20210801.export.CSV.zip": packed(good + b"\r\n\r\n\n" + line("20210801", "010").encode(), b"other\n"),
        "20210802.export.CSV.zip": packed(good, damage=True),
        "20210803.export.CSV.zip": packed(good + b"\n\xff"),
        "20210804.export.CSV.zip": packed(b"\n\r\n\n"),
        "20210805.export.CSV.zip": packed(),
        "20210806.export.CSV.zip": b"",
        "20210808.export.CSV.zip": packed((good + b"\n") * 3 + "Îles".encode()),
        "20210809.export.csv.zip": packed(good), "20210230.export.CSV.zip": packed(good),
        "20210801.export.CSV.zip.tmp": packed(good)[:40]})
    state = ing.StatePaths(str(tmp_path / "state"))
    ing.ingest_archives(spark, landed, state)
    found = {r["date"].day: tuple(r)[1:] for r in ing.day_report(spark, state).collect()}
    assert found == {1: ("ok", 2, 1), 8: ("ok", 4, 3), **{d: ("missing", 0, 0) for d in range(2, 8)}}

    before = sorted(tmp_path.rglob("*.parquet")), st.read_events(spark, state.store, state.ledger).collect()
    # The rerun would fail if it opened any content.
    unopened = landed.withColumn("content", F.raise_error(F.lit("an archive was opened")).cast("binary"))
    ing.ingest_archives(spark, unopened, state)
    assert before == (sorted(tmp_path.rglob("*.parquet")),
                      st.read_events(spark, state.store, state.ledger).collect())
    assert ing.ingest_archives(spark, landed.where("false"), ing.StatePaths(str(tmp_path / "none"))).collect() == []


def test_zip_table_against_zipfile(spark, medium):
    """Statuses and counts of the given archives, worked out with Python's own zip reader."""
    expected = {}
    for r in spark.read.parquet(f"{medium}/archive_zips.parquet").collect():
        if len(r["file_name"]) == len("20210801.export.CSV.zip") and r["file_name"].endswith(".export.CSV.zip"):
            try:
                with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                    lines = z.read(z.namelist()[0]).decode().split("\n")
                n = sum(x.removesuffix("\r") != "" for x in lines)
            except Exception:
                n = 0
            expected[r["file_name"][:8]] = n
    found = {f"{r['date']:%Y%m%d}": r for r in tables.run_ingest_zip_archives(spark, medium).collect()}
    assert {d: r["total_events"] for d, r in found.items() if r["total_events"]} == {
        d: n for d, n in expected.items() if n}
    assert all((r["status"] == "ok") == (r["total_events"] > 0) for r in found.values())
    assert {min(found), max(found)} == {min(expected), max(expected)}


def history(spark):
    """One event reported on three days of two months, and one event of each day alone."""
    days = [D(2019, 1, 30), D(2019, 1, 31), D(2019, 2, 5)]
    rows = [{"file_date": d, "sqldate": "20190130", "goldstein": str(-i), "source_url": f"http://N{i}.example/a"}
            for i, d in enumerate(days, 1)]
    return feed_rows(spark, rows + [{"file_date": d, "sqldate": f"{d:%Y%m%d}", "event_code": "191",
                                     "source_url": "https://n1.example?x"} for d in days])


def rows_of(df):
    return sorted(map(repr, df.collect()))


def state_of(spark, state):
    return (rows_of(st.read_events(spark, state.store, state.ledger)), rows_of(st.read_ledger(spark, state.ledger)),
            rows_of(st.read_index(spark, state.index)))


@pytest.fixture
def missing_day(spark, tmp_path):
    """A state that has 31 January as missing, compacted and with a ledger snapshot, and its feed."""
    feed, state = history(spark), ing.StatePaths(str(tmp_path / "state"))
    for day in (D(2019, 1, 30), D(2019, 2, 5)):
        ing.seed_state(feed.where(F.col("file_date") == day), state)
    st.write_ledger_commit(spark.createDataFrame([(D(2019, 1, 31), 0, "missing")], dy.LEDGER_SCHEMA), state.ledger)
    ing.compact(spark, state, D(2019, 3, 1))
    st.snapshot_ledger(spark, state.ledger)
    ing.refresh_index(spark, state)
    return feed, state


def listing(spark, *days: str):
    return ar.listing_by_name(spark.createDataFrame([(f"{d}.export.CSV.zip",) for d in days], "file_name string"))


def test_late_day_joins_the_history(spark, missing_day, tmp_path):
    feed, state = missing_day
    landed = listing(spark, "20190130", "20190131")
    # A run that stopped after its store commit left this behind; nobody reads it.
    st.write_store_commit(ev.day_partials(feed.where("file_date = '2019-01-31'")), state.store)
    changes = ing.repair_late_days(spark, landed, None, state, feed=feed).orderBy("date").collect()
    assert [(r["feed_total_before"], r["feed_total_after"], r["conflict_events_before"], r["conflict_events_after"])
            for r in changes] == [(2, 4, 2, 3), (2, 2, 1, 1)]
    whole = ing.StatePaths(str(tmp_path / "whole"))
    ing.seed_state(feed, whole)
    ing.refresh_index(spark, whole)
    assert state_of(spark, state) == state_of(spark, whole)

    files = sorted(tmp_path.rglob("*"))
    again = ing.repair_late_days(spark, landed, None, state, feed=feed).collect()
    assert all(r["feed_total_before"] == r["feed_total_after"] for r in again)
    assert [f for f in sorted(tmp_path.rglob("*")) if "state" in f.parts] == [f for f in files if "state" in f.parts]
    # The month is compacted anew, with the repaired day in it.
    assert ing.compact(spark, state, D(2019, 2, 1)) == 2
    assert state_of(spark, state) == state_of(spark, whole)


def test_late_archive_is_read_from_its_lines(spark, missing_day):
    _, state = missing_day
    lines = spark.createDataFrame([("20190131.export.CSV.zip", n, line("20190131")) for n in (1, 2, 3)],
                                  "file_name string, line_no long, line string")
    ing.repair_late_days(spark, listing(spark, "20190131"), lines, state)
    ledger = {r["date"]: (r["total_events"], r["status"]) for r in st.read_ledger(spark, state.ledger).collect()}
    assert ledger[D(2019, 1, 31)] == (3, "ok") and ledger[D(2019, 1, 30)] == (2, "ok")


def test_withdrawn_days_leave_no_trace(spark, tmp_path):
    feed, state = history(spark), ing.StatePaths(str(tmp_path / "state"))
    for day in (D(2019, 1, 30), D(2019, 1, 31), D(2019, 2, 5)):
        ing.seed_state(feed.where(F.col("file_date") == day), state)
    ing.compact(spark, state, D(2019, 2, 1))
    changed = {(r["event_code"], r["change"], r["goldstein"]) for r in ing.withdraw_days(
        spark, state, D(2019, 1, 31), D(2019, 2, 1)).collect()}
    assert changed == {("190", "kept", -2.0), ("191", "removed", None)}
    rest = feed.where("file_date != '2019-01-31'")
    assert rows_of(st.read_events(spark, state.store, state.ledger)) == rows_of(ev.collapse_events(rest))
    assert rows_of(st.read_index(spark, state.index)) == rows_of(
        ix.build_index(ev.collapse_events(rest), dy.daily_volume(rest)))
    after = state_of(spark, state)
    assert ing.withdraw_days(spark, state, D(2019, 1, 31), D(2019, 2, 1)).collect() == []
    assert state_of(spark, state) == after


def test_ledger_snapshot_replaces_the_commits_before_it(spark, tmp_path):
    path, day = str(tmp_path / "ledger"), D(2019, 1, 1)
    for n in range(4):
        rows = [(day + dt.timedelta(n), n, "ok"), (day, 9, "missing")]
        st.write_ledger_commit(spark.createDataFrame(rows[:1 + (n > 0)], dy.LEDGER_SCHEMA), path)
    before = rows_of(st.read_ledger(spark, path))
    st.snapshot_ledger(spark, path)
    assert rows_of(st.read_ledger(spark, path)) == before and len(before) == 4
    for file in (tmp_path / "ledger").rglob("*.csv"):
        file.write_text("no reader opens this\n")
    assert rows_of(st.read_ledger(spark, path)) == before
    st.write_ledger_commit(spark.createDataFrame([(D(2019, 2, 1), 7, "ok"), (day, 8, "ok")], dy.LEDGER_SCHEMA), path)
    assert len(rows_of(st.read_ledger(spark, path))) == 5 and set(before) < set(rows_of(st.read_ledger(spark, path)))


def test_vintages_by_hand(spark):
    feed = history(spark)
    found = {(r["vintage"], r["date"]): r for r in rp.index_vintages(feed, dy.daily_volume(feed)).collect()}
    january, february = D(2019, 1, 31), D(2019, 2, 28)
    assert {k: (r["conflict_events"], r["feed_total"]) for k, r in found.items()} == {
        (january, D(2019, 1, 1)): (3, 4), (february, D(2019, 1, 1)): (3, 4), (february, D(2019, 2, 1)): (1, 2)}
    whole = {r["date"]: r for r in ix.build_index(ev.collapse_events(feed), dy.daily_volume(feed)).collect()}
    for (vintage, date), r in found.items():
        if vintage == february:
            assert r["index_value"] == pytest.approx(whole[date]["index_value"]) and r["category"] == whole[date]["category"]
    none = feed.where("false")
    assert rp.index_vintages(none, dy.daily_volume(none)).collect() == []


def test_left_out_outlets_by_hand(spark):
    feed = history(spark)
    found = {(r["outlet"], r["date"].month): r["conflict_events"] for r in rp.index_without_outlet(
        feed, dy.daily_volume(feed)).collect()}
    # Without n1 only the shared event is left, and February has none.
    assert found == {("n1.example", 1): 1, ("n2.example", 1): 3, ("n2.example", 2): 1,
                     ("n3.example", 1): 3, ("n3.example", 2): 1}
    alone = feed.where("event_code = '191'")
    assert rp.index_without_outlet(alone, dy.daily_volume(alone)).collect() == []
