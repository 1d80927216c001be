"""State round trips, idempotent ingest, resumed backfills and restarted streams."""

from __future__ import annotations

import datetime as dt
import io
import os
import shutil
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.plans import ingest as ing
from tidemark.plans import tables
from tidemark.sources import archives as ar
from tidemark.sources import state as st
from tidemark.streaming import feed_stream as fs
from tidemark.streaming import landing_stream as ls

D = dt.date
START, TODAY = D(2021, 7, 1), D(2021, 7, 22)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landing(spark, folder):
    return (tables.read_table(spark, folder, "archive_files"),
            tables.read_table(spark, folder, "archive_lines"))


def test_absent_state_reads_empty(spark, tmp_path):
    missing = str(tmp_path / "nothing")
    assert st.read_store(spark, missing).count() == 0
    assert st.read_ledger(spark, missing).columns == ["date", "total_events", "status"]
    assert st.read_ledger(spark, missing).count() == 0
    assert st.read_index(spark, missing).count() == 0
    assert st.read_events(spark, missing, missing).columns == list(ev.COLLAPSED_COLUMNS)


def test_store_ledger_and_index_round_trips(spark, small, tmp_path):
    relevant = tables.relevant(spark, small)
    st.write_store_commit(ev.day_partials(relevant), str(tmp_path / "store"))
    assert same_rows(st.read_events(spark, str(tmp_path / "store")), ev.collapse_events(relevant))
    ledger = tables.ledger(spark, small)
    st.write_ledger_commit(ledger, str(tmp_path / "ledger"))
    assert same_rows(st.read_ledger(spark, str(tmp_path / "ledger")), ledger)
    index = tables.monthly_index(spark, small)
    st.publish_index(index, str(tmp_path / "index"))
    back = st.read_index(spark, str(tmp_path / "index"))
    assert back.schema == st.index_schema()
    assert back.count() == index.count()
    files = list((tmp_path / "index").glob("version=*/*.csv"))
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0].startswith("date,conflict_events,")
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates)


def test_keyed_index_publishes_in_series_order_across_files(spark, medium, tmp_path):
    from tidemark.plans import index as ix

    by = ("a1_country", "a2_country")
    keyed = ix.keyed_index(tables.collapsed(spark, medium), tables.ledger(spark, medium), by)
    path = tmp_path / "keyed"
    # Small tables fit one partition after coalescing; without it the write spans files,
    # as a large keyed index does.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        st.publish_index(keyed, str(path), by)
    finally:
        spark.conf.set(key, before)
    back = st.read_index(spark, str(path), by=by)
    assert back.schema == st.index_schema(by=by)
    assert same_rows(back.select(*by, "date", "conflict_events", "category"),
                     keyed.select(*by, "date", "conflict_events", "category"))
    files = sorted(path.glob("version=*/*.parquet"))
    assert len(files) > 1
    seen = []
    for f in files:
        columns = pq.read_table(f, columns=[*by, "date"]).to_pydict().values()
        seen += [(a or "", b or "", date) for a, b, date in zip(*columns)]
    assert len(seen) == keyed.count() and seen == sorted(seen)


def test_ingest_rerun_changes_nothing(spark, medium, tmp_path):
    listing, lines = landing(spark, medium)
    state = ing.StatePaths(str(tmp_path / "state"))
    first = ing.ingest_increment(spark, listing, lines, state, START, TODAY).collect()
    events = st.read_events(spark, state.store, state.ledger).collect()
    second = ing.ingest_increment(spark, listing, lines, state, START, TODAY).collect()
    assert sorted(first) == sorted(second)
    assert sorted(events) == sorted(st.read_events(spark, state.store, state.ledger).collect())
    statuses = {r["date"]: r["status"] for r in first}
    assert max(statuses) == D(2021, 7, 18)
    assert [d.day for d, s in sorted(statuses.items()) if s == "missing"] == [5, 10, 14]


@pytest.mark.parametrize("chunk", [1, 7])
def test_backfill_result_does_not_depend_on_chunk_size(spark, medium, tmp_path, chunk):
    listing, lines = landing(spark, medium)
    whole = ing.StatePaths(str(tmp_path / "whole"))
    ing.backfill(spark, listing, lines, whole, START, TODAY - dt.timedelta(days=1), TODAY, None)
    parts = ing.StatePaths(str(tmp_path / f"chunks{chunk}"))
    ing.backfill(spark, listing, lines, parts, START, TODAY - dt.timedelta(days=1), TODAY, chunk)
    assert same_rows(st.read_ledger(spark, whole.ledger), st.read_ledger(spark, parts.ledger))
    assert same_rows(st.read_events(spark, whole.store, whole.ledger),
                     st.read_events(spark, parts.store, parts.ledger))


class Stop(Exception):
    pass


def test_stopped_backfill_resumes_without_double_counting(spark, medium, tmp_path):
    listing, lines = landing(spark, medium)
    end = TODAY - dt.timedelta(days=1)
    uninterrupted = ing.StatePaths(str(tmp_path / "uninterrupted"))
    ing.backfill(spark, listing, lines, uninterrupted, START, end, TODAY, 5)

    state = ing.StatePaths(str(tmp_path / "stopped"))

    def stop_after_second(n):
        if n == 1:
            raise Stop()

    with pytest.raises(Stop):
        ing.backfill(spark, listing, lines, state, START, end, TODAY, 5, after_chunk=stop_after_second)
    assert st.read_ledger(spark, state.ledger).count() == 10
    ing.backfill(spark, listing, lines, state, START, end, TODAY, 5)
    assert same_rows(st.read_ledger(spark, uninterrupted.ledger), st.read_ledger(spark, state.ledger))
    assert same_rows(st.read_events(spark, uninterrupted.store, uninterrupted.ledger),
                     st.read_events(spark, state.store, state.ledger))


def test_store_written_without_ledger_commit_is_replayed_once(spark, medium, tmp_path):
    listing, lines = landing(spark, medium)
    uninterrupted = ing.StatePaths(str(tmp_path / "uninterrupted"))
    ing.ingest_increment(spark, listing, lines, uninterrupted, START, TODAY)

    state = ing.StatePaths(str(tmp_path / "crashed"))
    ing.backfill(spark, listing, lines, state, START, D(2021, 7, 4), TODAY, None)
    ready = ing.plan_days(spark, listing, st.read_ledger(spark, state.ledger),
                          D(2021, 7, 5), D(2021, 7, 9), TODAY)
    decoded = ar.decode_day_lines(ar.scan_archives(ready.where("status = 'ok'").select("date"),
                                                   listing, lines))
    orphan = ing.day_aggregate(decoded).where("_rel").select(
        *[f.name for f in ev.PARTIAL_SCHEMA.fields])
    st.write_store_commit(orphan, state.store)
    ing.ingest_increment(spark, listing, lines, state, START, TODAY)
    assert same_rows(st.read_events(spark, uninterrupted.store, uninterrupted.ledger),
                     st.read_events(spark, state.store, state.ledger))


def test_merging_batches_in_any_split_equals_one_load(spark, small, tmp_path):
    relevant = tables.relevant(spark, small)
    whole = ev.collapse_events(relevant)
    for cut in (D(2019, 6, 1), D(2020, 7, 1), D(2021, 3, 1)):
        store = str(tmp_path / f"store-{cut}")
        st.write_store_commit(ev.day_partials(relevant.where(F.col("file_date") < cut)), store)
        merged = ing.fold_batch(spark, store, relevant.where(F.col("file_date") >= cut))
        assert same_rows(merged, whole)


def _split_feed(spark, folder, target):
    feed = tables.feed(spark, folder)
    cuts = [D(2019, 1, 1), D(2019, 9, 1), D(2020, 6, 1), D(2022, 1, 1)]
    paths = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = feed.where((F.col("file_date") >= a) & (F.col("file_date") < b))
        path = f"{target}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, names, landing_dir):
    """Copy written feed parts into the watched folder in arrival order."""
    for i in names:
        src = [f for f in os.listdir(paths[i]) if f.endswith(".parquet")][0]
        shutil.copy(f"{paths[i]}/{src}", f"{landing_dir}/feed_{i}.parquet")


def test_restarted_streams_equal_batch_results(spark, small, tmp_path):
    parts = _split_feed(spark, small, str(tmp_path / "parts"))
    watched = tmp_path / "watched"
    watched.mkdir()
    out_v, ck_v = str(tmp_path / "vol"), str(tmp_path / "vol-ck")
    out_c, ck_c = str(tmp_path / "col"), str(tmp_path / "col-ck")

    _stage(parts, [0], watched)
    for _ in range(2):
        src = fs.read_feed_stream(spark, str(watched), max_files_per_trigger=1)
        fs.start_daily_volume(src, out_v, ck_v).awaitTermination()
        src = fs.read_feed_stream(spark, str(watched), max_files_per_trigger=1)
        fs.start_collapse_events(src, out_c, ck_c).awaitTermination()
        _stage(parts, [1, 2], watched)

    assert same_rows(fs.read_daily_volume(spark, out_v), tables.ledger(spark, small))
    assert same_rows(fs.read_collapsed_events(spark, out_c), tables.collapsed(spark, small))


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return buf.getvalue()


def test_zip_archives_decode_whole_or_not_at_all(spark, tmp_path):
    # Made-up archives: one good, one with a second entry, one corrupt.
    line = "\t".join(["1", "20210701"] + [""] * 56)
    (tmp_path / "20210701.export.CSV.zip").write_bytes(
        _zip([("20210701.export.CSV", f"{line}\n{line}\n")]))
    (tmp_path / "20210702.export.CSV.zip").write_bytes(
        _zip([("20210702.export.CSV", f"{line}\n"), ("__MACOSX/._x", "junk")]))
    (tmp_path / "20210703.export.CSV.zip").write_bytes(b"PK\x03\x04 not really a zip")
    rows = ar.read_zip_archives(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    assert [r["line_no"] for r in by_file["20210701.export.CSV.zip"]] == [1, 2]
    assert len(by_file["20210702.export.CSV.zip"]) == 1
    bad = by_file["20210703.export.CSV.zip"]
    assert len(bad) == 1 and bad[0]["error"] == "unreadable" and bad[0]["line"] is None


def test_big_zip_archive_keeps_every_line_in_order(spark, tmp_path):
    # Made-up archive longer than one decoder batch, with an empty line and no final newline.
    n = 150_001
    text = "\n".join("" if i == 70_000 else f"row{i}\tx" for i in range(1, n + 1))
    (tmp_path / "20210701.export.CSV.zip").write_bytes(_zip([("20210701.export.CSV", text)]))
    rows = ar.read_zip_archives(spark, str(tmp_path)).select("line_no", "line")
    assert rows.count() == n
    bad = rows.where(
        F.col("line") != F.when(F.col("line_no") == 70_000, F.lit("")).otherwise(
            F.concat(F.lit("row"), F.col("line_no").cast("string"), F.lit("\tx"))))
    assert bad.count() == 0
    assert rows.agg(F.countDistinct("line_no")).first()[0] == n


def test_landing_listing_and_ingest_from_zips(spark, tmp_path):
    # Made-up landing folder: two readable days, one corrupt day, one stray file.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    fields = [""] * 58
    fields[1], fields[7], fields[17], fields[26], fields[28] = "20210701", "CHN", "PHL", "190", "19"
    fields[30], fields[31], fields[50] = "-10", "2", "Spratly Islands"
    line = "\t".join(fields)
    other = "\t".join(["9", "20210702"] + [""] * 56)
    (landing_dir / "20210701.export.CSV.zip").write_bytes(
        _zip([("20210701.export.CSV", f"{line}\n{line}\n{other}\n")]))
    (landing_dir / "20210702.export.CSV.zip").write_bytes(
        _zip([("20210702.export.CSV", f"{other}\n\n")]))
    (landing_dir / "20210703.export.CSV.zip").write_bytes(b"PK broken")
    (landing_dir / "index.html").write_bytes(b"<html></html>")
    listing = ar.list_landing(spark, str(landing_dir), "landing/events/")
    members = {r["path"]: r["members"] for r in listing.collect()}
    assert members["landing/events/20210701.export.CSV.zip"] == ["20210701.export.CSV"]
    assert members["landing/events/20210703.export.CSV.zip"] is None

    lines = ar.read_zip_archives(spark, str(landing_dir))
    state = ing.StatePaths(str(tmp_path / "state"))
    ledger = ing.ingest_increment(spark, listing, lines, state, D(2021, 7, 1), D(2021, 7, 5))
    got = {r["date"].day: (r["total_events"], r["status"]) for r in ledger.collect()}
    assert got == {1: (3, "ok"), 2: (1, "ok"), 3: (0, "missing")}
    events = st.read_events(spark, state.store, state.ledger).collect()
    assert len(events) == 1 and events[0]["num_mentions"] == 4.0


def test_zip_landing_stream_restarts_and_matches_batch_ingest(spark, tmp_path):
    # Made-up archives landing over two stream runs; the third day arrives later.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    fields = [""] * 58
    fields[7], fields[17], fields[26], fields[28] = "CHN", "VNM", "190", "19"
    fields[30], fields[50] = "-8", "Paracel Islands"

    def land(day: int, copies: int):
        f = list(fields)
        f[1] = f"202107{day:02d}"
        text = "\n".join(["\t".join(f)] * copies) + "\n"
        (landing_dir / f"202107{day:02d}.export.CSV.zip").write_bytes(
            _zip([(f"202107{day:02d}.export.CSV", text)]))

    land(1, 2)
    land(2, 1)
    state = ing.StatePaths(str(tmp_path / "state"))
    checkpoint = str(tmp_path / "checkpoint")
    ls.start_zip_landing_ingest(spark, str(landing_dir), state, D(2021, 7, 1), D(2021, 7, 4),
                                checkpoint).awaitTermination()
    assert {r["date"].day for r in st.read_ledger(spark, state.ledger).collect()} == {1, 2}
    today = D(2021, 7, 9)
    land(3, 3)
    land(5, 1)
    ls.start_zip_landing_ingest(spark, str(landing_dir), state, D(2021, 7, 1), today,
                                checkpoint).awaitTermination()
    got = {r["date"].day: (r["total_events"], r["status"])
           for r in st.read_ledger(spark, state.ledger).collect()}
    assert got == {1: (2, "ok"), 2: (1, "ok"), 3: (3, "ok"), 4: (0, "missing"), 5: (1, "ok")}

    batch = ing.StatePaths(str(tmp_path / "batch"))
    listing = ar.list_landing(spark, str(landing_dir), "landing/events/")
    ing.ingest_increment(spark, listing, ar.read_zip_archives(spark, str(landing_dir)), batch,
                         D(2021, 7, 1), today)
    assert same_rows(st.read_events(spark, state.store, state.ledger),
                     st.read_events(spark, batch.store, batch.ledger))
    assert st.read_index(spark, state.index).count() == 1


def test_landing_stream_moves_today_per_batch(spark, tmp_path):
    # Made-up archives for three days, landing one per batch on consecutive days.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    fields = [""] * 58
    fields[7], fields[17], fields[26], fields[28] = "CHN", "PHL", "190", "19"
    fields[30], fields[50] = "-9", "Scarborough Shoal"
    for day in (1, 2, 3):
        f = list(fields)
        f[1] = f"202107{day:02d}"
        path = landing_dir / f"202107{day:02d}.export.CSV.zip"
        path.write_bytes(_zip([(f"202107{day:02d}.export.CSV", "\t".join(f) + "\n")]))
        os.utime(path, (1_600_000_000 + day * 100, 1_600_000_000 + day * 100))
    state = ing.StatePaths(str(tmp_path / "state"))
    seen = []

    def today():
        days = {r["date"].day for r in st.read_ledger(spark, state.ledger).collect()}
        seen.append(days)
        return D(2021, 7, 2 + len(seen) - 1)

    ls.start_zip_landing_ingest(spark, str(landing_dir), state, D(2021, 7, 1), today,
                                str(tmp_path / "checkpoint"), max_files_per_trigger=1
                                ).awaitTermination()
    assert seen == [set(), {1}, {2, 1}]
    got = {r["date"].day: r["status"] for r in st.read_ledger(spark, state.ledger).collect()}
    assert got == {1: "ok", 2: "ok", 3: "ok"}
    assert [r["conflict_events"] for r in st.read_index(spark, state.index).collect()] == [3]


def test_empty_archive_is_missing_at_once_and_blocks_nothing(spark, tmp_path):
    # Made-up landing: day 1 is an empty (corrupt) archive, day 2 a good one, both recent.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    fields = [""] * 58
    fields[1], fields[7], fields[17], fields[26], fields[28] = "20210702", "CHN", "JPN", "190", "19"
    fields[30], fields[50] = "-7", "Senkaku Islands"
    (landing_dir / "20210701.export.CSV.zip").write_bytes(b"")
    (landing_dir / "20210702.export.CSV.zip").write_bytes(
        _zip([("20210702.export.CSV", "\t".join(fields) + "\n")]))
    listing = ar.list_landing(spark, str(landing_dir), "landing/events/")
    sizes = {r["path"]: r["size_bytes"] for r in listing.collect()}
    assert sorted(sizes) == ["landing/events/20210701.export.CSV.zip",
                             "landing/events/20210702.export.CSV.zip"]
    assert sizes["landing/events/20210701.export.CSV.zip"] == 0
    state = ing.StatePaths(str(tmp_path / "state"))
    ing.ingest_increment(spark, listing, ar.read_zip_archives(spark, str(landing_dir)), state,
                         D(2021, 7, 1), D(2021, 7, 3))
    got = {r["date"].day: (r["total_events"], r["status"])
           for r in st.read_ledger(spark, state.ledger).collect()}
    assert got == {1: (0, "missing"), 2: (1, "ok")}

    # The stream lists the empty archive too, in every batch, without repeating its day.
    streamed = ing.StatePaths(str(tmp_path / "streamed"))
    ls.start_zip_landing_ingest(spark, str(landing_dir), streamed, D(2021, 7, 1), D(2021, 7, 3),
                                str(tmp_path / "checkpoint"), max_files_per_trigger=1
                                ).awaitTermination()
    assert same_rows(st.read_ledger(spark, streamed.ledger), st.read_ledger(spark, state.ledger))
