"""Archives that are damaged, pending or stored as folders; rules for text at line ends."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from tidemark.functions.exprs import arrival_date_from_name, numeric_or_null
from tidemark.plans import ingest
from tidemark.sources import state as st
from tidemark.sources.archives import list_landing, parse_feed, read_zip_archives
from tidemark.streaming.feed_stream import read_feed_stream

from pyspark.sql import functions as F


def _zip(text: bytes, damaged: bool = False) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr("day.CSV", text)
    data = out.getvalue()
    # Made up for the test: one changed byte makes the member fail its checksum.
    return data.replace(b"first", b"fisrt", 1) if damaged else data


def test_only_pending_archives_are_read_and_damage_is_recorded(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for day, damaged in ((1, False), (2, True), (3, False)):
        (landing / f"2021070{day}.export.CSV.zip").write_bytes(_zip(b"first\t1\nsecond\t2\n", damaged))
    state, asked = ingest.StatePaths(str(tmp_path / "state")), []

    def archives(names):
        asked.append(names)
        return read_zip_archives(spark, str(landing), names=names)

    def run(today):
        listing = list_landing(spark, str(landing), "landing/events/")
        ledger = ingest.ingest_increment(spark, listing, archives, state, dt.date(2021, 7, 1), today)
        return {r["date"].day: (r["total_events"], r["status"]) for r in ledger.collect()}

    assert run(dt.date(2021, 7, 3)) == {1: (2, "ok"), 2: (0, "missing")}
    assert run(dt.date(2021, 7, 4)) == {1: (2, "ok"), 2: (0, "missing"), 3: (2, "ok")}
    assert asked[1] == ["20210703.export.CSV.zip"]


def test_stream_reads_tables_stored_as_folders(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/feed_events.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "tables" / "feed_events.parquet"))
    stream = read_feed_stream(spark, str(tmp_path / "tables"), "feed_events*.parquet")
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "log")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == feed.count()


def test_line_ends_are_not_part_of_numbers_and_names(spark):
    row = spark.range(1).select(
        numeric_or_null(F.lit("-4.0\n")).alias("n"), numeric_or_null(F.lit(" -4.0 ")).alias("m"),
        arrival_date_from_name(F.lit("20210701.export.CSV.zip\n")).alias("d")).first()
    assert (row["n"], row["m"], row["d"]) == (None, -4.0, None)
    line = spark.createDataFrame([("a", 1, "7\t20210701\r\r")], "file_name string, line_no long, line string")
    assert parse_feed(line).first()["sqldate"] == "20210701\r"
