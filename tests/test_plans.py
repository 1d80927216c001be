"""Physical plan checks: scans read only what they need, and no Python runs in the index."""

from __future__ import annotations

from tidemark.plans import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_build_runs_without_python(spark, small):
    text = plan(tables.run_build_index(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonMapInArrow"):
        assert node not in text


def test_volume_scan_reads_only_the_arrival_day(spark, small):
    text = plan(tables.run_daily_volume(spark, small))
    assert "ReadSchema: struct<file_date:date>" in text


def test_codes_filter_reaches_the_scan(spark, small):
    text = plan(tables.run_filter_codes(spark, small))
    assert "PushedFilters: [In(root_code" in text or "PushedFilters: [IsNotNull(root_code), In(root_code" in text


def test_extraction_reads_only_needed_columns(spark, small):
    text = plan(tables.collapsed(spark, small))
    assert "event_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_volume_side_is_broadcast(spark, small):
    text = plan(tables.run_build_index(spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def _exchange_inputs(text: str) -> list[str]:
    """The plan line just below each shuffle exchange (what the exchange sends)."""
    lines = text.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines)
            if "Exchange hashpartitioning" in line and i + 1 < len(lines)]


def test_collapse_combines_before_its_shuffle(spark, small):
    """A key holding a third of all rows still sends one partial row per map task."""
    below = _exchange_inputs(plan(tables.run_collapse_events(spark, small)))
    assert below and all("partial_" in line for line in below), below


def test_ingest_day_aggregation_combines_before_its_shuffles(spark, small):
    from tidemark.plans import ingest as ing
    from tidemark.sources import archives as ar

    feed = ar.parse_feed(tables.read_table(spark, small, "archive_lines"))
    feed = feed.withColumn("file_date", tables.F.current_date())
    below = _exchange_inputs(plan(ing.day_aggregate(feed)))
    assert len(below) >= 2 and all("partial_" in line or "Aggregate" in line for line in below), below
