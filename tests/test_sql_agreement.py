"""Every job with a DuckDB statement of its rules returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_rows
from tidemark.plans import duckdb_sql, tables

ORDERED = {"detail_table", "sort_ledger"}
# Jobs that write state or run streams take longer; they are checked on one table set.
SLOW = {"daily_update", "refilter_backfill", "refresh_index", "backfill_chunked",
        "stream_ingest", "ingest_increment", "stream_collapse_events", "stream_daily_volume",
        "withdraw_days", "month_revisions"}
# A stream of 24 daily runs; its first runs are checked by a test of their own.
MANY_RUNS = "stream_daily_update"


def _check(spark, folder, name):
    df = getattr(tables, f"run_{name}")(spark, folder)
    rows = df.collect()
    cols, expected = duckdb_rows(folder, duckdb_sql.QUERIES[name])
    problems = compare(df.columns, rows, cols, expected, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(set(duckdb_sql.QUERIES) - {MANY_RUNS}))
def test_matches_sql_on_small_tables(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(set(duckdb_sql.QUERIES) - SLOW - {MANY_RUNS}))
def test_matches_sql_on_odd_tables(spark, data_root, name):
    """The odd copy carries nulls, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd table copy")
    _check(spark, folder, name)


def test_clocked_runs_match_sql(spark, small):
    """The fifth day never lands; the days behind it wait until a run gives it up."""
    rows = tables.run_stream_daily_update(spark, small, runs=8).collect()
    last = max(r["committed_on"] for r in rows)
    cols, expected = duckdb_rows(small, duckdb_sql.QUERIES[MANY_RUNS])
    assert not compare(list(rows[0].asDict()), rows, cols, [r for r in expected if r[3] <= last])
    assert {r["committed_on"].day for r in rows if 5 <= r["date"].day <= 8} == {9}
