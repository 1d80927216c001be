"""A published monthly history, recomputed from its own counts.

PUBLISHED_INDEX_CSV names a file with the columns of the published index in order, under any
header; the test is skipped without it.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tidemark.plans import index as ix
from tidemark.spec import DEFAULT_SPEC

INPUTS = ["date", "conflict_events", "weighted_events", "avg_goldstein", "total_mentions", "feed_total"]


def test_published_months_follow_from_their_counts(spark):
    path = os.environ.get("PUBLISHED_INDEX_CSV")
    if not path:
        pytest.skip("PUBLISHED_INDEX_CSV is not set")
    published = pd.read_csv(path, header=0, names=ix.index_columns())
    months = spark.createDataFrame(published[INPUTS]).withColumn("date", ix.F.to_date("date"))
    ours = ix.finish_index(ix.components(months), DEFAULT_SPEC.weights).toPandas().sort_values("date")
    assert len(ours) == len(published) > 0
    for name in ix.INDEX_COLUMNS[len(INPUTS):-1]:
        for mine, theirs in zip(ours[name], published[name]):
            assert math.isclose(mine, theirs, rel_tol=1e-9), name
    assert list(ours["category"]) == list(published["category"])
