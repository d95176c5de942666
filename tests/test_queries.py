"""Test built-in queries on sample, edge-case and empty tables, against reference SQL where available."""

from __future__ import annotations

import pytest
from spokehouse.sources.scratch import snapshot
from tests.watching import watched

DATASETS = ("small_exports", "odd_exports", "empty_exports")
DISALLOWED_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


def test_detects_cross_join_in_write(spark):
    with watched(spark) as metrics:
        snapshot(spark.range(3).crossJoin(spark.range(3).toDF("other"))).collect()
    assert metrics.operators(DISALLOWED_OPERATORS) and metrics.written_rows == 9
