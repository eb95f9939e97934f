"""Plan shape: pruned scans, no Python in hot paths, no cartesian products."""

from __future__ import annotations

from strata.jobs import clean, governance


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_projection_stays_in_the_jvm(spark, sf001):
    plan = _plan(clean.typed_projection(spark, sf001))
    assert "EvalPython" not in plan


def test_governed_read_has_no_cartesian_product(spark, sf001):
    df = governance.governed_silver_read(spark, sf001)
    assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)
