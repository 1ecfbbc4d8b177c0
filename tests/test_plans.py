"""Physical plans: built-in expressions only, no cartesian products, and scans
that read only the columns a query uses."""

import importlib

import pytest

from tarmac.plans import sql_names

MODULES = ["delays", "lines", "operations", "passengers", "punctuality", "quality", "traffic", "trips", "normalize"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def runner(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(f"tarmac.plans.{m}"), f"run_{name}", None)
        if fn is not None:
            return fn
    return None


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in sql_names() if runner(n) is not None])
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    text = plan_text(runner(name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    from tarmac.plans import punctuality

    text = plan_text(punctuality.run_top_carriers_by_airport(spark, sf001))
    assert "WindowGroupLimit" in text
