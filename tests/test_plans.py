"""Physical plans: pushdown, no Python evaluation, bounded shuffles and joins."""

import os

from playmetrics.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dau_plan(spark, data_root):
    plan = _plan(catalog.dau(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [In(actionType" in plan or "PushedFilters: [IsNotNull(actionType)" in plan
    assert "WindowGroupLimit" in plan  # one row per key per map task before the shuffle
    assert "EvalPython" not in plan


def test_retention_joins_do_not_grow_with_horizons(spark, data_root):
    plan = _plan(catalog.retention_wide(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Join ") + plan.count("Join(") <= 2
    assert "EvalPython" not in plan


def test_raw_day_scan_is_pushed_down(spark, data_root):
    plan = _plan(catalog.scan_raw_days(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in plan and "year" in plan and "day" in plan
