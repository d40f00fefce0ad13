"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from playmetrics.plans import catalog
from playmetrics.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_scale(spark, data_root, name):
    root = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(catalog, name)(spark, root), SQL[name], root)


ODD = ["dnu", "dau", "wau", "mau", "install_detail", "active_detail", "retention_wide",
       "retention_wide_dense", "attach_cohort_size", "retention_merge", "upsert_retention_rows",
       "dedup_raw_events", "validate_raw_events", "replace_report_period", "play_time_daily",
       "purchase_daily", "level_difficulty", "custom_event_daily", "user_lifetimes",
       "weekly_growth_accounting", "reconcile_dau_store", "retention_by_event_time",
       "weekly_cohort_retention_by_channel", "create_detail_table", "weekly_cohort_retention",
       "dau_mau_ratio", "reinstall_counts"]
