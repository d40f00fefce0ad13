"""Run requests: outcomes per request, and stores as after one backfill.  All requests are made up for the tests."""

import os
from collections import Counter
from datetime import date, datetime

import pytest

from playmetrics.functions.daykeys import days_between
from playmetrics.plans.daily import Stores, backfill, backfill_days
from playmetrics.plans.requests import check_requests, process_requests
from playmetrics.schema import RUN_REQUEST_SCHEMA
from playmetrics.sources.tables import table_path
from playmetrics.sources.workspace import job_folder

STORES = ("install", "active", "retention")


def _requests(spark, *asked):
    return spark.createDataFrame([(i, start, n, None, datetime(2026, 5, 1)) for i, (start, n) in enumerate(asked)],
                                 RUN_REQUEST_SCHEMA)


def _contents(stores):
    return [Counter(map(tuple, getattr(stores, s).read().collect())) for s in STORES] + [
        Counter(map(tuple, stores.reports.scan().collect()))]


@pytest.fixture(scope="module")
def raw_path(data_root):
    return table_path(os.path.join(data_root, "sf0.001"), "game_events")


def test_requests_are_checked(spark):
    asked = {("20260228", 1): (None, date(2026, 2, 28), date(2026, 3, 1)), ("20260229", 1): ("start_day", None, None),
             ("2026-03-01", 1): ("start_day", None, None), ("20260301\n", 1): ("start_day", None, None),
             ("00000101", 1): ("start_day", None, None), (None, None): ("start_day", None, None),
             ("20260301", None): ("day_count", None, None), ("20260301", -1): ("day_count", None, None),
             ("99991231", 0): (None, date.max, date.max), ("99991231", 1): ("day_count", None, None),
             ("20260301", 2**31 - 1): ("day_count", None, None)}
    found = check_requests(_requests(spark, *asked)).orderBy("request_id").collect()
    assert [tuple(r)[1:] for r in found] == list(asked.values())


def test_shared_days_are_published_once_and_each_request_is_answered(spark, raw_path):
    asked = [("20260310", 1), ("20260314", 0), ("20260311", 0), ("bad", 3), ("20260228", 0),
             ("20260310", 1)]
    stores = Stores.under(spark, job_folder(spark, "t-requests"))
    queue = _requests(spark, *asked)
    found = {r.request_id: r for r in process_requests(spark, raw_path, stores, queue).collect()}
    assert [found[i].status for i in range(6)] == ["done", "done", "done", "rejected", "done", "done"]
    assert tuple(found[3]) == (3, "rejected", "start_day", None, None, None, None)
    assert (found[4].log_days, found[0].log_days, found[0].first_day, found[0].last_day) == (0, 2, 20260310, 20260311)
    assert tuple(found[0])[1:] == tuple(found[5])[1:]
    for i, (a, b) in {0: (10, 11), 1: (14, 14)}.items():
        alone = Stores.under(spark, job_folder(spark, "t-alone"))
        assert found[i].report_rows == backfill(spark, raw_path, alone, date(2026, 3, a), date(2026, 3, b)).count() > 0
    once = Stores.under(spark, job_folder(spark, "t-once"))
    for a, b in ((date(2026, 3, 10), date(2026, 3, 11)), (date(2026, 3, 14),) * 2, (date(2026, 2, 28),) * 2):
        backfill(spark, raw_path, once, a, b)
    before = _contents(stores)
    assert before == _contents(once)
    process_requests(spark, raw_path, stores, queue.orderBy("start_day"))
    assert _contents(stores) == before


def test_ranges_far_beyond_the_log(spark, raw_path):
    stores = Stores.under(spark, job_folder(spark, "t-far"))
    (far, none) = process_requests(spark, raw_path, stores, _requests(
        spark, ("00010101", 3_652_058), ("19000101", 5))).orderBy("request_id").collect()
    whole = Stores.under(spark, job_folder(spark, "t-whole"))
    rows = backfill_days(spark, raw_path, whole, days_between(date(2026, 2, 23), date(2026, 5, 3)))
    assert (far.status, far.last_day, far.log_days, far.report_rows) == ("done", 99991231, 61, rows.count())
    assert (none.status, none.log_days, none.report_rows) == ("done", 0, 0)
