"""A small hand-made raw log with NULLs, repeats, re-installs and month edges.

All device ids, apps and channels are made up for the test.
"""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from playmetrics.operators import activity, dedup, retention
from playmetrics.operators.normalize import normalize_events
from playmetrics.schema import RAW_SCHEMA

# seq, day key, udid, app, action, channel, version, group id
ROWS = [
    (1, 20210901, "u1", "A", "install", "x", "1.0", None),      # NULL group becomes 0
    (2, 20210901, "u1", "A", "install", "y", "1.0", 0),         # repeat install; earlier channel wins
    (3, 20210901, "u1", "B", "install", "x", "1.0", 1001),      # second app; never returns
    (4, 20210901, "u2", "A", "install", "x", "1.0", 0),
    (5, 20210901, "u3", "A", "sessionIn", "x", "1.0", 0),       # not activity
    (6, 20210901, "u4", "A", "install", None, "1.0", 0),        # NULL dimension
    (7, 20210901, "u5", "A", None, "x", "1.0", 0),              # NULL action
    (8, 20210902, "u1", "A", "active", "x", "1.1", 0),          # day 1 on a newer version
    (9, 20210902, "u4", "A", "active", None, "1.0", 0),
    (10, 20210905, "u2", "A", "install", "x", "1.0", 0),        # Sunday re-install
    (11, 20210906, "u2", "A", "active", "x", "1.0", 0),
    (12, 20210909, "u1", "A", "active", "x", "1.1", 0),         # day 8 is not a horizon
    (13, 20210915, "u1", "A", "active", "x", "1.1", 0),         # day 14
    (14, 20211001, "u1", "A", "active", "x", "1.1", 0),         # day 30, week starts in September
    (15, 20210902, "u1", "A", "Install", "x", "1.1", 0),        # other case is not activity
]


def _raw(spark):
    names = [f.name for f in RAW_SCHEMA.fields]
    out = []
    for seq, key, udid, app, action, channel, version, group in ROWS:
        d = date(key // 10000, key // 100 % 100, key % 100)
        midnight = datetime(d.year, d.month, d.day, tzinfo=timezone(timedelta(hours=8)))
        row = dict.fromkeys(names)
        row.update(udid=udid, appId=app, actionType=action, channel=channel, version=version,
                   groupId=group, deviceType="Android", country="CN", userType="new",
                   timestamp=int(midnight.timestamp() * 1000) + seq * 1000,
                   year=d.year, month=d.month, day=d.day)
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture(scope="module")
def details(spark):
    ev = normalize_events(_raw(spark))
    return dedup.install_detail(ev), dedup.active_detail(ev)


def _sums(df):
    return {r["date"]: r["s"] for r in df.groupBy("date").agg(F.sum("num").alias("s")).collect()}


def test_user_counts(details):
    inst, act = details
    assert _sums(activity.dnu(inst)) == {20210901: 4, 20210905: 1}
    assert _sums(activity.active_users(act)) == {20210901: 4, 20210902: 2, 20210905: 1, 20210906: 1,
                                                 20210909: 1, 20210915: 1, 20211001: 1}
    assert _sums(activity.active_users(dedup.active_detail_period(act, "week"))) == {
        20210830: 4, 20210906: 2, 20210913: 1, 20210927: 1}
    assert _sums(activity.active_users(dedup.active_detail_period(act, "month"))) == {20210901: 4, 20211001: 1}


def test_attribution_and_null_group(details):
    inst, _ = details
    u1 = inst.where("udid = 'u1' AND app_id = 'A'").first()
    assert (u1["channel"], u1["group_id"]) == ("x", 0)


def test_retention_wide_and_dense(details):
    inst, act = details
    key = lambda r: (r["date"], r["app_id"], r["channel"])
    wide = {key(r): r for r in retention.retention_wide(inst, act).collect()}
    a = wide[(20210901, "A", "x")]
    assert a["dnu"] == 2
    assert [a[f"retained_num_{n}"] for n in (1, 2, 3, 4, 5, 6, 7, 14, 30)] == [1, None, None, 1, 1, None, None, 1, 1]
    assert wide[(20210901, "A", None)]["retained_num_1"] == 1
    assert wide[(20210905, "A", "x")]["retained_num_1"] == 1
    assert (20210901, "B", "x") not in wide
    dense = {key(r): r for r in retention.retention_wide(inst, act, dense=True, as_of=20211001).collect()}
    assert dense[(20210901, "B", "x")]["retained_num_30"] == 0
    assert dense[(20210905, "A", "x")]["retained_num_30"] is None
    assert dense[(20210905, "A", "x")]["retained_num_14"] == 0


def test_fold_of_daily_upserts_equals_wide(spark, details):
    inst, act = details
    long_df = retention.retention_long(inst, act)
    empty = spark.createDataFrame([], "channel string, app_id string, date int, device_type string, "
                                      "country string, version string, group_id bigint, dnu bigint, "
                                      + ", ".join(f"retained_num_{n} bigint" for n in (1, 2, 3, 4, 5, 6, 7, 14, 30)))
    folded = empty
    for d in sorted({r["d"] for r in long_df.select(F.expr("date_format(date_add(to_date(cast(date as string), 'yyyyMMdd'), horizon), 'yyyyMMdd')").cast("int").alias("d")).collect()}):
        src = retention.retention_for_day(inst, act, d)
        folded = spark.createDataFrame(retention.upsert_wide(folded, src).collect(), empty.schema)
    wide = retention.retention_wide(inst, act).select(*empty.columns)
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(map(tuple, wide.collect()), key=str)
