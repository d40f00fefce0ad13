"""Time-string styles and calendar jobs on hand-made values, including odd ones."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playmetrics.functions.timestyles import detect_style, parse_styled
from playmetrics.operators import timecols

CASES = [
    ("2026-3-1 17:1:47", "YYYY_MM_DD_HH_MM_SS", datetime(2026, 3, 1, 17, 1, 47)),
    ("2026-03-01 08:22:32", "YYYY_MM_DD_HH_MM_SS", datetime(2026, 3, 1, 8, 22, 32)),
    ("2021/09/05 10:30", "YYYY_MM_DD_HH_MM_EN", datetime(2021, 9, 5, 10, 30)),
    ("2026-03", "YYYY_MM", datetime(2026, 3, 1)),
    ("2026-03-05", "YYYY_MM_DD", datetime(2026, 3, 5)),
    ("2026年03月", "YYYY_MM_CN", datetime(2026, 3, 1)),
    ("2026年3月5日 7:08", "YYYY_MM_DD_HH_MM_CN", datetime(2026, 3, 5, 7, 8)),
    ("2024-02-29 00:00:00", "YYYY_MM_DD_HH_MM_SS", datetime(2024, 2, 29)),
    ("2026-02-30 10:00:00", "NONE", None),
    ("0000-00-00 00:00:00", "NONE", None),
    ("20260301101010", "NONE", None),
    ("01/03/2026 10:00:00", "NONE", None),
    ("2026-03-01 24:00:00", "NONE", None),
    ("2026-03-01 10:00:60", "NONE", None),
    (" 2026-03-01", "NONE", None),
    ("2026-03-01 10:00:00x", "NONE", None),
    ("2026-03-01\n", "NONE", None),
    ("2026-03/01", "NONE", None),
    ("26-3-1 1:1:1", "NONE", None),
    ("10:30", "NONE", None),
    ("", "NONE", None),
    (None, None, None),
]


def test_detect_and_parse(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = {r["s"]: (r["style"], r["ts"]) for r in
           df.select("s", detect_style("s").alias("style"), parse_styled("s").alias("ts")).collect()}
    for text, style, ts in CASES:
        assert got[text] == (style, ts), text


def test_parse_is_session_zone_independent(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(parse_styled("s")).first()[0] == datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_shift_keeps_style_and_clamps(spark):
    df = spark.createDataFrame([("2026-03-31 10:00:00",), ("2026-3-1 17:1:47",), ("2026/01/31",),
                                ("2026年01月",), ("nonsense",)], "t string")
    got = {r["t"]: r["shifted"] for r in timecols.shift_months(df, "t", "shifted").collect()}
    assert got == {"2026-03-31 10:00:00": "2026-04-30 10:00:00",
                   "2026-3-1 17:1:47": "2026-04-01 17:01:47",
                   "2026/01/31": "2026/02/28", "2026年01月": "2026年02月", "nonsense": None}


def test_format_instants(spark):
    df = spark.createDataFrame([(1772356776000,)], "ts bigint")
    r = timecols.format_instants(df, "ts", "+08:00").first()
    assert tuple(r)[1:] == ("2026-03-01 17:19:36", "2026/03/01 17:19", "2026年03月01日 17:19:36", "2026年03月")


def test_elapsed_interval_compare(spark):
    # Server time 2026-03-02 10:00:00 at +08:00; device clocks made up for the test.
    ts = 1772416800000  # 2026-03-02 10:00:00 at +08:00
    df = spark.createDataFrame([(ts, "2026-03-01 10:00:00"), (ts, "2026-03-02 10:00:00"),
                                (ts, "2026-03-03 09:59:00"), (ts, "bad")], "ts bigint, lt string")
    el = {r["local_time"]: tuple(r)[2:] for r in timecols.elapsed_units(df, "ts", "lt", "+08:00").collect()}
    assert el["2026-03-01 10:00:00"] == (2, 25, 1441, 86401)
    assert el["2026-03-02 10:00:00"] == (None, None, None, None)
    assert el["bad"] == (None, None, None, None)
    cmp = {r["local_time"]: r["cmp"] for r in timecols.compare_times(df, "ts", "lt", "+08:00").collect()}
    assert cmp == {"2026-03-01 10:00:00": -1, "2026-03-02 10:00:00": 0, "2026-03-03 09:59:00": 1, "bad": None}
    iv = {r["local_time"]: r["interval_days"] for r in timecols.interval_days(df, "ts", "lt", "+08:00").collect()}
    assert iv == {"2026-03-01 10:00:00": 1, "2026-03-02 10:00:00": 0, "2026-03-03 09:59:00": 1, "bad": None}


def test_calendar_jobs(spark):
    days = spark.createDataFrame([(20260301,), (20260401,), (20280215,), (20251231,)], "date int")
    wb = {r["date"]: tuple(r)[1:3] for r in timecols.week_bounds(days, "+08:00").collect()}
    assert wb[20260301] == (20260223, 20260301)
    mb = {r["date"]: tuple(r)[1:5] for r in timecols.month_bounds(days, "+08:00").collect()}
    assert mb[20280215] == (20280201, 20280229, "2028-02-01 00:00:00", "2028-02-29 23:59:59")
    lb = {(r["date"], r["n"]): r["before_date"] for r in timecols.lookback_days(days, [1, 30]).collect()}
    assert lb[(20260301, 1)] == 20260228 and lb[(20260401, 30)] == 20260302
    assert lb[(20251231, 30)] == 20251201
    wl = {r["date"]: tuple(r)[1:] for r in timecols.weekday_labels(days).collect()}
    assert wl[20260301] == (7, "星期日", "Sunday", "Sun.", True)
    ms = timecols.week_bounds(days, "+08:00").where("date = 20260301").first()
    assert ms["week_start_ms"] == 1771776000000 and ms["week_end_ms"] == 1772380799999


@pytest.mark.parametrize("zone,expected", [("GMT+08:00", 0), ("GMT-05:00", 0), ("bogus", None)])
def test_clock_skew_zones(spark, zone, expected):
    # 1772356776000 is 2026-03-01 09:19:36 UTC; device clocks made up for the test.
    local = {"GMT+08:00": "2026-03-01 17:19:36", "GMT-05:00": "2026-03-01 04:19:36", "bogus": "2026-03-01 17:19:36"}[zone]
    df = spark.createDataFrame([(1772356776000, local, zone)], "ts bigint, lt string, z string")
    r = timecols.clock_skew(df, "ts", "lt", "z").first()
    if expected is None:
        assert (r["unparsed"], r["skew_le_60s"]) == (1, 0)
    else:
        assert (r["unparsed"], r["skew_le_60s"]) == (0, 1)


def test_jobs_do_not_depend_on_the_session_zone(spark):
    """02:30 on 8 March 2026 does not exist in New York."""
    at = 1772937000000  # 2026-03-08 02:30:00 UTC
    df = spark.createDataFrame([(at, "2026-03-08 02:30:00", "GMT+00:00"), (at + 7_200_000, "2026-03-08 02:30:00", "GMT+00:00"),
                                (at, "2026-02-08 02:30:00\n", "GMT+00:00"), (at, None, None)],
                               "ts long, t string, zone string")
    jobs = {
        "format": lambda: timecols.format_instants(df, "ts", "+00:00"),
        "standard": lambda: timecols.standardize(df, "t", "out"),
        "shift": lambda: timecols.shift_months(df, "t", "out"),
        "parts": lambda: timecols.calendar_parts(df, "t"),
        "profile": lambda: timecols.profile_styles(df, "t"),
        "days": lambda: timecols.interval_days(df, "ts", "t", "+00:00"),
        "elapsed": lambda: timecols.elapsed_units(df, "ts", "t", "+00:00"),
        "compare": lambda: timecols.compare_times(df, "ts", "t", "+00:00"),
        "skew": lambda: timecols.clock_skew(df, "ts", "t", "zone"),
    }
    old = spark.conf.get("spark.sql.session.timeZone")
    found = {}
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = {name: sorted(map(str, job().collect())) for name, job in jobs.items()}
            assert jobs["format"]().first()["iso"] == "2026-03-08 02:30:00"
            assert jobs["elapsed"]().collect()[1]["elapsed_seconds"] == 7201
            assert [r["out"] for r in jobs["standard"]().collect()] == ["2026-03-08 02:30:00"] * 2 + [None] * 2
            assert tuple(jobs["parts"]().first())[1:] == (2026, 3, 8, 2, 30, 0, "2026-03")
            assert {r["style"]: r["rows"] for r in jobs["profile"]().collect()} == {
                "YYYY_MM_DD_HH_MM_SS": 2, "NONE": 1, None: 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert found["UTC"] == found["America/New_York"]
