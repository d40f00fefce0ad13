"""Table layouts, column groups and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw event log as filed by the collectors, in stored column order.
RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "udid", "appId", "deviceType", "channel", "userType", "sceneId", "version",
        "actionType", "localTimeZone", "localTime")]
    + [T.StructField("sessionFlag", T.IntegerType()),
       T.StructField("level", T.StringType()),
       T.StructField("customDotEvent", T.StringType()),
       T.StructField("groupId", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in (
        "confVersion", "actionsource", "deviceModel", "osVersion", "currency",
        "purchasecost", "purchaseitem", "v1", "v2", "v3", "v4", "v5", "v6", "v7", "v8")]
    + [T.StructField("timestamp", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ("ip", "country", "city")]
    + [T.StructField(name, T.IntegerType()) for name in ("year", "month", "day")]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns the daily job cannot run without.
REQUIRED_RAW_COLUMNS = (
    "udid", "appId", "channel", "deviceType", "actionType", "userType", "version",
    "country", "groupId", "timestamp", "level", "sceneId", "year", "month", "day")

# Normalised event / detail-table layout.
NORMALIZED_SCHEMA = T.StructType([
    T.StructField("udid", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("custom_dot_event", T.StringType()),
    T.StructField("scene_id", T.StringType()),
    T.StructField("date", T.IntegerType()),
])
NORMALIZED_COLUMNS = [f.name for f in NORMALIZED_SCHEMA.fields]

# A user is a (device, app) pair: one device playing two games counts twice.
USER = ("udid", "app_id")

# Report dimensions; ``date`` is the day, week Monday or month start.
DIMS = ("channel", "app_id", "date", "device_type", "country", "version", "group_id")

# Day-N retention horizons.
HORIZONS = (1, 2, 3, 4, 5, 6, 7, 14, 30)

# Action names that count as a new user and as activity (exact, case-sensitive).
INSTALL = "install"
ACTIVITY = ("install", "active")

# Reporting time zone as a fixed UTC offset.
REPORTING_ZONE = "+08:00"

# Tie-break columns after the timestamp when choosing a user's representative
# row: ascending, binary string order, NULLs last.
INSTALL_TIEBREAK = ("channel", "device_type", "country", "version", "group_id",
                    "user_type", "level", "scene_id")
ACTIVE_TIEBREAK = INSTALL_TIEBREAK + ("action_type",)

RETENTION_CELLS = tuple(f"retained_num_{n}" for n in HORIZONS)

WIDE_RETENTION_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "date" else
                   T.LongType() if c == "group_id" else T.StringType()) for c in DIMS]
    + [T.StructField("dnu", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in RETENTION_CELLS]
)

REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("num", T.LongType()),
    T.StructField("dnu", T.LongType()),
])

ACTIVE_REPORT_SCHEMA = T.StructType(
    [WIDE_RETENTION_SCHEMA[c] for c in DIMS]
    + [T.StructField("user_type", T.StringType()), T.StructField("num", T.LongType())]
)

MEMBER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "useid", "name", "live", "gender", "createtime")])

RUN_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start_day", T.StringType()),
    T.StructField("day_count", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
