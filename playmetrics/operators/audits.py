"""Operational audits and per-app summaries over raw events and detail tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import (date_to_key, epoch_ms_to_local_date, filing_key,
                                           key_to_date, month_start_key, week_start_key)
from playmetrics.operators.dedup import first_per, row_digest
from playmetrics.schema import ACTIVITY, DIMS, INSTALL, USER

_count = lambda: F.count(F.lit(1)).cast("long")


def late_event_audit(raw: DataFrame, zone: str) -> DataFrame:
    """Rows per filing day and lag in days between filing day and event day."""
    lag = F.datediff(key_to_date(filing_key()), epoch_ms_to_local_date("timestamp", zone))
    return raw.groupBy(filing_key().alias("date"), lag.cast("int").alias("lag_days")).agg(
        _count().alias("rows"))


def row_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct rows per filing day.

    Rows are told apart by the digest of all their columns, so the shuffle and the
    tasks' memory hold a few bytes for each row, however wide the log is.
    """
    per_value = raw.groupBy(filing_key().alias("date"), row_digest(raw.columns)).agg(_count().alias("_n"))
    return (per_value.groupBy("date")
            .agg(F.sum("_n").cast("long").alias("rows"), _count().alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def app_daily_summary(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Per app and filing day: raw rows, new users, active users and the new-user share.

    Users are first reduced to one row per (user, day) with a flag for each kind,
    so the distinct counts become plain counts after one partial aggregation.
    """
    per_user = (events.where(F.col("action_type").isin(*ACTIVITY))
                .groupBy(*USER, "date")
                .agg(F.max((F.col("action_type") == INSTALL).cast("int")).alias("_new")))
    users = per_user.groupBy("app_id", "date").agg(
        F.sum("_new").cast("long").alias("new_users"), _count().alias("active_users"))
    rows = raw.groupBy(F.col("appId").alias("app_id"), filing_key().alias("date")).agg(
        _count().alias("events"))
    out = rows.join(users, [rows.app_id.eqNullSafe(users.app_id), rows.date == users.date], "left")
    return out.select(
        rows.app_id, rows.date, "events",
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        F.when(F.col("active_users") > 0, F.col("new_users") / F.col("active_users"))
        .cast("double").alias("new_share"))


def version_adoption(active_detail: DataFrame) -> DataFrame:
    """Per app and day, active users per version and their share of the day."""
    counts = active_detail.groupBy("app_id", "date", "version").agg(_count().alias("users"))
    day_total = F.sum("users").over(Window.partitionBy("app_id", "date"))
    return counts.withColumn("share", (F.col("users") / day_total).cast("double"))


def dau_mau_ratio(active_keys: DataFrame) -> DataFrame:
    """Daily active users over month-to-date active users, per app and day.

    Month-to-date users are counted by each user's first active day in the month
    and a running sum over the (at most 31) days of one app-month, so no day is
    compared with any other user's days.
    """
    keyed = active_keys.select(*USER, "date", month_start_key("date").alias("month"))
    daily = keyed.groupBy("app_id", "date", "month").agg(_count().alias("dau"))
    firsts = (keyed.groupBy(*USER, "month").agg(F.min("date").alias("date"))
              .groupBy("app_id", "month", "date").agg(_count().alias("_first")))
    j = daily.join(firsts, [daily.app_id.eqNullSafe(firsts.app_id), daily.month == firsts.month,
                            daily.date == firsts.date], "left").select(
        daily.app_id, daily.date, daily.month, "dau", F.coalesce("_first", F.lit(0)).alias("_first"))
    w = (Window.partitionBy("app_id", "month").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (j.withColumn("mau_to_date", F.sum("_first").over(w).cast("long"))
            .select("app_id", "date", "dau", "mau_to_date",
                    (F.col("dau") / F.col("mau_to_date")).cast("double").alias("ratio")))


def reinstall_counts(install_keys: DataFrame) -> DataFrame:
    """Per app: installers, users installing on two or more days, and install days."""
    per_user = install_keys.groupBy(*USER).agg(_count().alias("_days"))
    return per_user.groupBy("app_id").agg(
        _count().alias("installers"),
        F.count(F.when(F.col("_days") >= 2, 1)).cast("long").alias("reinstallers"),
        F.sum("_days").cast("long").alias("install_days"))


def first_install_attribution(install_detail: DataFrame) -> DataFrame:
    """Per app and channel, users whose first install in the log came through it."""
    first = first_per(install_detail.select(*USER, "date", "channel"), USER, ["date"])
    return first.groupBy("app_id", "channel").agg(_count().alias("users"))


def date_by_event_time(events: DataFrame, zone: str) -> DataFrame:
    """Events dated by the reporting-zone day of their time; those without a time are left out."""
    return (events.where(F.col("timestamp").isNotNull())
            .withColumn("date", date_to_key(epoch_ms_to_local_date("timestamp", zone))))


def dau_by_event_time(events: DataFrame, zone: str) -> DataFrame:
    """Daily active users keyed by the reporting-zone day of the event time."""
    from playmetrics.operators import activity, dedup
    return activity.active_users(dedup.active_detail(date_by_event_time(events, zone)))


def reconcile_active_users(stored: DataFrame, counted: DataFrame, days: DataFrame) -> DataFrame:
    """Where a published report of active users departs from the counts of the event log.

    ``status`` is ``missing`` (counted, not published), ``unexpected`` (published, not
    counted), ``repeated`` (published more than once) or ``stale`` (another number).
    Only ``days`` up to the latest published one are compared.  Both sides are stacked
    and grouped once, which also matches NULL with NULL.
    """
    keys = [*DIMS, "user_type"]
    none = F.lit(None).cast("long")
    published = stored.join(days.select("date").distinct(), "date", "left_semi").select(
        *keys, F.lit(1).alias("_stored"), F.col("num").alias("stored_num"), none.alias("num"))
    current = counted.where(F.col("date") <= stored.select(F.max("date")).scalar()).select(
        *keys, F.lit(0).alias("_stored"), none.alias("stored_num"), "num")
    both = published.unionByName(current).groupBy(*keys).agg(
        F.sum("_stored").cast("long").alias("stored_rows"),
        F.sum("stored_num").cast("long").alias("stored_num"), F.max("num").alias("num"))
    status = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("num").isNull(), "unexpected")
              .when(F.col("stored_rows") > 1, "repeated")
              .when(~F.col("stored_num").eqNullSafe(F.col("num")), "stale"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*keys, "status", "stored_rows", "stored_num", "num"))


def user_token() -> Column:
    """Device id as a sketchable value with NULL kept as its own distinct value."""
    return F.coalesce(F.concat(F.lit("u:"), F.col("udid")), F.lit("null"))


def approx_active_users(events: DataFrame, period: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct active users per app and day, week or month.

    One HyperLogLog sketch per app and filing day is built with a partial
    aggregate (each sketch is a few kilobytes whatever the user count); weekly and
    monthly figures merge the daily sketches instead of re-reading events.
    """
    daily = (events.where(F.col("action_type").isin(*ACTIVITY))
             .groupBy("app_id", "date").agg(F.hll_sketch_agg(user_token(), lg_k).alias("sk")))
    if period == "day":
        keyed = daily
    else:
        key = week_start_key("date") if period == "week" else month_start_key("date")
        keyed = daily.groupBy("app_id", key.alias("date")).agg(F.hll_union_agg("sk").alias("sk"))
    return keyed.select("app_id", "date", F.hll_sketch_estimate("sk").cast("double").alias("users"))
