"""How users play and pay: sessions, purchases, levels, custom events, lifetimes, growth.

Counts of distinct users are taken in two steps: rows are first combined to one per
group and user, which Spark does partly before the shuffle, and then counted.  No task
gets all rows of a busy app or of a device id that many users share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import (MS_PER_DAY, add_days_key, date_to_key, epoch_ms_to_local_date,
                                           filing_key, week_start_key)
from playmetrics.operators.dedup import activity_events
from playmetrics.schema import INSTALL, REPORTING_ZONE, USER

CUSTOM_EVENT = "customDot"

_count = lambda: F.count(F.lit(1)).cast("long")


def _total(column: str | Column) -> Column:
    return F.sum(column).cast("long")


def _has(condition: Column) -> Column:
    """1 where the condition holds, else 0 (also where it is NULL)."""
    return F.when(condition, 1).otherwise(0)


def play_time_daily(raw: DataFrame, zone: str = REPORTING_ZONE,
                    longest_ms: int = MS_PER_DAY) -> DataFrame:
    """Sessions, players and play time per app and day on which the sessions started.

    A session runs from a ``sessionIn`` to the user's next event if that is a
    ``sessionOut`` at most ``longest_ms`` later; otherwise it stays open.  Users'
    events are handled in stretches of ``longest_ms``, each with a copy of the stretch
    after it, so that the log of a busy user is spread over many tasks.
    """
    moments = (raw.where(F.col("actionType").isin("sessionIn", "sessionOut"))
               .select("udid", F.col("appId").alias("app_id"), "timestamp", "actionType")
               .dropna()
               .groupBy(*USER, "timestamp")
               .agg(F.max(_has(F.col("actionType") == "sessionIn")).alias("starts"),
                    F.max(_has(F.col("actionType") == "sessionOut")).alias("ends")))
    own = F.floor(F.col("timestamp") / longest_ms)
    following = Window.partitionBy(*USER, "stretch").orderBy("timestamp")
    sessions = (moments.withColumn("stretch", F.explode(F.array(own, own - 1)))
                .withColumn("next", F.lead(F.struct("timestamp", "ends")).over(following))
                .where((F.col("starts") == 1) & (F.col("stretch") == own))
                .withColumn("length", F.col("next.timestamp") - F.col("timestamp"))
                .withColumn("length", F.when((F.col("next.ends") == 1) & (F.col("length") <= longest_ms),
                                             F.col("length"))))
    per_user = (sessions.groupBy(*USER, date_to_key(epoch_ms_to_local_date("timestamp", zone)).alias("date"))
                .agg(_count().alias("sessions"), F.count("length").alias("ended"),
                     F.sum("length").alias("length")))
    return per_user.groupBy("app_id", "date").agg(
        _total("sessions").alias("sessions"),
        _total(F.col("sessions") - F.col("ended")).alias("open_sessions"),
        _count().alias("players"),
        F.coalesce(_total("length"), F.lit(0).cast("long")).alias("play_ms"))


def purchase_daily(raw: DataFrame) -> DataFrame:
    """Purchases, payers and revenue per app, filing day and currency; resent rows count once.

    An amount is 1 to 12 digits with at most two decimals; any other text is counted as
    unreadable and adds nothing to the revenue.
    """
    amount = F.when(F.col("purchasecost").rlike(r"^[0-9]{1,12}(\.[0-9]{1,2})?\z"),
                    F.col("purchasecost")).cast("decimal(14,2)")
    per_payer = (raw.where(F.col("purchasecost").isNotNull()).distinct()
                 .select(F.col("appId").alias("app_id"), filing_key().alias("date"), "currency", "udid",
                         amount.alias("amount"))
                 .groupBy("app_id", "date", "currency", "udid")
                 .agg(_count().alias("purchases"), F.count("amount").alias("readable"),
                      F.sum("amount").alias("revenue")))
    return per_payer.groupBy("app_id", "date", "currency").agg(
        _total("purchases").alias("purchases"),
        _total(F.col("purchases") - F.col("readable")).alias("unreadable"),
        _count().alias("payers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"))


def level_difficulty(raw: DataFrame, start: str = "levelStart", passed: str = "levelPass",
                     failed: str = "levelFail") -> DataFrame:
    """Tries, passes and failures per app and level, and the share of players who passed it."""
    event = F.col("customDotEvent")
    per_player = (raw.where((F.col("actionType") == CUSTOM_EVENT) & event.isin(start, passed, failed))
                  .distinct()
                  .groupBy(F.col("appId").alias("app_id"), "level", "udid")
                  .agg(*[F.sum(_has(event == name)).alias(column) for name, column in
                         ((start, "starts"), (passed, "passes"), (failed, "fails"))]))
    return (per_player.groupBy("app_id", "level")
            .agg(*[_total(c).alias(c) for c in ("starts", "passes", "fails")],
                 _count().alias("players"),
                 _total(_has(F.col("passes") > 0)).alias("passed_players"))
            .withColumn("pass_rate", (F.col("passed_players") / F.col("players")).cast("double")))


def custom_event_daily(raw: DataFrame) -> DataFrame:
    """How often each custom event fired and how many users it reached, per app and filing day."""
    keys = ("app_id", "date", "event")
    per_user = (raw.where(F.col("actionType") == CUSTOM_EVENT).distinct()
                .select(F.col("appId").alias("app_id"), filing_key().alias("date"),
                        F.col("customDotEvent").alias("event"), "udid")
                .groupBy(*keys, "udid").agg(_count().alias("events")))
    return per_user.groupBy(*keys).agg(_total("events").alias("events"), _count().alias("users"))


def user_lifetimes(active_detail: DataFrame, install_keys: DataFrame) -> DataFrame:
    """First and last active day, active and install days, first channel and latest version of each user.

    Both inputs hold one row per user and day.  Rows without device or app are left out.
    """
    known = F.col("udid").isNotNull() & F.col("app_id").isNotNull()
    lives = active_detail.where(known).groupBy(*USER).agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), _count().alias("active_days"),
        F.min_by("channel", "date").alias("first_channel"), F.max_by("version", "date").alias("last_version"))
    installs = install_keys.where(known).groupBy(*USER).agg(_count().alias("install_days"))
    return lives.join(installs, [*USER], "left").select(
        *USER, "first_day", "last_day", "active_days",
        F.coalesce("install_days", F.lit(0).cast("long")).alias("install_days"),
        "first_channel", "last_version")


def weekly_growth(events: DataFrame, days: DataFrame) -> DataFrame:
    """Each app's weekly active users split into retained, new and returned ones, and users lost.

    Every active week of a user counts for itself and, as the week before, for the next
    one, so one aggregation compares both.  Only weeks with one of ``days`` are returned.
    """
    week = week_start_key("date")
    seen = (activity_events(events)
            .select(*USER, week.alias("week"), _has(F.col("action_type") == INSTALL).alias("installed"))
            .groupBy(*USER, "week").agg(F.max("installed").alias("installed")))
    either = seen.select(*USER, F.explode(F.array(
        F.struct(F.col("week").alias("date"), F.lit(1).alias("now"), F.lit(0).alias("before"), "installed"),
        F.struct(add_days_key("week", 7).alias("date"), F.lit(0).alias("now"), F.lit(1).alias("before"),
                 F.lit(0).alias("installed")))).alias("w")).select(*USER, "w.*")
    users = either.groupBy(*USER, "date").agg(*[F.max(c).alias(c) for c in ("now", "before", "installed")])
    now, before, installed = (F.col(c) == 1 for c in ("now", "before", "installed"))
    counts = users.groupBy("app_id", "date").agg(
        _total("now").alias("active_users"),
        _total(_has(now & ~before & installed)).alias("new_users"),
        _total(_has(now & before)).alias("retained_users"),
        _total(_has(now & ~before & ~installed)).alias("returned_users"),
        _total(_has(before & ~now)).alias("lost_users"))
    return counts.join(days.select(week.alias("date")).distinct(), "date", "left_semi").select(
        "app_id", "date", "active_users", "new_users", "retained_users", "returned_users", "lost_users")
