"""Jobs that clean or enrich a table's time columns with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import (date_to_key, day_end_ms, day_start_ms,
                                           epoch_ms_to_local_date, epoch_ms_to_wall_seconds,
                                           key_to_date)
from playmetrics.functions.timestyles import (DISPLAY_PATTERNS, gmt_offset_seconds, has_seconds,
                                              parse_styled, render, render_in_style,
                                              seconds_between, with_parsed)

# Weekday labels, Monday first: Chinese, English and short names.
WEEKDAY_CN = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]
WEEKDAY_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_SHORT = ["Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun."]


def _arr(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def week_bounds(days: DataFrame, zone: str, key: str = "date") -> DataFrame:
    """Monday and Sunday of each day's week as keys and as first / last epoch ms."""
    d = key_to_date(key)
    start = F.trunc(d, "week")
    end = F.date_add(start, 6)
    return days.select(
        F.col(key).alias("date"),
        date_to_key(start).alias("week_start"), date_to_key(end).alias("week_end"),
        day_start_ms(start, zone).alias("week_start_ms"), day_end_ms(end, zone).alias("week_end_ms"))


def month_bounds(days: DataFrame, zone: str, key: str = "date") -> DataFrame:
    """First and last day of each day's month as keys, display times and epoch ms."""
    d = key_to_date(key)
    start = F.trunc(d, "month")
    end = F.last_day(d)
    return days.select(
        F.col(key).alias("date"),
        date_to_key(start).alias("month_start"), date_to_key(end).alias("month_end"),
        F.date_format(start, "yyyy-MM-dd 00:00:00").alias("month_start_time"),
        F.date_format(end, "yyyy-MM-dd 23:59:59").alias("month_end_time"),
        day_start_ms(start, zone).alias("month_start_ms"), day_end_ms(end, zone).alias("month_end_ms"))


def lookback_days(days: DataFrame, offsets, key: str = "date") -> DataFrame:
    """Each day expanded into the keys ``n`` calendar days earlier."""
    return (days.select(F.col(key).alias("date"),
                        F.explode(_arr([int(n) for n in offsets])).alias("n"))
            .withColumn("before_date", date_to_key(F.date_sub(key_to_date("date"), F.col("n")))))


def weekday_labels(days: DataFrame, key: str = "date") -> DataFrame:
    """Weekday number (Monday = 1), Chinese, English and short names, weekend flag."""
    idx = F.weekday(key_to_date(key)) + 1
    return days.select(
        F.col(key).alias("date"), idx.cast("int").alias("weekday"),
        F.element_at(_arr(WEEKDAY_CN), idx).alias("name_cn"),
        F.element_at(_arr(WEEKDAY_EN), idx).alias("name_en"),
        F.element_at(_arr(WEEKDAY_SHORT), idx).alias("short"),
        (idx >= 6).alias("is_weekend"))


def profile_styles(df: DataFrame, column: str) -> DataFrame:
    """Rows per detected style of a text column (``NONE`` = not a date, NULL = NULL)."""
    return with_parsed(df.select(column), column).groupBy(F.col("_style").alias("style")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def parse_column(df: DataFrame, column: str, out: str = "local_ts") -> DataFrame:
    return df.withColumn(out, parse_styled(column))


def standardize(df: DataFrame, column: str, out: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Rewrite a styled text column into one pattern; NULL for non-dates."""
    return df.withColumn(out, render(parse_styled(column), pattern))


def shift_months(df: DataFrame, column: str, out: str, months: int = 1) -> DataFrame:
    """Shift a styled text column by calendar months, clamping to month ends, keeping its style."""
    parsed = with_parsed(df, column)
    shifted = F.timestamp_add("MONTH", F.lit(months), F.col("_ts"))
    return parsed.withColumn(out, F.when(F.col("_ts").isNotNull(), render_in_style(shifted, F.col("_style")))
                             ).drop("_ts", "_style")


def calendar_parts(df: DataFrame, column: str) -> DataFrame:
    ts = F.col("_ts")
    return with_parsed(df, column).select(
        F.col(column).alias("local_time"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"), F.second(ts).alias("second"),
        render(ts, "yyyy-MM").alias("year_month"))


def format_instants(df: DataFrame, ts_ms: str, zone: str) -> DataFrame:
    """Render epoch-ms instants in the reporting zone in the fixed display styles."""
    wall = epoch_ms_to_wall_seconds(ts_ms, zone)
    return df.select(F.col(ts_ms).alias("ts_ms"),
                     *[render(wall, p).alias(name) for name, p in DISPLAY_PATTERNS.items()])


def interval_days(df: DataFrame, ts_ms: str, local: str, zone: str) -> DataFrame:
    """Absolute calendar days between the device's local date and the server date."""
    server = epoch_ms_to_local_date(ts_ms, zone)
    local_d = F.col("_ts").cast("date")
    return with_parsed(df, local).select(F.col(ts_ms).alias("ts_ms"), F.col(local).alias("local_time"),
                     F.abs(F.datediff(server, local_d)).cast("int").alias("interval_days"))


ELAPSED_UNITS = (("days", 86400), ("hours", 3600), ("minutes", 60), ("seconds", 1))


def elapsed_units(df: DataFrame, ts_ms: str, local: str, zone: str) -> DataFrame:
    """``floor(elapsed / unit) + 1`` from device local time to server time, where positive."""
    to = epoch_ms_to_wall_seconds(ts_ms, zone)
    secs = F.col("_secs")
    return with_parsed(df, local).withColumn("_secs", seconds_between(F.col("_ts"), to)).select(F.col(ts_ms).alias("ts_ms"), F.col(local).alias("local_time"),
                     *[F.when(secs > 0, F.floor(secs / unit) + 1).cast("long").alias(f"elapsed_{name}")
                       for name, unit in ELAPSED_UNITS])


def compare_times(df: DataFrame, ts_ms: str, local: str, zone: str) -> DataFrame:
    """1, 0 or -1 as the device local time is later than, equal to or earlier than server time."""
    a = F.col("_ts")
    b = epoch_ms_to_wall_seconds(ts_ms, zone)
    return with_parsed(df, local).select(F.col(ts_ms).alias("ts_ms"), F.col(local).alias("local_time"),
                     F.when(a > b, 1).when(a < b, -1).when(a == b, 0).cast("int").alias("cmp"))


def clock_skew(df: DataFrame, ts_ms: str, local: str, zone_col: str) -> DataFrame:
    """Per device zone, how far parsed device clocks are from server time."""
    off = gmt_offset_seconds(zone_col)
    server = F.floor(F.col(ts_ms) / 1000) + off
    server = F.when(has_seconds(F.col("_style")), server).otherwise(server - F.pmod(server, F.lit(60)))
    expected = F.timestamp_add("SECOND", server, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    skewed = (with_parsed(df.select(ts_ms, local, zone_col), local)
              .withColumn("_skew", F.abs(seconds_between(expected, F.col("_ts")))))
    skew = F.col("_skew")
    return skewed.groupBy(F.col(zone_col).alias("zone")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(skew.isNull(), 1)).cast("long").alias("unparsed"),
        F.count(F.when(skew <= 60, 1)).cast("long").alias("skew_le_60s"),
        F.count(F.when((skew > 60) & (skew <= 3600), 1)).cast("long").alias("skew_le_1h"),
        F.count(F.when(skew > 3600, 1)).cast("long").alias("skew_gt_1h"))
