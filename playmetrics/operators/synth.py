"""Synthetic raw event logs for load tests, drawn from the values of a real log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import day_start_ms, zone_offset_seconds

# Columns drawn uniformly from the distinct non-NULL values seen in the real log.
DRAWN_COLUMNS = ("appId", "channel", "version", "groupId", "deviceType", "country", "city", "userType")
ACTIONS = ("install", "active", "sessionIn", "sessionOut", "customDot")
LEVELS = ("1", "2")
# Parts in which a column's values are numbered.
BUCKETS = 256

OUTPUT_COLUMNS = ("udid", "appId", "channel", "deviceType", "groupId", "actionType", "deviceModel",
                  "country", "city", "timestamp", "localTime", "localTimeZone", "userType", "sceneId",
                  "confVersion", "sessionFlag", "customDotEvent", "ip", "level", "osVersion",
                  "v1", "v2", "v3", "v4", "v6", "v5", "version", "year", "month", "day")


def value_domains(raw: DataFrame, columns=DRAWN_COLUMNS) -> dict[str, tuple[DataFrame, int]]:
    """For each column, a table of its distinct non-NULL values numbered from 0, and their count.

    Values are numbered within hash buckets; only the buckets' sizes reach the driver, so a
    column may have any number of values.
    """
    out = {}
    for c in columns:
        values = raw.select(F.col(c).alias("value")).dropna().distinct().withColumn(
            "bucket", F.pmod(F.xxhash64("value"), F.lit(BUCKETS)).cast("int"))
        sizes = {r["bucket"]: r["count"] for r in values.groupBy("bucket").count().collect()}
        if not sizes:
            raise ValueError(f"{c} has no non-NULL values to draw from")
        before, total = [], 0
        for bucket in range(BUCKETS):
            before.append(total)
            total += sizes.get(bucket, 0)
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("value"))
        number = place - 1 + F.element_at(F.lit(before), F.col("bucket") + 1)
        out[c] = values.select("value", number.cast("long").alias("number")), total
    return out


def _draw(values, seed: int, salt: str, row: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (_number(len(values), seed, salt, row) + 1).cast("int"))


def _number(count: int, seed: int, salt: str, row: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), row), F.lit(count))


def generate_raw_log(spark: SparkSession, domains: dict[str, tuple[DataFrame, int]], start: date, days: int,
                     rows_per_day: int, seed: int, zone: str = "+08:00") -> DataFrame:
    """``rows_per_day`` rows for each of ``days`` consecutive days, values drawn per row.

    Rows come from ``spark.range`` so generation is spread over the cluster; each
    value is a seeded hash of the row id, so the same seed gives the same log.
    """
    ids = spark.range(days * rows_per_day)
    row = F.col("id")
    day = F.date_add(F.lit(start), (row / rows_per_day).cast("int"))
    midnight = day_start_ms(day, zone)
    off = zone_offset_seconds(zone)
    sign = "+" if off >= 0 else "-"
    zone_text = f"GMT{sign}{abs(off) // 3600:02d}:{abs(off) % 3600 // 60:02d}"
    udid = F.lower(F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), F.lit("udid"), row), F.lit(65536))), 4, "0"))
    cols = {
        "udid": udid,
        "actionType": _draw(ACTIONS, seed, "actionType", row),
        "level": _draw(LEVELS, seed, "level", row),
        "timestamp": midnight,
        "localTime": F.date_format(day, "yyyy-MM-dd 00:00:00"),
        "localTimeZone": F.lit(zone_text),
        "sessionFlag": F.lit(-1),
        "deviceModel": F.lit("generic"), "sceneId": F.lit("-1"), "confVersion": F.lit("0"),
        "customDotEvent": F.lit(""), "ip": F.lit("0.0.0.0"), "osVersion": F.lit("0"),
        "v1": F.lit(""), "v2": F.lit(""), "v3": F.lit(""), "v4": F.lit(""), "v5": F.lit(""), "v6": F.lit(""),
        "year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day),
    }
    for c, (values, count) in domains.items():
        drawn = values.select(F.col("number").alias(f"_{c}"), F.col("value").alias(c))
        ids = ids.withColumn(f"_{c}", _number(count, seed, c, row)).join(drawn, f"_{c}")
        cols[c] = F.col(c)
    types = {"groupId": "bigint", "timestamp": "bigint", "sessionFlag": "int",
             "year": "int", "month": "int", "day": "int"}
    return ids.select(*[cols[c].cast(types.get(c, "string")).alias(c) for c in OUTPUT_COLUMNS])
