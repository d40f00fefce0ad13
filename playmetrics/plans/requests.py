"""Working off a queue of run requests: shared days are published once, every request gets its outcome."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import (add_days_key, date_to_key, filing_date, key_to_date, month_first, month_last,
                                           week_monday)
from playmetrics.plans.daily import Stores, backfill_days
from playmetrics.schema import HORIZONS, REPORT_SCHEMA
from playmetrics.sources.tables import read_raw


def check_requests(requests: DataFrame) -> DataFrame:
    """Requests as ``request_id``, ``reason`` and the dates ``first`` and ``last`` of their inclusive range.

    ``reason`` names the column that makes a request unusable: ``start_day`` if it is not a real date
    written yyyyMMdd, else ``day_count`` if it is NULL, negative or leads beyond the year 9999.
    Such requests have no range.
    """
    written = F.col("start_day").rlike(r"^[0-9]{8}\z") & (F.col("start_day") >= "0001")
    start = F.when(written, key_to_date(F.col("start_day").try_cast("int")))
    room = F.date_diff(F.lit(date.max), F.col("start"))
    return (requests.select("request_id", "day_count", start.alias("start"))
            .withColumn("reason", F.when(F.col("start").isNull(), "start_day")
                        .when(F.col("day_count").isNull() | ~F.col("day_count").between(0, room), "day_count"))
            .select("request_id", "reason", F.when(F.col("reason").isNull(), F.col("start")).alias("first"),
                    F.when(F.col("reason").isNull(), F.date_add("start", F.col("day_count"))).alias("last")))


def _span(log_days: DataFrame, stores: Stores) -> tuple[date, date] | None:
    """The days on which a run can change anything: whole weeks and months of the log and of what is published."""
    published = stores.reports.scan().select("date").unionByName(stores.retention.read().select("date"))
    returns = published.select(F.explode(F.array(
        key_to_date("date"), F.date_add(key_to_date("date"), max(HORIZONS)))).alias("day"))
    low, high = log_days.select("day").unionByName(returns).agg(F.min("day"), F.max("day")).first()
    if low is None:
        return None
    return min(week_monday(low), month_first(low)), max(week_monday(high) + timedelta(days=6), month_last(high))


def process_requests(spark: SparkSession, raw_path: str, stores: Stores, requests: DataFrame) -> DataFrame:
    """Publish the reports of all usable requests in one backfill, and say what became of each request.

    The stores end as after one backfill of exactly the requested days.  Returns a row per request:
    ``status`` (done or rejected), ``reason`` (see ``check_requests``), ``first_day`` and ``last_day``,
    ``log_days`` (days of the range that the log has) and ``report_rows`` (published rows of the days,
    weeks and months that the range touches).
    """
    checked = check_requests(requests)
    log_days = read_raw(spark, raw_path).select(filing_date().alias("day")).where("day IS NOT NULL").distinct()
    ranges = checked.where("reason IS NULL").select("first", "last").distinct()
    low, high = _span(log_days, stores) or (date.max, date.min)
    days = (ranges.withColumns({"a": F.greatest("first", F.lit(low)), "b": F.least("last", F.lit(high))})
            .where("a <= b").select("first", "last", F.explode(F.sequence("a", "b")).alias("day")))
    wanted = [r.day for r in days.select("day").distinct().collect()]  # at most one per calendar day
    published = (backfill_days(spark, raw_path, stores, wanted) if wanted
                 else spark.createDataFrame([], REPORT_SCHEMA))

    period = F.when(F.col("report") == "retention", add_days_key("date", F.col("horizon"))).otherwise(F.col("date"))
    counts = (published.groupBy("report", period.alias("period")).agg(F.count(F.lit(1)).alias("n"))
              .unionByName(log_days.select(F.lit("log").alias("report"), date_to_key("day").alias("period"),
                                           F.lit(1).cast("long").alias("n"))))
    starts = {"log": F.col("day"), "dnu": F.col("day"), "dau": F.col("day"), "retention": F.col("day"),
              "wau": F.trunc("day", "week"), "mau": F.trunc("day", "month")}
    touched = days.select("first", "last", F.inline(F.array(*[
        F.struct(F.lit(report).alias("report"), date_to_key(start).alias("period")) for report, start in starts.items()
    ]))).distinct()
    is_log = F.col("report") == "log"
    totals = touched.join(counts, ["report", "period"]).groupBy("first", "last").agg(
        F.sum(F.when(is_log, F.col("n"))).alias("log_days"), F.sum(F.when(~is_log, F.col("n"))).alias("report_rows"))
    done = F.col("reason").isNull()
    return checked.join(totals, ["first", "last"], "left").select(
        "request_id", F.when(done, "done").otherwise("rejected").alias("status"), "reason",
        date_to_key("first").alias("first_day"), date_to_key("last").alias("last_day"),
        *[F.when(done, F.coalesce(c, F.lit(0).cast("long"))).alias(c) for c in ("log_days", "report_rows")])
