"""SQL that the JDBC report store sends, checked as text and by evaluating its ranges in Spark."""

import pytest
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import day_key, days_between, parse_day_key
from playmetrics.schema import ACTIVE_REPORT_SCHEMA
from playmetrics.sources.report_store import JdbcReportStore, date_range_predicates, period_sql


@pytest.mark.parametrize("parts", [1, 8, 500])
def test_date_ranges_hold_each_day_once_and_are_even(spark, parts):
    days = [day_key(d) for d in days_between(parse_day_key(20260301), parse_day_key(20260430))]
    ranges = date_range_predicates(20260301, 20260430, parts)
    rows = spark.createDataFrame([(d,) for d in [*days, None]], "date int")
    counts = rows.agg(*[F.count(F.when(F.expr(r), 1)) for r in ranges]).first()
    assert sum(counts) == len(days) + 1
    assert max(counts) - min(counts) <= 2 and min(counts) >= 1


@pytest.mark.parametrize("url, date", [("jdbc:mysql://host/db", "`date`"), ("jdbc:postgresql://host/db", '"date"')])
def test_columns_are_quoted_as_the_database_expects(spark, url, date):
    store = JdbcReportStore(spark, url, "dau", {}, ACTIVE_REPORT_SCHEMA)
    clear, fill = period_sql(store.quote, "dau", "dau_new", ["date", "num"])
    assert clear == f"DELETE FROM dau WHERE {date} BETWEEN ? AND ?"
    num = date.replace("date", "num")
    assert fill == f"INSERT INTO dau ({date}, {num}) SELECT {date}, {num} FROM dau_new"
