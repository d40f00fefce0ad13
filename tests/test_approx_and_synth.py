"""Sketch-based user counts against exact counts; the synthetic log generator."""

import os

import pytest
from pyspark.sql import functions as F

from playmetrics.operators.synth import generate_raw_log, value_domains
from playmetrics.plans import catalog
from playmetrics.plans.warehouse import Warehouse


@pytest.mark.parametrize("period,query", [("day", catalog.approx_dau), ("week", catalog.approx_wau),
                                          ("month", catalog.approx_mau)])
def test_sketch_counts(spark, data_root, period, query):
    root = os.path.join(data_root, "sf0.01")
    exact = (Warehouse(spark, root).active_users(period).groupBy("app_id", "date")
             .agg(F.sum("num").alias("exact")))
    approx = query(spark, root)
    joined = approx.join(exact, [approx.app_id.eqNullSafe(exact.app_id), approx.date == exact.date], "full_outer")
    rows = joined.select("users", "exact").collect()
    assert rows and all(r["users"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        if r["exact"] < 100:
            assert r["users"] == r["exact"]
        else:
            assert abs(r["users"] - r["exact"]) <= 0.05 * r["exact"]


def test_generator_is_seeded_and_uniform_per_day(spark, data_root):
    from datetime import date
    raw = Warehouse(spark, os.path.join(data_root, "sf0.001")).raw
    domains = value_domains(raw)
    a = generate_raw_log(spark, domains, date(2026, 3, 30), 3, 200, seed=11)
    b = generate_raw_log(spark, domains, date(2026, 3, 30), 3, 200, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_day = {(r["year"], r["month"], r["day"]): r["n"] for r in
               a.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_day == {(2026, 3, 30): 200, (2026, 3, 31): 200, (2026, 4, 1): 200}
    assert a.where(~F.col("udid").rlike("^[0-9a-f]{4}$")).count() == 0
    assert {r[0] for r in a.select("appId").distinct().collect()} <= {r["value"] for r in domains["appId"][0].collect()}
    assert a.select("timestamp").distinct().count() == 3


def test_generator_draws_from_any_number_of_values(spark):
    from datetime import date
    raw = spark.range(150_000).selectExpr("'v' || id AS channel", "id % 3 AS groupId")
    domains = value_domains(raw, ("channel", "groupId"))
    table, count = domains["channel"]
    assert count == 150_000
    assert table.agg(F.min("number"), F.max("number"), F.count_distinct("number")).first()[:] == (0, 149_999, 150_000)
    fixed = {c: domains["groupId"] for c in ("appId", "version", "deviceType", "country", "city", "userType")}
    log = generate_raw_log(spark, domains | fixed, date(2026, 3, 1), 2, 5000, seed=3)
    assert log.count() == 10_000 and log.select("channel").distinct().count() > 9000
    assert {r[0] for r in log.select("groupId").distinct().collect()} == {0, 1, 2}
