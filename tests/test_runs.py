"""Daily runs, backfills and stores: re-runs change nothing, restarts finish the job."""

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from playmetrics.plans.catalog import validate_raw_events
from playmetrics.plans import daily
from playmetrics.plans.daily import Stores, backfill, finish_ledger, open_ledger, rerun_day, run_day
from playmetrics.sources.detail import create_catalog_table
from playmetrics.sources.raw_store import DayExistsError, write_raw_days
from playmetrics.sources.tables import read_raw, scan_raw_days, table_path
from playmetrics.sources.workspace import job_folder


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw_path(data_root):
    return table_path(os.path.join(data_root, "sf0.001"), "game_events")


def test_daily_rerun_is_idempotent(spark, raw_path):
    stores = Stores.under(spark, job_folder(spark, "t-daily"))
    first = _rows(run_day(spark, raw_path, stores, 20260315))
    reports, wide = _rows(stores.reports.scan()), _rows(stores.retention.read())
    again = _rows(run_day(spark, raw_path, stores, 20260315))
    assert first == again
    assert _rows(stores.reports.scan()) == reports
    assert _rows(stores.retention.read()) == wide


def test_backfill_equals_day_by_day(spark, raw_path):
    days = [20260310, 20260311, 20260312]
    looped = Stores.under(spark, job_folder(spark, "t-loop"))
    per_day = Counter()
    for d in days:
        per_day += _rows(run_day(spark, raw_path, looped, d).where(F.col("report").isin("dnu", "dau", "retention")))
    one = Stores.under(spark, job_folder(spark, "t-one"))
    out = backfill(spark, raw_path, one, date(2026, 3, 10), date(2026, 3, 12), periods_up_to_last=True)
    assert _rows(out.where(F.col("report").isin("dnu", "dau", "retention"))) == per_day
    assert _rows(looped.retention.read()) == _rows(one.retention.read())


def test_restarted_backfill_matches_uninterrupted(spark, raw_path, monkeypatch):
    a, b = date(2026, 3, 20), date(2026, 3, 22)
    plain = Stores.under(spark, job_folder(spark, "t-plain"))
    expected = _rows(backfill(spark, raw_path, plain, a, b))
    home = job_folder(spark, "t-restart")
    stores, build, built = Stores.under(spark, home), daily._build_detail, []

    def stop(*args, **options):
        raise InterruptedError

    def count(spark, raw_path, days, *tables):
        built.append(days)
        build(spark, raw_path, days, *tables)

    monkeypatch.setattr(daily, "_build_detail", count)
    for step in ("_publish", "_merge_retention"):
        with monkeypatch.context() as stopped:
            stopped.setattr(daily, step, stop)
            with pytest.raises(InterruptedError):
                backfill(spark, raw_path, stores, a, b, ledger=open_ledger(spark, home), days_per_step=30)
    assert _rows(backfill(spark, raw_path, stores, a, b, ledger=open_ledger(spark, home), days_per_step=30)) == expected
    assert len(built) == len({tuple(days) for days in built})  # no day was built twice
    assert _rows(stores.reports.scan()) == _rows(plain.reports.scan())
    assert _rows(stores.install.read()) == _rows(plain.install.read())
    assert _rows(stores.retention.read()) == _rows(plain.retention.read())
    ledger = open_ledger(spark, home)
    finish_ledger(spark, ledger)
    assert open_ledger(spark, home) != ledger


def test_raw_day_folder_is_never_overwritten(spark, raw_path):
    target = job_folder(spark, "t-raw") + "/raw"
    day = read_raw(spark, raw_path).where("year = 2026 AND month = 3 AND day = 5")
    write_raw_days(spark, day, target)
    with pytest.raises(DayExistsError):
        write_raw_days(spark, day, target)
    assert spark.read.parquet(target).count() == day.count()


@pytest.fixture(scope="module")
def without_15th(spark, raw_path):
    """The log with the rows filed on 15 March removed."""
    path = job_folder(spark, "t-removed") + "/game_events.parquet"
    read_raw(spark, raw_path).where("NOT (year = 2026 AND month = 3 AND day = 15)").write.parquet(path)
    return path


@pytest.mark.parametrize("run", [
    lambda spark, path, stores: run_day(spark, path, stores, 20260315),
    lambda spark, path, stores: backfill(spark, path, stores, date(2026, 3, 15), date(2026, 3, 15))])
def test_rerun_after_rows_were_removed_equals_a_fresh_run(spark, raw_path, without_15th, run):
    stores, fresh = (Stores.under(spark, job_folder(spark, "t-again")) for _ in range(2))
    run(spark, raw_path, stores)
    assert stores.retention.read().count() > 0
    run(spark, without_15th, stores)
    run(spark, without_15th, fresh)
    assert _rows(stores.retention.read()) == _rows(fresh.retention.read())


def test_rerun_keeps_stored_rows_it_does_not_touch(spark, raw_path):
    stores = Stores.under(spark, job_folder(spark, "t-kept"))
    run_day(spark, raw_path, stores, 20260320)
    empty = (stores.retention.read().limit(1).withColumn("date", F.lit(20260221))
             .withColumns({c: F.lit(None).cast("long") for c in stores.retention.read().columns
                           if c.startswith("retained_num_")}))
    stores.retention.append(empty)
    rerun_day(spark, raw_path, stores, 20260320)
    assert stores.retention.read().where("date = 20260221").count() == 1


def test_a_log_without_bad_rows_has_an_empty_quarantine(spark, raw_path):
    root = job_folder(spark, "t-clean")
    good = "udid IS NOT NULL AND appId IS NOT NULL AND actionType IS NOT NULL AND timestamp IS NOT NULL"
    (read_raw(spark, raw_path).where(good).where("udid <> '' AND appId <> '' AND actionType <> ''")
     .write.parquet(f"{root}/game_events.parquet"))
    assert validate_raw_events(spark, root).count() == 0


def test_only_the_wanted_day_folders_are_read(spark, raw_path):
    target = job_folder(spark, "t-days") + "/raw"
    write_raw_days(spark, read_raw(spark, raw_path), target)
    found = scan_raw_days(spark, target, date(2026, 3, 10), date(2026, 3, 12))
    assert {f.split("year=")[1].rsplit("/", 1)[0] for f in found.inputFiles()} == {
        f"2026/month=3/day={d}" for d in (10, 11, 12)}
    assert _rows(found) == _rows(scan_raw_days(spark, raw_path, date(2026, 3, 10), date(2026, 3, 12)))
    assert scan_raw_days(spark, target, date(2020, 1, 1), date(2020, 1, 2)).count() == 0


def test_recreated_catalog_table_keeps_nothing_of_an_earlier_one(spark):
    name, folder = "recreated_detail", job_folder(spark, "t-table")
    old = spark.createDataFrame([("old", 1, 2)], "other string, year int, month int")
    old.write.partitionBy("year").option("path", f"{folder}/old").saveAsTable(name)
    rows = spark.createDataFrame([("a", 20260301), (None, 20260302), ("", 20260302)], "k string, date int")
    for _ in range(2):
        create_catalog_table(rows, name, folder)
        assert spark.table(name).columns == ["k", "date"]
        assert _rows(spark.table(name)) == _rows(rows)
    spark.sql(f"INSERT OVERWRITE {name} PARTITION (date = 20260302) SELECT 'new'")
    assert _rows(spark.table(name)) == Counter([("a", 20260301), ("new", 20260302)])
    spark.sql(f"DROP TABLE {name}")
