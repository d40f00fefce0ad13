"""Tables kept by day: what a write changes, and what readers see of one that stopped."""

import pytest

from playmetrics.sources import files
from playmetrics.sources.day_table import DayTable
from playmetrics.sources.workspace import job_folder

SCHEMA = "k string, date int"


def _table(spark, **options):
    return DayTable(spark, job_folder(spark, "t-days"), spark.createDataFrame([], SCHEMA).schema, **options)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_listed_day_without_rows_becomes_empty(spark):
    table = _table(spark)
    assert _sorted(table.read()) == []
    table.replace(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    before = set(table.read([3]).inputFiles())
    table.replace(spark.createDataFrame([("z", 2), ("not listed", 3)], SCHEMA), days=[1, 2])
    assert _sorted(table.read()) == [("c", 3), ("z", 2)]
    assert set(table.read([3]).inputFiles()) == before
    assert table.days() == {1, 2, 3}


def test_stopped_write_leaves_the_old_days(spark, monkeypatch):
    table = _table(spark)
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(files, "publish_text", stop)
        with pytest.raises(InterruptedError):
            table.replace(spark.createDataFrame([("new", 1)], SCHEMA), days=[1, 2])
    assert _sorted(table.read()) == [("a", 1), ("b", 2)]


def test_seeded_days_stay_until_they_are_replaced(spark):
    seed = job_folder(spark, "t-seed")
    spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("n", None)], SCHEMA).write.parquet(seed)
    table = _table(spark, seed=seed)
    first = table.append(spark.createDataFrame([("b", 2), ("m", None)], SCHEMA))
    assert _sorted(table.read()) == [("a", 1), ("b", 2), ("b", 2), ("b", 2), ("m", None), ("n", None)]
    table.replace(table.read([2]).distinct(), days=[2, 4])
    assert _sorted(table.read()) == [("a", 1), ("b", 2), ("m", None), ("n", None)]
    assert _sorted(table.read([2], first.version)) == [("b", 2)] * 3
    assert _sorted(table.read([1, 4])) == [("a", 1)]


def test_a_published_name_is_never_taken_twice(spark):
    path = job_folder(spark, "t-name") + "/one"
    files.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_overlapping_writers_lose_no_rows(spark, tmp_path, monkeypatch):
    schema = "date int, n int"
    rows = lambda n: spark.createDataFrame([(20260101, n)], schema)
    first, second = (DayTable(spark, str(tmp_path / "t"), rows(0).schema) for _ in range(2))
    write = first._write

    def write_while_another_does(df):
        second.append(rows(2))
        return write(df)

    monkeypatch.setattr(first, "_write", write_while_another_does)
    with pytest.raises(FileExistsError):
        first.append(rows(1))
    assert [r.n for r in second.read().collect()] == [2]
