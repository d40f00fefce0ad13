"""Repeats in the raw log and its day folders, on rows made up for the test."""

import re
from collections import Counter

from playmetrics.operators.audits import row_counts
from playmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
from playmetrics.sources.raw_store import write_raw_days
from playmetrics.streaming import ingest


def _log(spark, rows):
    """Raw rows from (udid, channel, v1, v2, day); the other columns are filled in."""
    given = {"appId": "game", "actionType": "active", "timestamp": 1772329393445, "year": 2026, "month": 3}
    return spark.createDataFrame(
        [tuple((given | dict(zip(("udid", "channel", "v1", "v2", "day"), r, strict=True))).get(c)
               for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


# Values that look alike once joined, and NULLs in different places.
ALIKE = [("u", "c", "a", None, 1), ("u", "c", None, "a", 1), ("u", "c", "", "a", 1), ("u", "c", "a", "", 1),
         ("u", "c", "1:a", None, 1), ("u", "c", None, None, 1), ("uc", "", None, None, 1), (None, "uc", None, None, 1)]


def test_row_counts_tell_all_values_apart_but_shuffle_only_digests(spark, capsys):
    found = row_counts(_log(spark, [*ALIKE, *ALIKE[:3], ("u", "c", "a", None, 2)]))
    assert sorted(map(tuple, found.collect())) == [(20260301, 11, 8, 3), (20260302, 1, 1, 0)]
    capsys.readouterr()
    found.explain()
    keys = re.findall(r"hashpartitioning\((.*)", capsys.readouterr().out)
    assert keys and not any("udid" in k for k in keys)


def test_distinct_days_keep_every_different_row_once(spark, tmp_path):
    many = [(f"u{i % 300}", None, None, None, 2) for i in range(900)]
    log = _log(spark, [*ALIKE, *ALIKE, *many]).repartition(3)
    write_raw_days(spark, log, f"{tmp_path}/raw", distinct=True, task_rows=100)
    back = spark.read.schema(RAW_SCHEMA).parquet(f"{tmp_path}/raw").select(*RAW_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, log.distinct().collect()))
    parts = Counter(re.search(r"day=\d+", f)[0] for f in back.inputFiles())
    assert parts["day=1"] == 1 and 2 <= parts["day=2"] <= 9  # a large day is divided, a small one isn't


def test_distinct_days_of_an_empty_log(spark, tmp_path):
    write_raw_days(spark, _log(spark, []), f"{tmp_path}/raw", distinct=True)
    assert spark.read.schema(RAW_SCHEMA).parquet(f"{tmp_path}/raw").count() == 0


def test_ingest_writes_days_side_by_side(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "OPEN_DAYS", 2)  # the log has more days than that
    before = spark.conf.get(ingest.OPEN_FILES)
    session = ingest.ingest_session(spark)
    assert session.conf.get(ingest.OPEN_FILES) == "2" and spark.conf.get(ingest.OPEN_FILES) == before
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    log = _log(spark, [(f"u{i % 7}" if i % 5 else None, None, None, None, 1 + i % 6) for i in range(120)])
    log.coalesce(1).write.parquet(f"{tmp_path}/log")
    clean, bad = ingest.start_ingest(spark, f"{tmp_path}/log", f"{tmp_path}/clean", f"{tmp_path}/bad",
                                     f"{tmp_path}/checkpoint")
    clean.awaitTermination()
    bad.awaitTermination()
    back = spark.read.schema(RAW_SCHEMA).parquet(f"{tmp_path}/clean").select(*RAW_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, log.where("udid IS NOT NULL").collect()))
    assert spark.read.schema(RAW_SCHEMA).parquet(f"{tmp_path}/bad").count() == 24
