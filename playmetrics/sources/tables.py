"""Named input tables in a warehouse folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmetrics.functions.daykeys import days_between, filing_days_predicate
from playmetrics.operators.normalize import require_columns
from playmetrics.schema import (ACTIVE_REPORT_SCHEMA, MEMBER_SCHEMA, RAW_COLUMNS, RAW_SCHEMA,
                                RUN_REQUEST_SCHEMA, WIDE_RETENTION_SCHEMA)
from playmetrics.sources import files

_SCHEMAS = {
    "game_events": RAW_SCHEMA,
    "member_profiles": MEMBER_SCHEMA,
    "retention_store": WIDE_RETENTION_SCHEMA,
    "dau_store": ACTIVE_REPORT_SCHEMA,
    "run_requests": RUN_REQUEST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema (never inferred from files)."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw events at ``path`` with the declared raw schema.

    ``path`` is either a folder of ``year=Y/month=M/day=D`` directories or a
    Parquet file/folder holding the same columns.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_raw_days(spark: SparkSession, path: str, days: Iterable[date]) -> DataFrame:
    """Raw events filed on any of ``days``.

    In a ``year=Y/month=M/day=D`` layout only those days' folders are listed and read; on
    unpartitioned files the days are a predicate that is pushed to the Parquet scan.  The
    files' own columns are checked first, as a declared schema would silently read a
    missing column as NULL.
    """
    root, days = path.rstrip("/"), sorted(set(days))
    if not any(n.startswith("year=") for n in files.list_names(spark, root)):
        require_columns(spark.read.parquet(root))
        return read_raw(spark, root).where(filing_days_predicate(days))
    folders = [f"{root}/year={d.year}/month={d.month}/day={d.day}" for d in days]
    folders = [f for f in folders if files.exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], RAW_SCHEMA)
    require_columns(spark.read.option("basePath", root).parquet(*folders))
    return (spark.read.schema(RAW_SCHEMA).option("basePath", root).parquet(*folders)
            .select(*RAW_COLUMNS))


def scan_raw_days(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Raw events filed on days ``first`` .. ``last`` inclusive."""
    return read_raw_days(spark, path, days_between(first, last))
