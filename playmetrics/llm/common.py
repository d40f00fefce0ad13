"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.sources.workspace import job_folder


#: Settings of a staged write: free its shuffle files at once; hand rows to Python in small batches, which both
#: the executor and its Python worker hold.
STAGING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that an operator needs, as ``id`` and ``text``; a NULL text becomes ''."""
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its id written as text, modulo ``folds`` (NULL ids: NULL)."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: later steps survive the loss of any executor without
    recomputing what came before.  Nothing needs the write's shuffle files afterwards, so
    their disk space is freed at once.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    before = {key: spark.conf.get(key) for key in STAGING}
    for key, value in STAGING.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that a finished task no longer uses back to the system.

    Spark keeps Python workers for later tasks; without this, each keeps its largest task's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def small_parts(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def rows_of(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, a few hundred at a time, so that Python copies stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part.column(n).to_pylist() for n in names), strict=True)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2048,
               weight: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Pack tuples into Arrow batches of at most ``size`` rows and about ``weight`` bytes of text."""
    held: list[tuple] = []
    heavy = 0
    for row in rows:
        held.append(row)
        heavy += sum(len(v) for v in row if isinstance(v, str | bytes))
        if len(held) >= size or heavy >= weight:
            yield _pack(held, schema)
            held, heavy = [], 0
    if held:
        yield _pack(held, schema)


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
