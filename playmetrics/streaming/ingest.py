"""Streaming ingest of raw event files into the day-partitioned raw store.

Clean rows and quarantined rows each go to a Parquet file sink.  File sinks are
exactly-once: a micro-batch's files become visible only when its entry is
committed to the sink's metadata log, and the checkpoint records which input
files were consumed, so restarts neither lose nor repeat rows, while exact
repeats present in the input are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators.normalize import split_valid
from playmetrics.schema import RAW_SCHEMA

DAY_PARTS = ("year", "month", "day")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Day folders that a task writes to at the same time; only rows of further days are sorted by day first.
OPEN_DAYS = 100


def raw_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw files at ``source`` (a folder or glob) read with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def ingest_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose file sinks write to many day folders at once.

    Otherwise each task sorts all its rows by day first, which spills once they outgrow its
    memory.  Sinks follow their session's settings as long as they run, and other writes of
    ``spark`` should keep theirs, hence a session apart.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(OPEN_FILES, OPEN_DAYS)
    return session


def _sink(df: DataFrame, path: str, checkpoint: str, partitions, available_now: bool):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy(*partitions))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                 checkpoint: str, available_now: bool = True):
    """Start the clean and quarantine sinks; returns the two streaming queries."""
    clean, bad = split_valid(raw_stream(ingest_session(spark), source))
    return (_sink(clean, clean_path, f"{checkpoint}/clean", DAY_PARTS, available_now),
            _sink(bad, quarantine_path, f"{checkpoint}/quarantine", DAY_PARTS, available_now))


def start_quarantine(spark: SparkSession, source: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = True):
    """Start only the quarantine sink."""
    _, bad = split_valid(raw_stream(ingest_session(spark), source))
    return _sink(bad, quarantine_path, f"{checkpoint}/quarantine", DAY_PARTS, available_now)
