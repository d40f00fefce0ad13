"""Detail tables and reports kept current by micro-batches.

Each micro-batch adds only its own rows to the day tables with ``foreachBatch``.
Which of a user's rows stands for a day is chosen when the detail is read, so the
result does not depend on the order in which rows arrive, and a batch replayed after a
failure changes nothing.  A day that many batches have added to is rewritten as one
part now and then, so that reading it stays cheap.  Reports are recomputed only for the
days (or cohorts) a batch affects, so each batch touches a bounded number of days
however late its rows are.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmetrics.functions.daykeys import day_key, parse_day_key
from playmetrics.operators import activity, dedup, retention
from playmetrics.operators.normalize import normalize_events
from playmetrics.schema import ACTIVE_REPORT_SCHEMA, HORIZONS, NORMALIZED_SCHEMA, WIDE_RETENTION_SCHEMA
from playmetrics.sources.day_table import DayTable
from playmetrics.streaming.ingest import raw_stream

DNU_SCHEMA = T.StructType([f for f in ACTIVE_REPORT_SCHEMA.fields if f.name != "user_type"])


class IncrementalStores:
    """Install / active detail plus DNU, DAU and wide retention, kept by day.

    Detail days of ``compact_at`` parts are rewritten as one.
    """

    def __init__(self, spark: SparkSession, folder: str, outputs=("dnu", "dau", "retention"), compact_at: int = 16):
        folder = folder.rstrip("/")
        self.spark = spark
        self.outputs = set(outputs)
        self.compact_at = compact_at
        self.install = DayTable(spark, f"{folder}/install_detail", NORMALIZED_SCHEMA)
        self.active = DayTable(spark, f"{folder}/active_detail", NORMALIZED_SCHEMA)
        self.dnu = DayTable(spark, f"{folder}/dnu", DNU_SCHEMA)
        self.dau = DayTable(spark, f"{folder}/dau", ACTIVE_REPORT_SCHEMA)
        self.retention = DayTable(spark, f"{folder}/retention", WIDE_RETENTION_SCHEMA)

    def install_detail(self, days: Iterable[int] | None = None) -> DataFrame:
        """One install row per user and day."""
        return dedup.install_detail(self.install.read(days))

    def active_detail(self, days: Iterable[int] | None = None) -> DataFrame:
        """One activity row per user and day."""
        return dedup.active_detail(self.active.read(days))

    def _add(self, table: DayTable, rows: DataFrame, choose) -> list[int]:
        days = table.append(rows).days
        crowded = table.days(self.compact_at)
        if crowded:
            table.replace(choose(table.read(crowded)), crowded)
        return days

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Rows lacking a device or app still form a user (NULL is a value), as in batch detail.
        events = normalize_events(batch)
        inst_days = self._add(self.install, dedup.install_detail(events), dedup.install_detail)
        act_days = (self._add(self.active, dedup.active_detail(events), dedup.active_detail)
                    if self.outputs & {"dau", "retention"} else [])
        if "dnu" in self.outputs and inst_days:
            self.dnu.replace(activity.dnu(self.install_detail(inst_days)), inst_days)
        if "dau" in self.outputs and act_days:
            self.dau.replace(activity.active_users(self.active_detail(act_days)), act_days)
        if "retention" in self.outputs:
            self._refresh_retention(inst_days, act_days)

    def _refresh_retention(self, inst_days: list[int], act_days: list[int]) -> None:
        """Recompute the wide rows of every cohort a batch can have changed.

        A new install changes its own cohort; new activity on day A changes the
        cohorts of A - N for each horizon.  Only install detail within the
        longest horizon before the activity days, and activity within it after the
        cohort days, is read.
        """
        cohorts = set(inst_days)
        for a in act_days:
            d = parse_day_key(a)
            cohorts.update(day_key(d - timedelta(days=n)) for n in HORIZONS)
        if not cohorts:
            return
        cohort_list = sorted(cohorts)
        returns = sorted({day_key(parse_day_key(c) + timedelta(days=n)) for c in cohort_list for n in HORIZONS})
        wide = retention.retention_wide(self.install_detail(cohort_list), self.active_detail(returns))
        self.retention.replace(wide, cohort_list)


def run_incremental(spark: SparkSession, source: str, stores: IncrementalStores, checkpoint: str,
                    available_now: bool = True, files_per_trigger: int | None = None):
    """Start the stream that feeds ``stores``; returns the streaming query."""
    writer = (raw_stream(spark, source, files_per_trigger).writeStream
              .foreachBatch(stores.apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
