"""Derived tables over a warehouse folder, built lazily as DataFrame plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import filing_key
from playmetrics.operators import activity, dedup
from playmetrics.operators.normalize import normalize_events
from playmetrics.sources.tables import read_table


class Warehouse:
    """The raw tables of one warehouse folder and the detail tables derived from them.

    Every property is a lazy plan; nothing runs until an action.  Detail tables
    are derived with the same deterministic attribution everywhere, so weekly and
    monthly detail built here equal those rebuilt from stored daily detail.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("game_events")

    @cached_property
    def events(self) -> DataFrame:
        return normalize_events(self.raw)

    @cached_property
    def install_detail(self) -> DataFrame:
        return dedup.install_detail(self.events)

    @cached_property
    def active_detail(self) -> DataFrame:
        return dedup.active_detail(self.events)

    @cached_property
    def active_keys(self) -> DataFrame:
        """(udid, app_id, date) of each user's activity days.

        Equal to the keys of ``active_detail`` but built with a hash aggregate that
        combines map-side, without sorting full rows to pick representatives; joins
        that only test activity (retention) use this.
        """
        return dedup.activity_events(self.events).select("udid", "app_id", "date").distinct()

    @cached_property
    def install_keys(self) -> DataFrame:
        """(udid, app_id, date) of each user's install days, the keys of ``install_detail``."""
        return dedup.install_events(self.events).select("udid", "app_id", "date").distinct()

    def active_detail_period(self, period: str) -> DataFrame:
        if period == "day":
            return self.active_detail
        return dedup.active_detail_period(self.active_detail, period)

    @cached_property
    def dnu(self) -> DataFrame:
        return activity.dnu(self.install_detail)

    def active_users(self, period: str) -> DataFrame:
        return activity.active_users(self.active_detail_period(period))

    def last_filing_day(self):
        """Latest filing day key as a scalar subquery column (stays inside the plan)."""
        return self.raw.select(F.max(filing_key())).scalar()
