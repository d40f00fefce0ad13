"""Deterministic de-duplication.

``first_per`` keeps one row per key, chosen by an explicit total order
(ascending, NULLs last).  It is planned as ``row_number() = 1``, which Spark
turns into a partial ``WindowGroupLimit`` before the shuffle and a final one
after it: every map task ships at most one row per key, so a hot key (one
device id may carry a tenth of all rows) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import month_start_key, week_start_key
from playmetrics.schema import (ACTIVE_TIEBREAK, ACTIVITY, INSTALL, INSTALL_TIEBREAK,
                                NORMALIZED_COLUMNS, USER)


def first_per(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL is a value): the first by ``order``, ascending, NULLs last."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def install_events(events: DataFrame) -> DataFrame:
    """Normalised rows whose action is exactly ``install``."""
    return events.where(F.col("action_type") == INSTALL)


def activity_events(events: DataFrame) -> DataFrame:
    """Normalised rows whose action is exactly ``install`` or ``active``."""
    return events.where(F.col("action_type").isin(*ACTIVITY))


def install_detail(events: DataFrame) -> DataFrame:
    """One install row per user and day: the earliest, ties broken deterministically."""
    return first_per(install_events(events), (*USER, "date"), ("timestamp", *INSTALL_TIEBREAK))


def active_detail(events: DataFrame) -> DataFrame:
    """One activity row per user and day: the earliest, ties broken deterministically."""
    return first_per(activity_events(events), (*USER, "date"), ("timestamp", *ACTIVE_TIEBREAK))


def detail_candidates(events: DataFrame) -> DataFrame:
    """The earliest install row and the earliest active row of each user and day.

    The install rows among them are the install detail, and ``active_detail`` of them is that of all events.
    """
    return first_per(activity_events(events), (*USER, "date", "action_type"), ("timestamp", *ACTIVE_TIEBREAK))


def rekey_period(detail: DataFrame, period: str) -> DataFrame:
    """Replace ``date`` by its week's Monday (``week``) or month's first day (``month``)."""
    if period == "week":
        key = week_start_key("date")
    elif period == "month":
        key = month_start_key("date")
    else:
        raise ValueError("period must be 'week' or 'month'")
    return detail.withColumn("date", key)


def active_detail_period(daily_detail: DataFrame, period: str) -> DataFrame:
    """One activity row per user and calendar week or month, from daily active detail.

    The same order as the daily detail is used, so the representative of a week
    is the earliest representative among its days.
    """
    rekeyed = rekey_period(daily_detail, period)
    return first_per(rekeyed, (*USER, "date"), ("timestamp", *ACTIVE_TIEBREAK)).select(
        *NORMALIZED_COLUMNS)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (NULL equals NULL)."""
    return df.distinct()


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, equal only for rows equal in every column (NULL equals NULL).

    Each value stands with its column's number and its length; NULLs are left out.
    """
    values = [F.concat(F.lit(f"{i}:"), F.octet_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string"))
              for i, c in enumerate(columns)]
    return F.unhex(F.sha2(F.concat_ws("", *values), 256)).alias("row_digest")


def dedup_by_columns(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``, chosen by ``order`` ascending, NULLs last."""
    return first_per(df, keys, order)
