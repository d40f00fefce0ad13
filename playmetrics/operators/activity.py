"""New-user and active-user counts (DNU, DAU, WAU, MAU)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.schema import DIMS


def count_users(detail: DataFrame, with_user_type: bool = True,
                count_column: str | None = None) -> DataFrame:
    """Users per report dimensions from a detail table (one row per user and period).

    Grouping treats NULL as a value.  ``count_column`` counts only rows where that
    column is not NULL (the historic DNU behaviour counts ``channel``).
    """
    keys = [*DIMS, "user_type"] if with_user_type else list(DIMS)
    measure = F.count(F.lit(1)) if count_column is None else F.count(F.col(count_column))
    return detail.groupBy(*keys).agg(measure.cast("long").alias("num"))


def dnu(install_detail: DataFrame, count_column: str | None = None) -> DataFrame:
    """Daily new users per install day and install-time dimensions."""
    return count_users(install_detail, with_user_type=False, count_column=count_column)


def active_users(period_detail: DataFrame) -> DataFrame:
    """DAU, WAU or MAU from the matching period detail table."""
    return count_users(period_detail, with_user_type=True)
