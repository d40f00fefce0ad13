"""Raw events to the normalised 14-column event schema, and row validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import epoch_ms_to_local_date, date_to_key, filing_key
from playmetrics.schema import NORMALIZED_SCHEMA, REQUIRED_RAW_COLUMNS


def require_columns(raw: DataFrame, columns=REQUIRED_RAW_COLUMNS) -> None:
    """Fail fast, naming the columns, when raw input lacks a required column."""
    present = {c.lower() for c in raw.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"raw events lack required columns: {', '.join(missing)}")


def normalize_events(raw: DataFrame, date_from: str = "filing", zone: str = "+08:00") -> DataFrame:
    """Project raw events onto the normalised schema.

    Text passes through unchanged; ``group_id`` NULL becomes 0; ``custom_dot_event``
    is emptied.  ``date`` is the filing directory's day (``date_from='filing'``) or,
    for logs without day directories, the reporting-zone day of ``timestamp``
    (``date_from='event'``).
    """
    require_columns(raw)
    if date_from == "filing":
        day = filing_key()
    elif date_from == "event":
        day = date_to_key(epoch_ms_to_local_date("timestamp", zone))
    else:
        raise ValueError("date_from must be 'filing' or 'event'")
    cols: dict[str, Column] = {
        "udid": F.col("udid"),
        "channel": F.col("channel"),
        "app_id": F.col("appId"),
        "timestamp": F.col("timestamp"),
        "device_type": F.col("deviceType"),
        "action_type": F.col("actionType"),
        "version": F.col("version"),
        "country": F.col("country"),
        "group_id": F.coalesce(F.col("groupId").cast("long"), F.lit(0).cast("long")),
        "user_type": F.col("userType"),
        "level": F.col("level"),
        "custom_dot_event": F.lit(""),
        "scene_id": F.col("sceneId"),
        "date": day,
    }
    return raw.select([cols[f.name].cast(f.dataType).alias(f.name) for f in NORMALIZED_SCHEMA.fields])


# Validation checks in the order they are applied; the first failing one names the row.
QUARANTINE_CHECKS = (
    ("udid", "null_udid"),
    ("appId", "null_app"),
    ("actionType", "null_action"),
    ("timestamp", "null_timestamp"),
)


def quarantine_reason() -> Column:
    """NULL for usable rows, else the first failing check's name."""
    expr = None
    for col, reason in QUARANTINE_CHECKS:
        expr = (F.when(F.col(col).isNull(), F.lit(reason)) if expr is None
                else expr.when(F.col(col).isNull(), F.lit(reason)))
    return expr


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean rows, quarantined rows with ``reason``)."""
    tagged = raw.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "udid", "appId", "actionType", "timestamp", "year", "month", "day", "reason")
    return clean, bad
