"""Day-N cohort retention.

A cohort is the set of users installing on one day with the same install-time
dimensions.  A user returns on horizon N when it has activity exactly N calendar
days after the install day.  Each user's activity is a bitmap with one bit a day,
cut into blocks of 64 days; an install row is joined to the one or two blocks that
its horizons reach and tests all horizons there.  No per-user pairs of days are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import add_days_key, key_to_date
from playmetrics.schema import DIMS, HORIZONS, USER


BLOCK = 64  # days in a bitmap, the bits of a long


def active_days(active_detail: DataFrame) -> DataFrame:
    """(udid, app_id, block, days): each user's activity days as bitmaps.

    Repeated days set the same bit, so the input need not be distinct, and rows combine before the shuffle.
    """
    day = F.unix_date(key_to_date("date"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(BLOCK)))
    return active_detail.groupBy(*USER, F.floor(day / BLOCK).alias("block")).agg(F.bit_or(bit).alias("days"))


def with_returns(install_detail: DataFrame, active_detail: DataFrame,
                 horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Install rows with ``returns``, the horizons on which their users were active.

    A row appears once for each bitmap that its horizons reach; ``first`` marks the one
    to count it by.  Plain equality on the user key: a NULL device or app never matches.
    """
    day = F.unix_date(key_to_date("date"))
    reached = [F.floor((day + int(n)) / BLOCK) for n in (min(horizons), max(horizons))]
    rows = install_detail.select(*USER, *[c for c in DIMS if c not in USER], day.alias("_day"),
                                 F.posexplode_outer(F.sequence(*reached)).alias("_nth", "block"))

    def active(n: Column) -> Column:
        bit = F.col("_day") + n - F.col("block") * BLOCK
        return bit.between(0, BLOCK - 1) & (
            F.call_function("shiftright", "days", bit.cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1)

    return (rows.join(active_days(active_detail), [*USER, "block"], "left")
            .withColumn("first", F.coalesce(F.col("_nth"), F.lit(0)) == 0)
            .withColumn("returns", F.array_compact(F.array(*[F.when(active(F.lit(int(n))), int(n)) for n in horizons])))
            .drop("_day", "_nth", "block", "days"))


def cohort_returners(install_detail: DataFrame, active_detail: DataFrame,
                     horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Installers active again exactly N days after installing, with install dimensions."""
    return (with_returns(install_detail, active_detail, horizons)
            .withColumn("horizon", F.explode("returns")).drop("first", "returns")
            .withColumn("return_date", add_days_key("date", F.col("horizon"))))


def retained_day_n(returners: DataFrame) -> DataFrame:
    """Returning users per cohort (install dimensions) and horizon."""
    return returners.groupBy(*DIMS, "horizon").agg(F.count(F.lit(1)).cast("long").alias("retained_num"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL matches NULL on every key; keeps one copy of each key."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = l.join(r, cond, how)
    rest_l = [c for c in left.columns if c not in keys]
    rest_r = [c for c in right.columns if c not in keys]
    if how in ("inner", "left", "left_outer"):
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, *[F.col(f"_l.{c}") for c in rest_l],
                         *[F.col(f"_r.{c}") for c in rest_r])


def cohort_counts(install_detail: DataFrame, active_detail: DataFrame,
                  horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per cohort: its size and the users that returned on each horizon (0 if none)."""
    return with_returns(install_detail, active_detail, horizons).groupBy(*DIMS).agg(
        F.count_if("first").alias("dnu"),
        *[F.count_if(F.array_contains("returns", int(n))).alias(f"retained_num_{n}") for n in horizons])


def retention_long(install_detail: DataFrame, active_detail: DataFrame,
                   horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Long retention: cohort dimensions, horizon, cohort size and retained users.

    Horizons without returners are left out.
    """
    return _stack(cohort_counts(install_detail, active_detail, horizons), horizons).where(F.col("retained_num") > 0)


def _stack(wide: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """One row per cohort and horizon from one column per horizon."""
    cells = F.array(*[F.struct(F.lit(int(n)).alias("horizon"), F.col(f"retained_num_{n}").alias("retained_num"))
                      for n in horizons])
    return wide.select(*DIMS, "dnu", F.inline(cells)).select(*DIMS, "horizon", "dnu", "retained_num")


def cohort_days_for(day_key: int, horizons: Sequence[int] = HORIZONS) -> list[int]:
    """Install days whose cohorts can return on ``day_key``."""
    from playmetrics.functions.daykeys import day_key as to_key, parse_day_key
    from datetime import timedelta
    d = parse_day_key(day_key)
    return [to_key(d - timedelta(days=int(n))) for n in horizons]


def retention_for_day(install_detail: DataFrame, active_detail: DataFrame, day_key: int,
                      horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """For activity day D, size and retained count of each earlier cohort returning on D.

    Only the nine cohort days and day D are read, so a daily run touches a fixed
    number of detail partitions whatever the length of the history.
    """
    days = cohort_days_for(day_key, horizons)
    inst = install_detail.where(F.col("date").isin(days))
    act = active_detail.where(F.col("date") == day_key)
    return retention_long(inst, act, horizons).where(
        add_days_key("date", F.col("horizon")) == F.lit(day_key))


def retention_wide(install_detail: DataFrame, active_detail: DataFrame,
                   horizons: Sequence[int] = HORIZONS, dense: bool = False,
                   as_of: int | Column | None = None) -> DataFrame:
    """One row per cohort: size and one retained-user column per horizon.

    ``dense=False``: cohorts with at least one returner; cells with no returner are NULL.
    ``dense=True``: every cohort dated on or before ``as_of``; reached horizons hold
    their count (0 allowed); horizons whose return day is after ``as_of`` are NULL.
    """
    wide = cohort_counts(install_detail, active_detail, horizons)
    names = [f"retained_num_{n}" for n in horizons]
    if dense:
        limit = as_of if isinstance(as_of, Column) else F.lit(as_of)
        out = wide.where(F.col("date") <= limit)
        for n, c in zip(horizons, names):
            reached = add_days_key("date", int(n)) <= limit
            out = out.withColumn(c, F.when(reached, F.col(c)))
        return out
    out = wide
    for c in names:
        out = out.withColumn(c, F.when(F.col(c) > 0, F.col(c)))
    return out.where(F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in names]) > 0)


def long_to_wide(long_df: DataFrame, horizons: Sequence[int] = HORIZONS,
                 order_col: str | None = None) -> DataFrame:
    """Pivot long retention (``horizon, dnu, retained_num``) to one row per cohort.

    With ``order_col`` (for example the run day), the latest value wins per cell
    and for ``dnu``: the result of applying the rows as upserts in that order.
    """
    def pick(value: Column) -> Column:
        if order_col is None:
            return F.max(value)
        return F.max_by(value, F.when(value.isNotNull(), F.col(order_col)))
    cells = [pick(F.when(F.col("horizon") == int(n), F.col("retained_num"))).cast("long")
             .alias(f"retained_num_{n}") for n in horizons]
    return long_df.groupBy(*DIMS).agg(pick(F.col("dnu")).cast("long").alias("dnu"), *cells)


def upsert_wide(store: DataFrame, source_long: DataFrame, horizons: Sequence[int] = HORIZONS,
                order_col: str | None = None) -> DataFrame:
    """Apply long retention rows to a stored wide table.

    A stored row whose seven dimensions equal a source cohort (NULL equals NULL) gets
    the source ``dnu`` and the source's horizon cells; other cells are kept.  Source
    cohorts absent from the store are inserted with only their cells set.  Stored
    rows not touched, including stored repeats, stay as they are.
    """
    names = [f"retained_num_{n}" for n in horizons]
    src = long_to_wide(source_long, horizons, order_col).select(
        *DIMS, *[F.col(c).alias(f"_src_{c}") for c in ["dnu", *names]],
        F.lit(True).alias("_src"))
    merged = null_safe_join(store.select(*DIMS, "dnu", *names), src, DIMS, "full_outer")
    return merged.select(
        *DIMS,
        *[F.coalesce(F.col(f"_src_{c}"), F.col(c)).cast("long").alias(c) for c in ["dnu", *names]])


def retention_rates(dense_wide: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per cohort and reached horizon with the retained share of the cohort."""
    return (_stack(dense_wide, horizons)
            .where(F.col("retained_num").isNotNull())
            .withColumn("rate", (F.col("retained_num") / F.col("dnu")).cast("double")))


def weekly_cohort_retention(install_detail: DataFrame, active_detail: DataFrame,
                            last_day: int | Column, weeks: int = 4,
                            by_channel: bool = False) -> DataFrame:
    """Per app and install week, cohort size and users active in each following week.

    Users are reduced to one row per (user, week) on both sides before the cohort is
    repeated for each week offset.  Every offset holds the whole cohort, so its size
    and its returners come from one aggregation.  With ``by_channel``, cohorts are split
    by the channel of the user's first install in the week; otherwise only the key
    columns of ``install_detail`` are used.
    """
    from playmetrics.functions.daykeys import week_start_key
    limit = last_day if isinstance(last_day, Column) else F.lit(last_day)
    known = F.col("udid").isNotNull() & F.col("app_id").isNotNull()
    per_week = lambda df, name: df.where(known).groupBy(*USER, week_start_key("date").alias(name))
    split = ["channel"] if by_channel else []
    cohort = per_week(install_detail, "cohort_week").agg(
        F.min("date").alias("_first"), *[F.min_by(c, "date").alias(c) for c in split])
    active = per_week(active_detail, "target_week").agg(F.lit(1).alias("_hit"))
    expanded = (cohort.withColumn("week_offset", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
                .withColumn("target_week", add_days_key("cohort_week", F.col("week_offset") * 7))
                .where(key_to_date("target_week") <= key_to_date(limit)))
    return (expanded.join(active, [*USER, "target_week"], "left")
            .groupBy("app_id", *split, "cohort_week", "week_offset")
            .agg(F.count(F.lit(1)).cast("long").alias("cohort_users"),
                 F.count("_hit").cast("long").alias("retained_users")))
