"""The daily report job, backfills and corrective re-runs.

Stores:

* install and active detail: one row per user and day;
* reports: one long table (``report`` = dnu, dau, wau, mau, retention), of which a
  run replaces exactly the periods it recomputed;
* retention: the wide table, one row per cohort.

All are kept by day, and a write changes only the days it concerns, all at once.

Every write replaces its period, so re-running a day or range leaves the stores
as one run would.  Days are handled as sets: a backfill reads all the filing days
it needs once and computes every report in one pass.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.daykeys import (add_days_key, day_key, day_runs, days_between, month_first,
                                           month_last, parse_day_key, week_monday)
from playmetrics.operators import activity, dedup, retention
from playmetrics.operators.normalize import normalize_events
from playmetrics.schema import HORIZONS, NORMALIZED_SCHEMA, REPORT_SCHEMA, WIDE_RETENTION_SCHEMA
from playmetrics.sources import files
from playmetrics.sources.day_table import DayTable
from playmetrics.sources.report_store import ParquetReportStore
from playmetrics.sources.tables import read_raw_days
from playmetrics.sources.workspace import job_folder

log = logging.getLogger("playmetrics")

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
WIDE_COLUMNS = [f.name for f in WIDE_RETENTION_SCHEMA.fields]

Run = tuple[date, date]  # first and last of some consecutive days


@dataclass
class Stores:
    install: DayTable
    active: DayTable
    reports: ParquetReportStore
    retention: DayTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str, retention_seed: str | None = None) -> "Stores":
        folder = folder.rstrip("/")
        return cls(
            install=DayTable(spark, f"{folder}/install_detail", NORMALIZED_SCHEMA),
            active=DayTable(spark, f"{folder}/active_detail", NORMALIZED_SCHEMA),
            reports=ParquetReportStore(DayTable(spark, f"{folder}/reports", REPORT_SCHEMA)),
            retention=DayTable(spark, f"{folder}/retention", WIDE_RETENTION_SCHEMA, seed=retention_seed),
        )


# --- building blocks ---------------------------------------------------------

def _to_long(report: str, df: DataFrame) -> DataFrame:
    cols = {f.name: F.lit(None).cast(f.dataType) for f in REPORT_SCHEMA.fields}
    cols["report"] = F.lit(report)
    for c in df.columns:
        if c in cols:
            cols[c] = F.col(c).cast(REPORT_SCHEMA[c].dataType)
    if report == "retention":
        cols["num"] = F.col("retained_num").cast("long")
    return df.select(*[cols[c].alias(c) for c in REPORT_COLUMNS])


def _period_filter(report: str, first: date, last: date) -> Column:
    """Rows of ``report`` whose period key lies in ``[first, last]``."""
    lo, hi = day_key(first), day_key(last)
    if report == "retention":
        ret_day = add_days_key("date", F.col("horizon"))
        return (F.col("report") == report) & ret_day.between(lo, hi)
    return (F.col("report") == report) & F.col("date").between(lo, hi)


def _in_runs(key: Column, runs: list[Run]) -> Column:
    """Whether a day key lies in one of ``runs``."""
    return reduce(or_, (key.between(day_key(a), day_key(b)) for a, b in runs))


def _reports(install: DataFrame, active: DataFrame, days: list[Run], week_days: list[Run], month_days: list[Run],
             cohort_days: list[Run] | None = None) -> DataFrame:
    """Long rows: dnu and dau dated in ``days``, wau over ``week_days``, mau over
    ``month_days``, retention returning in ``days`` (plus whole cohorts installed
    in ``cohort_days`` when given)."""
    day = F.col("date")
    dnu = activity.dnu(install.where(_in_runs(day, days)))
    dau = activity.active_users(active.where(_in_runs(day, days)))
    wau = activity.active_users(dedup.active_detail_period(active.where(_in_runs(day, week_days)), "week"))
    mau = activity.active_users(dedup.active_detail_period(active.where(_in_runs(day, month_days)), "month"))
    ret = retention.retention_long(install, active)
    keep = _in_runs(add_days_key("date", F.col("horizon")), days)
    if cohort_days is not None:
        keep = keep | _in_runs(day, cohort_days)
    return (_to_long("dnu", dnu).unionByName(_to_long("dau", dau))
            .unionByName(_to_long("wau", wau)).unionByName(_to_long("mau", mau))
            .unionByName(_to_long("retention", ret.where(keep))))


def cohorts_returning(first: date, last: date) -> list[int]:
    """Install days of the cohorts of which a horizon ends in ``[first, last]``."""
    return sorted({day_key(d - timedelta(days=n)) for d in days_between(first, last) for n in HORIZONS})


def _build_detail(spark: SparkSession, raw_path: str, days: list[date], install: DayTable, active: DayTable) -> None:
    """Replace the detail of the given filing days by what the log holds now.

    The log is read once: the rows that either table may take are picked together and kept on the
    executors until both are written (a lost executor's share is picked again).
    """
    events = normalize_events(read_raw_days(spark, raw_path, days))
    picked = dedup.detail_candidates(events).persist(StorageLevel.MEMORY_AND_DISK)
    keys = [day_key(x) for x in days]
    try:
        install.replace(dedup.install_events(picked), keys)
        active.replace(dedup.active_detail(picked), keys)
    finally:
        picked.unpersist()


def _any_of(periods) -> Column:
    return reduce(or_, (_period_filter(*p) for p in periods))


def _period_days(periods) -> set[int]:
    """Days under which rows of the given report periods are stored."""
    days = set()
    for report, a, b in periods:
        days.update(cohorts_returning(a, b) if report == "retention" else map(day_key, days_between(a, b)))
    return days


def _published(stores: Stores, version: int, periods) -> DataFrame:
    return stores.reports.table.read(_period_days(periods), version).where(_any_of(periods))


def _publish(stores: Stores, rows: DataFrame, periods) -> int:
    return stores.reports.replace_where(_any_of(periods), rows, _period_days(periods))


def _returning_in(days: list[Run]):
    """Predicate for the retention cells whose return day lies in ``days``."""
    return lambda cohort_day, n: _in_runs(add_days_key(cohort_day, n), days)


def _merge_retention(stores: Stores, long_rows: DataFrame, cohorts: list[int], clear) -> int:
    """Upsert retention cells of cohorts installed on the given days.

    Cells that ``clear`` (a predicate over ``date`` and ``horizon``) selects are emptied first and rows that this leaves
    without any cell are dropped, so cells that no longer have returners disappear.
    Rows that had no cell before stay."""
    current = stores.retention.read(cohorts)
    src = long_rows.where(F.col("report") == "retention").select(
        *[c for c in WIDE_COLUMNS if not c.startswith("retained_num_")],
        "horizon", F.col("num").alias("retained_num"))
    cells = [F.col(f"retained_num_{n}") for n in HORIZONS]
    current = current.withColumn("_had_cells", F.coalesce(*cells).isNotNull())
    for n in HORIZONS:
        c = f"retained_num_{n}"
        current = current.withColumn(c, F.when(clear(F.col("date"), F.lit(n)), None).otherwise(F.col(c)))
    current = current.where(F.coalesce(*cells).isNotNull() | ~F.col("_had_cells")).drop("_had_cells")
    return stores.retention.replace(retention.upsert_wide(current, src), cohorts).version


# --- jobs ----------------------------------------------------------------------

def run_day(spark: SparkSession, raw_path: str, stores: Stores, day: int) -> DataFrame:
    """The daily job for filing day ``day``.

    Reads day ``day``'s directory (and any earlier day of the week, month or
    30-day cohort window that the stores lack), replaces that day's detail
    partitions, recomputes the day's DNU and DAU, the week's WAU and the month's
    MAU over filing days up to ``day``, and the retention of the nine cohorts
    returning on ``day``; publishes them and returns the published rows.
    """
    started = time.monotonic()
    d = parse_day_key(day)
    monday, first = week_monday(d), month_first(d)
    lo = min(monday, first, d - timedelta(days=max(HORIZONS)))
    needed = days_between(lo, d)
    have = stores.install.days() & stores.active.days()
    build = [x for x in needed if day_key(x) not in have or x == d]
    _build_detail(spark, raw_path, build, stores.install, stores.active)

    keys = [day_key(x) for x in needed]
    install, active = stores.install.read(keys), stores.active.read(keys)
    rows = _reports(install, active, [(d, d)], [(monday, d)], [(first, d)])
    periods = [("dnu", d, d), ("dau", d, d), ("wau", monday, monday), ("mau", first, first),
               ("retention", d, d)]
    version = _publish(stores, rows, periods)
    _merge_retention(stores, _published(stores, version, [("retention", d, d)]), cohorts_returning(d, d),
                     clear=_returning_in([(d, d)]))
    log.info("daily run %s finished in %.1f s", day, time.monotonic() - started)
    return _published(stores, version, periods)


def _ledger_step(spark: SparkSession, ledger: str | None, step: str, action):
    """Run ``action`` once per ledger: its result (a JSON value) is recorded after
    success and returned without re-running on later attempts."""
    if ledger is None:
        return action()
    marker = f"{ledger}/{step}.done"
    if files.exists(spark, marker):
        return json.loads(files.read_text(spark, marker))
    value = action()
    files.publish_text(spark, marker, json.dumps(value))
    return value


def open_ledger(spark: SparkSession, home: str) -> str:
    """The ledger of the unfinished run under ``home``, or a new one if there is none."""
    runs = sorted(n for n in files.list_names(spark, home) if n.startswith("run-"))
    if runs and not files.exists(spark, f"{home}/{runs[-1]}/finished"):
        return f"{home}/{runs[-1]}"
    return f"{home}/run-{len(runs) + 1:06d}"


def finish_ledger(spark: SparkSession, ledger: str) -> None:
    files.publish_text(spark, f"{ledger}/finished", "")


def backfill(spark: SparkSession, raw_path: str, stores: Stores, first: date, last: date,
             ledger: str | None = None, periods_up_to_last: bool = False, days_per_step: int = 31) -> DataFrame:
    """Compute every report for filing days ``first`` .. ``last`` in one pass, as ``backfill_days`` does.

    ``periods_up_to_last`` counts weeks and months only over filing days up to ``last``, as a
    day-by-day run ending on ``last`` would leave them.
    """
    return backfill_days(spark, raw_path, stores, days_between(first, last), ledger=ledger,
                         up_to=last if periods_up_to_last else None, days_per_step=days_per_step)


def backfill_days(spark: SparkSession, raw_path: str, stores: Stores, days: Iterable[date],
                  ledger: str | None = None, up_to: date | None = None, days_per_step: int = 31) -> DataFrame:
    """Compute every report for a set of filing days, which may have gaps, in one pass.

    Reads each needed filing day once: ``days``, the cohort days before them and the whole
    weeks and months they touch.  The detail of ``days`` goes straight to its store, that of
    the days around them to a table in ``ledger`` (or a fresh folder), about
    ``days_per_step`` days at a time.  With ``ledger``, each step records its completion, so a restarted run redoes
    only unfinished steps and every store ends as after one uninterrupted run.  Weeks and
    months are counted over filing days up to ``up_to``, if given.
    """
    work = ledger or job_folder(spark, "backfill")
    days = sorted(set(days))
    weeks = {monday + timedelta(days=i) for monday in map(week_monday, days) for i in range(7)}
    months = {d for first in set(map(month_first, days)) for d in days_between(first, month_last(first))}
    if up_to is not None:
        weeks, months = ({d for d in period if d <= up_to} for period in (weeks, months))
    cohorts = {d - timedelta(days=n) for d in days for n in HORIZONS}
    around = sorted((weeks | months | cohorts) - set(days))

    near_install = DayTable(spark, f"{work}/install_detail", NORMALIZED_SCHEMA)
    near_active = DayTable(spark, f"{work}/active_detail", NORMALIZED_SCHEMA)
    for wanted, tables in ((days, (stores.install, stores.active)), (around, (near_install, near_active))):
        steps = max(round(len(wanted) / days_per_step), 1)
        for i in range(steps):
            group = wanted[i * len(wanted) // steps:(i + 1) * len(wanted) // steps]
            if not group:
                continue

            def build():
                _build_detail(spark, raw_path, group, *tables)
                return True

            _ledger_step(spark, ledger, f"detail-{day_key(group[0])}-{day_key(group[-1])}", build)

    inside = [day_key(x) for x in days]
    install = stores.install.read(inside).unionByName(near_install.read())
    active = stores.active.read(inside).unionByName(near_active.read())
    runs, week_runs, month_runs = day_runs(days), day_runs(weeks), day_runs(months)
    rows = _reports(install, active, runs, week_runs, month_runs)
    returning = [("retention", a, b) for a, b in runs]
    periods = [*((report, a, b) for report in ("dnu", "dau") for a, b in runs),
               *(("wau", week_monday(a), week_monday(b)) for a, b in week_runs),
               *(("mau", month_first(a), month_first(b)) for a, b in month_runs), *returning]
    version = _ledger_step(spark, ledger, "reports", lambda: _publish(stores, rows, periods))
    _ledger_step(spark, ledger, "retention", lambda: _merge_retention(
        stores, _published(stores, version, returning), sorted(map(day_key, cohorts)), clear=_returning_in(runs)))
    return _published(stores, version, periods)


def rerun_day(spark: SparkSession, raw_path: str, stores: Stores, day: int) -> DataFrame:
    """Re-run one filing day after late rows arrived, refreshing all it affects.

    Replaces the day's detail partitions (emptying them if the day now has no
    rows), its DNU and DAU, its whole week's WAU and month's MAU, the retention of
    the cohorts returning on the day and of the day's own cohort; retention cells
    touching the day are cleared before the new values are merged.
    """
    d = parse_day_key(day)
    monday, first = week_monday(d), month_first(d)
    sunday, end = monday + timedelta(days=6), month_last(d)
    lo = min(monday, first, d - timedelta(days=max(HORIZONS)))
    hi = max(sunday, end, d + timedelta(days=max(HORIZONS)))
    needed = days_between(lo, hi)
    have = stores.install.days() & stores.active.days()
    build = [x for x in needed if day_key(x) not in have or x == d]
    _build_detail(spark, raw_path, build, stores.install, stores.active)

    keys = [day_key(x) for x in needed]
    install, active = stores.install.read(keys), stores.active.read(keys)
    rows = _reports(install, active, [(d, d)], [(monday, sunday)], [(first, end)], cohort_days=[(d, d)])
    k = day_key(d)
    periods = [("dnu", d, d), ("dau", d, d), ("wau", monday, monday), ("mau", first, first),
               ("retention", d, d)]
    drop = _any_of(periods) | ((F.col("report") == "retention") & (F.col("date") == k))
    days = _period_days(periods)
    version = stores.reports.replace_where(drop, rows, days)
    published = stores.reports.table.read(days, version).where(drop)
    touches = lambda date_col, n: (date_col == k) | (add_days_key(date_col, n) == k)
    _merge_retention(stores, published.where(F.col("report") == "retention"),
                     [k, *cohorts_returning(d, d)], clear=touches)
    return published
