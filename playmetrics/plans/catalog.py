"""Named queries over a warehouse folder.

Each function takes ``(spark, root)``, where ``root`` holds the input tables as
``<root>/<name>.parquet``, and returns a lazy DataFrame.  Queries that write
(detail partitions, report stores, raw day folders) do so under a fresh folder
inside the session's shared checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import activity, dedup, engagement, retention
from playmetrics.plans.warehouse import Warehouse
from playmetrics.schema import DIMS, HORIZONS, NORMALIZED_COLUMNS, NORMALIZED_SCHEMA, WIDE_RETENTION_SCHEMA

WIDE_COLUMNS = [f.name for f in WIDE_RETENTION_SCHEMA.fields]


# --- normalised events and detail tables ---------------------------------

def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events in the 14-column normalised schema, keyed by filing day."""
    return Warehouse(spark, root).events


def install_detail(spark: SparkSession, root: str) -> DataFrame:
    """One install row per user and filing day, written as a date-partitioned table."""
    from playmetrics.sources.day_table import DayTable
    from playmetrics.sources.workspace import job_folder
    wh = Warehouse(spark, root)
    table = DayTable(spark, job_folder(spark, "install_detail"), NORMALIZED_SCHEMA)
    table.replace(wh.install_detail)
    return table.read()


def active_detail(spark: SparkSession, root: str) -> DataFrame:
    """One activity row per user and filing day, written as a date-partitioned table."""
    from playmetrics.sources.day_table import DayTable
    from playmetrics.sources.workspace import job_folder
    wh = Warehouse(spark, root)
    table = DayTable(spark, job_folder(spark, "active_detail"), NORMALIZED_SCHEMA)
    table.replace(wh.active_detail)
    return table.read()


def active_detail_weekly(spark: SparkSession, root: str) -> DataFrame:
    """One activity row per user and Monday-to-Sunday week, keyed by the Monday."""
    return Warehouse(spark, root).active_detail_period("week")


def active_detail_monthly(spark: SparkSession, root: str) -> DataFrame:
    """One activity row per user and calendar month, keyed by the first day."""
    return Warehouse(spark, root).active_detail_period("month")


# --- user counts ---------------------------------------------------------

def dnu(spark: SparkSession, root: str) -> DataFrame:
    """Daily new users per install day and install-time dimensions."""
    return Warehouse(spark, root).dnu


def dnu_channel_count(spark: SparkSession, root: str) -> DataFrame:
    """Daily new users counting non-NULL channels, as the historic live job did."""
    return activity.dnu(Warehouse(spark, root).install_detail, count_column="channel")


def dau(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users per filing day, dimensions and user type."""
    return Warehouse(spark, root).active_users("day")


def wau(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active users per calendar week (keyed by Monday)."""
    return Warehouse(spark, root).active_users("week")


def mau(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active users per calendar month (keyed by the first day)."""
    return Warehouse(spark, root).active_users("month")


# --- retention -------------------------------------------------------------

def cohort_returners(spark: SparkSession, root: str) -> DataFrame:
    """Installers active again exactly N days after installing."""
    wh = Warehouse(spark, root)
    return retention.cohort_returners(wh.install_detail, wh.active_keys).select(
        "udid", "app_id", "date", "horizon", "return_date")


def retained_day_n(spark: SparkSession, root: str) -> DataFrame:
    """Returning users per cohort and horizon, by install-row dimensions."""
    wh = Warehouse(spark, root)
    return retention.retained_day_n(retention.cohort_returners(wh.install_detail, wh.active_keys))


def attach_cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """Retained counts with their cohort size, dimensions matched NULL-safely."""
    wh = Warehouse(spark, root)
    return retention.retention_long(wh.install_detail, wh.active_keys)


def retention_for_day(spark: SparkSession, root: str, day: int = 20260401) -> DataFrame:
    """The nine earlier cohorts' sizes and returners on one activity day."""
    wh = Warehouse(spark, root)
    return retention.retention_for_day(wh.install_detail, wh.active_keys, day)


def retention_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per cohort with a returner: size and nine retained-user columns."""
    wh = Warehouse(spark, root)
    return retention.retention_wide(wh.install_detail, wh.active_keys).select(*WIDE_COLUMNS)


def retention_wide_dense(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Every cohort up to ``as_of`` with zeros for reached horizons, NULL for unreached."""
    wh = Warehouse(spark, root)
    limit = wh.last_filing_day() if as_of is None else as_of
    return retention.retention_wide(wh.install_detail, wh.active_keys, dense=True,
                                    as_of=limit).select(*WIDE_COLUMNS)


def retention_rates(spark: SparkSession, root: str) -> DataFrame:
    """Retention rate per cohort and reached horizon."""
    return retention.retention_rates(retention_wide_dense(spark, root))


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per app and install week, cohort size and users active in the next four weeks."""
    wh = Warehouse(spark, root)
    return retention.weekly_cohort_retention(wh.install_keys, wh.active_keys, wh.last_filing_day())


def weekly_cohort_retention_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohort retention split by the channel through which users installed."""
    wh = Warehouse(spark, root)
    return retention.weekly_cohort_retention(wh.install_detail, wh.active_keys, wh.last_filing_day(),
                                             by_channel=True)


def retention_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Day-N retention where the days are those on which events happened, not were filed."""
    from playmetrics.operators.audits import date_by_event_time
    events = date_by_event_time(Warehouse(spark, root).events, REPORTING_ZONE)
    active = dedup.activity_events(events).select("udid", "app_id", "date").distinct()
    return retention.retention_long(dedup.install_detail(events), active)


def retention_daily_fold(spark: SparkSession, root: str) -> DataFrame:
    """Wide retention built by applying each filing day's upsert in day order.

    The per-day sources are stacked with their run day and applied as one batched
    upsert in which the latest run day wins each cell, which is what applying them
    one at a time in ascending order produces.
    """
    from playmetrics.functions.daykeys import add_days_key, filing_key
    wh = Warehouse(spark, root)
    days = wh.raw.select(filing_key().alias("run_day")).distinct()
    long_df = retention.retention_long(wh.install_detail, wh.active_keys)
    sources = long_df.withColumn("run_day", add_days_key("date", F.col("horizon"))).join(
        days, "run_day", "left_semi")
    empty = spark.createDataFrame([], WIDE_RETENTION_SCHEMA)
    return retention.upsert_wide(empty, sources, order_col="run_day").select(*WIDE_COLUMNS)


# --- audits and summaries ----------------------------------------------------

REPORTING_ZONE = "+08:00"


def _filing_days(wh: Warehouse) -> DataFrame:
    from playmetrics.functions.daykeys import filing_key
    return wh.raw.select(filing_key().alias("date")).distinct()


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per filing day by how many days late (or early) they were filed."""
    from playmetrics.operators.audits import late_event_audit as audit
    return audit(Warehouse(spark, root).raw, REPORTING_ZONE)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and distinct rows per filing day."""
    from playmetrics.operators.audits import row_counts as counts
    return counts(Warehouse(spark, root).raw)


def app_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per app and filing day: raw events, new users, active users, new-user share."""
    from playmetrics.operators.audits import app_daily_summary as summary
    wh = Warehouse(spark, root)
    return summary(wh.raw, wh.events)


def version_adoption_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per app and day, active users on each version and their share."""
    from playmetrics.operators.audits import version_adoption
    return version_adoption(Warehouse(spark, root).active_detail)


def dau_mau_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Daily over month-to-date active users per app and day."""
    from playmetrics.operators.audits import dau_mau_ratio as ratio
    return ratio(Warehouse(spark, root).active_keys)


def reinstall_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per app: installers, re-installers and user install days."""
    from playmetrics.operators.audits import reinstall_counts as counts
    return counts(Warehouse(spark, root).install_keys)


def first_install_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per app and channel, users whose first install came through that channel."""
    from playmetrics.operators.audits import first_install_attribution as attribution
    return attribution(Warehouse(spark, root).install_detail)


def dau_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users keyed by the event's reporting-zone day."""
    from playmetrics.operators.audits import dau_by_event_time as by_event
    return by_event(Warehouse(spark, root).events, REPORTING_ZONE)


def approx_dau(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct active users per app and day."""
    from playmetrics.operators.audits import approx_active_users
    return approx_active_users(Warehouse(spark, root).events, "day")


def approx_wau(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct active users per app and calendar week."""
    from playmetrics.operators.audits import approx_active_users
    return approx_active_users(Warehouse(spark, root).events, "week")


def approx_mau(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct active users per app and calendar month."""
    from playmetrics.operators.audits import approx_active_users
    return approx_active_users(Warehouse(spark, root).events, "month")


# --- play, purchases and growth ----------------------------------------------

def play_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, players and play time per app and day."""
    return engagement.play_time_daily(Warehouse(spark, root).raw, REPORTING_ZONE)


def purchase_daily(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, payers and revenue per app, day and currency."""
    return engagement.purchase_daily(Warehouse(spark, root).raw)


def level_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per app and level, how many players tried and passed it and how often it was failed."""
    return engagement.level_difficulty(Warehouse(spark, root).raw)


def custom_event_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per app and day, how often each custom event fired and how many users it reached."""
    return engagement.custom_event_daily(Warehouse(spark, root).raw)


def user_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """One row per user for segmentation and churn analysis."""
    wh = Warehouse(spark, root)
    return engagement.user_lifetimes(wh.active_detail, wh.install_keys)


def weekly_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Each app's weekly change in active users by new, retained, returned and lost users."""
    wh = Warehouse(spark, root)
    return engagement.weekly_growth(wh.events, _filing_days(wh))


# --- calendar and time columns ---------------------------------------------

def week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each filing day's Monday-to-Sunday week bounds as keys and epoch ms."""
    from playmetrics.operators.timecols import week_bounds as bounds
    return bounds(_filing_days(Warehouse(spark, root)), REPORTING_ZONE)


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each filing day's month bounds as keys, display times and epoch ms."""
    from playmetrics.operators.timecols import month_bounds as bounds
    return bounds(_filing_days(Warehouse(spark, root)), REPORTING_ZONE)


def lookback_days(spark: SparkSession, root: str) -> DataFrame:
    """Each filing day with the day keys 1-7, 14 and 30 days earlier."""
    from playmetrics.operators.timecols import lookback_days as lookback
    return lookback(_filing_days(Warehouse(spark, root)), HORIZONS)


def weekday_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weekday number, names and weekend flag of each filing day."""
    from playmetrics.operators.timecols import weekday_labels as labels
    return labels(_filing_days(Warehouse(spark, root)))


def profile_date_formats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per date style of the device local-time strings."""
    from playmetrics.operators.timecols import profile_styles
    return profile_styles(Warehouse(spark, root).raw, "localTime")


def _distinct_local_times(wh: Warehouse, keep_null: bool = True) -> DataFrame:
    df = wh.raw.select(F.col("localTime").alias("local_time"))
    if not keep_null:
        df = df.where(F.col("local_time").isNotNull())
    return df.distinct()


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct device local-time string with its parsed timestamp."""
    from playmetrics.operators.timecols import parse_column
    return parse_column(_distinct_local_times(Warehouse(spark, root)), "local_time")


def format_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct server time rendered in the fixed display styles."""
    from playmetrics.operators.timecols import format_instants
    ts = Warehouse(spark, root).raw.select(F.col("timestamp").alias("ts_ms")).where(
        F.col("ts_ms").isNotNull()).distinct()
    return format_instants(ts, "ts_ms", REPORTING_ZONE)


def standardize_date_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct member sign-up time rewritten as ``yyyy-MM-dd HH:mm:ss``."""
    from playmetrics.operators.timecols import standardize
    times = Warehouse(spark, root).table("member_profiles").select("createtime").distinct()
    return standardize(times, "createtime", "createtime_std")


def shift_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct device local time moved one calendar month later, in its own style."""
    from playmetrics.operators.timecols import shift_months
    return shift_months(_distinct_local_times(Warehouse(spark, root), keep_null=False),
                        "local_time", "shifted", 1)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct device local time split into calendar fields."""
    from playmetrics.operators.timecols import calendar_parts as parts
    return parts(_distinct_local_times(Warehouse(spark, root)), "local_time")


def _times(wh: Warehouse) -> DataFrame:
    return wh.raw.select(F.col("timestamp").alias("ts_ms"), F.col("localTime").alias("local_time"))


def interval_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days between device local date and server date, per event."""
    from playmetrics.operators.timecols import interval_days as days
    return days(_times(Warehouse(spark, root)), "ts_ms", "local_time", REPORTING_ZONE)


def elapsed_units(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed days, hours, minutes and seconds from device to server time, per event."""
    from playmetrics.operators.timecols import elapsed_units as elapsed
    return elapsed(_times(Warehouse(spark, root)), "ts_ms", "local_time", REPORTING_ZONE)


def compare_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Order of device local time and server time, per event."""
    from playmetrics.operators.timecols import compare_times
    return compare_times(_times(Warehouse(spark, root)), "ts_ms", "local_time", REPORTING_ZONE)


def clock_skew_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per device time zone, how far device clocks stray from server time."""
    from playmetrics.operators.timecols import clock_skew
    return clock_skew(Warehouse(spark, root).raw, "timestamp", "localTime", "localTimeZone")


# --- member de-duplication ---------------------------------------------------

def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Member rows with exact repeats removed."""
    return dedup.distinct_rows(Warehouse(spark, root).table("member_profiles"))


def dedup_by_columns(spark: SparkSession, root: str) -> DataFrame:
    """One member row per home region and gender, first by id, name and sign-up time."""
    members = Warehouse(spark, root).table("member_profiles")
    return dedup.dedup_by_columns(members, ["live", "gender"], ["useid", "name", "createtime"])


def dedup_demo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Member rows before and after removing repeats, and distinct (live, gender) pairs.

    One pass: rows are first reduced to distinct values with their multiplicity,
    then every figure is a sum or count over that reduced set.
    """
    members = Warehouse(spark, root).table("member_profiles")
    per_row = members.groupBy(*members.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        # A struct is never NULL, so NULL fields count as values here.
        F.count_distinct(F.struct("live", "gender")).cast("long").alias("distinct_live_gender"))


# --- daily job, backfills and re-runs ---------------------------------------------

def _raw_path(root: str) -> str:
    from playmetrics.sources.tables import table_path
    return table_path(root, "game_events")


def _stores(spark: SparkSession, name: str, root: str):
    from playmetrics.plans.daily import Stores
    from playmetrics.sources.tables import table_path
    from playmetrics.sources.workspace import job_folder
    return Stores.under(spark, job_folder(spark, name), table_path(root, "retention_store"))


def daily_report_run(spark: SparkSession, root: str, day: int = 20260315) -> DataFrame:
    """The daily job for one filing day: detail, DNU, DAU, WAU, MAU and retention."""
    from playmetrics.plans.daily import run_day
    return run_day(spark, _raw_path(root), _stores(spark, "daily", root), day)


def validate_request(spark: SparkSession, root: str, request_id: int):
    """(first, last) days of a run request, or ValueError naming the request."""
    from datetime import timedelta
    from playmetrics.functions.daykeys import parse_day_key
    rows = Warehouse(spark, root).table("run_requests").where(
        F.col("request_id") == request_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"run request {request_id}: not found or not unique")
    req = rows[0]
    try:
        first = parse_day_key(req["start_day"])
    except ValueError as err:
        raise ValueError(f"run request {request_id}: bad start_day {req['start_day']!r}") from err
    count = req["day_count"]
    if count is None or count < 0:
        raise ValueError(f"run request {request_id}: bad day_count {count!r}")
    return first, first + timedelta(days=int(count))


def backfill_reports(spark: SparkSession, root: str, request_id: int = 7300000000) -> DataFrame:
    """Validate a run request and compute every report for its day range in one pass."""
    from playmetrics.plans.daily import backfill
    first, last = validate_request(spark, root, request_id)
    return backfill(spark, _raw_path(root), _stores(spark, "backfill", root), first, last)


def process_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every run request, after publishing the reports of all usable ones at once."""
    from playmetrics.plans.requests import process_requests
    return process_requests(spark, _raw_path(root), _stores(spark, "requests", root),
                            Warehouse(spark, root).table("run_requests"))


def resume_backfill(spark: SparkSession, root: str, request_id: int = 7300000000) -> DataFrame:
    """The backfill of a run request, going on where a stopped run of it left off.

    Stores and progress lie in a folder named for the log and the request, so a later
    call finds them.  After a run that finished, the next call computes the range anew.
    """
    from hashlib import sha256

    from playmetrics.plans.daily import Stores, backfill, finish_ledger, open_ledger
    from playmetrics.sources.tables import table_path
    from playmetrics.sources.workspace import shared_folder
    first, last = validate_request(spark, root, request_id)
    name = sha256(f"{_raw_path(root)} {request_id} {first} {last}".encode()).hexdigest()[:16]
    home = f"{shared_folder(spark)}/playmetrics/backfill-{name}"
    ledger = open_ledger(spark, home)
    published = backfill(spark, _raw_path(root), Stores.under(spark, home, table_path(root, "retention_store")),
                         first, last, ledger=ledger)
    finish_ledger(spark, ledger)
    return published


def rerun_corrected_day(spark: SparkSession, root: str, day: int = 20260320) -> DataFrame:
    """Re-run one filing day over the whole log, refreshing everything it affects."""
    from playmetrics.plans.daily import rerun_day
    return rerun_day(spark, _raw_path(root), _stores(spark, "rerun", root), day)


def backfill_day_loop(spark: SparkSession, root: str, first: int = 20260301,
                      last: int = 20260430) -> DataFrame:
    """Final published content of running the daily job on each day of a range in order.

    Computed in one set-based pass: DNU, DAU and retention are the same as the
    per-day runs; each week and month is counted over its filing days up to the
    range's last day, as its last daily run in the range left it.
    """
    from playmetrics.functions.daykeys import parse_day_key
    from playmetrics.plans.daily import backfill
    return backfill(spark, _raw_path(root), _stores(spark, "day-loop", root),
                    parse_day_key(first), parse_day_key(last), periods_up_to_last=True)


# --- raw store, detail partitions and report stores -----------------------------

def scan_raw_days(spark: SparkSession, root: str, first: int = 20260310,
                  last: int = 20260316) -> DataFrame:
    """Raw events of an inclusive range of filing days, read with the declared schema."""
    from playmetrics.functions.daykeys import parse_day_key
    from playmetrics.sources.tables import scan_raw_days as scan
    return scan(spark, _raw_path(root), parse_day_key(first), parse_day_key(last))


def validate_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined raw rows with the reason; clean rows go on to normalisation.

    Clean rows are written normalised and partitioned by day; quarantined rows
    are written to their own folder by filing day and returned as read back.
    """
    from playmetrics.operators.normalize import split_valid
    from playmetrics.sources.workspace import job_folder
    folder = job_folder(spark, "validate")
    clean, bad = split_valid(Warehouse(spark, root).raw)
    (normalize_events_of(clean).hint("rebalance", "date").write.mode("errorifexists")
     .partitionBy("date").parquet(f"{folder}/events"))
    (bad.hint("rebalance", "year", "month", "day").write.mode("errorifexists")
     .partitionBy("year", "month", "day").parquet(f"{folder}/quarantine"))
    return _quarantined(spark, f"{folder}/quarantine")


def _quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows; the schema is declared because a clean log leaves no file to read it from."""
    from pyspark.sql.types import StringType, StructType

    from playmetrics.schema import RAW_SCHEMA
    schema = StructType(list(RAW_SCHEMA.fields)).add("reason", StringType())
    return (spark.read.schema(schema).parquet(folder)
            .select("udid", "appId", "actionType", "timestamp", "year", "month", "day", "reason"))


def normalize_events_of(raw: DataFrame) -> DataFrame:
    from playmetrics.operators.normalize import normalize_events as normalize
    return normalize(raw)


def dedup_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events without client resends, written back by filing day."""
    from playmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
    from playmetrics.sources.raw_store import write_raw_days as write
    from playmetrics.sources.workspace import job_folder
    target = job_folder(spark, "dedup-raw") + "/raw"
    write(spark, Warehouse(spark, root).raw, target, distinct=True)
    return spark.read.schema(RAW_SCHEMA).parquet(target).select(*RAW_COLUMNS)


def write_raw_days(spark: SparkSession, root: str) -> DataFrame:
    """Raw events written one folder per filing day into an empty target, read back."""
    from playmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
    from playmetrics.sources.raw_store import write_raw_days as write
    from playmetrics.sources.workspace import job_folder
    target = job_folder(spark, "raw-days") + "/raw"
    write(spark, Warehouse(spark, root).raw, target)
    return spark.read.schema(RAW_SCHEMA).parquet(target).select(*RAW_COLUMNS)


def overwrite_day_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Install detail for every day, then days 10-16 March and 1 May replaced by activity detail."""
    from playmetrics.sources.day_table import DayTable
    from playmetrics.sources.workspace import job_folder
    wh = Warehouse(spark, root)
    table = DayTable(spark, job_folder(spark, "overwrite-days"), NORMALIZED_SCHEMA)
    table.replace(wh.install_detail)
    days = list(range(20260310, 20260317)) + [20260501]
    table.replace(wh.active_detail, days=days)
    return table.read()


def _dau_store(spark: SparkSession, root: str):
    from playmetrics.schema import ACTIVE_REPORT_SCHEMA
    from playmetrics.sources.day_table import DayTable
    from playmetrics.sources.report_store import ParquetReportStore
    from playmetrics.sources.tables import table_path
    from playmetrics.sources.workspace import job_folder
    return ParquetReportStore(DayTable(spark, job_folder(spark, "dau-store"), ACTIVE_REPORT_SCHEMA,
                                       seed=table_path(root, "dau_store")))


def scan_report_store(spark: SparkSession, root: str) -> DataFrame:
    """The whole published DAU report table, in parallel ranges of its date column."""
    return _dau_store(spark, root).scan_by_date()


def query_report_store(spark: SparkSession, root: str, app: str = "PX345",
                       first: int = 20260301, last: int = 20260307) -> DataFrame:
    """Published DAU rows of one app and date range, filtered at the source."""
    return _dau_store(spark, root).query(app, first, last)


def append_reports(spark: SparkSession, root: str, first: int = 20260320,
                   last: int = 20260325) -> DataFrame:
    """The DAU report table after appending recomputed rows of a date range."""
    store = _dau_store(spark, root)
    new_rows = Warehouse(spark, root).active_users("day").where(F.col("date").between(first, last))
    version = store.append(new_rows)
    return store.table.read(version=version)


def replace_report_period(spark: SparkSession, root: str, first: int = 20260320,
                          last: int = 20260325) -> DataFrame:
    """The DAU report table after atomically replacing a period with recomputed rows."""
    store = _dau_store(spark, root)
    new_rows = Warehouse(spark, root).active_users("day")
    version = store.replace_period(new_rows, first, last)
    return store.table.read(version=version)


def reconcile_dau_store(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the published DAU report that are missing, unexpected, repeated or stale."""
    from playmetrics.operators.audits import reconcile_active_users
    wh = Warehouse(spark, root)
    return reconcile_active_users(_dau_store(spark, root).scan(), wh.active_users("day"), _filing_days(wh))


def create_detail_table(spark: SparkSession, root: str, name: str = "active_detail",
                        location: str | None = None) -> DataFrame:
    """The active detail of the whole log as a new catalog table, read through its name."""
    from playmetrics.sources.detail import create_catalog_table
    from playmetrics.sources.workspace import job_folder
    create_catalog_table(Warehouse(spark, root).active_detail, name,
                         location or job_folder(spark, "detail-table"))
    return spark.table(name)


def _retention_store(spark: SparkSession, root: str):
    from playmetrics.sources.day_table import DayTable
    from playmetrics.sources.tables import table_path
    from playmetrics.sources.workspace import job_folder
    return DayTable(spark, job_folder(spark, "retention-store"), WIDE_RETENTION_SCHEMA,
                    seed=table_path(root, "retention_store"))


def retention_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide retention table after replacing every cohort dated in the log."""
    wh = Warehouse(spark, root)
    store = _retention_store(spark, root)
    days = [r["date"] for r in _filing_days(wh).where("date IS NOT NULL").collect()]  # one per calendar day
    store.replace(retention.retention_wide(wh.install_detail, wh.active_keys), days)
    return store.read()


def upsert_retention_rows(spark: SparkSession, root: str, day: int = 20260310) -> DataFrame:
    """The stored wide retention table after upserting one activity day's retention."""
    from playmetrics.functions.daykeys import parse_day_key
    from playmetrics.plans.daily import cohorts_returning
    wh = Warehouse(spark, root)
    store = _retention_store(spark, root)
    cohorts = cohorts_returning(parse_day_key(day), parse_day_key(day))
    source = retention.retention_for_day(wh.install_detail, wh.active_keys, day)
    store.replace(retention.upsert_wide(store.read(cohorts), source), cohorts)
    return store.read()


# --- streaming ---------------------------------------------------------------------

def _stream_source(root: str) -> str:
    """The raw table as a streaming file source (a glob also matches a single file)."""
    from playmetrics.sources.tables import table_path
    return table_path(root, "game_events") + "*"


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def streaming_raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean raw store filled by the streaming ingest, read back once all input arrived."""
    from playmetrics.schema import RAW_COLUMNS, RAW_SCHEMA
    from playmetrics.sources.workspace import job_folder
    from playmetrics.streaming.ingest import start_ingest
    folder = job_folder(spark, "stream-ingest")
    _await(*start_ingest(spark, _stream_source(root), f"{folder}/clean", f"{folder}/quarantine",
                         f"{folder}/checkpoint"))
    return spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/clean").select(*RAW_COLUMNS)


def streaming_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine sink of the event stream, read back once all input arrived."""
    from playmetrics.sources.workspace import job_folder
    from playmetrics.streaming.ingest import start_quarantine
    folder = job_folder(spark, "stream-quarantine")
    _await(start_quarantine(spark, _stream_source(root), f"{folder}/quarantine", f"{folder}/checkpoint"))
    return _quarantined(spark, f"{folder}/quarantine")


def _incremental(spark: SparkSession, root: str, name: str, outputs):
    from playmetrics.sources.workspace import job_folder
    from playmetrics.streaming.incremental import IncrementalStores, run_incremental
    folder = job_folder(spark, name)
    stores = IncrementalStores(spark, f"{folder}/tables", outputs=outputs)
    _await(run_incremental(spark, _stream_source(root), stores, f"{folder}/checkpoint"))
    return stores


def streaming_install_detail(spark: SparkSession, root: str) -> DataFrame:
    """Install detail maintained from the event stream."""
    return _incremental(spark, root, "stream-install", ()).install_detail()


def streaming_dnu(spark: SparkSession, root: str) -> DataFrame:
    """Daily new users kept current from the event stream."""
    return _incremental(spark, root, "stream-dnu", ("dnu",)).dnu.read()


def streaming_dau(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users kept current from the event stream."""
    return _incremental(spark, root, "stream-dau", ("dau",)).dau.read()


def streaming_retention(spark: SparkSession, root: str) -> DataFrame:
    """Wide retention kept current from the event stream."""
    return _incremental(spark, root, "stream-retention", ("retention",)).retention.read().select(
        *WIDE_COLUMNS)


def generate_raw_log(spark: SparkSession, root: str, start: int = 20260301, days: int = 32,
                     rows_per_day: int = 1000, seed: int = 7) -> DataFrame:
    """A synthetic raw log drawn from the real log's values, written one folder per day."""
    from playmetrics.functions.daykeys import parse_day_key
    from playmetrics.operators.synth import OUTPUT_COLUMNS, generate_raw_log as generate, value_domains
    from playmetrics.sources.raw_store import write_raw_days as write
    from playmetrics.sources.workspace import job_folder
    domains = value_domains(Warehouse(spark, root).raw)
    log = generate(spark, domains, parse_day_key(start), days, rows_per_day, seed)
    target = job_folder(spark, "synthetic-log") + "/raw"
    write(spark, log, target)
    return spark.read.parquet(target).select(*OUTPUT_COLUMNS)
