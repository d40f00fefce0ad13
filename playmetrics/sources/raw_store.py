"""The raw event store: one folder per filing day, ``year=Y/month=M/day=D``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators.dedup import distinct_rows
from playmetrics.sources import files

DAY_PARTS = ("year", "month", "day")
#: Rows from which a filing day is divided among tasks when repeats are removed; so many fit in a task's memory.
TASK_ROWS = 250_000


class DayExistsError(RuntimeError):
    pass


def day_folders(root: str, days) -> list[str]:
    return [f"{root.rstrip('/')}/year={y}/month={m}/day={d}" for y, m, d in days]


def _by_day_and_content(spark: SparkSession, rows: DataFrame, sizes: list, task_rows: int) -> DataFrame:
    """Give each filing day tasks of its own, by its size; equal rows share a task, named in ``_task``."""
    places, tasks = [], 0
    for *day, count in sizes:
        places.append((*day, tasks, -(-count // task_rows)))
        tasks += places[-1][-1]
    placed = F.broadcast(spark.createDataFrame(places, "_year int, _month int, _day int, _first int, _tasks int"))
    same_day = [rows[c].eqNullSafe(placed[f"_{c}"]) for c in DAY_PARTS]
    task = F.col("_first") + F.pmod(F.xxhash64(*[rows[c] for c in rows.columns]), F.col("_tasks"))
    return (rows.join(placed, same_day, "left")
            .select(*[rows[c] for c in rows.columns], F.coalesce(task, F.lit(0)).cast("int").alias("_task"))
            .repartitionById(max(tasks, 1), "_task"))


def write_raw_days(spark: SparkSession, rows: DataFrame, root: str, compression: str = "zstd",
                   distinct: bool = False, task_rows: int = TASK_ROWS) -> None:
    """Write rows under one folder per filing day, refusing days that already exist.

    The set of filing days is a small aggregate (one row per day); every target
    day folder is checked before anything is written, so a refused write changes
    nothing.  Rows are rebalanced by day so a large day is split over several
    tasks and files.

    With ``distinct``, rows equal in every column are written once.  Each day then goes to
    tasks of about ``task_rows`` rows that both remove the repeats and write the files, so
    the log is shuffled only once.
    """
    sizes = rows.groupBy(*DAY_PARTS).count().collect()
    taken = [p for p in day_folders(root, [s[:3] for s in sizes]) if files.exists(spark, p)]
    if taken:
        raise DayExistsError(f"day folders already exist: {', '.join(sorted(taken)[:5])}")
    if distinct:
        rows = distinct_rows(_by_day_and_content(spark, rows, sizes, task_rows)).drop("_task")
    else:
        rows = rows.hint("rebalance", *DAY_PARTS)
    (rows.write.mode("append")
     .option("compression", compression).partitionBy(*DAY_PARTS).parquet(root))
