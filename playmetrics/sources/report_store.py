"""Published report tables: read, filter at the source, append, replace a period.

``ParquetReportStore`` keeps a report as a :class:`DayTable`, so a period replacement
(delete + insert) shows all at once and writes only the days it changes.  ``JdbcReportStore``
publishes to a relational database through Spark's JDBC source: reads are split
into ranges of the date column with bounds taken from the data, and a period
replacement stages the new rows with the JDBC writer and then runs one
``DELETE`` + ``INSERT ... SELECT`` transaction, so values travel only as data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions.daykeys import day_key, days_between, parse_day_key
from playmetrics.sources.database import connect, in_transaction
from playmetrics.sources.day_table import DayTable


def in_period(first: int, last: int, column: str = "date") -> Column:
    return F.col(column).between(int(first), int(last))


class ParquetReportStore:
    def __init__(self, table: DayTable):
        self.table = table

    def scan(self) -> DataFrame:
        return self.table.read()

    def scan_by_date(self) -> DataFrame:
        """The whole table, dealt out to tasks in ranges of its date column."""
        return self.table.read().repartitionByRange("date")

    def query(self, app_id: str, first: int, last: int) -> DataFrame:
        """Rows of one app and date range; both predicates reach the Parquet reader."""
        return self.table.read().where((F.col("app_id") == app_id) & in_period(first, last))

    def append(self, rows: DataFrame) -> int:
        return self.table.append(rows).version

    def replace_where(self, drop: Column, rows: DataFrame, days: Iterable[int]) -> int:
        """On the given days, drop stored rows matching ``drop`` and add ``rows``, in one step."""
        days = list(days)
        kept = self.table.read(days).where(~F.coalesce(drop, F.lit(False)))
        return self.table.replace(kept.unionByName(rows.select(*self.table.columns)), days).version

    def replace_period(self, rows: DataFrame, first: int, last: int) -> int:
        days = days_between(parse_day_key(first), parse_day_key(last))
        return self.table.replace(rows, map(day_key, days)).version


def date_range_predicates(low: int, high: int, parts: int, column: str = "date") -> list[str]:
    """WHERE clauses that split the day keys ``[low, high]`` into ``parts`` ranges of calendar days.

    Every range holds about as many days; rows without a date go with the first one.
    ``column`` stands in the clauses as given.
    """
    first, last = parse_day_key(low), parse_day_key(high)
    days = (last - first).days + 1
    parts = max(1, min(parts, days))
    bounds = [day_key(first + timedelta(days=i * days // parts)) for i in range(parts + 1)]
    ranges = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"({ranges[0]}) OR {column} IS NULL", *ranges[1:]]


def period_sql(quote: Callable[[str], str], table: str, staging: str, columns: Sequence[str]) -> tuple[str, str]:
    """The statements that clear a period of ``table`` and fill it from ``staging``.

    ``quote`` writes a column's name as the database's dialect does.
    """
    names = ", ".join(quote(c) for c in columns)
    return (f"DELETE FROM {table} WHERE {quote('date')} BETWEEN ? AND ?",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}")


class JdbcReportStore:
    """A report table in a relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict,
                 schema: T.StructType):
        self.spark, self.url, self.table = spark, url, table
        self.properties = dict(properties)
        self.schema = schema

    def quote(self, name: str) -> str:
        """A column's name, quoted as the database of this store expects."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(name)

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def scan(self, parts: int = 8) -> DataFrame:
        """Whole table read in parallel ranges of ``date`` bounded by its min and max."""
        day = self.quote("date")
        bounds = (self._reader().option("query", f"SELECT MIN({day}) AS lo, MAX({day}) AS hi FROM {self.table}")
                  .load().first())
        if bounds is None or bounds["lo"] is None:
            return self.spark.createDataFrame([], self.schema)
        preds = date_range_predicates(int(bounds["lo"]), int(bounds["hi"]), parts, day)
        return self.spark.read.jdbc(self.url, self.table, predicates=preds, properties=self.properties)

    def query(self, app_id: str, first: int, last: int) -> DataFrame:
        """Filtered read; the comparison predicates are pushed into the database query."""
        return (self._reader().option("dbtable", self.table).load()
                .where((F.col("app_id") == app_id) & in_period(first, last)))

    def append(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def replace_period(self, rows: DataFrame, first: int, last: int, staging: str) -> None:
        """Stage ``rows`` then swap the period in one database transaction."""
        rows.where(in_period(first, last)).write.jdbc(
            self.url, staging, mode="overwrite", properties=self.properties)
        clear, fill = period_sql(self.quote, self.table, staging, self.schema.fieldNames())
        in_transaction(connect(self.spark, self.url, self.properties),
                       [(clear, (int(first), int(last))), (fill, ())])
