"""Keyed upserts into relational databases over JDBC.

Executors write the new rows to a staging table in parallel.  One statement of the database then
merges them by key, so that the rows never pass through the driver, travel only as data, and
show all at once or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORABLE = (T.IntegralType, T.BooleanType, T.FloatType, T.DoubleType, T.StringType, T.TimestampType,
            T.TimestampNTZType, T.DateType)


def connect(spark: SparkSession, url: str, properties: dict):
    """A connection of the driver process, for statements that Spark's JDBC source can't run."""
    jvm = spark._jvm
    login = jvm.java.util.Properties()
    for name in {"user", "password"} & set(properties):
        login.setProperty(name, properties[name])
    return jvm.java.sql.DriverManager.getConnection(url, login)


def in_transaction(connection, statements: Iterable[tuple[str, Sequence[int]]]) -> None:
    """Run statements with their integer parameters, all or none, and close the connection."""
    try:
        connection.setAutoCommit(False)
        for text, values in statements:
            statement = connection.prepareStatement(text)
            for i, value in enumerate(values, 1):
                statement.setInt(i, value)
            statement.executeUpdate()
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def upsert_sql(url: str, quote: Callable[[str], str], table: str, staging: str, columns: Sequence[str],
               keys: Sequence[str], update: Sequence[str]) -> str:
    """The statement that merges ``staging`` into ``table``, as the database behind ``url`` writes it.

    ``table`` needs a primary key or unique index on ``keys`` in MySQL, MariaDB, PostgreSQL and SQLite.
    """
    names = ", ".join(map(quote, columns))
    database = url.split(":")[1]
    if database in ("mysql", "mariadb"):
        changes = ", ".join(f"{quote(c)} = VALUES({quote(c)})" for c in update)
        unchanged = f"{quote(keys[0])} = {table}.{quote(keys[0])}"
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {changes or unchanged}"
    if database in ("postgresql", "sqlite"):
        changes = ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in update)
        return (f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} WHERE 1 = 1 "
                f"ON CONFLICT ({', '.join(map(quote, keys))}) DO {f'UPDATE SET {changes}' if changes else 'NOTHING'}")
    same = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    changes = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in update)
    matched = f" WHEN MATCHED THEN UPDATE SET {changes}" if changes else ""
    end = ";" if database == "sqlserver" else ""
    return (f"MERGE INTO {table} t USING {staging} s ON ({same}){matched} WHEN NOT MATCHED THEN "
            f"INSERT ({names}) VALUES ({', '.join(f's.{quote(c)}' for c in columns)}){end}")


def upsertable(rows: DataFrame, keys: Sequence[str], update: Sequence[str]) -> DataFrame:
    """The rows that can be upserted: those without a NULL key.

    Column types that databases don't share, unknown columns, updates of key columns and keys that
    several rows have are errors.
    """
    if not keys or not set(keys) | set(update) <= set(rows.columns) or set(keys) & set(update):
        raise ValueError(f"keys {list(keys)} and updates {list(update)} must be different columns of the rows")
    odd = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if not isinstance(f.dataType, STORABLE)]
    if odd:
        raise TypeError(f"columns of types that can't be stored: {', '.join(odd)}")
    rows = rows.dropna(subset=list(keys))
    twice = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").first()
    if twice is not None:
        raise ValueError(f"several rows have the key {tuple(twice)[:-1]}")
    return rows


def upsert(rows: DataFrame, url: str, table: str, properties: dict, *, keys: Sequence[str],
           update: Sequence[str]) -> None:
    """Insert rows whose ``keys`` are new to ``table``; of known ones, replace the columns ``update``, also by NULL.

    Rows with a NULL key are left out.  The staging table has a name of its own and is dropped afterwards.
    Which keys count as equal is up to the database: give text keys a binary collation there, if case,
    trailing spaces or Unicode forms matter.
    """
    spark = rows.sparkSession
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    upsertable(rows, keys, update).write.jdbc(url, staging, mode="errorifexists", properties=properties)
    try:
        merge = upsert_sql(url, quote, table, staging, rows.columns, keys, update)
        in_transaction(connect(spark, url, properties), [(merge, ())])
    finally:
        in_transaction(connect(spark, url, properties), [(f"DROP TABLE {staging}", ())])
