"""Detail tables of the session's catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def create_catalog_table(df: DataFrame, name: str, location: str, partition_column: str = "date") -> None:
    """Make ``name`` a new Parquet table with the rows of ``df``, partitioned by day.

    The rows are written to a new folder under ``location`` first, so an earlier table
    stays in place until they are complete.  No files are deleted: an earlier external
    table leaves its files where they are, and one whose files the catalog owns is renamed to
    ``<name>_replaced_<id>`` for its owner to drop.
    """
    spark, tag = df.sparkSession, uuid.uuid4().hex[:12]
    path = f"{location.rstrip('/')}/{tag}"
    df.hint("rebalance", partition_column).write.partitionBy(partition_column).parquet(path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{tag}")
        else:
            spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition_column}`) "
              f"LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
