"""Tables kept by day: a write touches only the days it changes, and shows all at once.

Every write puts its rows in a new folder ``<root>/part=<id>/date=<day>``.  A small
file ``<root>/contents/NNNNNN.json`` then says, for each day, which parts hold its rows.
It appears under its name only when complete, and readers follow the newest one, so a
write that stops midway changes nothing, and a reader sees each day either as it was or
as it is now.  A table takes one writer at a time: of two that overlap, the later one to finish fails.

Rows that are no longer listed stay on disk, as earlier contents files still name them;
the table's owner may delete parts that the newest one doesn't name.

A table may start from a seed (an existing Parquet path): days without an entry of
their own are read from it.  It is never modified.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.sources import files

_CONTENTS = re.compile(r"^(\d{6})\.json$")
_SEED = "seed"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows with a NULL day


class Written(NamedTuple):
    version: int
    days: list[int]


class DayTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 seed: str | None = None, compression: str = "snappy"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.seed = seed
        self.compression = compression

    def current_version(self) -> int:
        """Number of the newest contents file; 0 before the first write."""
        found = map(_CONTENTS.match, files.list_names(self.spark, f"{self.root}/contents"))
        return max((int(m.group(1)) for m in found if m), default=0)

    def _contents(self, version: int | None = None) -> dict[str, list[str]]:
        n = self.current_version() if version is None else version
        return json.loads(files.read_text(self.spark, f"{self.root}/contents/{n:06d}.json")) if n else {}

    def days(self, min_parts: int = 0) -> set[int]:
        """Days written so far, emptied ones included, that consist of ``min_parts`` parts or more."""
        return {int(d) for d, parts in self._contents().items() if d != _NO_DAY and len(parts) >= min_parts}

    def read(self, days: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of the given days, or all; only their folders are listed."""
        contents = self._contents(version)
        wanted = None if days is None else sorted({int(d) for d in days})
        keys = contents if wanted is None else [str(d) for d in wanted if str(d) in contents]
        paths = [f"{self.root}/part={p}/date={d}" for d in keys for p in contents[d] if p != _SEED]
        reader = self.spark.read.schema(self.schema)
        found = (reader.option("basePath", self.root).parquet(*paths).select(*self.columns) if paths
                 else self.spark.createDataFrame([], self.schema))
        if self.seed is None:
            return found
        own = {d for d, parts in contents.items() if _SEED not in parts}
        seeded = self.spark.read.schema(self.schema).parquet(self.seed).select(*self.columns)
        dated = F.col("date").isNotNull()
        if own - {_NO_DAY}:
            dated = dated & ~F.col("date").isin([int(d) for d in own - {_NO_DAY}])
        seeded = seeded.where(dated if _NO_DAY in own else dated | F.col("date").isNull())
        if wanted is not None:
            seeded = seeded.where(F.col("date").isin(wanted))
        return seeded.unionByName(found) if paths else seeded

    def replace(self, rows: DataFrame, days: Iterable[int] | None = None) -> Written:
        """Replace the days that ``rows`` has.

        With ``days``, exactly those days are replaced: rows of other days are
        ignored and listed days without rows end up empty.  ``rows`` may be derived
        from the table itself.
        """
        before = self.current_version()
        contents = self._contents(before)
        if days is not None:
            days = sorted({int(d) for d in days})
            rows = rows.where(F.col("date").isin(days))
            contents |= {str(d): [] for d in days}
        part, found = self._write(rows)
        return self._publish(contents | {d: [part] for d in found}, found, before + 1)

    def append(self, rows: DataFrame) -> Written:
        """Add ``rows`` to their days; rows already there are not touched, repeats are kept."""
        before = self.current_version()
        contents = self._contents(before)
        part, found = self._write(rows)
        seed = [] if self.seed is None else [_SEED]
        return self._publish(contents | {d: [*contents.get(d, seed), part] for d in found}, found, before + 1)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write a new part; returns its id and the names of its days (at most one per calendar day)."""
        part = "p" + uuid.uuid4().hex[:16]
        path = f"{self.root}/part={part}"
        # Rebalance by day: AQE splits large days into several files and merges small ones.
        (rows.select(*self.columns).hint("rebalance", "date").write.mode("errorifexists")
         .option("compression", self.compression).partitionBy("date").parquet(path))
        return part, [n[5:] for n in files.list_names(self.spark, path) if n.startswith("date=")]

    def _publish(self, contents: dict[str, list[str]], changed: list[str], version: int) -> Written:
        files.publish_text(self.spark, f"{self.root}/contents/{version:06d}.json",
                           json.dumps(contents, sort_keys=True))
        return Written(version, sorted(int(d) for d in changed if d != _NO_DAY))
