"""Boilerplate lines: those that very many sites have.

The sites of every distinct line are gathered in a HyperLogLog sketch, which
merges by aggregation and stays small however common the line is.  Sketches
settle lines that are clearly above or below the limit; sites are counted
exactly for the few in between.  A text that many sites have copied brings its
lines to all of them without making them boilerplate, so lines that pass are
counted again with all copies of a text as one.  Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LOG2 = 10  # about 3 % standard error


def remove_boilerplate_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             site: str | Column = "source", min_sites: int = 10,
                             margin: float = 0.2) -> DataFrame:
    """Every row of ``docs`` without the lines that different texts of at least ``min_sites`` sites have.

    Texts with the same lines are copies.  A text with copies on several sites counts as one site,
    so copies alone never make a line boilerplate.
    Returns ``id_col``, ``text_col``, ``n_lines`` and ``n_removed``.  Lines end at newlines and are
    compared without surrounding spaces; blank lines always stay.  Estimates within ``margin`` (a
    share) of the limit are counted exactly.  A NULL text stays NULL and has 0 lines; a NULL site
    counts as no site.  Repeated rows each give a row.
    """
    site = F.col(site) if isinstance(site, str) else site
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       site.cast("string").alias("site"))
    key = F.md5(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\n"), F.col("text")))
    split = F.split("text", "\n")
    copy = F.md5(F.array_join(F.filter(F.transform(split, F.trim), lambda line: line != ""), "\n"))
    # Keys are computed in a step before the lines, or Spark would hash the whole text for every line.
    lines = (rows.select(key.alias("row"), copy.alias("copy"), "site", split.alias("lines"))
             .select("row", "copy", "site", F.posexplode("lines").alias("at", "line"))
             .withColumn("line", F.trim("line")).filter("line <> ''")
             .select("row", "copy", "site", "at", F.xxhash64("line").alias("h1"),
                     F.xxhash64(F.lit(1), "line").alias("h2")))
    sited = lines.filter("site is not null")
    spread = (sited.groupBy("h1", "h2")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2)).alias("sites"))
              .filter(F.col("sites") >= min_sites * (1 - margin)))
    clear = spread.filter(F.col("sites") > min_sites * (1 + margin)).select("h1", "h2")
    close = spread.filter(F.col("sites") <= min_sites * (1 + margin)).select("h1", "h2")
    exact = (sited.join(close, ["h1", "h2"], "left_semi").select("h1", "h2", "site").distinct()
             .groupBy("h1", "h2").count().filter(F.col("count") >= min_sites).select("h1", "h2"))
    one_site = F.min("site") == F.max("site")
    shared = (sited.join(clear.union(exact), ["h1", "h2"], "left_semi").groupBy("h1", "h2", "copy")
              .agg(one_site.alias("one_site"), F.when(one_site, F.min("site")).otherwise(F.col("copy")).alias("origin"))
              .select("h1", "h2", "one_site", "origin").distinct()
              .groupBy("h1", "h2").count().filter(F.col("count") >= min_sites).select("h1", "h2"))
    removed = (lines.join(shared, ["h1", "h2"], "left_semi")
               .groupBy("row").agg(F.collect_set("at").alias("removed")))
    kept = F.filter(split, lambda _, i: ~F.array_contains("removed", i))
    return (rows.withColumn("row", key).join(removed, "row", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("removed").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias(text_col),
                    F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")))
