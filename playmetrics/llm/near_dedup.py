"""Near-duplicate documents: equal or similar sets of word shingles, linked into groups.

One hash function gives every shingle a number, and the smallest numbers of a
document are its bottom-k sketch.  How often each retained number occurs tells
how much a document can share with any other; most documents share too little
and drop out.  The rest are listed under their rarest shared shingles.  Of two
similar documents at least one such list holds both, because they share more
shingles than they leave unlisted.

Groups of thousands of copies would make lists with millions of pairs.  So each
list is first compared with its most typical member only.  Links join documents
to groups, and only pairs that lie in different groups, and whose remaining
shared shingles could still suffice, are compared afterwards.  Every comparison
estimates the similarity from the sketches of both and, unless that is far too
low, confirms it on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playmetrics.llm.common import id_and_text, release_memory, staged
from playmetrics.llm.components import components

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
WORDS = 5
#: Similarity from which documents are linked, as a fraction.
SHARE, OF = 3, 4
SKETCH = 64
#: Of the 64 smallest shingles of two similar documents together, fewer than 28 are shared with a
#: probability of 2.5e-8 (binomial, 64 draws at 0.75).
SKETCH_SHARED = 28


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles of a text; of all its words if there are fewer."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles reach the similarity, tried on their sketches first."""
    x, y = a[:SKETCH], b[:SKETCH]
    both = np.intersect1d(x, y, assume_unique=True)
    if len(x) == len(y) == SKETCH:
        last = np.union1d(x, y)[SKETCH - 1]
        if np.searchsorted(both, last, side="right") < SKETCH_SHARED:
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return OF * shared >= SHARE * (len(a) + len(b) - shared)


def least_shared(n: Column) -> Column:
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return F.ceil(n * SHARE / OF)


def _sets(texts: DataFrame, limit: int | None) -> DataFrame:
    """Set digest, number of shingles and the (smallest) shingles of each text."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = list(map(shingles, part.column("text").to_pylist()))
                held = [s[:limit] for s in sets]
                ends = pa.array(np.cumsum([0, *map(len, held)], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array(list(map(len, sets)), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(held)))],
                    names=["id", "set", "n", "shingles"])
        release_memory()

    return texts.mapInArrow(run, f"id {kind}, set binary, n long, shingles array<long>")


def _shared_values(sets: DataFrame) -> DataFrame:
    """``set, n, value, df`` for the shingles that occur in ``df`` > 1 sets."""
    values = sets.select("set", "n", F.explode("shingles").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("df")).filter("df > 1")
    return values.join(counts, "value")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            good = [similar(x[i].values.to_numpy(), y[i].values.to_numpy())
                    for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
        release_memory()

    return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a binary, b binary")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the group of near-duplicates it belongs to.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``
    (whether the row has that id).  Texts are lower-cased (A-Z) and cut into words at ASCII white
    space; two documents are linked if 100 * shared >= 75 * all of their distinct 5-word shingles.
    NULL, empty and blank texts have no shingles and are linked with nothing.  Repeated rows are
    copies of each other.
    """
    texts = id_and_text(docs, id_col, text_col)
    rows = staged(_sets(texts, SKETCH), "sketches")
    classes = (rows.filter("n > 0").groupBy("set")
               .agg(F.min("id").alias("first_id"), F.first("n").alias("n"),
                    F.first("shingles").alias("shingles")))

    # Documents whose sketch shares enough values with others to have a similar one.
    reachable = (_shared_values(classes.select("set", "n", "shingles"))
                 .groupBy("set", "n").agg(F.count("*").alias("shared"))
                 .filter(F.col("shared") >= F.least(F.lit(SKETCH_SHARED), least_shared(F.col("n")))))
    chosen = staged(classes.select("set", "first_id").join(reachable.select("set"), "set", "left_semi")
                    .select(F.col("first_id").alias("id")), "reachable")
    sets = staged(_sets(texts.join(chosen, "id", "left_semi"), None)
                  .select("set", "n", "shingles").dropDuplicates(["set"]), "shingle-sets")

    # List each set under its rarest shared shingles; `left` counts the shared ones from there on.
    ranked = (_shared_values(sets).groupBy("set", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("values"))
              .withColumn("shared", F.size("values"))
              .filter(F.col("shared") >= least_shared(F.col("n"))))
    lists = staged(
        ranked.select("set", "n", "shared", F.posexplode(F.slice(
            "values", F.lit(1), (F.col("shared") - least_shared(F.col("n")) + 1).cast("int"))))
        .select(F.col("col.value").alias("value"), "set", "n", (F.col("shared") - F.col("pos")).alias("left"),
                (F.col("shared") / F.col("n")).alias("typical")), "shingle-lists")

    def may_link(a: str, b: str) -> Column:
        """Whether the shared shingles left to both can reach the similarity at their sizes."""
        most = F.least(F.col(f"{a}.left"), F.col(f"{b}.left"))
        return most * (SHARE + OF) >= SHARE * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    centre = (lists.groupBy("value")
              .agg(F.max(F.struct("typical", "set", "n", "left")).alias("c"), F.count("*").alias("size"))
              .filter("size > 1").select("value", "c.*"))
    with_centre = (lists.alias("x").join(centre.alias("c"), "value")
                   .filter((F.col("x.set") != F.col("c.set")) & may_link("x", "c"))
                   .select(F.col("x.set").alias("a"), F.col("c.set").alias("b")).distinct())
    links = staged(_confirmed(with_centre, sets), "near-links")

    # What the centres did not join: pairs of one list in different groups that may still be similar.
    group = components(links)
    grouped = (lists.join(group.withColumnRenamed("node", "set"), "set", "left")
               .withColumn("component", F.coalesce("component", "set")))
    smallest = grouped.groupBy("value").agg(F.min("n").alias("least_n"), F.min("component").alias("from_c"),
                                            F.max("component").alias("to_c")).filter("from_c <> to_c")
    open_lists = (grouped.join(smallest.select("value", "least_n"), "value")
                  .filter(F.col("left") * (SHARE + OF) >= SHARE * (F.col("n") + F.col("least_n"))))
    still = open_lists.groupBy("value").agg(F.min("component").alias("from_c"),
                                            F.max("component").alias("to_c")).filter("from_c <> to_c")
    open_lists = staged(open_lists.join(still.select("value"), "value", "left_semi"), "open-lists")
    others = (open_lists.alias("x").join(open_lists.alias("y"), "value")
              .filter((F.col("x.set") < F.col("y.set")) & (F.col("x.component") != F.col("y.component"))
                      & may_link("x", "y"))
              .select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct())
    more = staged(_confirmed(others, sets), "near-links")
    if not more.isEmpty():
        group = components(links.union(more))

    named = classes.select("set", "first_id").join(group.withColumnRenamed("node", "set"), "set", "left")
    joined = (named.filter("component is not null").groupBy("component")
              .agg(F.min("first_id").alias("component_id")))
    of_set = (named.join(joined, "component", "left")
              .select("set", F.coalesce("component_id", "first_id").alias("component_id")))
    full, empty = rows.filter("n > 0"), rows.filter("n = 0")
    found = (full.select("id", "n", "set").join(of_set, "set").select("id", "n", "component_id")
             .union(empty.select("id", "n", F.col("id").alias("component_id"))))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
