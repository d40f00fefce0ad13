"""Benchmark passages in training documents, found with suffix arrays.

Every task sorts the suffixes of its documents, a shard at a time, and looks up
each window of each benchmark item by binary search.  That gives all verbatim
occurrences and where they are; occurrences that follow each other in both texts
are parts of a longer match.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import id_and_text, release_memory

#: Words are runs of digits, letters and non-ASCII characters; A-Z become lower case.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
SHARD_WORDS = 400_000


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Benchmark:
    """All windows of a set of items, as rows of word numbers; shorter items are padded with -1."""

    def __init__(self, items: dict[str, set[str]], window: int):
        self.names = sorted(items)
        self.number: dict[bytes, int] = {}
        rows, sources = [], []
        for i, name in enumerate(self.names):
            for text in sorted(items[name]):
                found = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
                width = min(window, len(found))
                for start in range(len(found) - width + 1 if width else 0):
                    rows.append(found[start:start + width] + [-1] * (window - width))
                    sources.append((i, start))
        self.windows = np.array(rows, np.int32).reshape(-1, window)
        self.item, self.start = np.array(sources, np.int64).reshape(-1, 2).T
        self.width = (self.windows >= 0).sum(1)


def suffix_array(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the ``depth`` or more tokens that follow; sorted by doubling prefixes."""
    rank = tokens.astype(np.int64)
    reach = 1
    while reach < depth:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:]
        _, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
        reach *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def find_windows(tokens: np.ndarray, suffixes: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Range of the suffixes that begin with each window, by binary search for all windows at once."""
    columns = np.arange(bench.windows.shape[1])
    used = bench.windows >= 0

    def bound(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(bench.windows), np.int64)
        high = np.full(len(bench.windows), len(suffixes), np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            found = tokens[suffixes[middle][:, None] + columns]
            sought = bench.windows[open_]
            differ = (found != sought) & used[open_]
            at = differ.argmax(1)
            row = np.arange(len(open_))
            before = np.where(differ.any(1), found[row, at] < sought[row, at], after_equal)
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    return bound(False), bound(True)


def search_shard(texts: list[str], bench: Benchmark) -> list[tuple[int, list[dict], list[str], int]]:
    """For each text: words, hit ranges of words, items found, words of the longest match."""
    found = [words(t) for t in texts]
    sizes = np.array(list(map(len, found)), np.int64)
    begin = np.cumsum(sizes + 1) - sizes - 1  # a 0 ends each text
    margin = bench.windows.shape[1]
    tokens = np.zeros(int(sizes.sum()) + len(texts) + margin, np.int32)
    get = bench.number.get
    for b, w in zip(begin, found, strict=True):
        tokens[b:b + len(w)] = [get(x, 0) for x in w]
    out = [(int(n), [], [], 0) for n in sizes]
    if not len(bench.windows):
        return out
    # Only where enough benchmark words follow each other can a window begin.
    known = np.concatenate([[0], np.cumsum(tokens > 0)])
    least = int(bench.width.min())
    starts = np.flatnonzero(known[least:] - known[:-least] == least)
    if not len(starts):
        return out
    suffixes = suffix_array(tokens, starts, margin)
    low, high = find_windows(tokens, suffixes, bench)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    if not len(window):
        return out
    offset = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    at = suffixes[np.repeat(low, count) + offset]
    width, item = bench.width[window], bench.item[window]
    text = np.searchsorted(begin, at, side="right") - 1

    edge = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    hit = np.concatenate([[0], np.cumsum(edge)[:-1] > 0, [0]]).astype(np.int8)
    change = np.diff(hit)
    for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True):
        t = int(np.searchsorted(begin, a, side="right")) - 1
        out[t][1].append({"start": int(a - begin[t]), "end": int(b - begin[t])})
    for t, i in np.unique(np.column_stack([text, item]), axis=0):
        out[t][2].append(bench.names[i])
    # Occurrences at the same distance in both texts, one word after the other, are one match.
    shift = at - bench.start[window]
    order = np.lexsort((at, shift, item))
    a, s, i = at[order], shift[order], item[order]
    new = np.concatenate([[True], (a[1:] != a[:-1] + 1) | (s[1:] != s[:-1]) | (i[1:] != i[:-1])])
    first = np.flatnonzero(new)
    length = np.diff(np.concatenate([first, [len(a)]])) - 1 + width[order][first]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text[order][first], length)
    return [(n, spans, items, int(m)) for (n, spans, items, _), m in zip(out, longest, strict=True)]


def indexed(benchmark: DataFrame, item_col: str, text_col: str, window: int, most_bytes: int) -> Broadcast:
    """All windows of a benchmark of at most ``most_bytes``, for every task."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark has {size} bytes; search for at most {most_bytes} at once")
    texts_of: dict[str, set[str]] = {}
    for item, text in items.collect():
        texts_of.setdefault(item, set()).add(text)
    return benchmark.sparkSession.sparkContext.broadcast(Benchmark(texts_of, window))


def shards(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SHARD_WORDS`` words; a longer text is one of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_pylist()
        start, held = 0, 0
        for stop, size in enumerate(sizes):
            if held and held + size > 6 * SHARD_WORDS:
                yield batch.slice(start, stop - start)
                start, held = stop, 0
            held += size
        yield batch.slice(start)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      window: int = 10, most_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """What each row of ``docs`` has in common with benchmark items.

    Returns ``id_col``, ``n_words``, ``hits`` (word ranges, end exclusive, inside any occurrence of
    ``window`` consecutive item words), ``items`` (ids as text of the items that occur) and
    ``longest_match`` (words).  An item with fewer words is one window.  NULL, empty and wordless
    texts have no words and no hits, such items occur nowhere, and items with a NULL id are left
    out.  Rows that repeat an item id are further texts of that item.  The benchmark is sent to every
    task, so one of more than ``most_benchmark_bytes`` is refused; search for it in parts.
    """
    shared = indexed(benchmark, item_col, item_text_col, window, most_benchmark_bytes)
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, "text"):
            found = search_shard(shard.column("text").to_pylist(), shared.value)
            if found:
                n, hits, names, longest = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [shard.column("id"), pa.array(n, pa.int64()), pa.array(hits, span),
                     pa.array(names, pa.list_(pa.string())), pa.array(longest, pa.int64())],
                    names=["id", "n_words", "hits", "items", "longest_match"])
        release_memory()

    return (rows.mapInArrow(search, f"id {kind}, n_words long, hits array<struct<start:int,end:int>>, "
                            "items array<string>, longest_match long").withColumnRenamed("id", id_col))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                           most_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """The rows of ``docs`` in which ``benchmark_matches`` finds nothing, unchanged; searched and
    passed on in one go."""
    shared = indexed(benchmark, item_col, item_text_col, window, most_benchmark_bytes)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, text_col):
            found = search_shard([t or "" for t in shard.column(text_col).to_pylist()], shared.value)
            yield shard.filter(pa.array([not hits for _, hits, _, _ in found], pa.bool_()))
        release_memory()

    return docs.mapInArrow(search, docs.schema)
