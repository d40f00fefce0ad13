"""Packing tokenized documents into training sequences of fixed length.

How well pieces fill sequences depends only on how many there are of each length, and there are no
more lengths than a sequence has tokens.  So Spark counts the lengths, one small plan says which
lengths share a sequence and how often, and every task then looks up the places of its own pieces.

The plan goes from the longest pieces down.  For the room that is left beside them it looks for a
single piece, a pair or a triple of lengths that fills it exactly, and uses that as often as
there are pieces.  Where nothing fills the room exactly, the longest piece that fits goes in (best
fit), and the search goes on with what is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmetrics.llm.bpe import WORDS, ByteBpe
from playmetrics.llm.common import id_and_text, staged

Pattern = tuple[tuple[int, ...], int]  # lengths that share a sequence, and how many sequences do so


class Stock:
    """How many pieces of each length are left, with the sums of pairs indexed."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] -= times

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often all of ``lengths`` can be taken together."""
        return min(int(self.left[x]) // lengths.count(x) for x in set(lengths))

    def pair(self, total: int, longest: int) -> tuple[int, ...] | None:
        """Two lengths that add up to ``total``: the longest possible one, up to ``longest``, and its complement."""
        low, high = (total + 1) // 2, min(longest, total - 1)
        if high < low:
            return None
        long = self.left[low:high + 1]
        short = self.left[total - high:total - low + 1][::-1]
        fits = (long > 0) & (short > 0)
        if total % 2 == 0:
            fits[0] = long[0] > 1
        found = np.flatnonzero(fits)
        return (low + int(found[-1]), total - low - int(found[-1])) if len(found) else None

    def filling(self, room: int, parts: int) -> tuple[int, ...] | None:
        """Up to ``parts`` lengths (three at most) that fill ``room`` exactly."""
        if parts and self.left[room]:
            return (room,)
        found = self.pair(room, room) if parts > 1 else None
        if found is None and parts > 2:
            for longest in np.flatnonzero(self.left[(room + 2) // 3:room - 1])[::-1] + (room + 2) // 3:
                longest = int(longest)
                self.left[longest] -= 1
                rest = self.pair(room - longest, longest)
                self.left[longest] += 1
                if rest is not None:
                    return longest, *rest
        return found

    def longest(self, room: int) -> int | None:
        found = np.flatnonzero(self.left[:room + 1])
        return int(found[-1]) if len(found) else None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Which lengths share a sequence, for ``counts`` pieces of each length from 1 to ``capacity``.

    Exact fillings can use up short pieces that long ones would need later, so plans that fill with
    fewer parts are tried as well, and the one with the fewest sequences counts.
    """
    plans = [fill_sequences(counts, capacity, parts) for parts in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def fill_sequences(counts: dict[int, int], capacity: int, parts: int) -> list[Pattern]:
    """A plan that fills rooms exactly where up to ``parts`` pieces can do so."""
    stock, plan = Stock(counts, capacity), []
    while (first := stock.longest(capacity)) is not None:
        lengths, room = (first,), capacity - first
        stock.left[first] -= 1  # one sequence is filled, then repeated as often as the stock allows
        while room:
            more = stock.filling(room, parts)
            if more is None:
                longest = stock.longest(room)
                if longest is None:
                    break
                more = (longest,)
            stock.take(more, 1)
            lengths, room = lengths + more, room - sum(more)
        stock.take(lengths, -1)
        times = stock.times(lengths)
        stock.take(lengths, times)
        plan.append((lengths, times))
    return plan


def places(plan: list[Pattern]) -> dict[int, np.ndarray]:
    """By length, where its pieces go: rows of (first piece, first sequence, offset) for runs of pieces."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            found.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return {length: np.array(runs, np.int64) for length, runs in found.items()}


def cut_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int, capacity: int = 1024) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces that fit a sequence.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit).  Only documents longer than ``capacity`` are cut; all of their
    pieces but the first are as long as a sequence.  Ids are the tokenizer's own, without added special
    tokens; a special token's text is read as that token.  A NULL or empty text consists of ``end_id``.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    bpe = ByteBpe(definition)
    special = bpe.special
    ranks = {token: i for i, token in enumerate(bpe.token_bytes) if token and i not in special.values()}
    shared = docs.sparkSession.sparkContext.broadcast((ranks, special, definition))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special, definition = shared.value
        encoding = tiktoken.Encoding("documents", pat_str=WORDS.pattern, mergeable_ranks=ranks,
                                     special_tokens=special)

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # hundreds of thousands of spaces in a row; the slower library takes them
                return Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, pieces, starts, lengths, packed = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array([*encode(text), end_id], "<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        packed.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(packed, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    return texts.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed(
        "id", id_col)


def pack(pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies when they fill as few sequences as possible.

    ``pieces`` has a column ``length``, from 1 to ``capacity``; its other columns are kept.  Sequences are
    numbered from 0 and have no gaps.  A length outside the range is an error.
    """
    columns = pieces.columns
    number, sort, place, way = "_number", "_task", "sequence_id", "offset"

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the task's pieces of each length from 0."""
        task = TaskContext.get().partitionId()
        used = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            if len(length) and not 1 <= length.min() <= length.max() <= capacity:
                raise ValueError(f"pieces must be 1 to {capacity} tokens long")
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + used[ordered]
            used += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nth), pa.array(np.full(len(length), task, np.int32))],
                names=[*batch.schema.names, number, sort])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    stock = staged(pieces.mapInArrow(numbered, f"{kinds}, {number} long, {sort} int"), "pieces")
    per_task = stock.groupBy(sort, "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))
    earlier = Window.partitionBy("length").orderBy(sort).rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(sort, "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = stock.join(before, [sort, "length"]).select(*columns, (F.col(number) + F.col("before")).alias(number))

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            nth = batch.column(number).to_numpy(zero_copy_only=False)
            sequence, offset = np.empty(len(nth), np.int64), np.empty(len(nth), np.int64)
            for x in np.unique(length):
                mine = np.flatnonzero(length == x)
                run = runs[x][np.searchsorted(runs[x][:, 0], nth[mine], "right") - 1]
                sequence[mine] = run[:, 1] + nth[mine] - run[:, 0]
                offset[mine] = run[:, 2]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                names=[*columns, place, way])

    return ranked.mapInArrow(placed, f"{kinds}, {place} long, {way} long")
