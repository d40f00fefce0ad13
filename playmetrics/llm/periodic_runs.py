"""Periodic runs of words, such as a phrase, a menu or a whole paragraph that repeats over and over.

A run with period q is a stretch in which every word equals the one q places on.  Only runs that
hold their period four times or more count, so a word that occurs less than four times cannot
be part of one.  Such words split a text into segments, in which again some words are too rare, and
so on until nothing splits any more.  In ordinary prose no segment long enough is left.  The others are
scanned lag by lag.  A run holds at least four words whose places are multiples of its period, so
for lag q only every q-th word is looked at, and stretches of four equal ones are then measured.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmetrics.llm.common import id_and_text

REPEATS = 4  # times that a run holds its period
SHORTEST = 6  # words in a run

Run = tuple[int, int, int]  # start, length, period


def segments(words: list) -> Iterator[tuple[int, int]]:
    """Parts of ``words``, as (start, end), in which every word occurs often enough for a run."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < SHORTEST:
            continue
        counts = Counter(words[start:end])
        if len(counts) * REPEATS > end - start or min(counts.values()) < REPEATS:
            rare = {w for w, n in counts.items() if n < REPEATS}
            at = start
            for i in range(start, end):
                if words[i] in rare:
                    if i - at >= SHORTEST:
                        waiting.append((at, i))
                    at = i + 1
            if end - at >= SHORTEST:
                waiting.append((at, end))
        else:
            yield start, end


def stretch(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, going by ``step`` (1 or -1), have the same word ``lag`` places on."""
    found, size = 0, 64
    while True:
        a, b = (at + found, at + found + size) if step > 0 else (at - found - size + 1, at - found + 1)
        a, b = max(a, 0), min(b, len(codes) - lag)
        if a >= b:
            return found
        differ = np.flatnonzero(codes[a:b] != codes[a + lag:b + lag])
        if len(differ):
            return found + int(differ[0] if step > 0 else b - a - 1 - differ[-1])
        found += b - a
        size *= 2


def scan(codes: np.ndarray) -> list[Run]:
    """All runs of a segment, lag by lag."""
    found: dict[tuple[int, int], int] = {}
    long: list[Run] = []  # (start, end, period); their stretches need not be measured for multiples of the period
    for lag in range(1, len(codes) // REPEATS + 1):
        every = codes[::lag]
        same = every[1:] == every[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        beyond = 0  # the stretch measured last ends here
        for i in hits.tolist():
            at = i * lag
            if at < beyond:
                continue
            known = next((end for start, end, period in long
                          if start <= at < end - 2 * lag and lag % period == 0), None)
            if known is not None:
                beyond = known - lag
                continue
            after = stretch(codes, at, lag, 1)
            if after <= 2 * lag:  # four sampled words agree, those between them don't
                beyond = at + after
                continue
            start = at - stretch(codes, at - 1, lag, -1)
            beyond = at + after
            length = beyond + lag - start
            if length >= max(SHORTEST, REPEATS * lag):
                found.setdefault((start, length), lag)  # a multiple of the period comes later
                if length >= 4096:
                    long.append((start, start + length, lag))
    return [(start, length, lag) for (start, length), lag in found.items()]


def runs_of(words: list) -> list[Run]:
    """All runs of a text's words, by start and period."""
    found = []
    for start, end in segments(words):
        number = {w: i for i, w in enumerate(dict.fromkeys(words[start:end]))}
        codes = np.fromiter(map(number.__getitem__, words[start:end]), np.int32, end - start)
        found += [(start + at, length, period) for at, length, period in scan(codes)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list, runs: list[Run]) -> list:
    """``words`` with every run cut down to its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int32)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text without their repetitions.

    Returns ``id_col``; ``runs``, an array of (start, length, period) in words, by start and period; and
    ``collapsed``, the words that are in no run or in the first period of every run that holds them, joined
    by one space.  Words are what white space (ASCII) separates.  A run has at least six words and four times
    its period, which is its smallest, and neighbouring words don't continue it.  A NULL or empty text
    has no runs; repeated rows and NULL ids each give a row.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    fields = ("start", "length", "period")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found, texts = [], []
                for text in part.column("text").to_pylist():
                    words = text.encode().split()
                    runs = runs_of(words)
                    found.append([dict(zip(fields, run, strict=True)) for run in runs])
                    texts.append(b" ".join(collapsed(words, runs)).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(found, run_type), pa.array(texts, pa.string())],
                    names=["id", "runs", "collapsed"])

    return texts.mapInArrow(
        find, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    ).withColumnRenamed("id", id_col)
