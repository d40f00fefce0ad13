"""Probability of texts under a unigram model over a subword lattice.

A word can be cut into vocabulary pieces in many ways; its probability is the sum
over all of them, found by a forward recursion over the word's characters.  The
vocabulary's own scores give the pieces their first weights, and one or more passes of
expectation maximisation over the corpus's distinct words fit them.  Words seen
in training also have an arc of their own in the lattice, weighted by their
count (less a discount, which is what the pieces share out).  No piece reaches
over a space, so a text's probability is the product of its words'.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import id_and_text, in_batches, rows_of, staged

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SPACE = "▁"
BYTE_PIECE = re.compile(r"<0x[0-9A-F]{2}>\Z")
SMOOTHING = 0.1  # of the word-count baseline


def words(text: str) -> list[str]:
    return [w.decode() for w in text.encode().translate(LOWER).split()]


class Lattice:
    """Pieces with natural-log probabilities; characters outside the vocabulary use byte pieces.

    The pieces form a trie, and the ways to cut many words are followed at once: first every place of
    every word goes down the trie, then one step a place adds up what leads there.
    """

    def __init__(self, pieces: dict[str, float]):
        self.byte_weights = np.array([pieces.get(f"<0x{b:02X}>", -math.inf) for b in range(256)])
        whole = {p: w for p, w in pieces.items() if not BYTE_PIECE.match(p)}
        alphabet = sorted(set("".join(whole)))
        self.width = len(alphabet) + 1
        self.letter = np.zeros(0x110000, np.int16)  # 0: in no piece
        self.letter[[ord(c) for c in alphabet]] = range(1, self.width)
        nodes = {p[:i]: 0 for p in whole for i in range(1, len(p) + 1)}
        for number, prefix in enumerate(nodes, 1):
            nodes[prefix] = number
        nodes[""] = 0
        self.names = [""] * len(nodes)
        self.weights = np.full(len(nodes), -math.inf)
        for piece, weight in whole.items():
            self.names[nodes[piece]] = piece
            self.weights[nodes[piece]] = weight
        del nodes[""]
        branch = np.array([nodes.get(p[:-1], 0) * self.width + int(self.letter[ord(p[-1])]) for p in nodes], np.int64)
        order = np.argsort(branch)
        self.branches, self.children = branch[order], order + 1

    def arcs(self, texts: list[str]) -> "Arcs":
        """All pieces at all places of some words, by the place in its word where each begins."""
        text = "".join(f"{SPACE}{t}\0" for t in texts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
        last = np.cumsum(sizes) - 1
        place = np.arange(len(codes)) - np.repeat(last + 1 - sizes, sizes)
        letters = self.letter[codes].astype(np.int64)
        letters[last] = 0
        inside = np.ones(len(codes), bool)
        inside[last] = False
        start = np.flatnonzero(inside)
        end, node = start, np.zeros(len(start), np.int64)
        found = []
        while len(start):
            sought = node * self.width + letters[end]
            at = np.minimum(np.searchsorted(self.branches, sought), len(self.branches) - 1)
            goes_on = self.branches[at] == sought
            start, end, node = start[goes_on], end[goes_on] + 1, self.children[at[goes_on]]
            ends_here = self.weights[node] > -math.inf
            found.append((start[ends_here], end[ends_here], node[ends_here]))
            if len(found) == 1:
                inside[found[0][0]] = False
        other = np.flatnonzero(inside)  # characters that are no piece
        found.append((other, other + 1, np.zeros(len(other), np.int64)))
        start, end, node = map(np.concatenate, zip(*found, strict=True))
        weight = self.weights[node]
        kinds, kind = np.unique(codes[other], return_inverse=True)
        spelt = [np.frombuffer(chr(c).encode(), np.uint8) for c in kinds]
        weight[len(weight) - len(other):] = np.array([self.byte_weights[b].sum() for b in spelt])[kind]
        order = np.argsort(place[start], kind="stable")
        steps = np.searchsorted(place[start[order]], np.arange(sizes.max(initial=1)))
        return Arcs(start[order], end[order], node[order], weight[order], steps, last + 1 - sizes, last, codes)

    def log_probabilities(self, texts: list[str]) -> np.ndarray:
        """Natural log, for each word, of the sum over all ways to cut it."""
        return np.concatenate([np.zeros(0), *(a.forward()[a.last] for a in map(self.arcs, in_portions(texts)))])

    def expected(self, texts: list[str]) -> dict[str, float]:
        """How often each piece is expected in the words, over all ways to cut them."""
        pieces, by_bytes = np.zeros(len(self.names)), np.zeros(256)
        for arcs in map(self.arcs, in_portions(texts)):
            times = arcs.expected()
            pieces += np.bincount(arcs.node, times, len(pieces))
            other = arcs.node == 0
            kinds, kind = np.unique(arcs.codes[arcs.start[other]], return_inverse=True)
            for code, n in zip(kinds, np.bincount(kind, times[other], len(kinds)), strict=True):
                np.add.at(by_bytes, np.frombuffer(chr(code).encode(), np.uint8), n)
        found = {self.names[i]: float(pieces[i]) for i in np.flatnonzero(pieces[1:]) + 1}
        return found | {f"<0x{b:02X}>": float(by_bytes[b]) for b in np.flatnonzero(by_bytes)}


@dataclass
class Arcs:
    """Pieces in words that stand one after the other; ``steps`` says where each place's pieces begin."""

    start: np.ndarray
    end: np.ndarray
    node: np.ndarray
    weight: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    last: np.ndarray
    codes: np.ndarray

    def by_place(self) -> list[slice]:
        return [slice(a, b) for a, b in pairwise([*self.steps.tolist(), len(self.start)]) if a < b]

    def forward(self) -> np.ndarray:
        """Natural log, for each place, of the sum over all ways to get there."""
        total = np.full(len(self.codes), -math.inf)
        total[self.first] = 0.0
        for step in self.by_place():  # within a step, all ends differ
            end = self.end[step]
            total[end] = np.logaddexp(total[end], total[self.start[step]] + self.weight[step])
        return total

    def expected(self) -> np.ndarray:
        """How often each piece is used.  Going back from the end, each place shares out its own
        probability among the pieces that end there, so no number vanishes however long a word is."""
        total = self.forward()
        times = np.exp(total[self.start] + self.weight - total[self.end])
        passed = np.zeros(len(self.codes))
        passed[self.last] = 1.0
        for step in reversed(self.by_place()):
            times[step] *= passed[self.end[step]]
            np.add.at(passed, self.start[step], times[step])
        return times


def in_portions(texts: list[str], most: int = 1 << 19) -> Iterator[list[str]]:
    """The words in groups of at most ``most`` characters; a longer word is a group of its own."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def vocabulary_weights(model_file: str) -> dict[str, float]:
    """Log probabilities of the pieces by their order of score, as word ranks are distributed."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    weights = {}
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            weights[piece] = 1e-6
        elif not (model.is_control(i) or model.is_unknown(i)) and piece == piece.translate(
                {c: c + 32 for c in range(65, 91)}):
            weights[piece] = 1 / (10 - model.get_score(i))
    weights.setdefault(SPACE, 1e-6)
    return normalised(weights)


def normalised(weights: dict[str, float]) -> dict[str, float]:
    total = math.fsum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


def refitted(distinct_words: DataFrame, pieces: dict[str, float], lattice: Broadcast) -> dict[str, float]:
    """One pass of expectation maximisation: piece weights from how often the words use each piece."""
    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            total.update(lattice.value.expected(batch.column("word").to_pylist()))
        yield from in_batches(total.items(), pa.schema([("piece", pa.string()), ("n", pa.float64())]))

    expected = (distinct_words.mapInArrow(expect, "piece string, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")))
    found = {r.piece: r.n for r in expected.collect()}  # at most one row per vocabulary piece
    return normalised({p: found.get(p, 0.0) + 0.01 for p in pieces})


def text_likelihood(docs: DataFrame, model_file: str, *, training: Column, id_col: str = "doc_id",
                    text_col: str = "text", frequent: int = 200_000, passes: int = 1) -> DataFrame:
    """Log10 probability of every row of ``docs``, with a word-count baseline.

    The model learns from the rows for which ``training`` (a condition on the column ``id``)
    holds.  Texts are lower-cased (A-Z) and cut into words at ASCII white space; an end follows
    each text and counts as a token.  Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-0.1 word counts) and ``score`` (the lattice).
    A NULL or empty text is an end alone.  Repeated rows each give a row, and each counts.  The
    ``frequent`` most frequent words are broadcast; only rarer ones pass a shuffle.
    """
    spark = docs.sparkSession
    sc = spark.sparkContext
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    flagged = texts.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for text, learn in rows_of(batches, "text", "training"):
            found = words(text)
            if learn:
                counts.update(found)
            else:
                for word in found:
                    counts[word] += 0
            if len(counts) > 400_000:
                yield from in_batches(counts.items(), counted, size=50_000)
                counts.clear()
        yield from in_batches(counts.items(), counted, size=50_000)

    counts = staged(flagged.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    n = F.col("n")
    found = counts.agg(F.sum("n").alias("tokens"), F.count_if(n > 0).alias("types"),
                       F.count_if(n == 1).alias("once"), F.count_if(n == 2).alias("twice")).first()
    ends = flagged.filter("training").count()
    tokens, types = (found.tokens or 0) + ends, found.types + (ends > 0)
    discount = min(max(found.once / max(found.once + 2 * found.twice, 1), 0.1), 0.9)
    to_pieces = discount * found.types / tokens if tokens else 0.5

    pieces = vocabulary_weights(model_file)
    lattice = sc.broadcast(Lattice(pieces))
    learnt = counts.filter(n > 0).select("word")
    for _ in range(passes):
        pieces = refitted(learnt, pieces, lattice)
        lattice = sc.broadcast(Lattice(pieces))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.maximum(batch.column("n").to_numpy() - discount, 0) / max(tokens, 1)
            by_pieces = lattice.value.log_probabilities(batch.column("word").to_pylist())
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(own), math.log(to_pieces or 1e-300) + by_pieces) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(score)],
                                             names=["word", "n", "score"])

    scored = staged(counts.mapInArrow(weigh, "word string, n long, score double"), "word-scores")
    top = scored.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    table = sc.broadcast(top.combine_chunks())

    def base(n):
        return np.log10((n + SMOOTHING) / (tokens + SMOOTHING * (types + 1)))

    end_score = math.log10(ends / tokens) if ends else math.log10(0.5)
    parts = pa.schema([("row", pa.int64()), ("id", texts.limit(0).toArrow().schema.field("id").type),
                       ("word", pa.string()), ("times", pa.int64()), ("tokens", pa.int64()),
                       ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        number = dict(zip(known.column("word").to_pylist(), range(known.num_rows), strict=True)).get
        n = np.append(known.column("n").to_numpy(), 0)
        word_base, word_score = base(n), np.append(known.column("score").to_numpy(), 0.0)
        word_base[-1] = 0.0  # words that are not in the table come last and add nothing here

        def rows() -> Iterator[tuple]:
            row = TaskContext.get().partitionId() << 40
            for ident, text in rows_of(batches, "id", "text"):
                row += 1
                found = words(text)
                at = np.array([number(w, -1) for w in found], np.int64)
                yield (row, ident, f" {row}", 0, len(found) + 1, int((n[at] > 0).sum()) + (ends > 0),
                       float(word_base[at].sum() + base(ends)), float(word_score[at].sum() + end_score))
                if len(at) and at.min() < 0:
                    rare = Counter(w for w, i in zip(found, at.tolist(), strict=True) if i < 0)
                    for word, times in rare.items():
                        yield row, None, word, times, 0, 0, 0.0, 0.0

        yield from in_batches(rows(), parts, size=20_000)

    looked_up = texts.mapInArrow(look_up, f"row long, id {kind}, word string, times long, tokens long, "
                                 "known long, base double, score double")
    rare = scored.select("word", n.alias("n"), F.col("score").alias("word_score"))
    rare_base = F.log10((F.coalesce(n, F.lit(0)) + SMOOTHING) / (tokens + SMOOTHING * (types + 1)))
    total = (looked_up.join(rare, "word", "left")
             .groupBy("row").agg(
                 F.max("id").alias(id_col), F.sum("tokens").alias("n_tokens"),
                 F.sum(F.col("known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("base") + F.col("times") * rare_base).alias("base_score"),
                 F.sum(F.col("score") + F.col("times") * F.coalesce("word_score", F.lit(0.0))).alias("score")))
    return total.select(id_col, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        "base_score", "score")
