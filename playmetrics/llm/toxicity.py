"""Toxicity by compression distance to toxic and to ordinary text.

Two zstandard dictionaries are trained: one on the words and word beginnings
that set toxic documents apart, one on ordinary words.  A window of one word is
compressed with each; toxic words shrink with the first dictionary only.  How
much the two lengths say was calibrated on documents that the dictionaries had
not seen.  A document's evidence is summed over all its windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import id_and_text
from playmetrics.llm.labelled import class_weights, fit_logistic, labelled_texts, probability

#: A-Z to lower case, punctuation to spaces.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\"'()[]", bytes(range(97, 123)) + b" " * 12)
#: Follows every window, and is in both dictionaries: zstandard finds no matches in a block's last
#: bytes and leaves blocks alone in which it would save too little.
CARRIER = bytes((37 * i * i + 11 * i) % 128 + 128 for i in range(48))
LONGEST = 63
CELLS = 256
SETTINGS = zstandard.ZstdCompressionParameters.from_level(
    3, strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=15,
    format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_checksum=0, write_content_size=0, write_dict_id=0)


def words(text: str) -> list[bytes]:
    return text.encode().translate(PLAIN).split()


def dictionary_text(parts: list[bytes]) -> bytes:
    return b" " + b" ".join(reversed(parts)) + b" " + CARRIER


class Windows:
    """Windows to cells: compressed length with the toxic dictionary, and how much longer it is
    with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes, cached: int = 400_000):
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            compression_params=SETTINGS, dict_data=zstandard.ZstdCompressionDict(
                text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for text in (toxic, ordinary))
        self.least = len(self.toxic.compress(CARRIER))
        self.known: dict[bytes, int] = {}
        self.cached = cached

    def cell(self, word: bytes) -> int:
        cell = self.known.get(word)
        if cell is None:
            window = b" " + word + b" " + CARRIER
            own = len(self.toxic.compress(window))
            longer = len(self.ordinary.compress(window)) - own
            cell = 16 * min(max(own - self.least, 0), 15) + min(max(longer + 5, 0), 15)
            if len(self.known) >= self.cached:
                self.known.clear()
            if len(word) <= LONGEST:
                self.known[word] = cell
        return cell

    def histogram(self, text: str) -> np.ndarray:
        cells = list(map(self.cell, words(text)))
        return np.bincount(np.array(cells, np.int64), minlength=CELLS)


def train_dictionaries(texts: list[set[bytes]], toxic: np.ndarray, size: int) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary, ``size`` bytes each at most.

    ``texts`` are the distinct words of each document.  The toxic dictionary gets words and word
    beginnings by how much more often toxic documents have them than ordinary ones.
    """
    counts = (Counter(), Counter())
    for found, label in zip(texts, toxic, strict=True):
        parts = {w for w in found if len(w) <= LONGEST}
        parts |= {w[:n] + b"\0" for w in parts for n in range(4, min(9, len(w)))}
        counts[label].update(parts)
    n_toxic, n_ordinary = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
    score = {}
    for part, n in counts[1].items():
        ratio = n / n_toxic / ((counts[0][part] + 1) / (n_ordinary + 1))
        if n > 1 and ratio > 3:
            score[part] = n * np.log(ratio)

    chosen: dict[bytes, int] = {}
    held = 0
    for part in sorted(score, key=lambda p: (-score[p], p.endswith(b"\0"), p)):
        text, n = part.rstrip(b"\0"), counts[1][part]
        if any(c.startswith(text) and n < 1.2 * m for c, m in chosen.items()):
            continue  # a chosen word already holds this beginning, and hardly any other word has it
        held += len(text) + 1
        if held > size:
            break
        chosen[text] = n
    usual, held = [], 0
    for part, _ in counts[0].most_common():
        if part in score or part.endswith(b"\0"):
            continue
        held += len(part) + 1
        if held > size:
            break
        usual.append(part)
    return dictionary_text(list(chosen)), dictionary_text(usual)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    evidence: np.ndarray  # log likelihood ratio of each cell
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, cells: np.ndarray) -> float:
        x = (document_evidence(cells, self.evidence) - self.mean) / self.spread
        return float(probability(self.weights[0] + x @ self.weights[1:]))


def document_evidence(cells: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """What a document's windows say together."""
    n = cells.sum() + 1
    strong = cells[evidence > 1.2].sum()
    return np.array([np.clip(cells @ evidence, -5, 20), cells @ evidence / n ** 0.5,
                     cells @ np.maximum(evidence - 0.5, 0) / n ** 0.5, np.log1p(strong), np.log(n),
                     np.log((strong + 0.2) / (n + 20))])


def fit_toxicity(texts: list[str], toxic: np.ndarray, share: float, *, dictionary_bytes: int = 2048,
                 parts: int = 3) -> ToxicityModel:
    """Train dictionaries and calibrate them on ``parts`` of the texts in turn, each time with
    dictionaries trained on the others."""
    _, first = np.unique(np.array([hash(t) for t in texts], np.int64), return_index=True)
    first.sort()  # copies would make a dictionary look better than it is
    texts, toxic = [texts[i] for i in first], toxic[first]
    names: dict[bytes, bytes] = {}  # documents share their words' objects, which saves most of the memory
    distinct = [{names.setdefault(w, w) for w in words(t)} for t in texts]
    unseen = np.zeros((len(texts), CELLS), np.int32)
    part = np.arange(len(texts)) % parts
    for p in range(parts):
        others = np.flatnonzero(part != p)
        windows = Windows(*train_dictionaries([distinct[i] for i in others], toxic[others], dictionary_bytes))
        for i in np.flatnonzero(part == p):
            unseen[i] = windows.histogram(texts[i])
    few = np.minimum(unseen, 3)  # a word repeated all over one document counts little
    ones, zeros = few[toxic == 1].sum(0), few[toxic == 0].sum(0)
    usual = (ones + zeros) / max(ones.sum() + zeros.sum(), 1)
    balance = (zeros.sum() + 1) / (ones.sum() + 1)
    evidence = (np.log((ones + 30 * usual + 0.3) / (ones.sum() + 31))
                - np.log((zeros + 30 * usual + 0.3 * balance) / (zeros.sum() + 30 + balance)))
    x = np.array([document_evidence(u, evidence) for u in unseen])
    mean, spread = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    weights = fit_logistic(x, toxic, class_weights(toxic, share))
    return ToxicityModel(*train_dictionaries(distinct, toxic, dictionary_bytes), evidence, weights, mean, spread)


def toxicity(docs: DataFrame, labels: DataFrame, *, training: Column, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "toxic", per_class: int = 3000) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row of ``docs``.

    ``training`` says, of the column ``id``, which labelled rows may be learnt from; at most
    ``per_class`` of each label are.  Without examples of both labels every score is the share of
    label 1 (0 without any labels).  A NULL or empty text gets the score of a text without words;
    repeated rows and NULL ids each give a row.
    """
    texts, toxic, share = labelled_texts(docs, labels, id_col=id_col, text_col=text_col,
                                         label_col=label_col, training=training, per_class=per_class)
    rows = id_and_text(docs, id_col, text_col)
    if len(set(toxic.tolist())) < 2:
        scored = rows.select("id", F.lit(float(share)).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(texts, toxic, share))
        kind = rows.schema["id"].dataType.simpleString()

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            windows = Windows(model.toxic, model.ordinary)
            for batch in batches:
                scores = [model.score(windows.histogram(t.as_py())) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())],
                                                 names=["id", "score"])

        scored = rows.mapInArrow(run, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
