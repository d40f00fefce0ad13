"""Text quality from trusted good documents and unlabelled ones.

Trusted documents show what good text looks like; unlabelled ones are a mixture
of good and bad in which the share of good ones is known.  That is enough to
learn a classifier: the risk on bad text is the risk on unlabelled text less
what its good share contributes.  A finite sample can push that difference below
zero, which means overfitting, so training then steps back instead
(the non-negative estimator).  Scores are finally calibrated on labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import id_and_text, release_memory, small_parts
from playmetrics.llm.labelled import class_weights, fit_logistic, labelled_texts, probability


def features(text: str) -> np.ndarray:
    """How a text is written: its bytes, and the length, variety and repetition of its words."""
    data = text.encode()
    share = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
    words = data.split()
    n = len(words)
    counts = Counter(words)
    top = max(counts.values(), default=0)
    again = sum(map(bytes.__eq__, words, words[1:]))
    lines = data.count(b"\n") + 1
    shape = [np.log1p(n), len(data) / (n + 1) / 10, len(counts) / (n + 1),
             np.log1p(len(counts)) / np.log(n + 2), top / (n + 1), again / (n + 1), lines / (n + 1),
             float(n == 0)]
    return np.concatenate([np.sqrt(share), shape])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.spread, -6, 6)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margins = self.scaled(np.array([features(t or "") for t in texts])) @ self.weights
        return probability(self.calibration[0] + self.calibration[1] * margins)


@dataclass
class Unlearnt:
    """Stands in for a model where there are no examples of both labels."""

    score: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return np.full(len(texts), self.score)


def products(x: np.ndarray) -> np.ndarray:
    """Sums over rows of the products of any two columns, the upper triangle as one row."""
    return (x.T @ x)[np.triu_indices(x.shape[1])]


def mean_products(sums: np.ndarray, columns: int) -> np.ndarray:
    """The square matrix of means behind such sums; the first column is all ones."""
    upper = np.zeros((columns, columns))
    upper[np.triu_indices(columns)] = sums / sums[0]
    return upper + np.triu(upper, 1).T


def learn_from_positives(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *,
                         steps: int = 1500, rate: float = 0.01, ridge: float = 1e-3) -> np.ndarray:
    """Weights (intercept first) that minimise the non-negative risk under squared loss, by Adam.

    Both sides are given as mean products of features, which is all that squared loss needs, so a
    step costs the same however many documents they stand for.
    """
    w, first, second = np.zeros(len(positive)), 0.0, 0.0
    for step in range(1, steps + 1):
        up, uu = positive @ w, unlabelled @ w
        on_bad = (1 + 2 * uu[0] + w @ uu) - prior * (1 + 2 * up[0] + w @ up)
        bad = 2 * (unlabelled[0] + uu) - 2 * prior * (positive[0] + up)
        good = 2 * prior * (up - positive[0])
        gradient = (good + bad if on_bad >= 0 else -bad) + ridge * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def learn(docs: DataFrame, labels: DataFrame, *, training: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", per_class: int = 4000) -> QualityModel | Unlearnt:
    """A model of good text.

    ``training`` says, of the column ``id``, which rows may be learnt from.  At most ``per_class``
    labelled rows of each label are; they also set the scale of the features.  Unlabelled texts count
    in full: the executors add up the products of their features.  The share of good documents among
    the labelled rows is the class prior.  Without examples of both labels every score is that share
    (1 without any labels: nothing is known to be bad).
    """
    texts, good, share = labelled_texts(docs, labels, id_col=id_col, text_col=text_col,
                                        label_col=label_col, training=training, per_class=per_class)
    if len(set(good.tolist())) < 2:
        return Unlearnt(float(share) if len(good) else 1.0)
    x = np.array(list(map(features, texts)))
    model = QualityModel(x.mean(0), x.std(0) + 1e-3, np.zeros(x.shape[1] + 1), np.array([0.0, 1.0]))
    scaled = model.scaled(x)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in small_parts(batches):
            total = total + products(model.scaled(np.array(list(map(features, batch.column("text").to_pylist())))))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)],
                                             names=["place", "total"])
        release_memory()

    usable = id_and_text(docs, id_col, text_col).filter(F.col("id").isNotNull()).filter(training)
    # One row for each pair of features, whatever the number of documents.
    sums = (usable.select("text").mapInArrow(add_up, "place int, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place"))
    width = scaled.shape[1]
    model.weights = learn_from_positives(mean_products(products(scaled[good == 1]), width),
                                         mean_products(sums.column("total").to_numpy(), width), share)
    margin = np.column_stack([np.ones(len(x)), scaled @ model.weights])
    model.calibration = fit_logistic(margin, good, class_weights(good, share), ridge=0.1)
    return model


def quality(docs: DataFrame, labels: DataFrame, *, training: Column, id_col: str = "doc_id",
            text_col: str = "text", **options) -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) of every
    row of ``docs``, by a model that ``learn`` makes of them (``options`` are passed on).

    A NULL or empty text is scored as a text without words; repeated rows and NULL ids each give a row.
    """
    model = learn(docs, labels, training=training, id_col=id_col, text_col=text_col, **options)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = id_and_text(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            scores = shared.value.scores(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], names=["id", "score"])
        release_memory()

    scored = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, *, training: Column, id_col: str = "doc_id",
                   text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, unchanged; judged and passed on in one go."""
    model = learn(docs, labels, training=training, id_col=id_col, text_col=text_col, **options)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            yield part.filter(pa.array(shared.value.scores(part.column(text_col).to_pylist()) >= 0.5))
        release_memory()

    return docs.mapInArrow(run, docs.schema)
