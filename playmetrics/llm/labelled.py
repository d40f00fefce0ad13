"""Training samples of labelled documents, and the logistic calibration that classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str,
                   training: Column, per_class: int) -> tuple[list[str], np.ndarray, float]:
    """Texts and 0/1 labels of a bounded sample, and the share of label 1 among all training rows.

    At most ``per_class`` rows of each label are taken, in the order of a hash of their ids, from
    the labelled rows for which ``training`` (a condition on the column ``id``) holds.  Rows with a
    NULL id or label are left out, and a repeated id counts once.
    """
    usable = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1)).filter(training)
              .groupBy("id").agg(F.max("label").alias("label")))
    share = usable.agg(F.avg("label")).first()[0]
    chosen = None
    for value in (0, 1):
        part = usable.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow())
    rows = rows.sort_by("id")
    return rows.column("text").to_pylist(), rows.column("label").to_numpy().astype(int), share or 0.0


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (first column of ``x``: ones), by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(50):
        p = probability(x @ w)
        gradient = x.T @ (weights * (p - y)) + penalty * w
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def class_weights(y: np.ndarray, share: float) -> np.ndarray:
    """Row weights that give a sample the label share of the rows it was drawn from."""
    ones = max(y.mean(), 1e-9)
    return np.where(y == 1, share / ones, (1 - share) / max(1 - ones, 1e-9))
