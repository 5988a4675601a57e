"""Bounded samples of labelled texts for fitting classifiers, and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """At most ``per_class`` texts of each label 0 and 1, with their labels.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label. The rows are
    those with the smallest hashes of their ids, so the sample does not depend
    on partitioning; of several texts with one id, that with the smallest hash counts.
    Null and conflicting labels are left out.
    """
    clean = labels.groupBy("doc_id").agg(F.min(label).alias("_y"), F.max(label).alias("_high"))
    clean = clean.filter("doc_id is not null and _y = _high").select("doc_id", "_y")
    parts = [clean.filter(F.col("_y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    # the chosen rows number 2 * per_class at most
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "_y")
    rows = rows.agg(F.min_by("text", F.xxhash64("text")).alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text or "" for r in rows], np.array([r._y for r in rows], np.float64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights and a last constant of a logistic regression, by Newton's method, with classes of equal weight."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if len(set(y.tolist())) < 2:  # one class or none: nothing to tell apart
        return w
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-9])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + ridge @ w
        step = np.linalg.solve((x.T * (share * p * (1 - p))) @ x + ridge, gradient)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w
