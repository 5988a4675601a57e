"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

A text is lower-cased and its n-grams of 3 to 5 characters are hashed into
``FEATURES`` columns. A column that occurs in the text counts once, with the
logarithm of the ratio between its shares of toxic and other texts as its value.
A logistic regression over these values gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fold, sample_labelled
from shelfwise.llm.tables import read
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
#: Texts of each class that the classifier is fitted on, at most.
TEXTS_PER_CLASS = 2_000
#: Columns whose ratio is nearer to 0 than this are left out.
LEAST_RATIO = 0.7


def ngram_columns(text: str, seen: np.ndarray) -> np.ndarray:
    """The distinct columns of a text's n-grams. ``seen`` is scratch space of ``FEATURES`` 32-bit integers."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    found, key = [], chars
    for n in range(2, 6):
        key = key[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
        if n > 2 and len(key):
            found.append((key * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))
    columns = np.concatenate(found) if found else np.empty(0, np.uint32)
    order = np.arange(len(columns), dtype=np.int32)
    seen[columns] = order  # of equal columns, the last one stays
    return columns[seen[columns] == order]


@dataclass
class ToxicityModel:
    """One weight for each column, with the ratios multiplied in, and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, texts: Iterator[str]) -> np.ndarray:
        seen = np.zeros(FEATURES, np.int32)
        logits = [self.weights[ngram_columns(text, seen)].sum() + self.constant for text in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -500, 500)))


def fit(texts: list[str], toxic: np.ndarray, penalty: float = 1e-5, steps: int = 300) -> ToxicityModel:
    """Fit on labelled texts. With one class only, every score is one half."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(FEATURES), 0.0)
    seen = np.zeros(FEATURES, np.int32)
    rows = [ngram_columns(text, seen) for text in texts]
    n_toxic, n_other = toxic.sum(), len(toxic) - toxic.sum()
    in_toxic, in_other = np.zeros(FEATURES), np.zeros(FEATURES)
    for row, label in zip(rows, toxic):
        (in_toxic if label else in_other)[row] += 1
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_other + 1) / (n_other + 2))
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    # most columns say nothing; without them the texts take little room
    rows = [row[ratio[row] != 0] for row in rows]
    columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    share = np.where(toxic == 1, 0.5 / n_toxic, 0.5 / n_other)
    value = ratio[columns]
    w, constant = np.zeros(FEATURES), 0.0
    # accelerated gradient steps; the step size is the reciprocal of a bound on the curvature
    size = 4 / (np.bincount(owner, value**2, len(texts)).max() + 1)
    ahead, ahead_constant = w, constant
    for k in range(steps):
        logits = np.bincount(owner, (ahead[columns] * value), len(texts)) + ahead_constant
        miss = share * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic)
        new = ahead - size * (np.bincount(columns, miss[owner] * value, FEATURES) + penalty * ahead)
        new_constant = ahead_constant - size * miss.sum()
        pull = k / (k + 3)
        ahead, ahead_constant = new + pull * (new - w), new_constant + pull * (new_constant - constant)
        w, constant = new, new_constant
    return ToxicityModel(w * ratio, constant)


def fit_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents whose ``labels.toxic`` is known, outside the held-out fold."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return fit(*sample_labelled(docs, known, "toxic", TEXTS_PER_CLASS))


def held_out(doc_id: Column) -> Column:
    """Whether a document serves to measure the classifier only."""
    return F.coalesce(fold(doc_id, 3) == 1, F.lit(False))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic. A null text counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score(t.as_py() or "" for t in batch), pa.float64())

    return scored(text)


def score_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    model = fit_documents(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
