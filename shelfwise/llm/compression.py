"""Quality by compression: which of two dictionaries makes a text smaller?

One zstandard dictionary is built from good labelled texts and one from bad ones.
A text is cut into blocks, every block is compressed with either dictionary, and
the difference of the summed sizes over their sum becomes a probability. How much
the text shrinks at all is a second feature, since endless repetition shrinks alike
with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fit_logistic, fold, sample_labelled
from shelfwise.llm.tables import read
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

#: Texts of each class for the dictionaries and the calibration, at most.
TEXTS_PER_CLASS = 2_000
DICTIONARY_BYTES = 1 << 17
#: Blocks are short, so that a text's own repetitions don't drown the dictionary.
BLOCK_BYTES = 2_048
#: Labelled texts that tell how an empty one scores.
SHORTEST = 20


@dataclass
class CompressionModel:
    """Two dictionaries, the weights that turn their compressed sizes into a score, and the score of an empty text."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    empty: float = 0.5

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """Per text the difference of both sizes over their sum, and the logarithm of the text's share that is left.

        Both are 0 for an empty text.
        """
        import zstandard

        good, bad = (
            zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        )
        out = []
        for text in texts:
            data, a, b = text.encode("utf-8", "surrogatepass"), 0, 0
            for at in range(0, len(data), BLOCK_BYTES):
                block = data[at : at + BLOCK_BYTES]
                a += len(good.compress(block))
                b += len(bad.compress(block))
            out.append(((b - a) / (a + b), np.log((a + b) / (2 * len(data)))) if data else (0.0, 0.0))
        return np.array(out, np.float64).reshape(-1, 2)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """The probability that each text is good. Empty texts compress to nothing and have a learned score of their own."""
        features = self.features(texts)
        logits = features @ self.weights[:-1] + self.weights[-1]
        return np.where(features.any(axis=1), 1 / (1 + np.exp(-np.clip(logits, -500, 500))), self.empty)


def fit(texts: list[str], good: np.ndarray) -> CompressionModel:
    """Build the dictionaries from one half of the labelled texts and calibrate on the other.

    An empty text scores by the labels of the ``SHORTEST`` texts and any that are as short.
    """
    import zstandard

    def dictionary(part: list[str]) -> bytes:
        blocks = [d[i : i + BLOCK_BYTES] for d in (t.encode("utf-8", "surrogatepass") for t in part) for i in range(0, len(d), BLOCK_BYTES)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
        except zstandard.ZstdError:  # too few samples to choose from: take them all
            return b"".join(blocks)[-DICTIONARY_BYTES:]

    half = np.where(good == 1, np.cumsum(good == 1), np.cumsum(good != 1)) % 2 == 1  # of each class
    model = CompressionModel(
        *[dictionary([t for t, h, y in zip(texts, half, good) if h and y == want]) for want in (1, 0)], np.zeros(3)
    )
    lengths = np.array([len(t) for t in texts], int)
    if len(texts):
        short = lengths <= np.sort(lengths)[:SHORTEST][-1]
        among_good, among_bad = ((short[good == y].sum() + 0.5) / ((good == y).sum() + 1) for y in (1, 0))
        model.empty = float(among_good / (among_good + among_bad))
    held = ~half
    model.weights = fit_logistic(model.features([t for t, h in zip(texts, held) if h]), good[held], 1e-7)
    return model


def fit_documents(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on the documents whose ``labels.quality`` is known, outside the held-out fold."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return fit(*sample_labelled(docs, known, "quality", TEXTS_PER_CLASS))


def held_out(doc_id: Column) -> Column:
    """Whether a document serves to measure the classifier only."""
    return F.coalesce(fold(doc_id, 5) == 0, F.lit(False))


def quality(model: CompressionModel, text: Column) -> Column:
    """The probability that a text is good. A null text counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score(t.as_py() or "" for t in batch), pa.float64())

    return scored(text)


def score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    model = fit_documents(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
