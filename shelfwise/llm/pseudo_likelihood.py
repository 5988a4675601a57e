"""Language-model scores by masked pseudo-likelihood.

Every word is hidden in turn and predicted from the words on both sides of it;
the sum of the logarithms of these probabilities scores the text. The network
sees ``WINDOW`` words on either side. Words are hashed into ``WORDS`` columns,
which are dealt to ``CLASSES`` classes of about equal frequency: the network
predicts the class, and the counts of the whole corpus say how likely the word is
within its class. They are kept for every word, not for columns, so a rare word
doesn't pass for a common one in its column. Tasks hold the counts of common
words; those of all others stay in a table and are joined.

Each training round reads all texts and hides every ``ROUNDS``-th word of each,
from another first word on, so that after the last round every word has been
predicted once. A round starts every task from the same weights and averages what
the tasks have learned on their parts. How the texts are dealt to tasks changes
the order of the steps, but not what is learned from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep, read
from shelfwise.llm.words import word_hashes
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

WORD_BITS = 14
WORDS = 1 << WORD_BITS
CLASSES = 128
WINDOW = 3
WIDTH = 16
HIDDEN = 32
ROUNDS = 3
#: A word is common if it makes up at least one in so many words of the corpus.
COMMON = 1 << 18
#: All unseen words of a column together count as so many occurrences.
UNSEEN = 0.5
#: Weight tables that one task averages at a time.
FAN_IN = 8
SHAPES = ((WORDS + 1, WIDTH), (2 * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))


def padded(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one row with ``WINDOW`` empty places (column ``WORDS``) around each, and where their words lie."""
    gap = np.full(WINDOW, WORDS, np.int32)
    row = np.concatenate([gap, *(x for c in columns for x in (c, gap))])
    return row, np.flatnonzero(row != WORDS)


@dataclass
class Network:
    """Word vectors, a hidden layer and an output layer over classes."""

    weights: list[np.ndarray]

    @classmethod
    def start(cls, class_counts: np.ndarray) -> Network:
        random = np.random.default_rng(11)
        vectors, inner, bias, outer, _ = (random.normal(0, 0.3, shape).astype(np.float32) for shape in SHAPES)
        vectors[WORDS] = 0
        return cls([vectors, inner, bias * 0, outer * 0, np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32)])

    @classmethod
    def unpack(cls, data: bytes) -> Network:
        flat, parts = np.frombuffer(data, np.float32), []
        for shape in SHAPES:
            size = int(np.prod(shape))
            parts.append(flat[:size].reshape(shape).copy())
            flat = flat[size:]
        return cls(parts)

    def pack(self) -> bytes:
        return b"".join(w.astype(np.float32).tobytes() for w in self.weights)

    def hidden(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inputs and the hidden layer from the ``2 * WINDOW`` columns around each word, left side first."""
        vectors, inner, bias, _, _ = self.weights
        sides = [vectors[side].sum(axis=0) for side in (context[:WINDOW], context[WINDOW:])]
        x = np.concatenate(sides, axis=1)
        return x, np.tanh(x @ inner + bias)

    def learn(self, row: np.ndarray, places: np.ndarray, classes: np.ndarray, rate: float = 0.2, batch: int = 256) -> None:
        """One pass of gradient steps that predict the words at ``places`` of a padded row."""
        vectors, inner, bias, outer, level = self.weights
        flat, cells = vectors.reshape(-1), np.arange(WIDTH)
        around = np.array([*range(-WINDOW, 0), *range(1, WINDOW + 1)])[:, None]
        for at in range(0, len(places), batch):
            here = places[at : at + batch]
            seen = row[here + around]
            x, h = self.hidden(seen)
            p = np.exp(h @ outer + level)
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(here)), classes[row[here]]] -= 1
            p *= rate / batch
            back = (p @ outer.T) * (1 - h * h)
            into = back @ inner.T * (batch / 8)
            outer -= h.T @ p
            level -= p.sum(axis=0)
            inner -= x.T @ back
            bias -= back.sum(axis=0)
            for side, columns in enumerate((seen[:WINDOW], seen[WINDOW:])):
                pull = np.broadcast_to(into[:, side * WIDTH : (side + 1) * WIDTH], (*columns.shape, WIDTH))
                # much faster on single numbers than on rows
                np.subtract.at(flat, (columns[..., None] * WIDTH + cells).ravel(), pull.ravel())
            vectors[WORDS] = 0

    def log_probabilities(self, row: np.ndarray, places: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The logarithm of each hidden word's class probability."""
        vectors, inner, bias, outer, level = self.weights
        out = np.empty(len(places), np.float32)
        for at in range(0, len(places), 8192):
            here = places[at : at + 8192]
            first, last = here[0] - WINDOW, here[-1] + WINDOW + 1
            e = vectors[row[first:last]]
            here = here - first
            x = np.concatenate(
                [sum(e[here - i] for i in range(1, WINDOW + 1)), sum(e[here + i] for i in range(1, WINDOW + 1))], axis=1
            )
            z = np.tanh(x @ inner + bias) @ outer + level
            right = z[np.arange(len(here)), classes[row[first:last][here]]]
            out[at : at + 8192] = right - np.log(np.exp(z, out=z).sum(axis=1))
        return out


@dataclass
class Model:
    """A network with what is known of the words that it was fitted on."""

    network: Network
    #: The class of each column, and the occurrences in each class.
    classes: np.ndarray
    class_counts: np.ndarray
    #: The common words in order, and their occurrences.
    common: np.ndarray
    common_counts: np.ndarray
    #: All other words (``word``, ``n``).
    others: DataFrame


def columns_of(words: Iterable[np.ndarray]) -> list[np.ndarray]:
    return [(w >> np.uint64(64 - WORD_BITS)).astype(np.int32) for w in words]


def count_words(docs: DataFrame) -> DataFrame:
    """The hash of each word (``word``) and its occurrences (``n``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.empty(0, np.uint64), *word_hashes(t.as_py() for t in batch.column(0))]
            names, counts = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts, pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(rows, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def hidden_places(columns: list[np.ndarray], places: np.ndarray, turn: int) -> np.ndarray:
    """The places of the words that a round hides, mixed. They depend on each text alone, not on its batch."""
    number = np.concatenate([np.empty(0, np.int64), *(np.arange(len(c)) for c in columns)])
    return np.random.default_rng(len(places)).permutation(places[number % ROUNDS == turn])


def deal_classes(counts: np.ndarray) -> np.ndarray:
    """A class for each column, so that classes have about equal counts and frequent words share theirs with few."""
    order = np.argsort(-counts, kind="stable")
    middle = np.cumsum(counts[order] + UNSEEN) - (counts[order] + UNSEEN) / 2
    classes = np.empty(WORDS, np.int64)
    classes[order] = (middle * CLASSES / (counts + UNSEEN).sum()).astype(np.int64)
    return classes


def average(parts: DataFrame) -> Network | None:
    """The mean of packed weights, each weighed by its number of examples, summed in a tree of tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            for weights, count in zip(*batch.columns):
                values = np.frombuffer(weights.as_py(), np.float32) * np.float32(count.as_py())
                total, n = values if total is None else total + values, n + count.as_py()
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([(total / n).tobytes()]), pa.array([n])], names=["weights", "n"])

    parts = keep(parts, "network_parts")
    left = parts.count()
    while left > 1:
        left = -(-left // FAN_IN)
        parts = parts.repartition(left).mapInArrow(add, "weights binary, n bigint")
    row = parts.head()
    return Network.unpack(bytes(row.weights)) if row else None


def fit(docs: DataFrame) -> Model:
    """Count the words of ``docs`` (text) and train a network on them."""
    words = keep(count_words(docs), "word_counts")
    counts = np.zeros(WORDS)
    column = F.shiftrightunsigned("word", 64 - WORD_BITS).cast("int")
    for r in words.groupBy(column.alias("column")).agg(F.sum("n").alias("n")).collect():
        counts[r.column] = r.n
    often = F.col("n") * COMMON >= int(counts.sum())
    table = words.filter(often).toArrow()
    common, common_counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(common)
    classes = deal_classes(counts)
    class_counts = np.bincount(classes, counts + UNSEEN, CLASSES)
    network = Network.start(class_counts)
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast((network.pack(), classes, turn))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, dealt, turn = shared.value
            own, n = Network.unpack(start), 0
            for batch in batches:
                columns = columns_of(word_hashes(t.as_py() for t in batch.column(0)))
                row, places = padded(columns)
                places = hidden_places(columns, places, turn)
                own.learn(row, places, dealt)
                n += len(places)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([own.pack()]), pa.array([n])], names=["weights", "n"])

        network = average(docs.select("text").mapInArrow(train, "weights binary, n bigint")) or network
    return Model(network, classes, class_counts, common[order], common_counts[order], words.filter(~often))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its words, its pseudo-log-likelihood and the mean over its words.

    A text without words scores 0 and has no mean.
    """
    levels = -np.log(np.maximum(model.class_counts, UNSEEN))[model.classes]
    known = (model.common, np.log(model.common_counts))
    shared = docs.sparkSession.sparkContext.broadcast((model.network.pack(), model.classes, levels, *known))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, classes, levels, common, logs = shared.value
        own = Network.unpack(packed)
        for batch in batches:
            words = list(word_hashes(t.as_py() for t in batch.column(2)))
            ends = np.cumsum([0, *map(len, words)])
            row, places = padded(columns_of(words))
            words = np.concatenate([np.empty(0, np.uint64), *words])
            # every word that isn't common counts as unseen until the others are joined
            counted, other = np.full(len(words), np.log(UNSEEN)), np.ones(len(words), bool)
            if len(common):
                at = np.minimum(np.searchsorted(common, words), len(common) - 1)
                other = common[at] != words
                counted[~other] = logs[at[~other]]
            found = own.log_probabilities(row, places, classes) + levels[row[places]] + counted
            sums = np.diff(np.concatenate([[0.0], np.cumsum(found)])[ends])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(other))[ends], pa.int32()), pa.array(words[other].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends)), pa.array(sums), lists], names=["row", "doc_id", "n_words", "sum", "others"]
            )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    scored = keep(numbered.mapInArrow(rows, "row bigint, doc_id bigint, n_words bigint, sum double, others array<bigint>"), "scored_texts")
    others = scored.select("row", F.explode("others").alias("word")).join(model.others, "word")
    others = others.groupBy("row").agg(F.sum(F.log(F.col("n") / UNSEEN)).alias("more"))
    total = F.col("sum") + F.coalesce("more", F.lit(0.0))
    scored = scored.join(others, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return scored.withColumn("mean_log_probability", F.col("log_likelihood") / F.nullif(F.col("n_words"), F.lit(0)))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a network trained on them."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return score(docs, fit(docs))
