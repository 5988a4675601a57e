"""Operations on saved factor vectors: prediction, norms and augmentation.

A model version is two vector tables keyed by original ids (reader vectors
and book vectors) plus its parameters. Prediction is an inner product of the
two vectors of a pair; pairs missing either vector get no prediction (the
"drop" cold-start rule).

Book vectors are small next to the shelf log, and one book holds a large share
of all shelvings, so joins of the log with book vectors broadcast the book side
when its measured size is under a limit; otherwise the join shuffles and
adaptive execution splits the hot key (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import append_value, as_double, book_extension, dot, norm

BROADCAST_LIMIT_BYTES = 256 << 20


def version_vectors(reader_factors: DataFrame, book_factors: DataFrame, model_id: int):
    """The reader and book vectors of one model version."""
    readers = reader_factors.where(F.col("model_id") == model_id).select("user_id", "features")
    books = book_factors.where(F.col("model_id") == model_id).select("book_id", "features")
    return readers, books


def maybe_broadcast(df: DataFrame, bytes_per_row: int, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast only when its row count proves it is under ``limit``."""
    n = df.count()
    if n * max(1, bytes_per_row) <= limit:
        return F.broadcast(df)
    return df


def with_vectors(rows: DataFrame, readers: DataFrame, books: DataFrame, rank: int | None = None,
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose reader and book both have vectors, with ``rv`` and ``bv`` attached."""
    r = readers.select(*keys, "user_id", F.col("features").alias("rv"))
    b = books.select(*keys, "book_id", F.col("features").alias("bv"))
    if rank:
        b = maybe_broadcast(b, 16 + 4 * rank + 8 * len(keys))
    on_book = [k for k in keys if k in rows.columns] + ["book_id"]
    return rows.join(b, on_book).join(r, [*keys, "user_id"])


def predict(rows: DataFrame, readers: DataFrame, books: DataFrame, rank: int | None = None,
            keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``prediction`` (inner product in double) to rows with both vectors."""
    joined = with_vectors(rows, readers, books, rank, keys)
    return joined.withColumn("prediction", dot("rv", "bv")).drop("rv", "bv")


def max_book_norms(book_factors: DataFrame) -> DataFrame:
    """The largest book vector norm of each model version (one row per version)."""
    return book_factors.groupBy("model_id").agg(F.max(norm("features")).alias("max_book_norm"))


def factor_norms(reader_factors: DataFrame, book_factors: DataFrame) -> DataFrame:
    """Norm of every saved vector, with the largest book norm of its version."""
    sides = reader_factors.select(
        F.lit("reader").alias("side"), "model_id", F.col("user_id").alias("id"), "features"
    ).unionByName(
        book_factors.select(F.lit("book").alias("side"), "model_id", F.col("book_id").alias("id"), "features")
    )
    # One row per model version: bounded by the number of versions.
    maxes = F.broadcast(max_book_norms(book_factors))
    return sides.select("side", "model_id", "id", norm("features").alias("norm")).join(
        maxes, "model_id", "left"
    ).select("side", "model_id", "id", "norm", "max_book_norm")


def augment_books(book_factors: DataFrame) -> DataFrame:
    """Book vectors as double with sqrt(M^2 - |v|^2) appended, M the version's largest norm.

    Every augmented book vector of a version then has norm M, so the cosine of
    an augmented reader (0 appended) and book equals inner / (|reader| * M):
    cosine order and inner-product order agree.
    """
    maxes = F.broadcast(max_book_norms(book_factors))
    return book_factors.join(maxes, "model_id").select(
        "model_id", "book_id",
        append_value("features", book_extension(norm("features"), F.col("max_book_norm"))).alias("features"),
    )


def augment_readers(reader_factors: DataFrame) -> DataFrame:
    """Reader vectors as double with 0 appended."""
    return reader_factors.select("model_id", "user_id", append_value("features", F.lit(0.0)).alias("features"))


def augmented_factors(reader_factors: DataFrame, book_factors: DataFrame) -> DataFrame:
    books = augment_books(book_factors).select(
        F.lit("book").alias("side"), "model_id", F.col("book_id").alias("id"), "features"
    )
    readers = augment_readers(reader_factors).select(
        F.lit("reader").alias("side"), "model_id", F.col("user_id").alias("id"), "features"
    )
    return books.unionByName(readers)


def doubles(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, as_double(col))
