"""Exact top-k book lists for readers of a saved model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import topk
from shelfwise.operators.relevance import relevant_rows
from shelfwise.plans.scoring import DEFAULT_MODEL, load_version
from shelfwise.sources.tables import read_interactions


def _with_model(df: DataFrame, model_id: int) -> DataFrame:
    return df.withColumn("model_id", F.lit(model_id).cast("bigint"))


def exact_lists(readers: DataFrame, books: DataFrame, model_id: int, k: int,
                exclude: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """Top-k lists (user_id, recommendations) of the given readers under one version, with their columns in ``carry``."""
    ex = _with_model(exclude, model_id) if exclude is not None else None
    out = topk.top_k(_with_model(readers, model_id), _with_model(books, model_id), k, ["model_id"], exclude=ex,
                     carry=carry)
    return out.select("user_id", "recommendations", *(carry or []))


def recommend_all_readers(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                          k: int = 500) -> DataFrame:
    """Exact top-k books for every reader with a vector; seen books stay in."""
    readers, books, _ = load_version(spark, data_dir, model_id)
    return exact_lists(readers, books, model_id, k)


def heldout_readers(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Distinct readers with at least one relevant read shelving."""
    return relevant_rows(read_interactions(spark, data_dir), threshold).select("user_id").distinct()


def recommend_heldout_readers(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                              k: int = 500, threshold: int = 3) -> DataFrame:
    """Exact top-k books for readers with relevant held-out shelvings (and a vector)."""
    readers, books, _ = load_version(spark, data_dir, model_id)
    wanted = readers.join(heldout_readers(spark, data_dir, threshold), "user_id", "left_semi")
    return exact_lists(wanted, books, model_id, k)


def recommend_unseen(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                     k: int = 10) -> DataFrame:
    """Top-k books per reader among books the reader has never shelved, as ranked rows."""
    readers, books, _ = load_version(spark, data_dir, model_id)
    seen = read_interactions(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
    ).select("user_id", "book_id")
    lists = exact_lists(readers, books, model_id, k, exclude=seen)
    return topk.explode_ranked(lists, ["user_id"])


# Reference SQL (DuckDB, tables as views under their names) for checking the jobs above.

_RANKED_SQL = """
WITH r AS (SELECT user_id, features FROM reader_factors WHERE model_id = 2 {reader_filter}),
b AS (SELECT book_id, features FROM book_factors WHERE model_id = 2),
s AS (SELECT r.user_id, b.book_id, list_dot_product(r.features::DOUBLE[], b.features::DOUBLE[]) AS score
      FROM r, b {pair_filter}),
t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS rank FROM s)
SELECT * FROM t WHERE rank <= {k}
"""


def ranked_sql(k: int = 500, reader_filter: str = "", pair_filter: str = "") -> str:
    """Top-k books per reader by brute force, long form (user_id, book_id, score, rank)."""
    return _RANKED_SQL.format(k=k, reader_filter=reader_filter, pair_filter=pair_filter)


def lists_sql(ranked: str) -> str:
    return (f"SELECT user_id, list({{'book_id': book_id, 'score': score}} ORDER BY rank) AS recommendations "
            f"FROM ({ranked}) GROUP BY user_id")


RECOMMEND_ALL_READERS_SQL = lists_sql(ranked_sql(500))

RECOMMEND_HELDOUT_READERS_SQL = lists_sql(ranked_sql(
    500, reader_filter="AND user_id IN (SELECT user_id FROM interactions WHERE is_read = 1 "
                       "AND book_id IS NOT NULL AND rating >= 3)"))

RECOMMEND_UNSEEN_SQL = "SELECT user_id, CAST(rank AS INTEGER) AS rank, book_id, score FROM (" + ranked_sql(
    10, pair_filter="WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = r.user_id "
                    "AND i.book_id = b.book_id)") + ")"
