"""Data-quality jobs over the shelf log and saved vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import quality
from shelfwise.operators.prepare import subtract_rows
from shelfwise.session import run_folder
from shelfwise.sources.tables import (
    read_book_factors,
    read_interactions,
    read_model_runs,
    read_reader_factors,
    read_shelf_events,
    table_path,
)


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shelf log as stored, after checking the required integer columns.

    The table is read with the schema found in its files, so a missing or
    mistyped column fails here with its name instead of later as a wrong result.
    """
    df = spark.read.parquet(table_path(data_dir, "interactions"))
    quality.check_required_columns(df)
    return df.withColumn("user_id", F.col("user_id").cast("bigint")).withColumn(
        "book_id", F.col("book_id").cast("bigint")
    )


def validate_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every shelf-log row with its quarantine reason (null when valid).

    Writes valid rows to ``<out>/valid`` and the others to ``<out>/quarantine``,
    then returns both read back.
    """
    out_dir = out_dir or run_folder(spark, "validate_interactions")
    judged = quality.validate_interactions(read_interactions(spark, data_dir))
    judged.where(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{out_dir}/valid")
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(judged.schema).parquet(f"{out_dir}/valid", f"{out_dir}/quarantine")


def latest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (reader, book) pair."""
    return quality.latest_per_pair(read_interactions(spark, data_dir))


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs shelved with differing ratings or read flags."""
    return quality.conflicting_pairs(read_interactions(spark, data_dir))


def drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows not re-sent with identical values by the change feed."""
    cols = ["user_id", "book_id", "is_read", "rating"]
    left = read_interactions(spark, data_dir).select(*cols)
    right = read_shelf_events(spark, data_dir).select(*cols)
    return subtract_rows(left, right, cols)


def validate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector rows with the first problem found, checked against their version's parameters."""
    runs = read_model_runs(spark, data_dir)
    readers = quality.factor_problem("reader", runs, read_reader_factors(spark, data_dir), "user_id")
    books = quality.factor_problem("book", runs, read_book_factors(spark, data_dir), "book_id")
    return readers.unionByName(books)


# Reference SQL (DuckDB, tables as views under their names) for checking the jobs above.

VALIDATE_INTERACTIONS_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' WHEN book_id IS NULL THEN 'null_book'
  WHEN is_read IS NULL THEN 'null_is_read' WHEN is_read NOT IN (0, 1) THEN 'bad_is_read'
  WHEN rating IS NULL THEN 'null_rating' WHEN rating < 0 OR rating > 5 THEN 'bad_rating' END AS reason
FROM interactions
"""

LATEST_INTERACTIONS_SQL = """
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, book_id ORDER BY updated_at DESC NULLS LAST,
    rating DESC NULLS LAST, is_read DESC NULLS LAST, is_reviewed DESC NULLS LAST) AS rn
  FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL) WHERE rn = 1
"""

CONFLICTING_RATINGS_SQL = """
SELECT user_id, book_id, count(*) AS n_rows,
  count(DISTINCT coalesce(CAST(is_read AS VARCHAR), 'null') || '/' || coalesce(CAST(rating AS VARCHAR), 'null'))
    AS n_versions,
  min(updated_at) AS first_at, max(updated_at) AS last_at
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id HAVING n_versions >= 2
"""

DROP_RESENT_ROWS_SQL = """
SELECT i.user_id, i.book_id, i.is_read, i.rating FROM interactions i
WHERE NOT EXISTS (SELECT 1 FROM shelf_events e WHERE e.user_id IS NOT DISTINCT FROM i.user_id
  AND e.book_id IS NOT DISTINCT FROM i.book_id AND e.is_read IS NOT DISTINCT FROM i.is_read
  AND e.rating IS NOT DISTINCT FROM i.rating)
"""

VALIDATE_FACTORS_SQL = """
WITH rows AS (
  SELECT 'reader' AS side, user_id AS id, model_id, features FROM reader_factors
  UNION ALL SELECT 'book', book_id, model_id, features FROM book_factors),
c AS (SELECT side, id, model_id, count(*) AS n FROM rows GROUP BY ALL),
j AS (SELECT r.*, m.rank, c.n FROM rows r LEFT JOIN model_runs m USING (model_id) JOIN c USING (side, id, model_id)),
p AS (SELECT side, id, model_id, CASE
  WHEN rank IS NULL THEN 'unknown_model'
  WHEN len(features) <> rank THEN 'bad_length'
  WHEN list_count(features) < len(features) THEN 'null_element'
  WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
  WHEN n > 1 THEN 'duplicate'
  WHEN len(list_filter(features, lambda x: x <> 0)) = 0 THEN 'zero' END AS problem FROM j)
SELECT * FROM p WHERE problem IS NOT NULL
"""
