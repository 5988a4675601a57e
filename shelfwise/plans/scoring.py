"""Rating prediction and vector diagnostics for saved model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot, norm
from shelfwise.operators import factors
from shelfwise.sources.tables import (
    read_book_factors,
    read_interactions,
    read_model_runs,
    read_reader_factors,
)

DEFAULT_MODEL = 2


def version_rank(spark: SparkSession, data_dir: str, model_id: int) -> int | None:
    """The vector length of a version, from its parameter row (a one-row lookup)."""
    row = read_model_runs(spark, data_dir).where(F.col("model_id") == model_id).select("rank").first()
    return row["rank"] if row else None


def load_version(spark: SparkSession, data_dir: str, model_id: int):
    """Reader vectors, book vectors and rank of a saved model version."""
    readers, books = factors.version_vectors(
        read_reader_factors(spark, data_dir), read_book_factors(spark, data_dir), model_id
    )
    return readers, books, version_rank(spark, data_dir, model_id)


def heldout_read_rows(spark: SparkSession, data_dir: str, need_rating: bool = True) -> DataFrame:
    """Read shelvings with both ids (and a rating), repeats kept: the held-out rows."""
    df = read_interactions(spark, data_dir).where(
        (F.col("is_read") == 1) & F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
    )
    if need_rating:
        df = df.where(F.col("rating").isNotNull())
    return df


def predict_ratings(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Predicted rating of each read shelving whose reader and book have vectors."""
    readers, books, rank = load_version(spark, data_dir, model_id)
    rows = heldout_read_rows(spark, data_dir, need_rating=False).select("user_id", "book_id", "rating")
    return factors.predict(rows, readers, books, rank).select("user_id", "book_id", "rating", "prediction")


def rmse_of(pred: DataFrame) -> DataFrame:
    """RMSE over prediction rows (null when there are none) and the row count."""
    err = F.col("rating").cast("double") - F.col("prediction")
    return pred.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows"))


def heldout_rmse(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """RMSE of a version's predictions on read shelvings with a rating."""
    readers, books, rank = load_version(spark, data_dir, model_id)
    rows = heldout_read_rows(spark, data_dir).select("user_id", "book_id", "rating")
    return rmse_of(factors.predict(rows, readers, books, rank))


def global_mean_baseline(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Model RMSE against the RMSE of predicting the mean rating, on the same rows."""
    readers, books, rank = load_version(spark, data_dir, model_id)
    rows = heldout_read_rows(spark, data_dir).select("user_id", "book_id", "rating")
    pred = factors.predict(rows, readers, books, rank)
    r = F.col("rating").cast("double")
    # Sums of r and r^2 give the baseline in the same pass: var = E[r^2] - E[r]^2.
    agg = pred.agg(
        F.avg(r).alias("mean_rating"),
        F.avg(r * r).alias("_m2"),
        F.sqrt(F.avg((r - F.col("prediction")) * (r - F.col("prediction")))).alias("model_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )
    base = F.sqrt(F.greatest(F.lit(0.0), F.col("_m2") - F.col("mean_rating") * F.col("mean_rating")))
    return agg.select("mean_rating", base.alias("baseline_rmse"), "model_rmse", "rows")


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: read shelvings and readers lost because a vector is missing."""
    rows = heldout_read_rows(spark, data_dir, need_rating=False).select("user_id", "book_id")
    runs = read_model_runs(spark, data_dir).select("model_id")
    # Repeated rows collapse to one (reader, book, n) row before any join.
    pairs = rows.groupBy("user_id", "book_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.agg(F.sum("n").alias("rows_total"), F.countDistinct("user_id").alias("readers_total")).first()
    rf = read_reader_factors(spark, data_dir).select("model_id", "user_id")
    bf = factors.maybe_broadcast(read_book_factors(spark, data_dir).select("model_id", "book_id"), 24)
    with_book = pairs.join(bf, "book_id").groupBy("model_id").agg(F.sum("n").alias("rows_book"))
    with_reader = pairs.join(rf, "user_id")
    flagged = with_reader.join(bf.withColumn("has_b", F.lit(True)), ["model_id", "book_id"], "left")
    kept = F.col("has_b").isNotNull()
    per_version = flagged.groupBy("model_id").agg(
        F.sum("n").alias("rows_reader"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("rows_kept"),
        F.countDistinct(F.when(kept, F.col("user_id"))).alias("readers_kept"),
    )
    rows_total = F.lit(totals["rows_total"] or 0).cast("bigint")
    readers_total = F.lit(totals["readers_total"] or 0).cast("bigint")
    zero = F.lit(0).cast("bigint")
    out = runs.join(per_version, "model_id", "left").join(with_book, "model_id", "left")
    return out.select(
        "model_id",
        rows_total.alias("rows_total"),
        (rows_total - F.coalesce(F.col("rows_reader"), zero)).cast("bigint").alias("rows_no_reader"),
        (rows_total - F.coalesce(F.col("rows_book"), zero)).cast("bigint").alias("rows_no_book"),
        F.coalesce(F.col("rows_kept"), zero).cast("bigint").alias("rows_kept"),
        readers_total.alias("readers_total"),
        F.coalesce(F.col("readers_kept"), zero).cast("bigint").alias("readers_kept"),
    )


def factor_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Norm of every saved vector and the largest book norm of its version."""
    return factors.factor_norms(read_reader_factors(spark, data_dir), read_book_factors(spark, data_dir))


def augmented_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors extended so that cosine order equals inner-product order."""
    return factors.augmented_factors(read_reader_factors(spark, data_dir), read_book_factors(spark, data_dir))


def augmented_cosine(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Inner product and augmented cosine of each distinct read (reader, book) pair with vectors."""
    readers, books, rank = load_version(spark, data_dir, model_id)
    pairs = heldout_read_rows(spark, data_dir, need_rating=False).select("user_id", "book_id").distinct()
    # One row for the version: the largest book norm M.
    m = factors.max_book_norms(read_book_factors(spark, data_dir)).where(F.col("model_id") == model_id)
    joined = factors.with_vectors(pairs.withColumn("model_id", F.lit(model_id).cast("bigint")),
                                  readers, books, rank).join(F.broadcast(m), "model_id")
    inner = dot("rv", "bv")
    denom = norm("rv") * F.col("max_book_norm")
    cosine = F.when(denom > 0, inner / denom)
    return joined.select("user_id", "book_id", inner.alias("inner"), cosine.alias("cosine"))


# Reference SQL (DuckDB, tables as views under their names) for checking the jobs above.

PREDICT_RATINGS_SQL = """
SELECT i.user_id, i.book_id, i.rating,
  list_dot_product(r.features::DOUBLE[], b.features::DOUBLE[]) AS prediction
FROM interactions i
JOIN reader_factors r ON r.user_id = i.user_id AND r.model_id = 2
JOIN book_factors b ON b.book_id = i.book_id AND b.model_id = 2
WHERE i.is_read = 1
"""

HELDOUT_RMSE_SQL = f"""
SELECT sqrt(avg(power(rating - prediction, 2))) AS rmse, count(*) AS rows
FROM ({PREDICT_RATINGS_SQL}) WHERE rating IS NOT NULL
"""

GLOBAL_MEAN_BASELINE_SQL = f"""
WITH p AS (SELECT * FROM ({PREDICT_RATINGS_SQL}) WHERE rating IS NOT NULL),
m AS (SELECT avg(rating) AS mean_rating FROM p)
SELECT (SELECT mean_rating FROM m) AS mean_rating,
  sqrt(avg(power(rating - (SELECT mean_rating FROM m), 2))) AS baseline_rmse,
  sqrt(avg(power(rating - prediction, 2))) AS model_rmse, count(*) AS rows
FROM p
"""

COLD_START_ROWS_SQL = """
WITH rows AS (SELECT user_id, book_id FROM interactions
              WHERE is_read = 1 AND user_id IS NOT NULL AND book_id IS NOT NULL),
f AS (SELECT m.model_id, r.user_id, r.book_id,
        EXISTS (SELECT 1 FROM reader_factors x WHERE x.model_id = m.model_id AND x.user_id = r.user_id) AS has_r,
        EXISTS (SELECT 1 FROM book_factors y WHERE y.model_id = m.model_id AND y.book_id = r.book_id) AS has_b
      FROM model_runs m, rows r)
SELECT model_id, count(*) AS rows_total, count(*) FILTER (WHERE NOT has_r) AS rows_no_reader,
  count(*) FILTER (WHERE NOT has_b) AS rows_no_book, count(*) FILTER (WHERE has_r AND has_b) AS rows_kept,
  count(DISTINCT user_id) AS readers_total, count(DISTINCT user_id) FILTER (WHERE has_r AND has_b) AS readers_kept
FROM f GROUP BY model_id
"""

FACTOR_NORMS_SQL = """
WITH v AS (
  SELECT 'reader' AS side, model_id, user_id AS id, features FROM reader_factors
  UNION ALL SELECT 'book', model_id, book_id, features FROM book_factors),
n AS (SELECT side, model_id, id, sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE))) AS norm FROM v),
m AS (SELECT model_id, max(norm) AS max_book_norm FROM n WHERE side = 'book' GROUP BY model_id)
SELECT n.side, n.model_id, n.id, n.norm, m.max_book_norm FROM n LEFT JOIN m USING (model_id)
"""

AUGMENTED_COSINE_SQL = """
WITH m AS (SELECT max(sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE)))) AS mx
           FROM book_factors WHERE model_id = 2),
p AS (SELECT DISTINCT user_id, book_id FROM interactions
      WHERE is_read = 1 AND user_id IS NOT NULL AND book_id IS NOT NULL),
j AS (SELECT p.user_id, p.book_id, list_dot_product(r.features::DOUBLE[], b.features::DOUBLE[]) AS "inner",
        sqrt(list_sum(list_transform(r.features, lambda x: x::DOUBLE * x::DOUBLE))) AS rn
      FROM p JOIN reader_factors r ON r.user_id = p.user_id AND r.model_id = 2
      JOIN book_factors b ON b.book_id = p.book_id AND b.model_id = 2)
SELECT user_id, book_id, "inner", CASE WHEN rn * (SELECT mx FROM m) > 0 THEN "inner" / (rn * (SELECT mx FROM m)) END
  AS cosine FROM j
"""
