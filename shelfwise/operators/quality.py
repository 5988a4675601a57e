"""Data-quality rules for the shelf log and saved vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_INTEGER_COLUMNS = ("user_id", "book_id", "is_read", "rating")
_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def check_required_columns(df: DataFrame, required=REQUIRED_INTEGER_COLUMNS) -> None:
    """Fails with the column's name when a required column is missing or not an integer type.

    Names are matched exactly, without case folding.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in required:
        if name not in fields:
            raise ValueError(f"required column '{name}' is missing")
        if not isinstance(fields[name], _INTEGER_TYPES):
            raise TypeError(f"required column '{name}' has type {fields[name].simpleString()}, not an integer type")


def interaction_reason() -> Column:
    """The first failing rule of a shelf-log row, null for a valid row."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("book_id").isNull(), F.lit("null_book"))
        .when(F.col("is_read").isNull(), F.lit("null_is_read"))
        .when(~F.col("is_read").isin(0, 1), F.lit("bad_is_read"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when((F.col("rating") < 0) | (F.col("rating") > 5), F.lit("bad_rating"))
    )


def validate_interactions(df: DataFrame) -> DataFrame:
    """Every row with ``reason``: null when usable, else the first failing rule."""
    return df.withColumn("reason", interaction_reason())


def latest_per_pair(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One current row per (user_id, book_id) among rows with both ids.

    The kept row has the latest updated_at (null oldest), then the higher
    rating, is_read and is_reviewed (nulls lowest); exact copies are equal, so
    whichever copy is kept gives the same row. Implemented as a max over a
    struct ordered by those fields: a hash aggregate with map-side partial
    aggregation, so a pair with many rows never needs its rows in one place.
    """
    keyed = df.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    others = [c for c in df.columns if c not in ("user_id", "book_id")]
    rank_fields = ["updated_at", "rating", "is_read", "is_reviewed"]
    rank_fields = [c for c in rank_fields if c in others]
    tail = [c for c in others if c not in rank_fields]
    # max() over structs compares field by field with nulls lowest.
    best = F.max(F.struct(*[F.col(c) for c in rank_fields + tail])).alias("_best")
    out = keyed.groupBy("user_id", "book_id").agg(best)
    return out.select("user_id", "book_id", *[F.col(f"_best.{c}").alias(c) for c in others])


def conflicting_pairs(df: DataFrame) -> DataFrame:
    """Pairs whose rows take at least two distinct (is_read, rating) combinations."""
    keyed = df.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    out = keyed.groupBy("user_id", "book_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # A struct keeps nulls as values of their own in the distinct count.
        F.countDistinct(F.struct("is_read", "rating")).alias("n_versions"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
    )
    return out.where(F.col("n_versions") >= 2)


def factor_problem(side: str, runs: DataFrame, factors_df: DataFrame, id_col: str) -> DataFrame:
    """The first problem of each vector row of one side, or no row when it has none."""
    rows = factors_df.select(F.lit(side).alias("side"), F.col(id_col).alias("id"), "model_id", "features")
    copies = rows.groupBy("side", "id", "model_id").agg(F.count(F.lit(1)).alias("_copies"))
    # model_runs holds one row per saved version: a bounded table.
    joined = rows.join(F.broadcast(runs.select("model_id", F.col("rank").alias("_rank"))), "model_id", "left") \
        .join(copies, ["side", "id", "model_id"])
    feats = F.col("features")
    problem = (
        F.when(F.col("_rank").isNull(), F.lit("unknown_model"))
        .when(F.size(feats) != F.col("_rank"), F.lit("bad_length"))
        .when(F.exists(feats, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(feats, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("non_finite"))
        .when(F.col("_copies") > 1, F.lit("duplicate"))
        .when(F.forall(feats, lambda x: x == 0), F.lit("zero"))
    )
    return joined.select("side", "id", "model_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def number_within(df: DataFrame, partition: list[str], order: list[Column], name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
