"""Readers for the shelf-service tables, with declared schemas.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder.
Reads are plain ``spark.read.parquet`` scans, so filters and projections
applied later reach the Parquet reader (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SHELF_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

READER_FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

BOOK_FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("cold_start", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

LIST_REFRESHES_SCHEMA = T.StructType(
    [
        T.StructField("refresh_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("covers_until", T.TimestampType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "shelf_events": SHELF_EVENTS_SCHEMA,
    "reader_factors": READER_FACTORS_SCHEMA,
    "book_factors": BOOK_FACTORS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "list_refreshes": LIST_REFRESHES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of the folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def read_shelf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelf_events")


def read_reader_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reader_factors")


def read_book_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_factors")


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def read_list_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "list_refreshes")
