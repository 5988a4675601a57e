"""Streaming ingestion of the shelf change feed.

``start_ingest`` reads feed files as a stream with the declared schema and, for
each micro-batch (``foreachBatch``):

1. drops copies inside the batch (redelivered copies are identical rows);
2. drops events already written by earlier batches. A copy has the same
   logged_at as its original, so only the output partitions of the batch's
   logged_at days are read for this anti join (partition pruning keeps the
   check proportional to the batch, not to the whole history);
3. writes valid events (action normalised) to ``clean`` and invalid ones, with
   the first failing reason and the raw action, to ``quarantine``.

Output is written to ``<table>/batch=<id>/day=<date>`` with overwrite, so a
batch replayed after a crash replaces its own partial output, and the stream
checkpoint makes a restart resume after the last committed batch: nothing is
lost and nothing is written twice. The result does not depend on how the feed
is cut into batches or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import SHELF_EVENTS_SCHEMA
from shelfwise.streaming.events import judge_events

CLEAN_COLUMNS = SHELF_EVENTS_SCHEMA.fieldNames()
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_action", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
_PARTS = [T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())]
CLEAN_TABLE_SCHEMA = T.StructType(SHELF_EVENTS_SCHEMA.fields + _PARTS)
QUARANTINE_TABLE_SCHEMA = T.StructType(QUARANTINE_SCHEMA.fields + _PARTS)


def _found(spark: SparkSession, pattern: str) -> bool:
    """Whether a path or glob pattern matches anything, in whichever file system it belongs to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return bool(found)


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def read_events_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An ingest output table (possibly still empty) with its partition columns."""
    if not _found(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _seen_ids(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, days: list) -> DataFrame:
    table = read_events_table(spark, path, schema)
    return table.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select("event_id", "day")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, clean_path: str,
                  quarantine_path: str, on_batch=None) -> None:
    """Dedupes, validates and writes one micro-batch (idempotent for a given batch id).

    ``on_batch(batch_id, fresh)`` runs after the writes with the batch's new
    valid events, to keep tables derived from the feed current.
    """
    judged = judge_events(batch.dropDuplicates(["event_id"])).withColumn(
        "day", utc_day("logged_at")).persist()
    days = [r["day"] for r in judged.select("day").distinct().collect()]
    if not days:
        judged.unpersist()
        return
    seen = _seen_ids(spark, clean_path, CLEAN_TABLE_SCHEMA, batch_id, days).unionByName(
        _seen_ids(spark, quarantine_path, QUARANTINE_TABLE_SCHEMA, batch_id, days))
    fresh = judged.join(seen, ["event_id", "day"], "left_anti")
    valid = fresh.where(F.col("reason").isNull()).withColumn("action", F.col("action_norm")).select(
        *CLEAN_COLUMNS, "day").persist()
    # few files a day, and several tasks for a day with many events
    valid.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{clean_path}/batch={batch_id}")
    bad = fresh.where(F.col("reason").isNotNull()).select(
        "event_id", "user_id", "reason", F.col("action").alias("raw_action"), "logged_at", "day")
    bad.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{quarantine_path}/batch={batch_id}")
    if on_batch is not None:
        on_batch(batch_id, valid.drop("day"))
    valid.unpersist()
    judged.unpersist()


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed's files as a stream. A match of ``file_glob`` is a file or a folder of files."""
    source = f"{source_dir.rstrip('/')}/{file_glob}"
    if not _found(spark, source):
        raise FileNotFoundError(f"no change feed at {source}")
    reader = spark.readStream.schema(SHELF_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, available_now: bool = True, on_batch=None):
    """Starts the ingest stream; returns the StreamingQuery."""
    clean_path = f"{out_dir}/clean"
    quarantine_path = f"{out_dir}/quarantine"

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, clean_path, quarantine_path, on_batch)

    writer = feed_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(each) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None, on_batch=None) -> None:
    """Ingests everything available now and waits for the stream to finish."""
    query = start_ingest(spark, source_dir, out_dir, file_glob, max_files_per_trigger, available_now=True,
                         on_batch=on_batch)
    query.awaitTermination()


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_events_table(spark, f"{out_dir}/clean", CLEAN_TABLE_SCHEMA).select(*CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_events_table(spark, f"{out_dir}/quarantine", QUARANTINE_TABLE_SCHEMA).select(
        *QUARANTINE_SCHEMA.fieldNames())
