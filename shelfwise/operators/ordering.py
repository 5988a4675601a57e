"""Global numbering of rows in a total order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by(df: DataFrame, order, name: str) -> DataFrame:
    """Adds a gapless 1-based position in a global order without a single-partition window.

    Rows are range-partitioned and sorted on the order, each partition numbers
    its rows locally, and per-partition offsets (one small row per partition)
    are added. The order must be total for the numbering to be deterministic.

    The partition count is explicit, so adaptive execution does not coalesce
    the range partitions, and the locally numbered rows are persisted, so the
    offsets and the rows come from one evaluation.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    ).persist()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table.
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid").withColumn(
        name, (F.col("_off") + F.col("_local") + 1).cast("bigint")
    ).drop("_pid", "_local", "_off")
