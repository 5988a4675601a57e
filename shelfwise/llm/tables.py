"""Reading and keeping the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_folder
from shelfwise.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """One table of the folder, with just the named columns (all if none are named)."""
    table = spark.read.parquet(table_path(data_dir, name))
    return table.select(*columns) if columns else table


#: Lets Spark delete the shuffled rows of a query once it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(table: DataFrame, job: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    ``instead_of`` names a table kept earlier that nothing needs any more once
    this one is written; its files are deleted.
    """
    spark = table.sparkSession
    folder = run_folder(spark, job)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        table.write.parquet(f"{folder}/table")
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    if instead_of is not None:
        drop(instead_of)
    kept = spark.read.schema(table.schema).parquet(f"{folder}/table")
    kept.kept_in = folder
    return kept


def drop(table: DataFrame) -> None:
    """Delete the files of a table that ``keep`` returned. It can't be read any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table.kept_in)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
