"""Reading corpus tables, and tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.workspace import new_folder


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand at most ``rows`` texts at a time to Python; Spark's 10,000 suit short rows."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def read_corpus_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<base>/<name>.parquet`` (a file or a folder of files)."""
    bound_batches(spark)
    return spark.read.parquet(f"{base}/{name}.parquet").select(*columns)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and read it back.

    Later steps then read files that every executor sees, so a lost executor
    costs no recomputation of what came before.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
