"""Writing job results as tables and reading them back.

Jobs whose result is itself a table to keep (snapshots, quarantines, cell
exports) write it with ``mode("overwrite")`` so a rerun over the same input
leaves the same table, and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and return the table as written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
