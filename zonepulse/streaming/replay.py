"""Replaying a stored table as a stream, in order.

The table is written once, in numbered chunks. They are then moved into the
folder that a job watches, one after another, and the job runs on each before
the next comes, as if it had been started at intervals on a live feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from zonepulse.workspace import list_folder, move, path_exists

_CHUNK = "__chunk"


def replay(table: DataFrame, chunk: Column, folder: str,
           run: Callable[[DataFrame], None]) -> None:
    """Call ``run`` with a stream of ``table`` once for each ``chunk``, a whole number, in order.

    ``run`` must take what is there, under the same checkpoint every time, and
    return. Chunks are split over as many files as their size asks for. Called
    again with the same folder after a stop, it goes on where it was.
    """
    spark = table.sparkSession
    staged, watched = f"{folder}/staged", f"{folder}/arrived"

    def run_on_arrived() -> None:
        run(spark.readStream.schema(table.schema.add(_CHUNK, "long")).parquet(watched)
            .drop(_CHUNK))

    if not path_exists(spark, f"{staged}/_SUCCESS"):
        (table.withColumn(_CHUNK, chunk).hint("rebalance", _CHUNK)
         .write.mode("overwrite").partitionBy(_CHUNK).parquet(staged))
    elif path_exists(spark, watched):
        run_on_arrived()
    chunks = [name for name in list_folder(spark, staged) if name.startswith(_CHUNK)]
    for name in sorted(chunks, key=lambda name: int(name.split("=")[1])):
        move(spark, f"{staged}/{name}", f"{watched}/{name}")
        run_on_arrived()
