"""Sources of request lines.

A line source yields ``value STRING`` plus an arrival time. Text files are the
replayable source for production: ``readStream.text`` tracks which files were
read in the checkpoint. A socket source exists for demos; it reads on the
driver and cannot replay after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def read_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
               arrival: str = "processing") -> DataFrame:
    """Stream the lines of the text files in ``path``.

    Columns: ``value`` (the line), ``file_name`` and ``received_at``. With
    ``arrival="processing"`` the arrival time is the micro-batch time, as
    when lines are received live; ``arrival="file"`` takes the file's
    modification time, which replays deterministically.
    """
    # Lines end at '\n' only, so a '\r' before it stays part of the line.
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path)
    if arrival == "file":
        received = F.col("_metadata.file_modification_time")
    elif arrival == "processing":
        received = F.current_timestamp()
    else:
        raise ValueError(f"unknown arrival clock {arrival!r}")
    return lines.select(
        F.col("value"),
        F.col("_metadata.file_name").alias("file_name"),
        received.alias("received_at"),
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket (demo source, not fault tolerant)."""
    lines = (spark.readStream.format("socket")
             .option("host", host).option("port", str(port)).load())
    return lines.select(F.col("value"), F.lit(None).cast("string").alias("file_name"),
                        F.current_timestamp().alias("received_at"))
