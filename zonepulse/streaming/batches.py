"""Counts of arrival batches within one micro-batch of a stream.

A trigger is not a window: Structured Streaming skips idle triggers and takes
a larger batch after a slow one. Counting by the arrival-time column makes
every 10-second batch the same however triggers fall. A micro-batch may hold
only a part of an arrival batch; the sinks add the parts up, so a record
counts however late it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.timebuckets import epoch_floor
from zonepulse.settings import BATCH_MICROS


def batch_parts(requests: DataFrame, arrival: str, interval_micros: int = BATCH_MICROS,
                location: str = "location") -> DataFrame:
    """Requests per arrival batch and location: batch_start, location, demand_count."""
    return (requests.where(F.col(arrival).isNotNull())
            .groupBy(epoch_floor(arrival, interval_micros).alias("batch_start"),
                     F.col(location).alias("location"))
            .agg(F.count(F.lit(1)).alias("demand_count")))
