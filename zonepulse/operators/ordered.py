"""Order-dependent steps that stay parallel when one key holds most rows.

A plain window partitioned by a key puts every row of that key into one
task. These helpers cut each key's order range into buckets of
``bucket_size`` consecutive order values, solve the step inside every
(key, bucket) slice with a window, and repair slice boundaries from one
summary row per slice. There are about rows / bucket_size summaries per key,
so no task holds a whole hot key. Results are exact for any bucket size.

Keys must be non-null; ``order`` is an integral column with no ties inside
a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16
_B = "__order_bucket"


def _bucket(order: str, bucket_size: int) -> Column:
    o = F.col(order)
    return ((o - F.pmod(o, F.lit(bucket_size))) / F.lit(bucket_size)).cast("long")


def fill_forward(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                 bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row."""
    keys = list(keys)
    upto_here = (Window.partitionBy(*keys, _B).orderBy(order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = (df.withColumn(_B, _bucket(order, bucket_size))
              .withColumn("__ff_local", F.last(value, ignorenulls=True).over(upto_here)))

    # The bucket's last row carries its last non-null value. The summary is
    # taken from the windowed rows, which are already partitioned by bucket,
    # so it adds no shuffle of the input.
    summary = staged.groupBy(*keys, _B).agg(
        F.max(F.struct(F.col(order).alias("o"), F.col("__ff_local").alias("v")))["v"]
        .alias("__ff_last"))
    earlier = (Window.partitionBy(*keys).orderBy(_B)
               .rowsBetween(Window.unboundedPreceding, -1))
    incoming = summary.select(
        *keys, _B, F.last("__ff_last", ignorenulls=True).over(earlier).alias("__ff_in"))

    return (staged.join(incoming, on=[*keys, _B], how="left")
            .withColumn(out, F.coalesce(F.col("__ff_local"), F.col("__ff_in")))
            .drop(_B, "__ff_local", "__ff_in"))


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                   bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: ``value`` of the row with the greatest smaller ``order``."""
    keys = list(keys)
    row = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    staged = (df.withColumn(_B, _bucket(order, bucket_size))
              .withColumn("__pv_local",
                          F.lag(row).over(Window.partitionBy(*keys, _B).orderBy(order))))

    summary = staged.groupBy(*keys, _B).agg(F.max(row).alias("__pv_last"))
    incoming = summary.select(
        *keys, _B,
        F.lag("__pv_last").over(Window.partitionBy(*keys).orderBy(_B))["v"].alias("__pv_in"))

    return (staged.join(incoming, on=[*keys, _B], how="left")
            .withColumn(out, F.when(F.col("__pv_local").isNotNull(), F.col("__pv_local")["v"])
                        .otherwise(F.col("__pv_in")))
            .drop(_B, "__pv_local", "__pv_in"))
