"""Which topic records have been seen, as ranges of offsets.

A topic partition hands out offsets in order, so what was seen of it is a few
long ranges: their number follows the gaps, not the records. Ranges have the
columns topic, partition, first and last, both ends included, and do not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.operators.ordered import DEFAULT_BUCKET, fill_forward, previous_value

RANGES_SCHEMA = "topic STRING, `partition` INT, first BIGINT, last BIGINT"
_PARTITION = ["topic", "partition"]


def unseen(records: DataFrame, seen: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """The rows of ``records``, one per offset, whose offset no range covers.

    A record after the last range of its topic partition is new, as most are in a
    live topic. Only the others are laid on one line of offsets with the ranges,
    on which each looks back to the latest start of a range. The scan is cut
    into buckets, so a partition with most of the records is not one task.
    """
    ends = seen.groupBy(F.col("topic").alias("__topic"), F.col("partition").alias("__partition")).agg(
        F.max("last").alias("__end"))
    # There is one end per topic partition, however many records or ranges it has.
    placed = records.where(F.col("offset").isNotNull()).join(
        F.broadcast(ends), F.col("topic").eqNullSafe(F.col("__topic"))
        & F.col("partition").eqNullSafe(F.col("__partition")), "left")
    after = placed.where(F.col("__end").isNull() | (F.col("offset") > F.col("__end")))
    among = placed.where(F.col("offset") <= F.col("__end")).select(*records.columns)

    # Starts of ranges take even places, so that they come before the record they start with.
    starts = seen.select(*_PARTITION, (F.col("first") * 2).alias("place"), F.col("last").alias("until"))
    line = (among.withColumn("place", F.col("offset") * 2 + 1)
            .withColumn("until", F.lit(None).cast("long"))
            .unionByName(starts, allowMissingColumns=True))
    covered = fill_forward(line, _PARTITION, "place", "until", "covered", 2 * bucket_size)
    missed = covered.where((F.col("place") % 2 != 0)
                           & (F.col("covered").isNull() | (F.col("offset") > F.col("covered"))))
    return after.select(*records.columns).unionByName(missed.select(*records.columns))


def offset_runs(records: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Runs of offsets that follow one another: topic, partition, offset (the first one) and last.

    ``records`` has one row per offset. Runs end with their bucket, so a partition
    with most of the records is not one task.
    """
    offset = F.col("offset")
    slices = records.select(*_PARTITION, "offset", (offset - F.pmod(offset, F.lit(bucket_size))).alias("bucket"))
    in_slice = Window.partitionBy(*_PARTITION, "bucket").orderBy("offset")
    # Along a run, the offset and the row number rise together.
    return (slices.withColumn("run", offset - F.row_number().over(in_slice))
            .groupBy(*_PARTITION, "bucket", "run").agg(F.min("offset").alias("offset"), F.max("offset").alias("last"))
            .drop("bucket", "run"))


def with_offsets(seen: DataFrame, records: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """The ranges ``seen`` grown by the offsets of ``records``, none of which they cover.

    A row with a ``last``, as :func:`offset_runs` makes them, stands for all offsets up to it.
    """
    last = "last" if "last" in records.columns else "offset"
    single = records.select(*_PARTITION, F.col("offset").alias("first"), F.col(last).alias("last"))
    pieces = previous_value(seen.unionByName(single), _PARTITION, "first", "last", "before", bucket_size)
    starts = F.col("before").isNull() | (F.col("first") > F.col("before") + 1)
    joined = fill_forward(pieces.withColumn("start", F.when(starts, F.col("first"))),
                          _PARTITION, "first", "start", "range", bucket_size)
    return (joined.groupBy(*_PARTITION, "range").agg(F.max("last").alias("last"))
            .select(*_PARTITION, F.col("range").alias("first"), "last"))
