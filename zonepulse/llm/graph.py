"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.tables import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component_id``.

    ``links`` holds one row per link between the long ids ``a`` and ``b``, in
    any direction and with repeats; rows with a null or with equal ids link
    nothing. Ids without a link are not returned; an empty table gives an
    empty table.

    Every link points from the larger id to the smaller one. A round moves the
    targets of each id to its smallest target, then each id to the smallest
    target of its own target, until all point straight at the smallest id of
    their component. The number of rounds grows with the logarithm of the
    longest chain. Rows of a hot id meet only in partial minima and in joins,
    which adaptive execution splits.
    """
    star = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("target")).distinct(),
        "links")
    state = None
    while True:
        seen = star.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "target"))).first()
        if seen == state or not seen[0]:
            return star.withColumnRenamed("target", "component_id")
        state = seen
        lowest = star.groupBy("id").agg(F.min("target").alias("low"))
        lifted = (star.join(lowest, "id")
                  .where(F.col("target") != F.col("low"))
                  .select(F.col("target").alias("id"), F.col("low").alias("target"))
                  .union(lowest).distinct())
        onward = (lifted.groupBy("id").agg(F.min("target").alias("low"))
                  .withColumnRenamed("id", "target"))
        star = written(
            lifted.join(onward, "target", "left")
            .select("id", F.coalesce("low", "target").alias("target")).distinct(),
            "links")
