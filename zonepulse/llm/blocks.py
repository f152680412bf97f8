"""Groups of rows handed to Python one after another, large groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, blocks: str, item: str) -> DataFrame:
    """Deal the rows of each group to blocks so that every pair of rows meets.

    ``blocks`` is the number of parts of a row's group (the same for all its
    rows). A row lands in one of the parts by the hash of ``item`` and is
    copied to the block of its part with each part. Adds ``block``; a group of
    one part has the single block 0.
    """
    part = F.pmod(F.xxhash64(item), F.col(blocks))
    return rows.withColumn("part", part).withColumn(
        "block", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1),
            lambda other: F.least("part", other) * F.col(blocks) + F.greatest("part", other)))
    )


def map_groups(rows: DataFrame, keys: list[str],
               solve: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``solve`` to the rows of each group, as Arrow tables.

    Many small groups share an Arrow batch, which makes this much cheaper than
    one call of a grouped-map function per group. A task holds one group and
    one batch at a time, so callers bound the groups (see ``pair_blocks``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        def solved(table: pa.Table, last: bool) -> tuple[list[pa.Table], pa.Table]:
            """Results of all complete groups, and the rows of the one still open."""
            new = np.zeros(table.num_rows, bool)
            new[:1] = True
            for key in keys:
                column = table[key].to_numpy()
                new[1:] |= column[1:] != column[:-1]
            edges = [*np.flatnonzero(new).tolist(), table.num_rows]
            keep = edges[-1] if last else edges[-2]
            found = [solve(table.slice(i, j - i)) for i, j in zip(edges[:-1], edges[1:])
                     if j <= keep and j - i > 1]
            return [x for x in found if x is not None], table.slice(keep)

        waiting: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if waiting and all(waiting[0][k][0] == table[k][-1] for k in keys):
                waiting.append(table)  # still the same group
                continue
            found, rest = solved(pa.concat_tables([*waiting, table]).combine_chunks(), False)
            waiting = [rest]
            for result in found:
                yield from result.to_batches()
        if waiting:
            for result in solved(pa.concat_tables(waiting).combine_chunks(), True)[0]:
                yield from result.to_batches()

    return (rows.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, schema))
