"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors of cosine c lie sqrt(2 - 2c) apart. A table projects them on a few
random directions and cuts each projection into steps, so that close vectors
tend to fall into the same cell. Vectors that share a cell of any table are
compared by their exact cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.blocks import map_groups, pair_blocks
from zonepulse.llm.graph import connected_components
from zonepulse.llm.shingles import mixed
from zonepulse.llm.tables import written

# A pair of cosine 0.95 shares no cell of the 32 tables with a chance below 0.1 %.
TABLES = 32
DIRECTIONS = 12
STEP = 2.0
BLOCK_VECTORS = 1024


def cells(units: np.ndarray) -> np.ndarray:
    """The cell of each unit vector in each table, as 32-bit hashes."""
    rng = np.random.default_rng([units.shape[1], 7])
    directions = rng.normal(size=(units.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((units @ directions + rng.uniform(0, STEP, TABLES * DIRECTIONS)) / STEP)
    steps = steps.astype(np.int64).view(np.uint64).reshape(len(units), TABLES, DIRECTIONS)
    code = np.full((len(units), TABLES), np.uint64(units.shape[1]))
    for i in range(DIRECTIONS):
        code = mixed(code + steps[:, :, i])
    return (code >> np.uint64(33)).astype(np.int32)


def _hashed(classes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["embedding"].to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                units = np.array([vectors[i] for i in chosen], np.float64)
                units /= np.abs(units).max(1, keepdims=True)  # so that squares neither over- nor underflow
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                found = cells(units)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(chosen)), batch["copies"].take(pa.array(chosen)),
                     pa.array([u.tobytes() for u in units], pa.binary()),
                     pa.array(list(found), pa.list_(pa.int32()))],
                    ["vec_id", "copies", "unit", "cells"])

    return classes.mapInArrow(run, "vec_id long, copies long, unit binary, cells array<int>")


def _compare(cosine: float):
    def solve(table: pa.Table) -> pa.Table | None:
        units = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64)
        units = units.reshape(table.num_rows, -1)
        a, b = np.nonzero(np.triu(units @ units.T >= cosine, 1))
        if not len(a):
            return None
        part = table["part"].to_numpy()
        fresh = (part[a] != part[b]) | (part.min() == part.max())  # the rest meet in a block of their own
        found = np.stack(table["cells"].to_numpy())
        for earlier in range(table["table"][0].as_py()):  # each pair counts where it first meets
            fresh &= found[a, earlier] != found[b, earlier]
        a, b = a[fresh], b[fresh]
        if not len(a):
            return None
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = ids.copy()
        while True:
            low = np.minimum(root[a], root[b])
            if (low == root[a]).all() and (low == root[b]).all():
                break
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64),
                         "root": root[linked]})

    return solve


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors of at least the given cosine and group them by reachability.

    ``vectors`` needs ``vec_id`` (unique, not null) and ``embedding`` (an array
    of numbers); other columns are ignored. Returns one row per vector:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable, itself included) and ``kept`` (true for
    that smallest one). Vectors that are null, empty or zero, or that hold null
    or non-finite components, link with nothing, as do vectors of different
    length. An empty table gives an empty one.

    Equal vectors are one class, which takes part once with its number of
    copies. Cells with more classes than a task should hold are compared block
    by block.
    """
    vectors = vectors.select("vec_id", "embedding")
    usable = (F.size("embedding") > 0) \
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
                   & ~F.isnan(F.coalesce(x, F.lit(0)))) \
        & F.exists("embedding", lambda x: x != 0)
    sound = vectors.where(usable)
    classes = sound.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = written(classes, "vectors")
    hashed = written(_hashed(classes), "cells")
    rows = hashed.select("vec_id", "copies", "unit", "cells",
                         F.posexplode("cells").alias("table", "cell"))
    shared = hashed.select(F.posexplode("cells").alias("table", "cell")) \
        .groupBy("table", "cell").count().where("count > 1") \
        .select("table", "cell", F.ceil(F.col("count") / BLOCK_VECTORS).alias("parts"))
    # Sizes of exploded rows are underestimated, so no side may be broadcast by them.
    blocks = pair_blocks(rows.join(shared.hint("merge"), ["table", "cell"]), "parts", "vec_id")
    links = written(map_groups(blocks, ["table", "cell", "block"], _compare(cosine),
                               "vec_id long, links long, root long"), "links")
    groups = connected_components(links, "vec_id", "root").withColumnRenamed("id", "vec_id")
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counted, "vec_id", "left").join(groups, "vec_id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "vec_id").alias("component_id")))
    linked = sound.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(usable, F.lit(False))) \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
