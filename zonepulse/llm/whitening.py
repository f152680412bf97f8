"""Whitened embeddings: projections on principal components, scaled to unit variance.

Copies of a vector would pull the components towards themselves, so the fit
counts each distinct vector once. Entries are rounded down to a grid first,
which makes "distinct" exact and sums exact integers. Executors add up their
own vectors and products; the driver gets one matrix of dimensions by
dimensions, finds its components and hands them back for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.eigen import leading_eigenpairs
from zonepulse.llm.tables import written

STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
COMPONENTS = 16
# Entries beyond this many steps count as this many; sums of billions then fit 64 bits.
REACH = 1 << 30
# A component with less of the variance is a rounding error.
LEAST_SHARE = 1e-12


def on_grid(vectors: DataFrame, vector: str = "embedding", grid: str = "x") -> DataFrame:
    """Add ``grid``, the vector's entries as whole numbers of grid steps.

    Rows whose vector is null or empty, or holds null or non-finite entries,
    are dropped.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    reach = F.lit(float(REACH))
    steps = F.transform(entries, lambda c: F.floor(
        F.greatest(-reach, F.least(reach, c * STEPS_PER_UNIT))) + ORIGIN)
    return vectors.where(finite & (F.size(vector) > 0)).withColumn(grid, steps)


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over batches of grid vectors of the matrices that ``part`` makes of them.

    Each task sums its batches and hands on one matrix. Their rows meet by
    place and are added on executors, so the driver gets one matrix however many tasks ran.
    """

    def add(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for places, values in batches:
            for place, row in zip(places.tolist(), values):
                sums[place] = sums[place] + row if place in sums else row
        if sums:
            yield pa.RecordBatch.from_pydict({"place": pa.array(list(sums), pa.int32()),
                                              "row": pa.array(list(sums.values()))})

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(matrix(b.column(0))) for b in batches if b.num_rows)
        return add((np.arange(len(p)), p) for p in parts)

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add((b.column(0).to_numpy(), matrix(b.column(1))) for b in batches if b.num_rows)

    schema = f"place int, row array<{kind}>"
    sums = rows.mapInArrow(of_vectors, schema).repartition("place").mapInArrow(of_parts, schema)
    return np.array([r.row for r in sums.orderBy("place").collect()])


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: ``directions`` has a row for each component, the strongest first."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Grid vectors less their mean, whose whole part is taken off exactly."""
        whole = self.sums // self.count
        return (x - whole) - (self.sums - whole * self.count) / self.count

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared distance of each vector from the mean, times the squared count; exact."""
        whole = self.sums // self.count
        apart, rest = x - whole, self.sums - whole * self.count
        largest = self.count * (int(np.abs(apart).max(initial=0)) + 1)
        if largest * largest * x.shape[1] < 1 << 63:
            squares = (self.count * apart - rest) ** 2
            return pa.array(squares.sum(1)).cast(pa.decimal128(38, 0))
        squares = (self.count * apart.astype(object) - rest.astype(object)) ** 2
        return pa.array([Decimal(v) for v in squares.sum(1)], pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS,
                  vector: str = "embedding") -> Whitening | None:
    """Fit on all distinct vectors of the commonest length; None if there are none.

    There are fewer components where the vectors have fewer dimensions or vary
    in fewer directions.
    """
    grid = on_grid(vectors, vector).select("x")
    length = grid.groupBy(F.size("x").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    if length is None:
        return None
    distinct = written(grid.where(F.size("x") == length["size"]).distinct(), "whitening")
    count = distinct.count()
    sums = total(distinct, lambda x: x.sum(0, keepdims=True), "long")[0]
    model = Whitening(count, sums, np.eye(len(sums)), np.ones(0))

    def products(found: Whitening) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = found.project(x)
            return rows.T @ rows
        return total(distinct, part, "double") / count

    covariance = products(model)
    values, axes = leading_eigenpairs(covariance, components)
    real = values > LEAST_SHARE * np.trace(covariance)
    values, axes = values[real], axes[real]
    if not len(values):
        return replace(model, directions=np.zeros((0, len(sums))))
    model = replace(model, directions=axes / np.sqrt(values)[:, None],
                    explained=values / np.trace(covariance))
    error = np.abs(products(model) - np.eye(len(values))).max()
    return replace(model, identity_error=float(error))


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, the projections on all components, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean in grid steps,
    times the squared number of vectors of the fit. Rows without a usable
    vector (see :func:`on_grid`) or with one of another length are dropped;
    repeated rows stay. Columns of ``vectors`` with the two names are replaced.
    """
    kind = "struct<whitened: array<double>, deviation: decimal(38,0)>"
    if model is None:
        found = F.lit(None).cast(kind)
        rows = on_grid(vectors, vector, "__grid").where("false")
    else:
        @F.arrow_udf(kind)
        def found_in(x: pa.Array) -> pa.Array:
            grid = matrix(x) if len(x) else np.zeros((0, len(model.sums)), np.int64)
            return pa.StructArray.from_arrays(
                [pa.array(list(model.project(grid)), pa.list_(pa.float64())),
                 model.deviations(grid)], ["whitened", "deviation"])

        found = found_in("__grid")
        rows = on_grid(vectors, vector, "__grid").where(F.size("__grid") == len(model.sums))
    return (rows.withColumn("__grid", found)
            .withColumns({n: F.col(f"__grid.{n}") for n in ("whitened", "deviation")})
            .drop("__grid"))
