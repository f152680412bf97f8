"""Tables that streaming jobs write, one numbered write per micro-batch.

A repeated write replaces itself, so a restart loses and doubles nothing.
Numbers rise: twice the epoch id for a micro-batch, one more for what a job adds
when its finite input ends.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.timebuckets import hour_number
from zonepulse.workspace import list_folder, path_exists

KEYED_SCHEMA = "location STRING, demand_count BIGINT, batch_start TIMESTAMP, seq BIGINT"
FOLD_AFTER = 100


def stream_seq(epoch_id: int) -> int:
    """Number of the write that a stream epoch makes."""
    return 2 * epoch_id


class HistoryTable:
    """Counts by time that are kept for good, in parts that readers add up.

    Laid out by six-hour span of the column ``time`` and by write
    (``span=<s>/seq=<n>``), so a reader of some spans opens only theirs.
    """

    span_hours = 6

    def __init__(self, path: str, schema: str, time: str):
        self.path, self.time = path.rstrip("/"), time
        self.schema = f"{schema}, span BIGINT, seq BIGINT"

    def span(self) -> Column:
        """Number of the span that a row belongs to."""
        return F.floor(hour_number(self.time) / self.span_hours)

    def write(self, parts: DataFrame, seq: int) -> None:
        """Add ``parts`` as write ``seq``."""
        (parts.withColumn("span", self.span()).withColumn("seq", F.lit(seq)).hint("rebalance", "span")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("span", "seq").parquet(self.path))

    def read(self, spark: SparkSession, spans: Iterable[int] | None = None) -> DataFrame:
        """All parts, or those of some spans."""
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        folders = [self.path] if spans is None else [
            p for p in (f"{self.path}/span={n}" for n in spans) if path_exists(spark, p)]
        if not folders or not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return reader.parquet(*folders)


class FoldedTable:
    """A table with one current row per key, kept as writes since its last fold.

    Writes lie in ``since=<s>/seq=<n>``. After ``fold_after`` of them the next
    one folds everything into the first rows of a new folder
    (``since=<n>/seq=<n>``), from where later writes go on. Readers open the
    newest folder alone, so their work does not grow with the age of the job. A fold
    that a crash cut short has no ``_SUCCESS`` file and is passed over, then
    made again. Old folders stay for whoever still reads them; drop them at will.
    """

    schema = ""

    def __init__(self, path: str, fold_after: int = FOLD_AFTER):
        self.path, self.fold_after = path.rstrip("/"), fold_after

    def since(self, spark: SparkSession) -> int:
        """Number of the newest complete fold; -1 before the first."""
        if not path_exists(spark, self.path):
            return -1
        folds = sorted((int(name.split("=")[1]) for name in list_folder(spark, self.path)
                        if name.startswith("since=")), reverse=True)
        return next((s for s in folds
                     if path_exists(spark, f"{self.path}/since={s}/seq={s}/_SUCCESS")), -1)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Candidate rows, with the number of their write."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/since={self.since(spark)}")

    def latest(self, rows: DataFrame) -> DataFrame:
        """One row per key, with the columns of the schema."""
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as readers see it: one row per key ever written."""
        return self.latest(self.rows(spark)).drop("seq")

    def add(self, rows: DataFrame, seq: int) -> None:
        """Store ``rows`` as write ``seq``, unless a fold holds that write already."""
        spark = rows.sparkSession
        since = self.since(spark)
        if seq <= since:
            return
        folder = f"{self.path}/since={since}"
        rows.write.mode("overwrite").parquet(f"{folder}/seq={seq}")
        if sum(name.startswith("seq=") for name in list_folder(spark, folder)) > self.fold_after:
            self.fold(spark, seq)

    def fold(self, spark: SparkSession, seq: int) -> None:
        """Fold all writes up to ``seq``, the last one, into one."""
        self.read(spark).write.mode("overwrite").parquet(f"{self.path}/since={seq}/seq={seq}")


class KeyedDemandTable(FoldedTable):
    """The keyed demand table: each location's count from its latest batch.

    A write holds only the locations of that write, so a batch costs work in
    proportion to its own size. An arrival batch can come in parts, in several
    writes; a reader adds them up and takes each location's latest batch.
    """

    schema = KEYED_SCHEMA

    def write(self, counts: DataFrame, seq: int) -> None:
        """Upsert ``counts`` (batch_start, location, demand_count) as write ``seq``."""
        self.add(counts.groupBy("location").agg(
            F.max_by("demand_count", "batch_start").alias("demand_count"),
            F.max("batch_start").alias("batch_start")), seq)

    __call__ = write

    def latest(self, rows: DataFrame) -> DataFrame:
        batches = rows.groupBy("location", "batch_start").agg(
            F.sum("demand_count").alias("demand_count"), F.max("seq").alias("seq"))
        return batches.groupBy("location").agg(
            F.max_by("demand_count", "batch_start").alias("demand_count"),
            F.max("batch_start").alias("batch_start"),
            F.max_by("seq", "batch_start").alias("seq"))


class RunningTotalsTable(FoldedTable):
    """Per-location totals; a later write of a location replaces its total."""

    def __init__(self, path: str, count: str = "demand_count", fold_after: int = FOLD_AFTER):
        super().__init__(path, fold_after)
        self.count = count
        self.schema = f"location STRING, {count} BIGINT, seq BIGINT"

    def write(self, updated: DataFrame, seq: int) -> None:
        """Store the totals that one batch updated as write ``seq``."""
        self.add(updated.select("location", self.count), seq)

    def latest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("location").agg(F.max_by(self.count, "seq").alias(self.count),
                                            F.max("seq").alias("seq"))


class AddedCountsTable(RunningTotalsTable):
    """Per-location totals of counts that every write adds to."""

    def latest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("location").agg(F.sum(self.count).alias(self.count),
                                            F.max("seq").alias("seq"))
