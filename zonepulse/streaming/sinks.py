"""The console report of a stream's batches, and feeding one batch to several sinks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple, TextIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.functions.report import report_line
from zonepulse.settings import (
    HEADER_PREFIX,
    HEADER_RULE,
    HEADER_SUFFIX,
    OVERFLOW_MARKER,
    PREVIEW_ROWS,
)
from zonepulse.streaming.tables import HistoryTable, stream_seq
from zonepulse.workspace import list_folder, path_exists, read_note, write_note

# An arrival batch is printed once records this much newer have arrived.
LATENESS_MS = 600_000

Sink = Callable[[DataFrame, int], None]

COUNTS_SCHEMA = "batch_start TIMESTAMP, location STRING, demand_count BIGINT"


def ranked_report(counts: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` busiest locations of every batch with their report lines.

    ``counts`` has one row per batch and location, none without a count.
    """
    counts = counts.where(F.col("batch_start").isNotNull())
    order = [F.col("demand_count").desc(), F.col("location").asc_nulls_last()]
    per_batch = Window.partitionBy("batch_start").orderBy(*order)
    # Counting the column that is ranked lets one shuffle of the counts serve both sides of the join.
    # Every batch has its row here; the left join lets Spark leave this side out where nobody reads it.
    locations = counts.groupBy("batch_start").agg(F.count("demand_count").alias("batch_locations"))
    return (counts.withColumn("rank", F.row_number().over(per_batch).cast("int"))
            .where(F.col("rank") <= n).join(locations, "batch_start", "left")
            .select("batch_start", "rank", "location", "demand_count",
                    report_line("location", "demand_count").alias("line"),
                    "batch_locations"))


class Progress(NamedTuple):
    """What was printed up to a write: batches that end by ``closed``, of all up to ``newest``."""

    seq: int
    closed: int
    newest: int


class ConsoleReport:
    """Prints each batch's busiest locations under a batch header.

    The block is a rule, ``Time: <batch end, epoch ms> ms``, a rule, the
    report lines, ``...`` when the batch had more locations, and a blank
    line. Blocks are rendered inside Spark, one string per batch of at most
    ``n`` lines.

    A batch is printed when ``lateness_ms`` of newer arrivals have followed it,
    or when :meth:`finish` ends a finite input. Records for a printed batch
    print it again with all its counts so far, so its last block holds.

    Under ``path``, ``counts`` has the counts of all batches, ``open`` those
    of the batches that wait to be printed and ``text`` the printed blocks. A
    write reads the batches that wait, and of the others only the spans of time that
    late records fall in; its work does not grow with the age of the job. ``progress``
    remembers what was printed, so a restart neither repeats nor skips a batch.
    """

    def __init__(self, path: str, out: TextIO | None = None, n: int = PREVIEW_ROWS,
                 interval_ms: int = 10_000, lateness_ms: int = LATENESS_MS):
        self.path = path.rstrip("/")
        self.out = out
        self.n = n
        self.interval_ms = interval_ms
        self.lateness_ms = lateness_ms
        self.counts = HistoryTable(f"{self.path}/counts", COUNTS_SCHEMA, "batch_start")

    def __call__(self, counts: DataFrame, seq: int) -> None:
        spark = counts.sparkSession
        if self._progress(spark, seq):
            return
        before = self._progress(spark, seq - 1) or self._progress(spark, seq - 2)
        if before is None:
            before = Progress(-1, -(1 << 62), -(1 << 62))
        self.counts.write(counts, seq)
        start = F.unix_millis("batch_start")
        oldest, newest = counts.agg(F.min(start), F.max(start)).first()
        newest = before.newest if newest is None else max(newest, before.newest)
        self._release(spark, before, Progress(seq, max(before.closed, newest - self.lateness_ms),
                                              newest), counts,
                      oldest is not None and oldest + self.interval_ms <= before.closed)

    def finish(self, spark: SparkSession) -> None:
        """Print the batches still open at the end of a finite input."""
        if not path_exists(spark, f"{self.path}/progress"):
            return
        last = max(int(name) for name in list_folder(spark, f"{self.path}/progress")
                   if name.isdigit())
        before = self._progress(spark, last)
        closed = before.newest + self.interval_ms
        if before.closed < closed:
            self._release(spark, before, Progress(last + 1, closed, before.newest))

    def _progress(self, spark: SparkSession, seq: int) -> Progress | None:
        note = read_note(spark, f"{self.path}/progress/{seq}")
        return Progress(seq, *map(int, note.split())) if note else None

    def _release(self, spark: SparkSession, before: Progress, after: Progress,
                 new: DataFrame | None = None, some_late: bool = False) -> None:
        """Print what ``after`` closes and what ``new`` corrects; keep the rest open."""
        end = F.unix_millis("batch_start") + self.interval_ms
        waiting = (spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.path}/open/seq={before.seq}")
                   if before.seq >= 0 else spark.createDataFrame([], COUNTS_SCHEMA))
        due = waiting
        if new is not None:
            waiting = waiting.unionByName(new.where(end > before.closed))
            due = waiting.where(end <= after.closed)
        if some_late:
            late = new.where(end <= before.closed).select("batch_start").distinct()
            spans = [r[0] for r in late.select(self.counts.span()).distinct().collect()]
            due = due.unionByName(self.counts.read(spark, spans).join(
                late, "batch_start", "left_semi").select(*due.columns))
        # One location more than is printed tells whether the batch had more.
        blocks = self.blocks(self._ranked(due, self.n + 1)).persist()
        try:
            # The text writer ends every block with its own line break.
            text = F.expr("substring(block, 1, length(block) - 1)").alias("block")
            blocks.select(text).write.mode("overwrite").text(f"{self.path}/text/seq={after.seq}")
            self.print(blocks)
        finally:
            blocks.unpersist()
        waiting.where(end > after.closed).groupBy("batch_start", "location").agg(
            F.sum("demand_count").alias("demand_count")).write.mode("overwrite").parquet(
            f"{self.path}/open/seq={after.seq}")
        write_note(spark, f"{self.path}/progress/{after.seq}", f"{after.closed} {after.newest}")

    def _ranked(self, parts: DataFrame, n: int) -> DataFrame:
        return ranked_report(parts.groupBy("batch_start", "location").agg(
            F.sum("demand_count").alias("demand_count")), n)

    def blocks(self, report: DataFrame) -> DataFrame:
        """One printable text block per batch, in batch order, from its ``n`` + 1 busiest locations."""
        rule = F.lit(HEADER_RULE + "\n")
        end_ms = (F.unix_millis("batch_start") + F.lit(self.interval_ms)).cast("string")
        lines = F.array_join(F.transform(F.sort_array("__rows"), lambda r: r["line"]), "\n")
        overflow = F.when(F.col("__ranks") > self.n, F.lit(OVERFLOW_MARKER + "\n")) \
            .otherwise(F.lit(""))
        return (report.groupBy("batch_start")
                .agg(F.collect_list(F.when(F.col("rank") <= self.n, F.struct("rank", "line"))).alias("__rows"),
                     F.max("rank").alias("__ranks"))
                .select("batch_start",
                        F.concat(rule, F.lit(HEADER_PREFIX), end_ms, F.lit(HEADER_SUFFIX + "\n"),
                                 rule, lines, F.lit("\n"), overflow, F.lit("\n")).alias("block"))
                .orderBy("batch_start"))

    def print(self, blocks: DataFrame) -> None:
        """Print every block; the driver holds those of one partition at a time."""
        out = self.out or sys.stdout
        for row in blocks.select("block").toLocalIterator():
            out.write(row.block)
        out.flush()

    def table(self, spark: SparkSession) -> DataFrame:
        """The report rows of every batch, with all records written so far."""
        return self._ranked(self.counts.read(spark), self.n)


def fan_out(sinks: Sequence[Sink]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function feeding one batch of counts to every sink in order.

    The counts are cached once so each sink reuses them instead of
    recomputing the batch.
    """
    def run(counts: DataFrame, epoch_id: int) -> None:
        counts = counts.persist()
        try:
            for sink in sinks:
                sink(counts, stream_seq(epoch_id))
        finally:
            counts.unpersist()
    return run
