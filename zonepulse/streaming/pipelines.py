"""End-to-end streaming jobs.

Each job takes a streaming DataFrame and returns the started
``StreamingQuery``; callers wait with ``awaitTermination()``. Pass
``trigger={"availableNow": True}`` to process what is there and stop, or a
processing-time trigger such as ``{"processingTime": "10 seconds"}`` for a
live feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.timebuckets import epoch_floor, utc_day
from zonepulse.operators.demand import count_publications, windowed_demand
from zonepulse.operators.ingest import message_requests, split_requests
from zonepulse.operators.offsets import RANGES_SCHEMA, offset_runs, unseen, with_offsets
from zonepulse.operators.trends import period_counts
from zonepulse.settings import BATCH_MICROS, DEFAULT_TOPIC
from zonepulse.sources.tables import SCHEMAS
from zonepulse.sources.topic import publish_messages, to_messages
from zonepulse.streaming.batches import batch_parts
from zonepulse.streaming.sinks import LATENESS_MS, ConsoleReport, Sink, fan_out
from zonepulse.streaming.tables import (
    AddedCountsTable,
    HistoryTable,
    KeyedDemandTable,
    RunningTotalsTable,
    stream_seq,
)
from zonepulse.workspace import read_note, write_note

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None,
           output_mode: str = "append", batch_fn=None, sink: dict | None = None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sizes a new checkpoint's state store.

    A stream's state is split into as many partitions as the session's
    shuffle partitions when its checkpoint is created, and keeps that number
    for life. Sizing it for the state (not for batch jobs of the session)
    avoids paying per-task overhead every micro-batch for empty partitions.
    """
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    elif sink:
        writer = writer.format(sink["format"]).option("path", sink["path"])
    if not state_partitions:
        return writer.start()
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def line_requests(lines: DataFrame) -> DataFrame:
    """Requests of a line stream: received_at and location, one row per token."""
    return split_requests(lines, keep=("received_at",), position=None)


def record_requests(records: DataFrame) -> DataFrame:
    """Requests of a record stream: the record time and the decoded location."""
    return message_requests(records, keep=("timestamp",))


def stream_batch_demand(requests: DataFrame, arrival: str, sinks: Sequence[Sink],
                        checkpoint: str, trigger: dict | None = None, name: str | None = None,
                        interval_micros: int = BATCH_MICROS) -> StreamingQuery:
    """Count requests per location per arrival batch and feed every sink.

    Keeps no state: each micro-batch hands over its part of the counts, and
    the sinks add up the parts of an arrival batch.
    """
    deliver = fan_out(list(sinks))

    def count(batch: DataFrame, epoch_id: int) -> None:
        deliver(batch_parts(batch, arrival, interval_micros), epoch_id)
    return _start(requests, checkpoint, trigger, name, "append", count)


def lines_to_console(lines: DataFrame, checkpoint: str, out: TextIO | None = None,
                     report_path: str | None = None, lateness_ms: int = LATENESS_MS,
                     trigger: dict | None = None) -> tuple[StreamingQuery, ConsoleReport]:
    """Print every arrival batch's ten busiest locations from a line stream."""
    report = ConsoleReport(report_path or f"{checkpoint}-report", out, lateness_ms=lateness_ms)
    query = stream_batch_demand(line_requests(lines), "received_at", [report], checkpoint, trigger)
    return query, report


def lines_to_store(lines: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None) -> tuple[StreamingQuery, KeyedDemandTable]:
    """Upsert every arrival batch's counts from a line stream into the keyed table."""
    table = KeyedDemandTable(table_path)
    query = stream_batch_demand(line_requests(lines), "received_at", [table], checkpoint, trigger)
    return query, table


def messages_to_store(records: DataFrame, table_path: str, checkpoint: str,
                      out: TextIO | None = None, report_path: str | None = None,
                      lateness_ms: int = LATENESS_MS, trigger: dict | None = None
                      ) -> tuple[StreamingQuery, ConsoleReport, KeyedDemandTable]:
    """Print each batch's report and upsert the same counts into the keyed table."""
    report = ConsoleReport(report_path or f"{checkpoint}-report", out, lateness_ms=lateness_ms)
    table = KeyedDemandTable(table_path)
    query = stream_batch_demand(record_requests(records), "timestamp", [report, table],
                                checkpoint, trigger)
    return query, report, table


def messages_to_console(records: DataFrame, checkpoint: str, out: TextIO | None = None,
                        report_path: str | None = None, lateness_ms: int = LATENESS_MS,
                        trigger: dict | None = None) -> tuple[StreamingQuery, ConsoleReport]:
    """Print every arrival batch's ten busiest locations from a record stream."""
    report = ConsoleReport(report_path or f"{checkpoint}-report", out, lateness_ms=lateness_ms)
    query = stream_batch_demand(record_requests(records), "timestamp", [report], checkpoint, trigger)
    return query, report


def running_demand(requests: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None, state_partitions: int | None = None
                   ) -> StreamingQuery:
    """All-time request count per location, kept as keyed state and upserted each batch.

    State is one row per location. Every batch writes the updated totals to
    ``table_path/seq=<n>``; the latest write of a location holds its total.
    """
    totals = requests.groupBy("location").agg(F.count(F.lit(1)).alias("demand_count"))
    table = RunningTotalsTable(table_path, "demand_count")

    def write(updated: DataFrame, epoch_id: int) -> None:
        table.write(updated, stream_seq(epoch_id))
    return _start(totals, checkpoint, trigger, None, "update", write,
                  state_partitions=state_partitions)


def read_running_totals(spark: SparkSession, table_path: str, count: str = "demand_count"
                        ) -> DataFrame:
    """Latest total of every location written by :func:`running_demand`."""
    return RunningTotalsTable(table_path, count).read(spark)


def first_deliveries(path: str, take: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``take`` every topic record once, copies left out.

    ``path`` has the offsets seen up to each micro-batch. They are written after
    ``take`` is done, so a repeated micro-batch hands over the same records again.
    """
    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Before the first micro-batch the plan itself says that nothing was seen, and Spark leaves
        # out the search for it.
        seen = (spark.read.schema(RANGES_SCHEMA).parquet(f"{path}/epoch={epoch_id - 1}") if epoch_id
                else spark.createDataFrame([], RANGES_SCHEMA).limit(0))
        # The search reads the records more than once; their source is read once.
        once = batch.dropDuplicates(["topic", "partition", "offset"]).persist()
        try:
            new = unseen(once, seen)
            take(new, epoch_id)
            # Joining them to the ranges takes several passes, over a few runs instead of all records.
            runs = offset_runs(new).persist()
            try:
                with_offsets(seen, runs).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
            finally:
                runs.unpersist()
        finally:
            once.unpersist()
    return run


def distinct_record_demand(records: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Records per location, each record identity counted once across batches.

    ``path/seen`` remembers the offsets seen so far as ranges, which a
    micro-batch reads and writes anew: a record counts once, however late it or
    a copy of it is delivered, and the memory grows with the gaps between offsets only.
    """
    table = AddedCountsTable(f"{path}/totals", "records")

    def count(new: DataFrame, epoch_id: int) -> None:
        table.write(message_requests(new, keep=()).groupBy("location")
                    .agg(F.count(F.lit(1)).alias("records")), stream_seq(epoch_id))
    # What a micro-batch does not need is left out here, where the source still can skip it.
    return _start(records.select("topic", "partition", "offset", "value"), checkpoint, trigger, None, "append",
                  first_deliveries(f"{path}/seen", count))


def read_distinct_records(spark: SparkSession, path: str) -> DataFrame:
    """Distinct records of every location counted by :func:`distinct_record_demand`."""
    return AddedCountsTable(f"{path}/totals", "records").read(spark)


def archive_topic(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
                  ) -> StreamingQuery:
    """Write every topic record once, unchanged, to ``path/records``, split by the UTC day of its time.

    A record delivered again is left out, even days later. A micro-batch that is
    repeated after a crash replaces what it wrote.
    """
    def keep(new: DataFrame, epoch_id: int) -> None:
        (new.withColumn("day", utc_day("timestamp")).withColumn("seq", F.lit(stream_seq(epoch_id)))
         .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "seq").parquet(f"{path}/records"))
    return _start(records, checkpoint, trigger, None, "append", first_deliveries(f"{path}/seen", keep))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of :func:`archive_topic`, as the topic had them, and the ``day`` of each."""
    return spark.read.schema(f"{SCHEMAS['ride_messages']}, day DATE, seq BIGINT").parquet(
        f"{path}/records").drop("seq")


def dashboard_table(path: str) -> HistoryTable:
    """The counts behind a demand dashboard, in parts; see :func:`dashboard_feed`."""
    return HistoryTable(path, "resolution STRING, period_start TIMESTAMP, location STRING, "
                              "demand_count BIGINT", "period_start")


def dashboard_feed(requests: DataFrame, time_col: str, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep counts per minute, hour and day current after every micro-batch.

    A micro-batch adds its counts to their own periods, however long ago those
    were, and touches nothing else. A dashboard reads the spans of time it shows
    through ``dashboard_rows``.
    """
    table = dashboard_table(path)

    def add(batch: DataFrame, epoch_id: int) -> None:
        table.write(period_counts(batch, time_col), stream_seq(epoch_id))
    return _start(requests, checkpoint, trigger, None, "append", add)


def lines_to_topic(lines: DataFrame, checkpoint: str, servers: str | None = None,
                   path: str | None = None, topic: str = DEFAULT_TOPIC,
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish every request of a line stream as a message of its own.

    Messages go to the topic on ``servers``, or as rows to the folder ``path``,
    from where another writer can take them.
    """
    messages = to_messages(split_requests(lines, keep=(), position=None), topic=topic)
    if servers:
        return publish_messages(messages, servers, checkpoint=checkpoint, trigger=trigger)
    return _start(messages, checkpoint, trigger, None, sink={"format": "parquet", "path": path})


def windowed_demand_stream(requests: DataFrame, time_col: str, checkpoint: str, path: str,
                           interval: str = "10 seconds", watermark: str = "10 seconds",
                           trigger: dict | None = None, state_partitions: int | None = None
                           ) -> StreamingQuery:
    """Event-time tumbling-window counts, each window written once it closes.

    Requests for a closed window are dropped; :func:`window_corrections` counts
    them, and :func:`late_rows` sets them apart.
    """
    counts = (requests.where(F.col(time_col).isNotNull())
              .withWatermark(time_col, watermark)
              .groupBy(F.window(time_col, interval), F.col("location"))
              .agg(F.count(F.lit(1)).alias("demand_count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "location", "demand_count"))
    return _start(counts, checkpoint, trigger, None, "append",
                  sink={"format": "parquet", "path": path}, state_partitions=state_partitions)


def publications_table(path: str) -> HistoryTable:
    """The counts that :func:`window_corrections` publishes."""
    return HistoryTable(path, "window_start TIMESTAMP, location STRING, published_at TIMESTAMP, "
                              "new_requests BIGINT", "window_start")


def window_corrections(requests: DataFrame, time_col: str, arrival: str, path: str,
                       checkpoint: str, interval_micros: int = BATCH_MICROS,
                       delay_micros: int = BATCH_MICROS, trigger: dict | None = None
                       ) -> StreamingQuery:
    """Publish each window's counts when it closes, and late requests as corrections.

    When a request is published follows from its own two times, not from the
    micro-batch that brings it. So the job keeps no state and drops nothing:
    each micro-batch adds its part to the table of publications.
    """
    table = publications_table(path)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        table.write(count_publications(batch, time_col, arrival, interval_micros, delay_micros),
                    stream_seq(epoch_id))
    return _start(requests.select(time_col, arrival, "location"), checkpoint, trigger, None, "append",
                  publish)


def late_rows(requests: DataFrame, time_col: str, checkpoint: str, path: str,
              delay_micros: int = BATCH_MICROS, window_micros: int = BATCH_MICROS,
              trigger: dict | None = None) -> StreamingQuery:
    """Count on-time requests by window, and write late ones to a table of their own.

    A request is late when its window had ended ``delay_micros`` before the
    newest request of earlier micro-batches. ``path/windows`` gets the counts
    of the others, ``path/late`` the late rows with that ``watermark`` and how
    far behind it they are; every request with a time is in one of the two.
    """
    windows = HistoryTable(f"{path}/windows", "window_start TIMESTAMP, window_end TIMESTAMP, "
                           "location STRING, demand_count BIGINT", "window_start")

    def split(batch: DataFrame, epoch_id: int) -> None:
        spark, seq = batch.sparkSession, stream_seq(epoch_id)
        seen = read_note(spark, f"{path}/newest/{epoch_id - 1}")
        mark = int(seen) - delay_micros if seen else None
        batch = batch.where(F.col(time_col).isNotNull()).persist()
        try:
            end = F.unix_micros(epoch_floor(time_col, window_micros)) + window_micros
            late = F.coalesce(end <= F.lit(mark).cast("long"), F.lit(False))
            windows.write(windowed_demand(batch.where(~late), time_col, window_micros), seq)
            behind = (F.lit(mark).cast("long") - F.unix_micros(time_col)) / F.lit(1e6)
            (batch.where(late)
             .withColumn("watermark", F.timestamp_micros(F.lit(mark).cast("long")))
             .withColumn("behind_seconds", behind)
             .write.mode("overwrite").parquet(f"{path}/late/seq={seq}"))
            newest = batch.agg(F.max(F.unix_micros(time_col))).first()[0]
            known = [t for t in (newest, int(seen) if seen else None) if t is not None]
            if known:
                write_note(spark, f"{path}/newest/{epoch_id}", str(max(known)))
        finally:
            batch.unpersist()
    return _start(requests, checkpoint, trigger, None, "append", split)
