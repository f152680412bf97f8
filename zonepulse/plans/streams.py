"""Streaming jobs run over the stored tables.

By default a job streams the stored table file itself, as a backfill would:
the file source hands it over in one micro-batch, the job runs to the end
(``availableNow``), prints batches still open, and returns what its sinks
received. With ``chunk_micros`` the table arrives in chunks of that much time,
each followed by a run of the job; results are the same either way. Checkpoints
and outputs go to a new folder under the shared folder for every run, or to
``run_folder``, from which the next call with the same folder resumes. The
console report is printed, and written by executors as rows and text there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.split import token_count
from zonepulse.functions.timebuckets import epoch_floor
from zonepulse.operators.cells import to_cells
from zonepulse.operators.demand import corrected_counts
from zonepulse.operators.trends import dashboard_rows
from zonepulse.plans import lines, messages
from zonepulse.plans.sqlparts import decoded, floor_ts, tokens, utc
from zonepulse.settings import DAY_MICROS, DEFAULT_TOPIC
from zonepulse.sources.tables import SCHEMAS, read_table
from zonepulse.streaming import pipelines
from zonepulse.streaming.replay import replay
from zonepulse.workspace import is_folder, new_folder

ONCE = {"availableNow": True}


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: one per two cores of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism // 2)


def stored_stream(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A stored table as a stream: a folder of files, or a single file."""
    path = f"{base}/{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream path must be a folder, so a single file is picked by its name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(spark: SparkSession, base: str, table: str, arrival: str, chunk_micros: int | None,
         run: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Start a job on a stored table and wait until it has taken all of it."""
    if chunk_micros is None:
        _finish(start(stored_stream(spark, base, table)))
    else:
        replay(read_table(spark, base, table), F.unix_micros(epoch_floor(arrival, chunk_micros)),
               f"{run}/input", lambda stream: _finish(start(stream)))


def _export(table: DataFrame, encoding: str, run: str) -> None:
    cells, rejects = to_cells(table, encoding)
    cells.write.mode("overwrite").parquet(f"{run}/cells")
    rejects.write.mode("overwrite").parquet(f"{run}/cell_rejects")


def lines_to_console(spark: SparkSession, base: str, out=None,
                     chunk_micros: int | None = None,
                     run_folder: str | None = None) -> DataFrame:
    """Stream request lines; every printed report row of every arrival batch."""
    run = run_folder or new_folder(spark, "lines_to_console")
    report = pipelines.ConsoleReport(f"{run}/report", out)
    _run(spark, base, "request_lines", "received_at", chunk_micros, run,
         lambda lines: pipelines.lines_to_console(lines, f"{run}/checkpoint", out, f"{run}/report",
                                                  trigger=ONCE)[0])
    report.finish(spark)
    return report.table(spark)


def lines_to_store(spark: SparkSession, base: str, chunk_micros: int | None = None,
                   run_folder: str | None = None) -> DataFrame:
    """Stream request lines into the keyed table; export it as int32 cells; the final table."""
    run = run_folder or new_folder(spark, "lines_to_store")
    _run(spark, base, "request_lines", "received_at", chunk_micros, run,
         lambda lines: pipelines.lines_to_store(lines, f"{run}/table", f"{run}/checkpoint",
                                                trigger=ONCE)[0])
    final = pipelines.KeyedDemandTable(f"{run}/table").read(spark)
    _export(final, "int32", run)
    return final


def messages_to_store(spark: SparkSession, base: str, out=None,
                      chunk_micros: int | None = None,
                      run_folder: str | None = None) -> DataFrame:
    """Stream topic records: report per batch, upsert the keyed table, export text cells."""
    run = run_folder or new_folder(spark, "messages_to_store")
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: pipelines.messages_to_store(records, f"{run}/table", f"{run}/checkpoint",
                                                     out, f"{run}/report", trigger=ONCE)[0])
    pipelines.ConsoleReport(f"{run}/report", out).finish(spark)
    final = pipelines.KeyedDemandTable(f"{run}/table").read(spark)
    _export(final, "text", run)
    return final


def messages_to_console(spark: SparkSession, base: str, out=None,
                        chunk_micros: int | None = None,
                        run_folder: str | None = None) -> DataFrame:
    """Stream topic records; every printed report row of every arrival batch."""
    run = run_folder or new_folder(spark, "messages_to_console")
    report = pipelines.ConsoleReport(f"{run}/report", out)
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: pipelines.messages_to_console(records, f"{run}/checkpoint", out,
                                                       f"{run}/report", trigger=ONCE)[0])
    report.finish(spark)
    return report.table(spark)


def _append(stream: DataFrame, run: str, name: str) -> StreamingQuery:
    return (stream.writeStream.format("parquet").option("path", f"{run}/{name}")
            .option("checkpointLocation", f"{run}/checkpoint").trigger(**ONCE).start())


def read_topic(spark: SparkSession, base: str, starting_offsets: dict | None = None,
               chunk_micros: int | None = None) -> DataFrame:
    """Stream the stored records into a table, as a topic source delivers them.

    ``starting_offsets`` maps (topic, partition) to the first offset to read;
    partitions not named start at their earliest offset.
    """
    run = new_folder(spark, "read_topic")
    keep = F.lit(True)
    for (topic, part), first in (starting_offsets or {}).items():
        keep = keep & ~((F.col("topic") == topic) & (F.col("partition") == part)
                        & (F.col("offset") < first))
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: _append(records.where(keep), run, "records"))
    return spark.read.schema(SCHEMAS["ride_messages"]).parquet(f"{run}/records")


def read_lines(spark: SparkSession, base: str, files_per_run: int = 1000,
               run_folder: str | None = None) -> DataFrame:
    """Stream the stored lines in order of their file's name; each line with its request count.

    The lines of ``files_per_run`` files arrive at a time, packed, since each of
    them is tiny. Their names pass through the driver, as those of any file stream do.
    """
    run = run_folder or new_folder(spark, "read_lines")
    lines = read_table(spark, base, "request_lines").select("file_name", "value")
    names = lines.select("file_name").distinct().orderBy("file_name").toLocalIterator()
    # The first name of every run but the first; a file's run is the number of them up to its name.
    firsts = [r[0] for i, r in enumerate(names) if i and i % files_per_run == 0]
    number = F.size(F.filter(F.array(*map(F.lit, firsts)).cast("array<string>"),
                             lambda first: first <= F.col("file_name"))).cast("long")
    replay(lines, number, f"{run}/input", lambda stream: _finish(_append(
        stream.withColumn("tokens", token_count("value")), run, "lines")))
    return spark.read.schema("file_name STRING, value STRING, tokens BIGINT").parquet(
        f"{run}/lines")


def lines_to_topic(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC,
                   chunk_micros: int | None = None, run_folder: str | None = None) -> DataFrame:
    """Stream request lines into topic messages, one per request, kept as a table."""
    run = run_folder or new_folder(spark, "lines_to_topic")
    _run(spark, base, "request_lines", "received_at", chunk_micros, run,
         lambda lines: pipelines.lines_to_topic(lines, f"{run}/checkpoint", path=f"{run}/messages",
                                                topic=topic, trigger=ONCE))
    return spark.read.schema("key BINARY, value BINARY, topic STRING").parquet(f"{run}/messages")


def running_demand_stream(spark: SparkSession, base: str, chunk_micros: int | None = None
                          ) -> DataFrame:
    """Stream topic records into an all-time running count per location."""
    run = new_folder(spark, "running_demand")
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: pipelines.running_demand(
             pipelines.record_requests(records), f"{run}/totals", f"{run}/checkpoint",
             trigger=ONCE, state_partitions=state_partitions(spark)))
    return pipelines.read_running_totals(spark, f"{run}/totals")


def distinct_record_demand_stream(spark: SparkSession, base: str,
                                  chunk_micros: int | None = None) -> DataFrame:
    """Stream topic records; distinct records per location, redeliveries dropped."""
    run = new_folder(spark, "distinct_record_demand")
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: pipelines.distinct_record_demand(
             records, run, f"{run}/checkpoint", trigger=ONCE))
    return pipelines.read_distinct_records(spark, run)


def windowed_demand_stream(spark: SparkSession, base: str, chunk_micros: int | None = DAY_MICROS
                           ) -> DataFrame:
    """Replay requests day by day of arrival; closed 10-second request-time windows."""
    run = new_folder(spark, "windowed_demand_stream")
    _run(spark, base, "timed_requests", "received_at", chunk_micros, run,
         lambda requests: pipelines.windowed_demand_stream(
             requests, "requested_at", f"{run}/checkpoint", f"{run}/windows", trigger=ONCE,
             state_partitions=state_partitions(spark)))
    return spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, location STRING, "
                             "demand_count BIGINT").parquet(f"{run}/windows")


def late_rows_stream(spark: SparkSession, base: str, chunk_micros: int | None = DAY_MICROS,
                     run_folder: str | None = None) -> DataFrame:
    """Replay requests day by day of arrival; those whose window was over when they came."""
    run = run_folder or new_folder(spark, "late_rows_stream")
    _run(spark, base, "timed_requests", "received_at", chunk_micros, run,
         lambda requests: pipelines.late_rows(requests, "requested_at", f"{run}/checkpoint", run,
                                              trigger=ONCE))
    return spark.read.schema(
        "request_id BIGINT, location STRING, requested_at TIMESTAMP, received_at TIMESTAMP, "
        "watermark TIMESTAMP, behind_seconds DOUBLE").parquet(f"{run}/late").drop("seq")


def window_corrections(spark: SparkSession, base: str, chunk_micros: int | None = None,
                       run_folder: str | None = None) -> DataFrame:
    """Stream requests; every window's first count and the corrections by late requests."""
    run = run_folder or new_folder(spark, "window_corrections")
    _run(spark, base, "timed_requests", "received_at", chunk_micros, run,
         lambda requests: pipelines.window_corrections(
             requests, "requested_at", "received_at", f"{run}/publications", f"{run}/checkpoint",
             trigger=ONCE))
    return corrected_counts(pipelines.publications_table(f"{run}/publications").read(spark))


def archive_topic(spark: SparkSession, base: str, chunk_micros: int | None = None,
                  run_folder: str | None = None) -> DataFrame:
    """Stream topic records into an archive split by day; its manifest, read back from the archive."""
    run = run_folder or new_folder(spark, "archive_topic")
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: pipelines.archive_topic(records, run, f"{run}/checkpoint", trigger=ONCE))
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    return (pipelines.read_archive(spark, run).groupBy("day", "topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.sum(size).alias("value_bytes")))


def dashboard_feed(spark: SparkSession, base: str, chunk_micros: int | None = None,
                   run_folder: str | None = None) -> DataFrame:
    """Stream topic records into the table behind a dashboard: demand per minute, hour and day."""
    run = run_folder or new_folder(spark, "dashboard_feed")
    _run(spark, base, "ride_messages", "timestamp", chunk_micros, run,
         lambda records: pipelines.dashboard_feed(
             pipelines.record_requests(records), "timestamp", f"{run}/counts", f"{run}/checkpoint",
             trigger=ONCE))
    return dashboard_rows(pipelines.dashboard_table(f"{run}/counts").read(spark))


# Reference SQL (DuckDB) stating what the replays above return.

_LINE_BATCHES = f"""
SELECT batch_start, location, count(*) AS demand_count
FROM (SELECT {floor_ts('received_at', 10_000_000)} AS batch_start,
             unnest({tokens('value')}) AS location FROM request_lines)
GROUP BY ALL
"""

_MESSAGE_BATCHES = f"""
SELECT {floor_ts('"timestamp"', 10_000_000)} AS batch_start, {decoded('value')} AS location,
       count(*) AS demand_count
FROM ride_messages GROUP BY ALL
"""


def _printed(batches: str) -> str:
    return f"""
WITH c AS ({batches}),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start
                                   ORDER BY demand_count DESC, location NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY batch_start) AS batch_locations FROM c)
SELECT batch_start, CAST(rn AS INTEGER) AS rank, location, demand_count,
       'Location: ' || coalesce(location, 'null') || ' - Demand Count: ' || demand_count AS line,
       batch_locations
FROM r WHERE rn <= 10
"""


def _latest(batches: str) -> str:
    return f"""
WITH c AS ({batches})
SELECT location, arg_max(demand_count, batch_start) AS demand_count,
       max(batch_start) AS batch_start
FROM c GROUP BY location
"""


LINES_TO_CONSOLE_SQL = _printed(_LINE_BATCHES)
MESSAGES_TO_CONSOLE_SQL = _printed(_MESSAGE_BATCHES)
LINES_TO_STORE_SQL = _latest(_LINE_BATCHES)
MESSAGES_TO_STORE_SQL = _latest(_MESSAGE_BATCHES)

# A stream of the stored records or lines delivers them unchanged, so the
# batch readers' SQL states these results too.
READ_TOPIC_SQL = messages.READ_TOPIC_SQL
READ_LINES_SQL = lines.READ_LINES_SQL

RUNNING_DEMAND_STREAM_SQL = f"""
SELECT {decoded('value')} AS location, count(*) AS demand_count FROM ride_messages GROUP BY 1
"""

DISTINCT_RECORD_DEMAND_STREAM_SQL = f"""
SELECT {decoded('value')} AS location, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM ride_messages) GROUP BY 1
"""

WINDOW_CORRECTIONS_SQL = """
WITH r AS (
  SELECT location, epoch_us(received_at) AS came,
         epoch_us(requested_at) - epoch_us(requested_at) % 10000000 AS start
  FROM timed_requests WHERE requested_at IS NOT NULL),
p AS (
  SELECT start, location,
         CASE WHEN came < start + 20000000 THEN start + 20000000
              ELSE came - came % 10000000 + 10000000 END AS published, count(*) AS n
  FROM r GROUP BY ALL)
SELECT make_timestamp(start) AS window_start, location, make_timestamp(published) AS published_at,
       n AS new_requests,
       CAST(sum(n) OVER (PARTITION BY start, location ORDER BY published) AS BIGINT) AS demand_count,
       published > start + 20000000 AS late
FROM p
"""

LINES_TO_TOPIC_SQL = f"""
SELECT CAST(NULL AS BLOB) AS key, encode(unnest({tokens('value')})) AS value,
       'trip-requests' AS topic
FROM request_lines
"""

ARCHIVE_TOPIC_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM ride_messages)
SELECT CAST({utc('"timestamp"')} AS DATE) AS day, topic, "partition", count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM r GROUP BY ALL
"""

DASHBOARD_FEED_SQL = f"""
WITH r AS (SELECT {decoded('value')} AS location, {utc('"timestamp"')} AS came FROM ride_messages),
p AS (SELECT unnest(['minute', 'hour', 'day']) AS resolution, location, came FROM r),
c AS (SELECT resolution, date_trunc(resolution, came) AS period_start, location,
             count(*) AS demand_count FROM p GROUP BY ALL)
SELECT resolution, period_start, false AS all_locations, location, demand_count, 1 AS locations FROM c
UNION ALL
SELECT resolution, period_start, true, NULL, CAST(sum(demand_count) AS BIGINT), count(*)
FROM c GROUP BY ALL
"""
