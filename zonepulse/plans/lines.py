"""Jobs over the stored request lines (request_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import demand, ingest, quality
from zonepulse.plans.sqlparts import canonical, decoded, floor_ts, tokens, utc
from zonepulse.settings import BATCH_MICROS
from zonepulse.plans.output import write_table
from zonepulse.sources.tables import read_table
from zonepulse.workspace import new_folder


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_lines")


def split_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per request token: line_id, 1-based position, location."""
    return ingest.split_requests(_lines(spark, base))


def file_batch_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requests per location per line file, each file one batch."""
    tokens = ingest.split_requests(_lines(spark, base), keep=("file_name",), position=None)
    return demand.count_demand(tokens, by=["file_name"])


def line_batch_counts(lines: DataFrame) -> DataFrame:
    """Requests per location per 10-second arrival batch of line arrival time."""
    tokens = ingest.split_requests(lines, keep=("received_at",), position=None)
    return demand.batch_demand(tokens, "received_at")


def cumulative_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per batch and location: the batch's count and the running total so far."""
    return demand.running_total(line_batch_counts(_lines(spark, base)))


def quarantine_bad_lines(spark: SparkSession, base: str, folder: str | None = None
                         ) -> DataFrame:
    """Every distinct line with the reason it is unusable, or 'ok'.

    Clean and quarantined lines are written as two tables under ``folder``;
    the result is both together.
    """
    folder = folder or new_folder(spark, "quarantine_bad_lines")
    classified = quality.classify_lines(_lines(spark, base)).persist()
    try:
        clean = write_table(classified.where(F.col("reason") == "ok"), f"{folder}/clean")
        bad = write_table(classified.where(F.col("reason") != "ok"), f"{folder}/quarantine")
    finally:
        classified.unpersist()
    return clean.unionByName(bad)


def line_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per line file: lines, requests and malformed-line counts."""
    return quality.line_file_audit(_lines(spark, base))


def unified_batch_demand(spark: SparkSession, base: str) -> DataFrame:
    """One count per location per arrival batch across lines, topic and request table."""
    line_requests = ingest.split_requests(_lines(spark, base), keep=("received_at",),
                                          position=None)
    topic_requests = ingest.message_requests(read_table(spark, base, "ride_messages"),
                                             keep=("timestamp",))
    table_requests = read_table(spark, base, "timed_requests").select("received_at", "location")
    sources = {
        "from_lines": line_requests.select(F.col("received_at").alias("arrival"), "location"),
        "from_topic": topic_requests.select(F.col("timestamp").alias("arrival"), "location"),
        "from_table": table_requests.select(F.col("received_at").alias("arrival"), "location"),
    }
    return demand.combined_batch_demand(sources, "arrival", BATCH_MICROS)


def zone_directory(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One directory of zones from all request sources, merging their spellings.

    ``folder/spellings`` maps every verbatim spelling to its zone.
    """
    lines = ingest.split_requests(_lines(spark, base), keep=("received_at",), position=None)
    records = ingest.message_requests(read_table(spark, base, "ride_messages"), keep=("timestamp",))
    requests = (lines.select("location", F.col("received_at").alias("time"))
                .unionByName(records.select("location", F.col("timestamp").alias("time")))
                .unionByName(read_table(spark, base, "timed_requests")
                             .select("location", F.col("received_at").alias("time"))))
    folder = folder or new_folder(spark, "zone_directory")
    return quality.zone_directory(write_table(quality.zone_spellings(requests),
                                              f"{folder}/spellings"))


# Reference SQL (DuckDB) stating what the jobs above return.

_TOKENS = tokens("value")

SPLIT_REQUESTS_SQL = f"""
SELECT line_id, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS position,
       unnest(t) AS location
FROM (SELECT line_id, {_TOKENS} AS t FROM request_lines)
"""

FILE_BATCH_DEMAND_SQL = f"""
SELECT file_name, location, count(*) AS demand_count
FROM (SELECT file_name, unnest({_TOKENS}) AS location FROM request_lines)
GROUP BY ALL
"""

CUMULATIVE_DEMAND_SQL = f"""
WITH c AS (
  SELECT batch_start, location, count(*) AS demand_count
  FROM (SELECT {floor_ts('received_at', 10_000_000)} AS batch_start,
               unnest({_TOKENS}) AS location FROM request_lines)
  GROUP BY ALL)
SELECT batch_start, location, demand_count,
       CAST(sum(demand_count) OVER (PARTITION BY location ORDER BY batch_start
                                    ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM c
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT DISTINCT line_id, file_name, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN value = '' THEN 'blank'
            WHEN regexp_full_match(value, ',+') THEN 'comma_only'
            WHEN suffix(value, chr(13)) THEN 'carriage_return'
            WHEN list_contains({_TOKENS}, '') THEN 'empty_token'
            ELSE 'ok' END AS reason
FROM request_lines
"""

LINE_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
       CAST(sum(len({_TOKENS})) AS BIGINT) AS requests,
       CAST(sum(len(list_filter({_TOKENS}, lambda x: x = ''))) AS BIGINT) AS empty_tokens,
       count(*) FILTER (WHERE value = '') AS blank_lines,
       count(*) FILTER (WHERE regexp_full_match(value, ',+')) AS comma_only,
       count(*) FILTER (WHERE value IS NULL) AS null_lines,
       {utc('min(received_at)')} AS first_received, {utc('max(received_at)')} AS last_received
FROM request_lines GROUP BY file_name
"""

READ_LINES_SQL = f"""
SELECT file_name, value, CAST(len({_TOKENS}) AS BIGINT) AS tokens FROM request_lines
"""

UNIFIED_BATCH_DEMAND_SQL = f"""
WITH a AS (
  SELECT {floor_ts('received_at', 10_000_000)} AS batch_start, unnest({_TOKENS}) AS location,
         1 AS l, 0 AS m, 0 AS t FROM request_lines
  UNION ALL
  SELECT {floor_ts('"timestamp"', 10_000_000)}, {decoded("value")}, 0, 1, 0 FROM ride_messages
  UNION ALL
  SELECT {floor_ts('received_at', 10_000_000)}, location, 0, 0, 1 FROM timed_requests)
SELECT batch_start, location, CAST(sum(l) AS BIGINT) AS from_lines,
       CAST(sum(m) AS BIGINT) AS from_topic, CAST(sum(t) AS BIGINT) AS from_table,
       CAST(count(*) AS BIGINT) AS demand_count
FROM a GROUP BY ALL
"""

ZONE_DIRECTORY_SQL = f"""
WITH r AS (
  SELECT unnest({_TOKENS}) AS location, received_at AS t FROM request_lines
  UNION ALL SELECT {decoded("value")}, "timestamp" FROM ride_messages
  UNION ALL SELECT location, received_at FROM timed_requests),
s AS (SELECT location, {canonical("location")} AS zone, count(*) AS n, min(t) AS a, max(t) AS b
      FROM r WHERE location IS NOT NULL GROUP BY location)
SELECT zone, (list(location ORDER BY n DESC, location))[1] AS name, count(*) AS spellings,
       CAST(sum(n) AS BIGINT) AS demand_count, {utc("min(a)")} AS first_seen,
       {utc("max(b)")} AS last_seen
FROM s GROUP BY zone
"""
