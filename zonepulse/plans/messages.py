"""Jobs over the stored topic records (ride_messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.functions.timebuckets import utc_day
from zonepulse.functions.decode import is_malformed_utf8
from zonepulse.operators import demand, ingest, quality, trends
from zonepulse.operators.approx import distinct_locations_per_hour, heavy_locations
from zonepulse.plans.sqlparts import decoded, floor_ts, malformed, utc
from zonepulse.plans.output import write_table
from zonepulse.settings import DEFAULT_TOPIC
from zonepulse.sources.tables import read_table
from zonepulse.sources.topic import publish_messages, to_messages
from zonepulse.workspace import new_folder


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ride_messages")


def message_requests(spark: SparkSession, base: str) -> DataFrame:
    """One request per record; the whole decoded value is the location."""
    return ingest.message_requests(_messages(spark, base))


def message_batch_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requests per location per 10-second batch of record time, every delivery counted."""
    requests = ingest.message_requests(_messages(spark, base), keep=("timestamp",))
    return demand.batch_demand(requests, "timestamp")


def daily_message_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requests per location per UTC day of record time, each record once."""
    records = quality.dedupe_records(
        _messages(spark, base).select("topic", "partition", "offset", "timestamp", "value"))
    requests = ingest.message_requests(records, keep=("timestamp",))
    return demand.count_demand(requests.select(utc_day("timestamp").alias("day"), "location"),
                               by=["day"])


def batch_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct locations in every 10-second batch of record time."""
    requests = ingest.message_requests(_messages(spark, base), keep=("timestamp",))
    return demand.batch_sizes(requests, "timestamp")


def location_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last record time and distinct records of every location."""
    requests = ingest.message_requests(
        _messages(spark, base), keep=("topic", "partition", "offset", "timestamp"))
    return quality.first_last_seen(requests, "timestamp")


def dedupe_messages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """One row per record identity, all columns unchanged, written as a table."""
    return write_table(quality.dedupe_records(_messages(spark, base)),
                       path or new_folder(spark, "dedupe_messages"))


def malformed_value_quarantine(spark: SparkSession, base: str, folder: str | None = None
                               ) -> DataFrame:
    """Records whose value is not well-formed UTF-8, with bytes and repair.

    The quarantine and the clean records (valid or NULL values, one row per
    record) are written as two tables under ``folder``.
    """
    folder = folder or new_folder(spark, "malformed_value_quarantine")
    messages = _messages(spark, base)
    clean = quality.dedupe_records(messages.where(~is_malformed_utf8("value")))
    write_table(clean, f"{folder}/clean")
    return write_table(quality.malformed_values(messages), f"{folder}/quarantine")


def message_value_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records, redeliveries and value problems."""
    return quality.value_audit(_messages(spark, base))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing offset ranges inside every topic partition."""
    return quality.offset_gaps(_messages(spark, base))


def approx_distinct_locations_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct locations per hour of record time."""
    requests = ingest.message_requests(_messages(spark, base), keep=("timestamp",))
    return distinct_locations_per_hour(requests, "timestamp")


def approx_heavy_locations(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Locations with at least ``share`` of all topic requests."""
    requests = ingest.message_requests(_messages(spark, base), keep=())
    return heavy_locations(requests, share)


def demand_surges(spark: SparkSession, base: str, least: int = 5, factor: float = 2.0) -> DataFrame:
    """Hours in which a location had far more requests than usual on the day before."""
    records = quality.dedupe_records(
        _messages(spark, base).select("topic", "partition", "offset", "timestamp", "value"))
    return trends.demand_surges(ingest.message_requests(records, keep=("timestamp",)), "timestamp",
                                least, factor)


def publish_requests(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC,
                     servers: str | None = None) -> DataFrame:
    """One keyless message per stored request, published when ``servers`` is given.

    The value is the location's UTF-8 bytes exactly as stored; repeated rows
    give repeated messages. Without ``servers`` the messages are returned
    for inspection or for another writer.
    """
    messages = to_messages(read_table(spark, base, "timed_requests"), "location", topic)
    if servers:
        publish_messages(messages, servers)
    return messages


def read_topic(spark: SparkSession, base: str) -> DataFrame:
    """All stored records with the fixed record schema, as the topic delivers them."""
    return _messages(spark, base).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


# Reference SQL (DuckDB) stating what the jobs above return.

_LOCATION = decoded("value")

MESSAGE_REQUESTS_SQL = f"""
SELECT topic, "partition", "offset", {_LOCATION} AS location FROM ride_messages
"""

MESSAGE_BATCH_DEMAND_SQL = f"""
SELECT {floor_ts('"timestamp"', 10_000_000)} AS batch_start, {_LOCATION} AS location,
       count(*) AS demand_count
FROM ride_messages GROUP BY ALL
"""

DAILY_MESSAGE_DEMAND_SQL = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, {_LOCATION} AS location,
       count(*) AS demand_count
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM ride_messages)
GROUP BY ALL
"""

BATCH_TOTALS_SQL = f"""
SELECT batch_start, count(*) AS requests,
       CAST(count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS locations
FROM (SELECT {floor_ts('"timestamp"', 10_000_000)} AS batch_start, {_LOCATION} AS location
      FROM ride_messages)
GROUP BY batch_start
"""

LOCATION_FIRST_LAST_SEEN_SQL = f"""
SELECT {_LOCATION} AS location, {utc('min("timestamp")')} AS first_seen,
       {utc('max("timestamp")')} AS last_seen, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM ride_messages)
GROUP BY 1
"""

DEDUPE_MESSAGES_SQL = f"""
SELECT DISTINCT key, value, topic, "partition", "offset", {utc('"timestamp"')} AS "timestamp",
       timestampType
FROM ride_messages
"""

MALFORMED_VALUE_QUARANTINE_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", hex(value) AS value_hex, {_LOCATION} AS repaired
FROM ride_messages WHERE {malformed("value")}
"""

MESSAGE_VALUE_AUDIT_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value(key) AS key,
         min("timestamp") AS ts, count(*) AS copies
  FROM ride_messages GROUP BY ALL)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE {malformed("value")}) AS malformed_values,
       count(key) AS keyed, min("offset") AS min_offset, max("offset") AS max_offset,
       {utc('min(ts)')} AS min_timestamp, {utc('max(ts)')} AS max_timestamp
FROM r GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM ride_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

PUBLISH_REQUESTS_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(location) AS value, 'trip-requests' AS topic
FROM timed_requests
"""

READ_TOPIC_SQL = f"""
SELECT key, value, topic, "partition", "offset", {utc('"timestamp"')} AS "timestamp",
       timestampType
FROM ride_messages
"""

DEMAND_SURGES_SQL = f"""
WITH r AS (
  SELECT {_LOCATION} AS location, epoch_us("timestamp") // 3600000000 AS h
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM ride_messages)),
c AS (SELECT location, h, count(*) AS n FROM r GROUP BY ALL),
u AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY location ORDER BY h
                                      RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS usual
      FROM c)
SELECT make_timestamp(h * 3600000000) AS hour_start, location, n AS demand_count,
       CAST(usual AS DOUBLE) AS usual
FROM u WHERE n >= 5 AND n >= 2 * usual AND h >= (SELECT min(h) FROM c) + 24
"""
