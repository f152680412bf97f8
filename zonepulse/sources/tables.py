"""Stored tables of the demand data, read with fixed schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Reading with the
declared schema skips inference and keeps column types stable; Catalyst then
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per record read from the request topic.
    "ride_messages": (
        "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
        "`timestamp` TIMESTAMP, timestampType INT"
    ),
    # Requests with device request time and service arrival time.
    "timed_requests": (
        "request_id BIGINT, location STRING, requested_at TIMESTAMP, received_at TIMESTAMP"
    ),
    # Received comma-separated request lines.
    "request_lines": "line_id BIGINT, file_name STRING, received_at TIMESTAMP, value STRING",
    # Rows written to the keyed demand table, one per location per batch.
    "demand_store": (
        "location STRING, demand_count BIGINT, batch_id BIGINT, written_at TIMESTAMP"
    ),
    # Captured console output of the counting jobs.
    "console_log": "line_no BIGINT, log_name STRING, line STRING",
}


def table_path(base: str, name: str) -> str:
    """Path of a stored table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
