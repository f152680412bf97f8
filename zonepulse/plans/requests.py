"""Jobs over the request table (timed_requests): counts, windows and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import console, demand, quality, store, trends
from zonepulse.operators.approx import arrival_delay_percentiles as _delay_percentiles
from zonepulse.operators.approx import delay_quantiles_per_hour
from zonepulse.operators.cells import to_cells
from zonepulse.plans.output import write_table
from zonepulse.plans.sqlparts import canonical, floor_ts, utc
from zonepulse.sources.tables import read_table
from zonepulse.workspace import new_folder


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "timed_requests")


def count_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requests per location over the whole request table."""
    return demand.count_demand(_requests(spark, base).select("location"))


def hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requests per location per UTC hour of request time."""
    return demand.hourly_demand(_requests(spark, base))


def windowed_demand(spark: SparkSession, base: str, length_micros: int = 10_000_000
                    ) -> DataFrame:
    """Requests per location in tumbling windows of request time, late ones included."""
    return demand.windowed_demand(_requests(spark, base), "requested_at", length_micros)


def sliding_demand(spark: SparkSession, base: str, length_micros: int = 60_000_000,
                   slide_micros: int = 10_000_000) -> DataFrame:
    """Requests per location in one-minute windows starting every 10 seconds."""
    return demand.sliding_demand(_requests(spark, base), "requested_at", length_micros,
                                 slide_micros)


def top_locations_per_hour(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The busiest locations of each hour of request time, ranked."""
    return demand.top_locations_per_hour(_requests(spark, base), k)


def demand_share(spark: SparkSession, base: str) -> DataFrame:
    """Each location's share of the requests of its hour."""
    return demand.demand_share(_requests(spark, base))


def batch_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requests per location per 10-second arrival batch; counts restart every batch."""
    return demand.batch_demand(_requests(spark, base), "received_at")


def busiest_batches(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The arrival batches with the most requests."""
    sizes = demand.batch_sizes(_requests(spark, base), "received_at")
    return demand.busiest(sizes, n).select("rank", "batch_start", "requests", "locations")


def batch_window_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Intervals where arrival-batch and request-time counts of a location differ."""
    return demand.arrival_request_mismatch(_requests(spark, base))


def format_report(spark: SparkSession, base: str) -> DataFrame:
    """The console report line of every location's count."""
    return console.format_report(count_demand(spark, base))


def preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten busiest locations, deterministically ordered, as report lines."""
    return console.preview(count_demand(spark, base), n).select(
        "rank", "location", "demand_count", "line")


def export_cells(counts: DataFrame, encoding: str, folder: str) -> DataFrame:
    """Write cells and their rejects side by side under ``folder``; return the cells."""
    # Written once, so that the two outputs do not count the requests twice.
    cells, rejects = to_cells(write_table(counts, f"{folder}/counts"), encoding)
    write_table(rejects, f"{folder}/rejects")
    return write_table(cells, f"{folder}/cells")


def cells_int32(spark: SparkSession, base: str) -> DataFrame:
    """Location counts as cells with a 4-byte big-endian value; rejects kept apart."""
    return export_cells(count_demand(spark, base), "int32", new_folder(spark, "cells_int32"))


def cells_text(spark: SparkSession, base: str) -> DataFrame:
    """Location counts as cells with a decimal-text value; rejects kept apart."""
    return export_cells(count_demand(spark, base), "text", new_folder(spark, "cells_text"))


def dedupe_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per request_id."""
    return quality.dedupe_requests(_requests(spark, base))


def late_requests(spark: SparkSession, base: str, delay_micros: int = 10_000_000) -> DataFrame:
    """Requests that arrived after their window closed plus the allowed delay."""
    return quality.late_requests(_requests(spark, base), delay_micros)


def clock_skew_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose device time is after their arrival time."""
    return quality.clock_skew_requests(_requests(spark, base))


def location_variants(spark: SparkSession, base: str) -> DataFrame:
    """Locations spelled differently that are equal once normalised."""
    return quality.location_variants(_requests(spark, base).select("location"))


def arrival_delay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank delay percentiles per day of arrival."""
    return _delay_percentiles(_requests(spark, base))


def approx_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate delay quantiles per hour of arrival."""
    return delay_quantiles_per_hour(_requests(spark, base))


def upsert_demand(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge per-batch counts of the request table into the stored keyed table.

    The merged table is rewritten in full at ``table_path`` (a new folder
    under the shared folder by default); rerunning the same batches rewrites
    the same table.
    """
    stored = read_table(spark, base, "demand_store")
    new = store.per_batch_counts(_requests(spark, base))
    merged = store.upsert(stored, new)
    return write_table(merged, table_path or new_folder(spark, "upsert_demand"))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors per location of taking the last hour, or the same hour yesterday, as forecast."""
    return trends.naive_forecast_errors(_requests(spark, base))


def forecast_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Hourly demand per location beside what was known of it when the hour began."""
    return trends.forecast_training_set(_requests(spark, base))


def demand_at_request(spark: SparkSession, base: str) -> DataFrame:
    """Every request with the demand that the keyed table showed for its location on arrival."""
    return store.shown_at_arrival(_requests(spark, base), read_table(spark, base, "demand_store"))


# Reference SQL (DuckDB) stating what the jobs above return.

COUNT_DEMAND_SQL = """
SELECT location, count(*) AS demand_count FROM timed_requests GROUP BY location
"""

HOURLY_DEMAND_SQL = f"""
SELECT {floor_ts('requested_at', 3_600_000_000)} AS hour_start, location,
       count(*) AS demand_count
FROM timed_requests WHERE requested_at IS NOT NULL GROUP BY ALL
"""

WINDOWED_DEMAND_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, location,
       count(*) AS demand_count
FROM (SELECT {floor_ts('requested_at', 10_000_000)} AS ws, location
      FROM timed_requests WHERE requested_at IS NOT NULL)
GROUP BY ALL
"""

SLIDING_DEMAND_SQL = """
SELECT make_timestamp(b - k * 10000000) AS window_start,
       make_timestamp(b - k * 10000000 + 60000000) AS window_end,
       location, count(*) AS demand_count
FROM (SELECT epoch_us(requested_at) - epoch_us(requested_at) % 10000000 AS b, location
      FROM timed_requests WHERE requested_at IS NOT NULL) r,
     range(6) t(k)
GROUP BY ALL
"""

TOP_LOCATIONS_PER_HOUR_SQL = f"""
WITH c AS (
  SELECT {floor_ts('requested_at', 3_600_000_000)} AS hour_start, location,
         count(*) AS demand_count
  FROM timed_requests WHERE requested_at IS NOT NULL AND location IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start
                                   ORDER BY demand_count DESC, location) AS rn FROM c)
SELECT hour_start, CAST(rn AS INTEGER) AS rank, location, demand_count FROM r WHERE rn <= 3
"""

DEMAND_SHARE_SQL = f"""
WITH c AS (
  SELECT {floor_ts('requested_at', 3_600_000_000)} AS hour_start, location,
         count(*) AS demand_count
  FROM timed_requests WHERE requested_at IS NOT NULL GROUP BY ALL)
SELECT hour_start, location, demand_count,
       CAST(sum(demand_count) OVER (PARTITION BY hour_start) AS BIGINT) AS hour_total,
       demand_count / sum(demand_count) OVER (PARTITION BY hour_start) AS share
FROM c
"""

BATCH_DEMAND_SQL = f"""
SELECT {floor_ts('received_at', 10_000_000)} AS batch_start, location, count(*) AS demand_count
FROM timed_requests GROUP BY ALL
"""

BUSIEST_BATCHES_SQL = f"""
WITH b AS (
  SELECT {floor_ts('received_at', 10_000_000)} AS batch_start, count(*) AS requests,
         count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END)
           AS locations
  FROM timed_requests GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, batch_start) AS INTEGER) AS rank,
       batch_start, requests, CAST(locations AS BIGINT) AS locations
FROM b ORDER BY requests DESC, batch_start LIMIT 10
"""

BATCH_WINDOW_MISMATCH_SQL = f"""
WITH t AS (SELECT * FROM timed_requests WHERE requested_at IS NOT NULL),
a AS (SELECT {floor_ts('received_at', 10_000_000)} AS i, location, 1 AS a, 0 AS r FROM t
      UNION ALL
      SELECT {floor_ts('requested_at', 10_000_000)}, location, 0, 1 FROM t),
g AS (SELECT i, location, CAST(sum(a) AS BIGINT) AS by_arrival,
             CAST(sum(r) AS BIGINT) AS by_request FROM a GROUP BY ALL)
SELECT i AS interval_start, location, by_arrival, by_request,
       by_arrival - by_request AS difference
FROM g WHERE by_arrival <> by_request
"""

FORMAT_REPORT_SQL = """
SELECT location, count(*) AS demand_count,
       'Location: ' || coalesce(location, 'null') || ' - Demand Count: ' || count(*) AS line
FROM timed_requests GROUP BY location
"""

PREVIEW_SQL = """
WITH c AS (SELECT location, count(*) AS demand_count FROM timed_requests GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY demand_count DESC, location NULLS LAST) AS INTEGER)
         AS rank,
       location, demand_count,
       'Location: ' || coalesce(location, 'null') || ' - Demand Count: ' || demand_count AS line
FROM c ORDER BY demand_count DESC, location NULLS LAST LIMIT 10
"""

CELLS_INT32_SQL = """
WITH c AS (SELECT location, count(*) AS demand_count FROM timed_requests GROUP BY location)
SELECT encode(location) AS row_key, 'demand_data' AS family, 'count' AS qualifier,
       unhex(printf('%08X', demand_count)) AS value
FROM c WHERE location IS NOT NULL AND location <> '' AND demand_count <= 2147483647
"""

CELLS_TEXT_SQL = """
WITH c AS (SELECT location, count(*) AS demand_count FROM timed_requests GROUP BY location)
SELECT encode(location) AS row_key, 'demand_data' AS family, 'count' AS qualifier,
       encode(CAST(demand_count AS VARCHAR)) AS value
FROM c WHERE location IS NOT NULL AND location <> ''
"""

DEDUPE_REQUESTS_SQL = f"""
SELECT DISTINCT request_id, location, {utc('requested_at')} AS requested_at,
       {utc('received_at')} AS received_at
FROM timed_requests
"""

LATE_REQUESTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT request_id, location, requested_at, received_at,
         epoch_us(requested_at) - epoch_us(requested_at) % 10000000 + 20000000 AS deadline
  FROM timed_requests WHERE requested_at IS NOT NULL)
SELECT request_id, location, {utc('requested_at')} AS requested_at,
       {utc('received_at')} AS received_at,
       (epoch_us(received_at) - deadline) / 1e6 AS lateness_seconds
FROM t WHERE epoch_us(received_at) >= deadline
"""

CLOCK_SKEW_REQUESTS_SQL = f"""
SELECT DISTINCT request_id, location, {utc('requested_at')} AS requested_at,
       {utc('received_at')} AS received_at,
       (epoch_us(requested_at) - epoch_us(received_at)) / 1e6 AS skew_seconds
FROM timed_requests WHERE requested_at > received_at
"""

LOCATION_VARIANTS_SQL = f"""
WITH v AS (
  SELECT location, count(*) AS demand_count, {canonical("location")} AS canonical
  FROM timed_requests WHERE location IS NOT NULL GROUP BY location),
w AS (SELECT *, count(*) OVER (PARTITION BY canonical) AS variants FROM v)
SELECT canonical, location, demand_count, variants FROM w WHERE variants >= 2
"""

ARRIVAL_DELAY_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT request_id, requested_at, received_at
           FROM timed_requests WHERE requested_at IS NOT NULL),
x AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(received_at) - epoch_us(requested_at) AS us FROM d),
r AS (SELECT day, us, row_number() OVER (PARTITION BY day ORDER BY us) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM x)
SELECT day, max(n) AS requests,
       max(us) FILTER (WHERE rn = greatest((n * 50 + 99) // 100, 1)) / 1e6 AS p50,
       max(us) FILTER (WHERE rn = greatest((n * 95 + 99) // 100, 1)) / 1e6 AS p95,
       max(us) FILTER (WHERE rn = greatest((n * 99 + 99) // 100, 1)) / 1e6 AS p99,
       max(us) / 1e6 AS max_delay
FROM r GROUP BY day
"""

UPSERT_DEMAND_SQL = """
WITH n AS (
  SELECT location, count(*) AS demand_count,
         CAST(floor((epoch_us(received_at) - 1772409600000000) / 10000000.0) AS BIGINT)
           AS batch_id
  FROM timed_requests GROUP BY ALL),
b AS (SELECT location, demand_count, batch_id, 0 AS is_new FROM demand_store
      UNION ALL SELECT location, demand_count, batch_id, 1 FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY location
                                   ORDER BY batch_id DESC, is_new DESC) AS rn FROM b)
SELECT location, demand_count, batch_id,
       CASE WHEN is_new = 1 THEN 'new' ELSE 'stored' END AS source
FROM r WHERE rn = 1
"""

FORECAST_BACKTEST_SQL = """
WITH c AS (SELECT location, epoch_us(requested_at) // 3600000000 AS h, count(*) AS n
           FROM timed_requests WHERE requested_at IS NOT NULL GROUP BY ALL),
t AS (SELECT unnest(range(min(h) + 24, max(h) + 1)) AS h FROM c),
l AS (SELECT DISTINCT location FROM c),
g AS (SELECT l.location, t.h, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b, coalesce(d.n, 0) AS d
      FROM l LEFT JOIN t ON true
      LEFT JOIN c a ON a.location IS NOT DISTINCT FROM l.location AND a.h = t.h
      LEFT JOIN c b ON b.location IS NOT DISTINCT FROM l.location AND b.h = t.h - 1
      LEFT JOIN c d ON d.location IS NOT DISTINCT FROM l.location AND d.h = t.h - 24)
SELECT location, count(h) AS hours, CAST(sum(a) AS BIGINT) AS demand_count,
       avg(abs(a - b)) FILTER (WHERE h IS NOT NULL) AS last_hour_error,
       avg(abs(a - d)) FILTER (WHERE h IS NOT NULL) AS last_day_error
FROM g GROUP BY location
"""

FORECAST_TRAINING_SET_SQL = """
WITH r AS (SELECT location, epoch_us(requested_at) // 3600000000 AS asked,
                  epoch_us(received_at) // 3600000000 AS came
           FROM timed_requests WHERE requested_at IS NOT NULL),
n AS (SELECT location, asked, came, count(*) AS n FROM r GROUP BY ALL),
hours AS (SELECT unnest(generate_series(min(asked) + 24, max(asked))) AS hour FROM r),
x AS (SELECT hour, location, sum(n) FILTER (asked = hour) AS demand_count,
             sum(n) FILTER (asked = hour - 1 AND came < hour) AS last_hour,
             sum(n) FILTER (asked = hour - 24 AND came < hour) AS last_day,
             sum(n) FILTER (asked < hour AND came < hour) AS day_total
      FROM hours JOIN n ON asked BETWEEN hour - 24 AND hour GROUP BY ALL)
SELECT make_timestamp(hour * 3600000000) AS hour_start, location,
       CAST(coalesce(demand_count, 0) AS BIGINT) AS demand_count,
       CAST(coalesce(last_hour, 0) AS BIGINT) AS last_hour,
       CAST(coalesce(last_day, 0) AS BIGINT) AS last_day,
       CAST(coalesce(day_total, 0) AS BIGINT) AS day_total,
       CAST(coalesce(sum(last_hour) OVER (PARTITION BY hour), 0) AS BIGINT) AS all_last_hour
FROM x WHERE demand_count > 0 OR day_total > 0
"""

DEMAND_AT_REQUEST_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, location, received_at FROM timed_requests),
s AS (SELECT DISTINCT location AS place, demand_count, batch_id, written_at FROM demand_store)
SELECT request_id, location, {utc('received_at')} AS received_at,
       arg_max(demand_count, batch_id) AS demand_count, max(batch_id) AS batch_id,
       {utc('arg_max(written_at, batch_id)')} AS written_at
FROM r LEFT JOIN s ON place IS NOT DISTINCT FROM location AND written_at <= received_at
GROUP BY request_id, location, received_at
"""
