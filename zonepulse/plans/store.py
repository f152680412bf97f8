"""Jobs over the history of the keyed demand table (demand_store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import ingest, store
from zonepulse.operators.cells import from_cells
from zonepulse.plans.output import write_table
from zonepulse.plans.requests import export_cells
from zonepulse.plans.sqlparts import decoded
from zonepulse.sources.tables import SCHEMAS, read_table
from zonepulse.workspace import new_folder


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "demand_store")


def latest_demand(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table as a reader sees it: each location's latest count."""
    return store.latest_demand(_history(spark, base))


def stale_locations(spark: SparkSession, base: str, max_age_batches: int = 360) -> DataFrame:
    """Locations whose latest stored count is older than ``max_age_batches``."""
    return store.stale_locations(_history(spark, base), max_age_batches)


def demand_change(spark: SparkSession, base: str) -> DataFrame:
    """Every stored count with the previous count of its location and the change."""
    return store.demand_change(_history(spark, base))


def peak_batch_per_location(spark: SparkSession, base: str) -> DataFrame:
    """Per location: highest count, the first batch that reached it, and batch count."""
    return store.peak_batches(_history(spark, base))


def daily_store_snapshots(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The keyed table as it stood at the end of each day, one partition per day."""
    snapshots = store.daily_snapshots(_history(spark, base))
    return write_table(snapshots, path or new_folder(spark, "daily_store_snapshots"),
                       partition_by=["snapshot_day"])


def store_write_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per day: delay from batch end to keyed-table write, and rows written late."""
    return store.write_latency(_history(spark, base))


def int32_overflow_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored counts that do not fit a 4-byte integer cell."""
    return store.int32_overflow(_history(spark, base))


def store_replays(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows written more than once by replayed batches."""
    return store.replayed_rows(_history(spark, base))


def store_cells_int32(spark: SparkSession, base: str) -> DataFrame:
    """The latest count of every location as 4-byte integer cells; rejects kept apart."""
    return export_cells(store.latest_demand(_history(spark, base)), "int32",
                        new_folder(spark, "store_cells_int32"))


def store_cells_text(spark: SparkSession, base: str) -> DataFrame:
    """The latest count of every location as decimal-text cells; rejects kept apart."""
    return export_cells(store.latest_demand(_history(spark, base)), "text",
                        new_folder(spark, "store_cells_text"))


def repair_demand_store(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Add the batch counts that the keyed table lacks, recounted from the topic; the rows added.

    ``table`` is the folder of a keyed table, repaired in place: rows are only
    added, in one commit, so a run that stops midway has changed nothing and
    a second run finds nothing to add. Without it a copy of the stored table is repaired.
    """
    if table is None:
        table = new_folder(spark, "demand_store")
        _history(spark, base).write.parquet(table)
    records = ingest.message_requests(read_table(spark, base, "ride_messages"), keep=("timestamp",))
    stored = spark.read.schema(SCHEMAS["demand_store"]).parquet(table)
    missing = write_table(store.missing_batches(stored, store.per_batch_counts(records, "timestamp")),
                          new_folder(spark, "missing_batches"))
    (missing.select("location", "demand_count", "batch_id", F.current_timestamp().alias("written_at"))
     .write.mode("append").parquet(table))
    return missing


def compact_demand_store(spark: SparkSession, base: str, keep_batches: int = 8640,
                         table: str | None = None) -> DataFrame:
    """Write the keyed table anew without the old rows that newer ones replaced.

    The compacted table is complete before anybody is pointed to it, and the
    old one stays as it is, so a run that stops midway costs nothing.
    """
    return write_table(store.compacted(_history(spark, base), keep_batches),
                       table or new_folder(spark, "compact_demand_store"))


def demand_warehouse(spark: SparkSession, base: str, table: str | None = None,
                     days: list[str] | None = None) -> DataFrame:
    """Load batch counts into a history table split by day; its summary per day and location.

    A day that is loaded again replaces that day alone. ``days`` (``2026-03-05``)
    restricts a load to some of them.
    """
    table = table or new_folder(spark, "demand_warehouse")
    rows = (_history(spark, base).dropDuplicates(["location", "batch_id"])
            .withColumn("day", store.batch_day()))
    if days is not None:
        rows = rows.where(F.col("day").cast("string").isin(days))
    (rows.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    return store.daily_summary(spark.read.schema(rows.schema).parquet(table))


def import_cells(cells: DataFrame, folder: str) -> DataFrame:
    """Bring a wide-column table into a new keyed table; the rows accepted.

    ``cells`` holds ``row_key``, ``value`` in either encoding and ``version``, the number
    of the batch that wrote it. The keyed table goes to ``folder/demand_store``, and
    cells that cannot be read are set aside in ``folder/rejects``.
    """
    counts, rejects = from_cells(cells)
    table = f"{folder}/demand_store"
    rejects.write.parquet(f"{folder}/rejects")
    counts.withColumn("written_at", F.current_timestamp()).write.parquet(table)
    return cells.sparkSession.read.schema(counts.schema).parquet(table)


# Reference SQL (DuckDB) stating what the jobs above return.

LATEST_DEMAND_SQL = """
SELECT location, arg_max(demand_count, batch_id) AS demand_count, max(batch_id) AS batch_id
FROM demand_store GROUP BY location
"""

STALE_LOCATIONS_SQL = """
WITH l AS (SELECT location, arg_max(demand_count, batch_id) AS demand_count,
                  max(batch_id) AS batch_id FROM demand_store GROUP BY location),
n AS (SELECT max(batch_id) AS newest FROM demand_store)
SELECT location, demand_count, batch_id, newest - batch_id AS age_batches
FROM l, n WHERE batch_id < newest - 360
"""

DEMAND_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT location, batch_id, demand_count FROM demand_store),
l AS (SELECT *, lag(batch_id) OVER w AS prev_batch_id, lag(demand_count) OVER w AS prev_count
      FROM d WINDOW w AS (PARTITION BY location ORDER BY batch_id))
SELECT location, batch_id, demand_count, prev_batch_id, prev_count,
       demand_count - prev_count AS delta
FROM l
"""

PEAK_BATCH_PER_LOCATION_SQL = """
WITH d AS (SELECT DISTINCT location, batch_id, demand_count FROM demand_store)
SELECT location, max(demand_count) AS peak_count,
       arg_min(batch_id, [-demand_count, batch_id]) AS peak_batch_id,
       count(*) AS batches
FROM d GROUP BY location
"""

DAILY_STORE_SNAPSHOTS_SQL = """
WITH s AS (
  SELECT DISTINCT location, batch_id, demand_count,
         CAST(make_timestamp(1772409600000000 + batch_id * 10000000) AS DATE) AS d
  FROM demand_store),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
         FROM s)
SELECT day AS snapshot_day, location, arg_max(demand_count, batch_id) AS demand_count,
       max(batch_id) AS batch_id
FROM days JOIN s ON s.d <= days.day
GROUP BY day, location
"""

INT32_OVERFLOW_ROWS_SQL = """
SELECT DISTINCT location, batch_id, demand_count FROM demand_store
WHERE demand_count > 2147483647 OR demand_count < -2147483648
"""

STORE_REPLAYS_SQL = """
SELECT location, batch_id, any_value(demand_count) AS demand_count, count(*) AS copies
FROM demand_store GROUP BY location, batch_id HAVING count(*) > 1
"""

STORE_CELLS_INT32_SQL = """
WITH l AS (SELECT location, arg_max(demand_count, batch_id) AS demand_count
           FROM demand_store GROUP BY location)
SELECT encode(location) AS row_key, 'demand_data' AS family, 'count' AS qualifier,
       unhex(printf('%08X', demand_count)) AS value
FROM l WHERE location IS NOT NULL AND location <> '' AND demand_count <= 2147483647
"""

STORE_CELLS_TEXT_SQL = """
WITH l AS (SELECT location, arg_max(demand_count, batch_id) AS demand_count
           FROM demand_store GROUP BY location)
SELECT encode(location) AS row_key, 'demand_data' AS family, 'count' AS qualifier,
       encode(CAST(demand_count AS VARCHAR)) AS value
FROM l WHERE location IS NOT NULL AND location <> ''
"""

STORE_WRITE_LATENCY_SQL = """
WITH d AS (
  SELECT DISTINCT location, batch_id, written_at FROM demand_store),
x AS (
  SELECT batch_id,
         CAST(make_timestamp(1772409600000000 + batch_id * 10000000) AS DATE) AS day,
         epoch_us(written_at) - 1772409600000000 - (batch_id + 1) * 10000000 AS us
  FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY us) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM x)
SELECT day, max(n) AS rows, count(DISTINCT batch_id) AS batches,
       max(us) FILTER (WHERE rn = greatest((n * 50 + 99) // 100, 1)) / 1e6 AS p50,
       max(us) FILTER (WHERE rn = greatest((n * 95 + 99) // 100, 1)) / 1e6 AS p95,
       max(us) / 1e6 AS max_delay,
       count(*) FILTER (WHERE us > 10000000) AS slow_rows
FROM r GROUP BY day
"""

REPAIR_DEMAND_STORE_SQL = f"""
WITH r AS (
  SELECT {decoded('value')} AS location, count(*) AS demand_count,
         CAST(floor((epoch_us("timestamp") - 1772409600000000) / 10000000) AS BIGINT) AS batch_id
  FROM ride_messages GROUP BY ALL),
m AS (SELECT * FROM r WHERE NOT EXISTS (
        SELECT 1 FROM demand_store s
        WHERE s.batch_id = r.batch_id AND s.location IS NOT DISTINCT FROM r.location)),
n AS (SELECT location, max(batch_id) AS newest
      FROM (SELECT location, batch_id FROM demand_store UNION ALL SELECT location, batch_id FROM m)
      GROUP BY location)
SELECT m.batch_id, m.location, m.demand_count, m.batch_id = n.newest AS latest
FROM m JOIN n ON m.location IS NOT DISTINCT FROM n.location
"""

COMPACT_DEMAND_STORE_SQL = """
WITH d AS (SELECT DISTINCT location, demand_count, batch_id,
                  written_at AT TIME ZONE 'UTC' AS written_at FROM demand_store),
m AS (SELECT *, max(batch_id) OVER (PARTITION BY location) AS latest,
             max(batch_id) OVER () AS newest FROM d)
SELECT location, demand_count, batch_id, written_at FROM m
WHERE batch_id > newest - 8640 OR batch_id = latest
"""

DEMAND_WAREHOUSE_SQL = """
WITH d AS (SELECT DISTINCT location, batch_id, demand_count,
                  CAST(make_timestamp(1772409600000000 + batch_id * 10000000) AS DATE) AS day
           FROM demand_store)
SELECT day, location, CAST(sum(demand_count) AS DECIMAL(38,0)) AS demand_count,
       count(*) AS batches, max(demand_count) AS peak_count,
       arg_min(batch_id, [-demand_count, batch_id]) AS peak_batch_id
FROM d GROUP BY day, location
"""
