"""Jobs over captured console output (console_log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.report import strip_carriage_return
from zonepulse.operators import console
from zonepulse.plans.sqlparts import HEADER_RE, REPORT_RE, clean, java_split
from zonepulse.plans.output import write_table
from zonepulse.sources.tables import read_table
from zonepulse.workspace import new_folder


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "console_log")


def _distinct_log(spark: SparkSession, base: str) -> DataFrame:
    return _log(spark, base).dropDuplicates(["line_no"])


def parse_report(spark: SparkSession, base: str) -> DataFrame:
    """Typed (location, count) of every captured report line."""
    return console.parse_report(_log(spark, base)).select(
        "line_no", "log_name", "location", "demand_count")


def report_batch_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every report line with the batch time of its header."""
    return console.attribute_reports(_distinct_log(spark, base))


def legacy_report_keys(spark: SparkSession, base: str) -> DataFrame:
    """The key and value a split-based re-parse would store for each report line."""
    reports = (console.parse_report(_distinct_log(spark, base))
               .withColumn("__clean", strip_carriage_return("line")))
    return console.legacy_keys(reports)


def console_batch_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Batches missing between consecutive printed headers of each console log."""
    return console.header_gaps(_distinct_log(spark, base))


def console_noise_lines(spark: SparkSession, base: str) -> DataFrame:
    """Captured lines that are not part of a printed report block."""
    return (console.classify_lines(_distinct_log(spark, base))
            .where(F.col("kind") == "noise")
            .select("line_no", "log_name", "line"))


def store_from_console(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Each location's latest count rebuilt from printed reports, written as a table."""
    rebuilt = console.latest_from_reports(console.attribute_reports(_distinct_log(spark, base)))
    return write_table(rebuilt, path or new_folder(spark, "store_from_console"))


def console_store_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Console counts next to stored counts for every (location, batch)."""
    attributed = console.attribute_reports(_distinct_log(spark, base))
    history = read_table(spark, base, "demand_store")
    return console.reconcile(attributed, history).select(
        "location", "batch_id", "console_count", "store_count", "status")


# Reference SQL (DuckDB) stating what the jobs above return.

_PARSED = f"""
SELECT line_no, log_name, line, c,
       regexp_extract(c, '{REPORT_RE}', 1) AS location,
       TRY_CAST(regexp_extract(c, '{REPORT_RE}', 2) AS BIGINT) AS demand_count
FROM (SELECT line_no, log_name, line, {clean("line")} AS c FROM console_log)
"""

PARSE_REPORT_SQL = f"""
SELECT line_no, log_name, location, demand_count FROM ({_PARSED})
WHERE regexp_matches(c, '{REPORT_RE}') AND demand_count IS NOT NULL
"""

_ATTRIBUTED = f"""
WITH l AS (SELECT DISTINCT line_no, log_name, line FROM console_log),
p AS (SELECT line_no, log_name, {clean("line")} AS c FROM l),
h AS (SELECT *, CASE WHEN regexp_matches(c, '{HEADER_RE}')
                     THEN TRY_CAST(regexp_extract(c, '{HEADER_RE}', 1) AS BIGINT) END AS hdr
      FROM p),
f AS (SELECT *, last_value(hdr IGNORE NULLS) OVER (PARTITION BY log_name ORDER BY line_no
                                                   ROWS UNBOUNDED PRECEDING) AS bt
      FROM h)
SELECT log_name, line_no, make_timestamp(bt * 1000) AS batch_time,
       regexp_extract(c, '{REPORT_RE}', 1) AS location,
       TRY_CAST(regexp_extract(c, '{REPORT_RE}', 2) AS BIGINT) AS demand_count
FROM f
WHERE bt IS NOT NULL AND regexp_matches(c, '{REPORT_RE}')
  AND TRY_CAST(regexp_extract(c, '{REPORT_RE}', 2) AS BIGINT) IS NOT NULL
"""

REPORT_BATCH_ATTRIBUTION_SQL = _ATTRIBUTED

LEGACY_REPORT_KEYS_SQL = f"""
WITH l AS (SELECT DISTINCT line_no, log_name, line FROM console_log),
r AS (SELECT * FROM ({_PARSED.replace("FROM console_log", "FROM l")})
      WHERE regexp_matches(c, '{REPORT_RE}') AND demand_count IS NOT NULL),
s AS (SELECT line_no, location, {java_split("c", " - ")} AS p FROM r),
t AS (SELECT line_no, location, p,
             {java_split("p[1]", ": ")} AS a, {java_split("p[2]", ": ")} AS b FROM s),
o AS (SELECT *, coalesce(len(p) >= 2 AND len(a) >= 2 AND len(b) >= 2, false) AS ok FROM t)
SELECT line_no, location, CASE WHEN ok THEN a[2] END AS legacy_key,
       CASE WHEN ok THEN b[2] END AS legacy_value,
       CASE WHEN ok THEN 'ok' ELSE 'error' END AS outcome
FROM o
"""

CONSOLE_NOISE_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT line_no, log_name, line FROM console_log),
p AS (SELECT *, {clean("line")} AS c FROM l)
SELECT line_no, log_name, line FROM p
WHERE NOT (c = '' OR c = '...' OR regexp_full_match(c, '-+')
           OR regexp_full_match(c, 'Time: [0-9]+ ms')
           OR regexp_matches(c, '{REPORT_RE}'))
"""

STORE_FROM_CONSOLE_SQL = f"""
WITH a AS ({_ATTRIBUTED})
SELECT location, arg_max(demand_count, [epoch_us(batch_time), line_no]) AS demand_count,
       max(batch_time) AS batch_time,
       arg_max(log_name, [epoch_us(batch_time), line_no]) AS log_name
FROM a GROUP BY location
"""

CONSOLE_STORE_RECONCILE_SQL = f"""
WITH a AS ({_ATTRIBUTED}),
c AS (SELECT location,
             (epoch_us(batch_time) - 1772409600000000) // 10000000 - 1 AS batch_id,
             arg_max(demand_count, line_no) AS console_count
      FROM a WHERE (epoch_us(batch_time) - 1772409600000000) % 10000000 = 0
      GROUP BY ALL),
s AS (SELECT DISTINCT location, batch_id, demand_count AS store_count
      FROM demand_store WHERE location IS NOT NULL)
SELECT coalesce(c.location, s.location) AS location,
       coalesce(c.batch_id, s.batch_id) AS batch_id, console_count, store_count,
       CASE WHEN console_count IS NULL THEN 'store_only'
            WHEN store_count IS NULL THEN 'console_only'
            WHEN console_count = store_count THEN 'match' ELSE 'differ' END AS status
FROM c FULL OUTER JOIN s ON c.location = s.location AND c.batch_id = s.batch_id
"""

CONSOLE_BATCH_GAPS_SQL = f"""
WITH l AS (SELECT DISTINCT line_no, log_name, line FROM console_log),
h AS (SELECT log_name, line_no,
             TRY_CAST(regexp_extract({clean("line")}, '{HEADER_RE}', 1) AS BIGINT) AS ms
      FROM l WHERE regexp_matches({clean("line")}, '{HEADER_RE}')),
p AS (SELECT *, lag(ms) OVER (PARTITION BY log_name ORDER BY line_no) AS prev FROM h
      WHERE ms IS NOT NULL)
SELECT log_name, line_no, make_timestamp(prev * 1000) AS previous_batch_time,
       make_timestamp(ms * 1000) AS batch_time,
       CAST((ms - prev) // 10000 - 1 AS BIGINT) AS missing_batches
FROM p WHERE ms - prev > 10000
"""
