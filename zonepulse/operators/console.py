"""Console reports: rendering counts and reading captured console logs.

A printed batch is a block: a dashed rule, ``Time: <epoch ms> ms`` (the end
of the batch), a dashed rule, up to ten report lines, sometimes ``...``, and
a blank line. Captured logs also hold interleaved log noise, truncated lines
and '\\r' endings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.report import (
    HEADER_PATTERN,
    RULE_PATTERN,
    header_millis,
    is_report_line,
    report_count,
    report_line,
    report_location,
    strip_carriage_return,
)
from zonepulse.operators.demand import top_k
from zonepulse.operators.ordered import DEFAULT_BUCKET, fill_forward, previous_value
from zonepulse.settings import BATCH_MICROS, PREVIEW_ROWS, STORE_ORIGIN_MICROS


def format_report(counts: DataFrame, location: str = "location",
                  count: str = "demand_count") -> DataFrame:
    """Add ``line``: the report line of every count."""
    return counts.withColumn("line", report_line(location, count))


def preview(counts: DataFrame, n: int = PREVIEW_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` busiest locations (per ``by`` group) with their report lines.

    Deterministic order: count descending, location ascending by code point,
    NULL last. Without ``by`` this is a single top-n, planned as
    ``TakeOrderedAndProject`` with no global sort.
    """
    if by:
        ranked = top_k(counts, list(by), n)
        return format_report(ranked)
    order = [F.col("demand_count").desc(), F.col("location").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    # The ranking window runs after the limit, over at most n rows.
    w = Window.orderBy(*order)
    return format_report(top.withColumn("rank", F.row_number().over(w).cast("int")))


def parse_report(log: DataFrame, line: str = "line") -> DataFrame:
    """Typed counts of every report line, other lines skipped.

    One trailing '\\r' is removed first. The location is the longest prefix
    before ' - Demand Count: ', so it may hold ' - ' and ': '. Counts beyond
    BIGINT give no row.
    """
    clean = strip_carriage_return(line)
    parsed = log.withColumn("__clean", clean)
    return (parsed.withColumn("location", report_location("__clean"))
            .withColumn("demand_count", report_count("__clean"))
            .where(F.col("demand_count").isNotNull())
            .drop("__clean"))


def classify_lines(log: DataFrame, line: str = "line") -> DataFrame:
    """Add ``kind``: header, report, rule, blank, overflow or noise."""
    clean = strip_carriage_return(line)
    return log.withColumn(
        "kind",
        F.when(clean == "", "blank")
        .when(clean == "...", "overflow")
        .when(clean.rlike(RULE_PATTERN), "rule")
        .when(clean.rlike(HEADER_PATTERN), "header")
        .when(is_report_line(clean), "report")
        .otherwise("noise"))


def time_of_header(millis: str) -> F.Column:
    """A header's batch time; NULL when no timestamp can hold the number."""
    held = F.abs(F.col(millis).cast("double")) < 9.2e15
    return F.when(held, F.timestamp_millis(F.when(held, F.col(millis))))


def attribute_reports(log: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Report lines with the batch time of the nearest earlier header of their log.

    Input: distinct (line_no, log_name, line) rows. Lines are ordered by
    line_no within a log. The header search is a fill-forward that stays
    parallel inside a single large log. Reports before any header are dropped.
    """
    clean = strip_carriage_return("line")
    staged = log.select("log_name", "line_no", "line",
                        header_millis(clean).alias("__header_ms"))
    filled = fill_forward(staged, ["log_name"], "line_no", "__header_ms", "__batch_ms",
                          bucket_size)
    reports = parse_report(filled)
    return (reports.where(F.col("__batch_ms").isNotNull())
            .select("log_name", "line_no",
                    time_of_header("__batch_ms").alias("batch_time"),
                    "location", "demand_count"))


def java_split(text, sep: str):
    """Pieces of ``text`` cut at every ``sep``, trailing empty pieces dropped.

    ``sep`` must hold no regular-expression metacharacters.
    """
    pieces = F.split(text, sep, -1)
    nonempty_from_end = F.array_position(
        F.reverse(F.transform(pieces, lambda x: x != F.lit(""))), F.lit(True))
    keep = F.when(nonempty_from_end == 0, F.lit(0)).otherwise(
        F.size(pieces) - nonempty_from_end + 1)
    return F.slice(pieces, F.lit(1), keep)


def legacy_keys(reports: DataFrame, line: str = "__clean") -> DataFrame:
    """What a split-based re-parse of report lines would have stored.

    The line is split on ' - '; the key is the second ': ' piece of the first
    part and the value the second ': ' piece of the second part. Lines where
    any piece is missing are marked 'error'.
    """
    p = java_split(F.col(line), " - ")
    a = java_split(F.get(p, 0), ": ")
    b = java_split(F.get(p, 1), ": ")
    ok = (F.size(p) >= 2) & (F.size(a) >= 2) & (F.size(b) >= 2)
    ok = F.coalesce(ok, F.lit(False))
    return reports.select(
        "line_no", "location",
        F.when(ok, F.get(a, 1)).alias("legacy_key"),
        F.when(ok, F.get(b, 1)).alias("legacy_value"),
        F.when(ok, "ok").otherwise("error").alias("outcome"))


def latest_from_reports(attributed: DataFrame) -> DataFrame:
    """Each location's count from its latest printed batch (ties: latest line)."""
    key = F.struct(F.col("batch_time"), F.col("line_no"))
    row = F.struct(F.col("demand_count").alias("c"), F.col("batch_time").alias("t"),
                   F.col("log_name").alias("g"))
    return (attributed.groupBy("location").agg(F.max_by(row, key).alias("__w"))
            .select("location", F.col("__w.c").alias("demand_count"),
                    F.col("__w.t").alias("batch_time"), F.col("__w.g").alias("log_name")))


def reconcile(attributed: DataFrame, history: DataFrame,
              origin_micros: int = STORE_ORIGIN_MICROS, step_micros: int = BATCH_MICROS
              ) -> DataFrame:
    """Console counts next to stored counts per (location, batch_id).

    A header prints the end of its batch, so batch_id = (T - origin) / step - 1,
    kept only when whole. Both sides are unioned and reduced per key in one
    shuffle; the console side keeps its latest printed line.
    """
    offset = F.unix_micros("batch_time") - F.lit(origin_micros)
    console = (attributed.where(F.pmod(offset, F.lit(step_micros)) == 0)
               .select("location",
                       ((offset / F.lit(step_micros)).cast("long") - 1).alias("batch_id"),
                       F.col("line_no").alias("__line"),
                       F.col("demand_count").alias("__console"),
                       F.lit(None).cast("long").alias("__store")))
    store = (history.where(F.col("location").isNotNull())
             .select("location", "batch_id", F.lit(None).cast("long").alias("__line"),
                     F.lit(None).cast("long").alias("__console"),
                     F.col("demand_count").alias("__store")))
    both = console.unionByName(store)
    merged = both.groupBy("location", "batch_id").agg(
        F.max_by("__console", "__line").alias("console_count"),
        F.max("__store").alias("store_count"))
    status = (F.when(F.col("console_count").isNull(), "store_only")
              .when(F.col("store_count").isNull(), "console_only")
              .when(F.col("console_count") == F.col("store_count"), "match")
              .otherwise("differ"))
    return merged.withColumn("status", status)


def header_gaps(log: DataFrame, interval_ms: int = 10_000,
                bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Missing batches between consecutive batch headers of each log.

    A counting job prints a header for every batch, so two consecutive
    headers of one log more than one interval apart mean the job stalled or
    was down. Input: distinct (line_no, log_name, line) rows. The previous
    header is found with a bucketed scan, so one long log does not land in a
    single task.
    """
    headers = (log.select("log_name", "line_no",
                          header_millis(strip_carriage_return("line")).alias("__ms"))
               .where(F.col("__ms").isNotNull()))
    paired = previous_value(headers, ["log_name"], "line_no", "__ms", "__prev_ms", bucket_size)
    gap = F.col("__ms") - F.col("__prev_ms")
    return (paired.where(gap > interval_ms)
            .select("log_name", "line_no",
                    time_of_header("__prev_ms").alias("previous_batch_time"),
                    time_of_header("__ms").alias("batch_time"),
                    ((gap / F.lit(interval_ms)).cast("long") - 1).alias("missing_batches")))
