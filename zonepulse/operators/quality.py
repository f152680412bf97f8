"""Data-quality checks and clean-up of the raw inputs.

Topic records may be delivered more than once, values may be NULL, empty or
malformed UTF-8, and offsets have gaps. Requests are retried, arrive late or
carry a device clock that runs ahead. Lines may be blank, comma-only, end
with '\\r' or hold empty tokens. Locations are free text in many spellings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonepulse.functions.decode import decode_location, is_malformed_utf8
from zonepulse.functions.split import split_tokens
from zonepulse.functions.timebuckets import epoch_floor, seconds_between
from zonepulse.operators.ordered import DEFAULT_BUCKET, previous_value
from zonepulse.settings import BATCH_MICROS

RECORD_ID = ["topic", "partition", "offset"]

# Characters with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def dedupe_records(messages: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset)."""
    return messages.dropDuplicates(RECORD_ID)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; retried copies are identical."""
    return requests.dropDuplicates(["request_id"])


def malformed_values(messages: DataFrame) -> DataFrame:
    """Distinct records whose value is not well-formed UTF-8, with repairs.

    Malformed rows are selected before de-duplication, so only they are
    shuffled.
    """
    bad = messages.where(is_malformed_utf8("value"))
    return (bad.select(*RECORD_ID, F.hex("value").alias("value_hex"),
                       decode_location("value").alias("repaired"))
            .dropDuplicates(RECORD_ID))


def value_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, redeliveries and value problems.

    Rows are first reduced per record identity (spread over all offsets),
    then per partition with map-side partial aggregation.
    """
    per_record = messages.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first("value").alias("value"),
        F.first("key").alias("key"),
        F.min("timestamp").alias("timestamp"))
    v = F.col("value")
    return per_record.groupBy("topic", "partition").agg(
        F.sum("__copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(F.length(v) == 0, 1)).alias("empty_values"),
        F.count(F.when(is_malformed_utf8(v), 1)).alias("malformed_values"),
        F.count(F.when(F.col("key").isNotNull(), 1)).alias("keyed"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"))


def offset_gaps(messages: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Runs of missing offsets between each partition's lowest and highest offset.

    Every distinct offset is paired with the previous present offset of its
    partition; a difference above one is a gap. The pairing is a bucketed
    scan, so one busy partition does not land in one task.
    """
    offsets = messages.select(*RECORD_ID).distinct()
    paired = previous_value(offsets, ["topic", "partition"], "offset", "offset", "__prev",
                            bucket_size)
    return (paired.where(F.col("offset") - F.col("__prev") > 1)
            .select("topic", "partition",
                    (F.col("__prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("__prev") - 1).alias("missing")))


@F.pandas_udf(StringType())
def canonical_location(locations: pd.Series) -> pd.Series:
    """NFC, surrounding White_Space removed, then lower-cased (Unicode default)."""
    def canon(text):
        if text is None:
            return None
        return unicodedata.normalize("NFC", text).strip(WHITE_SPACE).lower()
    return locations.map(canon)


def location_variants(requests: DataFrame) -> DataFrame:
    """Verbatim locations that share a canonical form with another spelling.

    Requests are counted per verbatim location first; only those distinct
    spellings go through the Python normaliser.
    """
    verbatim = (requests.where(F.col("location").isNotNull())
                .groupBy("location").agg(F.count(F.lit(1)).alias("demand_count")))
    canon = verbatim.withColumn("canonical", canonical_location("location"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (canon.withColumn("variants", variants)
            .where(F.col("variants") >= 2)
            .select("canonical", "location", "demand_count", "variants"))


def zone_spellings(requests: DataFrame, time_col: str = "time") -> DataFrame:
    """Every verbatim spelling of a location with its zone, requests, and first and last time.

    A zone is a location without differences of case, surrounding white space
    and Unicode form. NULL locations are left out.
    """
    return (requests.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).alias("demand_count"), F.min(time_col).alias("first_seen"),
                 F.max(time_col).alias("last_seen"))
            .select(canonical_location("location").alias("zone"), "location", "demand_count",
                    "first_seen", "last_seen"))


def zone_directory(spellings: DataFrame) -> DataFrame:
    """One row per zone, named by its commonest spelling (ties: the first by code point)."""
    commonest = F.min(F.struct((-F.col("demand_count")).alias("n"), "location"))["location"]
    return spellings.groupBy("zone").agg(
        commonest.alias("name"), F.count(F.lit(1)).alias("spellings"),
        F.sum("demand_count").alias("demand_count"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def late_requests(requests: DataFrame, delay_micros: int = 10_000_000,
                  step_micros: int = BATCH_MICROS) -> DataFrame:
    """Distinct requests that arrived after their window end plus the delay."""
    timed = requests.where(F.col("requested_at").isNotNull())
    window_end = F.timestamp_micros(F.unix_micros(epoch_floor("requested_at", step_micros))
                                    + F.lit(step_micros))
    deadline = F.timestamp_micros(F.unix_micros(window_end) + F.lit(delay_micros))
    late = timed.where(F.col("received_at") >= deadline)
    return (late.select("request_id", "location", "requested_at", "received_at",
                        seconds_between("received_at", deadline).alias("lateness_seconds"))
            .dropDuplicates(["request_id"]))


def clock_skew_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests whose device time is after their arrival time."""
    skewed = requests.where(F.col("requested_at") > F.col("received_at"))
    return (skewed.select("request_id", "location", "requested_at", "received_at",
                          seconds_between("requested_at", "received_at").alias("skew_seconds"))
            .dropDuplicates(["request_id"]))


def line_reason(value: str = "value"):
    """Why a line is unusable ('null', 'blank', ...) or 'ok'."""
    v = F.col(value)
    has_empty_token = F.coalesce(F.array_contains(split_tokens(v), ""), F.lit(False))
    return (F.when(v.isNull(), "null")
            .when(v == "", "blank")
            .when(v.rlike(r"\A,+\z"), "comma_only")
            .when(v.endswith("\r"), "carriage_return")
            .when(has_empty_token, "empty_token")
            .otherwise("ok"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line_id with the reason it is bad, or 'ok'."""
    return (lines.dropDuplicates(["line_id"])
            .select("line_id", "file_name", "value", line_reason().alias("reason")))


def line_file_audit(lines: DataFrame) -> DataFrame:
    """Per line file: lines, requests, blank, comma-only and NULL lines, empty tokens."""
    tokens = split_tokens("value")
    v = F.col("value")
    staged = lines.select(
        "file_name", "line_id", "received_at", v,
        F.coalesce(F.size(tokens), F.lit(0)).alias("__tokens"),
        F.coalesce(F.size(F.filter(tokens, lambda t: t == F.lit(""))), F.lit(0)).alias("__empty"))
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.sum("__tokens").cast("long").alias("requests"),
        F.sum("__empty").cast("long").alias("empty_tokens"),
        F.count(F.when(v == "", 1)).alias("blank_lines"),
        F.count(F.when(v.rlike(r"\A,+\z"), 1)).alias("comma_only"),
        F.count(F.when(v.isNull(), 1)).alias("null_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def first_last_seen(requests: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per location: earliest and latest time and distinct record count."""
    per_record = requests.dropDuplicates(RECORD_ID)
    return per_record.groupBy("location").agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        F.count(F.lit(1)).alias("records"))
