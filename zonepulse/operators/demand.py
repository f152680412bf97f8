"""Counting requests per location per batch or time window.

Every count is a grouped ``count(*)``: Spark combines partial counts on the
map side before the shuffle, so a location that holds a large share of all
requests sends one partial row per task, not its rows. A NULL location is a
group of its own and every count is at least 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timebuckets import epoch_floor
from zonepulse.settings import BATCH_MICROS, DAY_MICROS, HOUR_MICROS


def _count() -> Column:
    return F.count(F.lit(1))


def count_demand(requests: DataFrame, by: Sequence[str | Column] = (),
                 location: str = "location", name: str = "demand_count") -> DataFrame:
    """Requests per location (and ``by`` columns); repeated rows count."""
    return requests.groupBy(*by, location).agg(_count().alias(name))


def batch_demand(requests: DataFrame, arrival: str = "received_at",
                 step_micros: int = BATCH_MICROS, location: str = "location") -> DataFrame:
    """Requests per location in each epoch-aligned arrival batch.

    Counts restart every batch; the request time plays no part, so a late
    request counts in the batch where it arrived.
    """
    return (requests.select(epoch_floor(arrival, step_micros).alias("batch_start"), location)
            .groupBy("batch_start", location).agg(_count().alias("demand_count")))


def windowed_demand(requests: DataFrame, time_col: str = "requested_at",
                    length_micros: int = BATCH_MICROS, location: str = "location") -> DataFrame:
    """Requests per location in tumbling epoch-aligned windows of ``time_col``.

    Rows without a time are left out; every other row counts, however late.
    """
    start = epoch_floor(time_col, length_micros)
    return (requests.where(F.col(time_col).isNotNull())
            .select(start.alias("window_start"), location)
            .groupBy("window_start", location).agg(_count().alias("demand_count"))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_micros))
                    .alias("window_end"),
                    location, "demand_count"))


def count_publications(requests: DataFrame, time_col: str = "requested_at",
                       arrival: str = "received_at", length_micros: int = BATCH_MICROS,
                       delay_micros: int = BATCH_MICROS, location: str = "location") -> DataFrame:
    """Requests per window of ``time_col``, location and time of publication.

    A window's requests are published ``delay_micros`` after its end; one that
    arrives then or later, at the end of the interval of its arrival.
    """
    timed = requests.where(F.col(time_col).isNotNull())
    start = epoch_floor(time_col, length_micros)
    close = F.unix_micros("window_start") + F.lit(length_micros + delay_micros)
    next_end = F.unix_micros(epoch_floor(arrival, length_micros)) + F.lit(length_micros)
    return (timed.withColumn("window_start", start)
            .select("window_start", location, F.timestamp_micros(
                F.when(F.unix_micros(arrival) < close, close).otherwise(next_end))
                    .alias("published_at"))
            .groupBy("window_start", location, "published_at")
            .agg(_count().alias("new_requests")))


def corrected_counts(publications: DataFrame, length_micros: int = BATCH_MICROS,
                     delay_micros: int = BATCH_MICROS, location: str = "location") -> DataFrame:
    """What was known of each window's demand at every publication; the last count is final.

    Parts of a publication are added up first. The running sum then has one row
    for each publication of a window and location, however many requests they had.
    """
    whole = publications.groupBy("window_start", location, "published_at").agg(
        F.sum("new_requests").alias("new_requests"))
    so_far = (Window.partitionBy("window_start", location).orderBy("published_at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    close = F.unix_micros("window_start") + F.lit(length_micros + delay_micros)
    return (whole.withColumn("demand_count", F.sum("new_requests").over(so_far))
            .withColumn("late", F.unix_micros("published_at") > close)
            .select("window_start", location, "published_at", "new_requests", "demand_count", "late"))


def hourly_demand(requests: DataFrame, time_col: str = "requested_at",
                  location: str = "location") -> DataFrame:
    """Requests per location per UTC clock hour of ``time_col``."""
    return (windowed_demand(requests, time_col, HOUR_MICROS, location)
            .select(F.col("window_start").alias("hour_start"), location, "demand_count"))


def sliding_demand(requests: DataFrame, time_col: str = "requested_at",
                   length_micros: int = 60_000_000, slide_micros: int = BATCH_MICROS,
                   location: str = "location") -> DataFrame:
    """Requests per location in windows [s, s + length) for every slide boundary s.

    Rows are first counted per slide-sized bucket. A bucket's count is then
    added at the first window that holds it and taken off after the last, and
    a running sum over each location and day gives the count of every window.
    So a bucket moves as two rows, however many windows overlap.
    """
    if length_micros % slide_micros:
        raise ValueError("window length must be a multiple of the slide")
    per_bucket = (requests.where(F.col(time_col).isNotNull())
                  .select(epoch_floor(time_col, slide_micros).alias("__bucket"), location)
                  .groupBy("__bucket", location).agg(_count().alias("__n")))
    # About a day, in whole windows: a busy location is spread over many tasks.
    span = F.lit(max(DAY_MICROS // length_micros, 1) * length_micros)
    bucket = F.unix_micros("__bucket")
    first = bucket - F.lit(length_micros - slide_micros)
    spans = F.sequence(first - F.pmod(first, span), bucket - F.pmod(bucket, span), span)
    parts = per_bucket.select(location, "__n", F.explode(spans).alias("__span"), first.alias("__first"),
                              (bucket + F.lit(slide_micros)).alias("__end"))
    changes = parts.select(location, "__span", F.inline(F.array(
        F.struct(F.greatest("__first", "__span").alias("__at"), F.col("__n").alias("__change")),
        F.struct(F.least("__end", F.col("__span") + span).alias("__at"),
                 (-F.col("__n")).alias("__change")))))
    w = Window.partitionBy(location, "__span").orderBy("__at")
    so_far = F.sum("__change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Of several changes at one window only the last has a later one next.
    return (changes.select(location, "__at", so_far.alias("demand_count"),
                           F.lead("__at").over(w).alias("__next"))
            .where((F.col("demand_count") > 0) & (F.col("__next") > F.col("__at")))
            .select(location, "demand_count", F.explode(F.sequence(
                "__at", F.col("__next") - F.lit(slide_micros), F.lit(slide_micros))).alias("__start"))
            .select(F.timestamp_micros("__start").alias("window_start"),
                    F.timestamp_micros(F.col("__start") + F.lit(length_micros)).alias("window_end"),
                    location, "demand_count"))


def top_k(counts: DataFrame, group: Sequence[str], k: int, count: str = "demand_count",
          location: str = "location", rank: str = "rank") -> DataFrame:
    """Keep the ``k`` busiest locations per group, ranked 1..k.

    Order: count descending, then location ascending by code point, NULL
    last. The rank filter lets Spark trim each partition to its own top k
    before the shuffle (window group limit).
    """
    order = [F.col(count).desc(), F.col(location).asc_nulls_last()]
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))


def top_locations_per_hour(requests: DataFrame, k: int = 3, time_col: str = "requested_at",
                           location: str = "location") -> DataFrame:
    """The ``k`` busiest non-null locations of every hour of request time."""
    hourly = hourly_demand(requests.where(F.col(location).isNotNull()), time_col, location)
    return top_k(hourly, ["hour_start"], k).select("hour_start", "rank", location, "demand_count")


def demand_share(requests: DataFrame, time_col: str = "requested_at",
                 location: str = "location") -> DataFrame:
    """Each location's share of all requests of its hour."""
    hourly = hourly_demand(requests, time_col, location)
    total = F.sum("demand_count").over(Window.partitionBy("hour_start")).cast("long")
    return (hourly.withColumn("hour_total", total)
            .withColumn("share", F.col("demand_count").cast("double") / F.col("hour_total")))


def running_total(batch_counts: DataFrame, order: str = "batch_start",
                  location: str = "location", count: str = "demand_count",
                  out: str = "running_total") -> DataFrame:
    """Add each location's running sum of ``count`` over ``order``.

    Runs on per-batch counts, so a location's window holds one row per batch
    it appeared in, however many requests that batch had.
    """
    w = (Window.partitionBy(location).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return batch_counts.withColumn(out, F.sum(count).over(w).cast("long"))


def batch_sizes(requests: DataFrame, arrival: str, step_micros: int = BATCH_MICROS,
                location: str = "location") -> DataFrame:
    """Per arrival batch: rows and distinct locations (NULL counting as one)."""
    start = epoch_floor(arrival, step_micros).alias("batch_start")
    per_location = (requests.select(start, location)
                    .groupBy("batch_start", location).agg(_count().alias("__n")))
    return per_location.groupBy("batch_start").agg(
        F.sum("__n").cast("long").alias("requests"),
        _count().alias("locations"))


def busiest(batches: DataFrame, n: int = 10, by: str = "requests",
            order: str = "batch_start") -> DataFrame:
    """The ``n`` rows with the largest ``by``, ties by ``order``, ranked 1..n."""
    top = batches.orderBy(F.col(by).desc(), F.col(order).asc()).limit(n)
    # The ranking window runs after the limit, over at most n rows.
    w = Window.orderBy(F.col(by).desc(), F.col(order).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def arrival_request_mismatch(requests: DataFrame, arrival: str = "received_at",
                             request_time: str = "requested_at",
                             step_micros: int = BATCH_MICROS,
                             location: str = "location") -> DataFrame:
    """Where per-interval counts by arrival time and by request time differ.

    Both counts come out of one grouped aggregation over a union of the two
    views of every request, so there is one shuffle and no join.
    """
    timed = requests.where(F.col(request_time).isNotNull())
    by_arrival = timed.select(epoch_floor(arrival, step_micros).alias("interval_start"), location,
                              F.lit(1).alias("__a"), F.lit(0).alias("__r"))
    by_request = timed.select(epoch_floor(request_time, step_micros).alias("interval_start"),
                              location, F.lit(0).alias("__a"), F.lit(1).alias("__r"))
    both = (by_arrival.unionByName(by_request)
            .groupBy("interval_start", location)
            .agg(F.sum("__a").cast("long").alias("by_arrival"),
                 F.sum("__r").cast("long").alias("by_request")))
    return (both.where(F.col("by_arrival") != F.col("by_request"))
            .withColumn("difference", F.col("by_arrival") - F.col("by_request")))


def combined_batch_demand(sources: dict[str, DataFrame], arrival: str = "arrival",
                          step_micros: int = BATCH_MICROS, location: str = "location"
                          ) -> DataFrame:
    """Per arrival batch and location: a count from every named source and the total.

    ``sources`` maps an output column name to requests with ``arrival`` and
    ``location`` columns. All sources are unioned and counted in a single
    grouped aggregation.
    """
    names = list(sources)
    parts = []
    for name, df in sources.items():
        parts.append(df.select(epoch_floor(arrival, step_micros).alias("batch_start"),
                               F.col(location).alias("location"),
                               F.lit(name).alias("__src")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = [F.count(F.when(F.col("__src") == n, 1)).alias(n) for n in names]
    counted = union.groupBy("batch_start", "location").agg(*aggs)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counted.withColumn("demand_count", total.cast("long"))
