"""The keyed demand table and what can be read from its history.

The table has one row per location: the count from the latest batch that
contained the location. Writers only ever overwrite the rows of locations
present in a batch, so a quiet location keeps its old count. Its history is a
set of (location, demand_count, batch_id) rows, one per location per batch;
replayed batches repeat rows exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timebuckets import batch_number, epoch_floor, utc_day
from zonepulse.settings import BATCH_MICROS, INT32_MAX, INT32_MIN, STORE_ORIGIN_MICROS


def latest_demand(history: DataFrame, order: str = "batch_id", location: str = "location",
                  count: str = "demand_count") -> DataFrame:
    """Each location's row from the greatest ``order`` that wrote it.

    The aggregation is partial on the map side, so a location present in
    every batch sends one candidate row per task.
    """
    return history.groupBy(location).agg(F.max_by(count, order).alias(count),
                                         F.max(order).alias(order))


def upsert(stored: DataFrame, new: DataFrame, order: str = "batch_id",
           location: str = "location", count: str = "demand_count") -> DataFrame:
    """Merge new per-batch counts into stored rows; newest batch wins.

    On equal ``order`` the new row overwrites. Locations absent from ``new``
    keep their stored row. ``source`` tells which side won. One shuffle: both
    sides are unioned and reduced per location.
    """
    both = (stored.select(location, count, order, F.lit(0).alias("__new"))
            .unionByName(new.select(location, count, order, F.lit(1).alias("__new"))))
    winner = F.max_by(F.struct(F.col(count).alias("c"), F.col(order).alias("o"),
                               F.col("__new").alias("n")),
                      F.struct(F.col(order), F.col("__new")))
    return (both.groupBy(location).agg(winner.alias("__w"))
            .select(location, F.col("__w.c").alias(count), F.col("__w.o").alias(order),
                    F.when(F.col("__w.n") == 1, "new").otherwise("stored").alias("source")))


def per_batch_counts(requests: DataFrame, arrival: str = "received_at",
                     origin_micros: int = STORE_ORIGIN_MICROS, step_micros: int = BATCH_MICROS,
                     location: str = "location") -> DataFrame:
    """Requests per location per stored batch number of their arrival time."""
    return (requests.select(batch_number(arrival, origin_micros, step_micros).alias("batch_id"),
                            location)
            .groupBy(location, "batch_id").agg(F.count(F.lit(1)).alias("demand_count")))


def stale_locations(history: DataFrame, max_age_batches: int = 360) -> DataFrame:
    """Locations whose latest row is more than ``max_age_batches`` old.

    Age is measured from the newest batch in the whole history, which Spark
    evaluates once as a scalar subquery.
    """
    newest = history.select(F.max("batch_id")).scalar()
    latest = latest_demand(history)
    return (latest.withColumn("age_batches", newest - F.col("batch_id"))
            .where(F.col("age_batches") > F.lit(max_age_batches)))


def distinct_rows(history: DataFrame) -> DataFrame:
    """One row per (location, batch_id); replayed copies are identical."""
    return history.distinct()


def demand_change(history: DataFrame) -> DataFrame:
    """Every stored count with the location's previous stored count and the change.

    The window holds one row per batch a location appeared in, which is
    bounded by the number of batches, not by the number of requests.
    """
    rows = distinct_rows(history.select("location", "batch_id", "demand_count"))
    w = Window.partitionBy("location").orderBy("batch_id")
    prev = F.lag(F.struct(F.col("batch_id").alias("b"), F.col("demand_count").alias("c"))).over(w)
    return (rows.withColumn("__p", prev)
            .select("location", "batch_id", "demand_count",
                    F.col("__p.b").alias("prev_batch_id"),
                    F.col("__p.c").alias("prev_count"),
                    (F.col("demand_count") - F.col("__p.c")).alias("delta")))


def peak_batches(history: DataFrame) -> DataFrame:
    """Per location: highest count, first batch reaching it, distinct batches."""
    per_batch = (history.groupBy("location", "batch_id")
                 .agg(F.max("demand_count").alias("demand_count")))
    peak = F.min(F.struct((-F.col("demand_count")).alias("neg"), F.col("batch_id").alias("b")))
    return (per_batch.groupBy("location")
            .agg(peak.alias("__p"), F.count(F.lit(1)).alias("batches"))
            .select("location", (-F.col("__p.neg")).alias("peak_count"),
                    F.col("__p.b").alias("peak_batch_id"), "batches"))


def int32_overflow(history: DataFrame) -> DataFrame:
    """Distinct rows whose count does not fit a 4-byte signed integer."""
    c = F.col("demand_count")
    return (history.where((c > F.lit(INT32_MAX)) | (c < F.lit(INT32_MIN)))
            .select("location", "batch_id", "demand_count")
            .dropDuplicates(["location", "batch_id"]))


def replayed_rows(history: DataFrame) -> DataFrame:
    """(location, batch_id) pairs written more than once, with their copy count."""
    return (history.groupBy("location", "batch_id")
            .agg(F.first("demand_count").alias("demand_count"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def daily_snapshots(history: DataFrame, origin_micros: int = STORE_ORIGIN_MICROS,
                    step_micros: int = BATCH_MICROS) -> DataFrame:
    """The keyed table as it stood at the end of every UTC day.

    Batches are aligned to the day, so a batch ends on or before the end of
    day D exactly when it starts on D or earlier. Each location's last row of
    each day comes from a partial aggregation; days without a row are filled
    forward per location over one row per day, so a window holds at most one
    row per day, never a location's requests.
    """
    start = F.timestamp_micros(F.lit(origin_micros) + F.col("batch_id") * F.lit(step_micros))
    rows = history.select("location", "batch_id", "demand_count", utc_day(start).alias("day"))
    last_of_day = (rows.groupBy("location", "day")
                   .agg(F.max_by(F.struct(F.col("demand_count").alias("c"),
                                          F.col("batch_id").alias("b")),
                                 F.col("batch_id")).alias("__r")))
    last_day = rows.select(F.max("day")).scalar()
    grid = (last_of_day.groupBy("location").agg(F.min("day").alias("__from"))
            .select("location", F.explode(F.sequence(F.col("__from"), last_day)).alias("day")))
    joined = (grid.alias("g").join(
        last_of_day.alias("d"),
        F.col("g.location").eqNullSafe(F.col("d.location")) & (F.col("g.day") == F.col("d.day")),
        "left")
        .select(F.col("g.location").alias("location"), F.col("g.day").alias("day"),
                F.col("d.__r").alias("__r")))
    w = (Window.partitionBy("location").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn("__r", F.last("__r", ignorenulls=True).over(w))
            .select(F.col("day").alias("snapshot_day"), "location",
                    F.col("__r.c").alias("demand_count"), F.col("__r.b").alias("batch_id")))


def missing_batches(history: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts of batches that the table has no row for, NULL locations included.

    ``latest`` tells which of them become their location's current count. One
    shuffle by location and batch brings the table and the counts together;
    the window over a location then has one row per batch.
    """
    both = (history.select("location", "batch_id", F.lit(None).cast("long").alias("demand_count"),
                           F.lit(True).alias("stored"))
            .unionByName(counts.select("location", "batch_id", "demand_count",
                                       F.lit(False).alias("stored"))))
    batches = both.groupBy("location", "batch_id").agg(F.max("demand_count").alias("demand_count"),
                                                       F.max("stored").alias("stored"))
    newest = F.max("batch_id").over(Window.partitionBy("location"))
    return (batches.withColumn("latest", F.col("batch_id") == newest).where(~F.col("stored"))
            .select("batch_id", "location", "demand_count", "latest"))


def compacted(history: DataFrame, keep_batches: int = 8640) -> DataFrame:
    """The newest ``keep_batches`` batches, and of older ones each location's current row.

    Copies of a row are dropped. Readers of current counts see no difference.
    """
    rows = history.dropDuplicates(["location", "batch_id"])
    newest = history.select(F.max("batch_id")).scalar()
    current = F.max("batch_id").over(Window.partitionBy("location"))
    return (rows.withColumn("__current", current)
            .where((F.col("batch_id") > newest - keep_batches)
                   | (F.col("batch_id") == F.col("__current"))).drop("__current"))


def batch_day(origin_micros: int = STORE_ORIGIN_MICROS, step_micros: int = BATCH_MICROS) -> Column:
    """UTC date on which the batch of a ``batch_id`` starts."""
    return utc_day(F.timestamp_micros(F.lit(origin_micros) + F.col("batch_id") * F.lit(step_micros)))


def daily_summary(history: DataFrame) -> DataFrame:
    """Per day and location: total, number of batches, and the first batch with the peak count."""
    peak = F.max_by(F.struct("demand_count", "batch_id"),
                    F.struct("demand_count", (-F.col("batch_id")).alias("b")))
    return (history.groupBy("day", "location")
            .agg(F.sum(F.col("demand_count").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total"),
                 F.count(F.lit(1)).alias("batches"), peak.alias("peak"))
            .select("day", "location", F.col("total").alias("demand_count"), "batches",
                    F.col("peak.demand_count").alias("peak_count"),
                    F.col("peak.batch_id").alias("peak_batch_id")))


def write_latency(history: DataFrame, interval_micros: int = BATCH_MICROS,
                  origin_micros: int = STORE_ORIGIN_MICROS) -> DataFrame:
    """Per UTC day of batch start: how long after its batch ended each row was written.

    Over distinct (location, batch_id) rows: rows, distinct batches, exact
    nearest-rank p50 and p95 and the maximum of the write delay in seconds,
    and slow_rows written more than one batch interval after their batch
    ended (a sink that could not keep up with its trigger).
    """
    from zonepulse.operators.approx import nearest_rank_percentiles

    rows = distinct_rows(history.select("location", "batch_id", "written_at")).select(
        "batch_id",
        utc_day(F.timestamp_micros(F.lit(origin_micros) + F.col("batch_id")
                                   * F.lit(interval_micros))).alias("day"),
        (F.unix_micros("written_at") - F.lit(origin_micros)
         - (F.col("batch_id") + 1) * F.lit(interval_micros)).alias("delay_us"))
    picked = nearest_rank_percentiles(rows, "day", "delay_us", {"p50": 0.5, "p95": 0.95})
    extra = rows.groupBy("day").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.when(F.col("delay_us") > interval_micros, 1)).alias("slow_rows"))
    seconds = [(F.col(n).cast("double") / 1e6).alias(n) for n in ("p50", "p95")]
    return (picked.join(extra, on="day")
            .select("day", F.col("n").alias("rows"), "batches", *seconds,
                    (F.col("max").cast("double") / 1e6).alias("max_delay"), "slow_rows"))


def shown_at_arrival(requests: DataFrame, history: DataFrame, span_micros: int = 600_000_000) -> DataFrame:
    """For every request, the stored row that the table showed for its location on arrival.

    That is the row of the greatest batch written by then, however old; its columns
    are NULL if there was none. A NULL location matches a NULL one. Copies of a
    request, by ``request_id``, give one row.

    Requests and writes are laid on one line of time per location, cut into spans, so a
    busy location is spread over tasks; one row per span carries the newest batch on.
    """
    row = F.struct("batch_id", "demand_count", "written_at")
    asked = F.struct("request_id", "location", "received_at")
    line = (requests.dropDuplicates(["request_id"])
            .select("location", F.col("received_at").alias("at"), asked.alias("request"))
            .unionByName(history.select("location", F.col("written_at").alias("at"), row.alias("row")),
                         allowMissingColumns=True))
    # Keys without NULLs, so that the join below keeps the partitioning of the window.
    key = ["place", "nowhere"]
    line = line.select(F.coalesce("location", F.lit("")).alias("place"),
                       F.col("location").isNull().alias("nowhere"),
                       epoch_floor("at", span_micros).alias("span"), "at", "request", "row")
    # A range includes rows of equal time: a row written at the moment of arrival is shown.
    so_far = (Window.partitionBy(*key, "span").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    line = line.withColumn("shown", F.max("row").over(so_far))
    earlier = (Window.partitionBy(*key).orderBy("span")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (line.groupBy(*key, "span").agg(F.max("row").alias("newest"))
               .select(*key, "span", F.max("newest").over(earlier).alias("carried")))
    return (line.where("request is not null").join(carried, [*key, "span"], "left")
            .select("request.*", F.greatest("shown", "carried").alias("shown"))
            .select("request_id", "location", "received_at", "shown.demand_count", "shown.batch_id",
                    "shown.written_at"))
