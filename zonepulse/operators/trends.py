"""Demand over clock periods: dashboards, surges, and what forecasts miss or can learn from.

Hours without requests have no row. They count as 0 here without being filled
in: sums over the hours before run over a range of time, and two hours are
compared by shifting counts to the hour they are compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timebuckets import epoch_floor, hour_number
from zonepulse.settings import DAY_MICROS, HOUR_MICROS

DAY_HOURS = 24
MINUTE_MICROS = 60_000_000
PERIODS = {"minute": MINUTE_MICROS, "hour": HOUR_MICROS, "day": DAY_MICROS}


def hourly_counts(requests: DataFrame, time_col: str, location: str = "location") -> DataFrame:
    """Requests per location and hour, by ``hour``: hours since the epoch."""
    return (requests.where(F.col(time_col).isNotNull())
            .groupBy(location, hour_number(time_col).alias("hour"))
            .agg(F.count(F.lit(1)).alias("demand_count")))


def hour_start(hour: str = "hour") -> Column:
    """The time at which an hour since the epoch begins."""
    return F.timestamp_micros(F.col(hour) * F.lit(HOUR_MICROS))


def demand_surges(requests: DataFrame, time_col: str = "timestamp", least: int = 5,
                  factor: float = 2.0, location: str = "location") -> DataFrame:
    """Hours with at least ``least`` requests and ``factor`` times the usual of the day before.

    ``usual`` is the mean of the 24 hours before. The first 24 hours of the
    data have no full day before them and are never surges.
    """
    hourly = hourly_counts(requests, time_col, location)
    first = requests.select(hour_number(F.min(time_col))).scalar()
    day_before = Window.partitionBy(location).orderBy("hour").rangeBetween(-DAY_HOURS, -1)
    usual = F.coalesce(F.sum("demand_count").over(day_before), F.lit(0)) / F.lit(float(DAY_HOURS))
    return (hourly.withColumn("usual", usual)
            .where((F.col("demand_count") >= least) & (F.col("demand_count") >= factor * F.col("usual"))
                   & (F.col("hour") >= first + DAY_HOURS))
            .select(hour_start().alias("hour_start"), location, "demand_count", "usual"))


def naive_forecast_errors(requests: DataFrame, time_col: str = "requested_at",
                          location: str = "location") -> DataFrame:
    """Mean errors of two forecasts per location: the last hour, and the same hour yesterday.

    Each count is laid on its own hour, the next one and the one a day later;
    one aggregation then holds, for each hour, the truth and both forecasts.
    Hours where all three are 0 have no error and need no row.
    """
    span = requests.select(hour_number(F.min(time_col)).alias("a"), hour_number(F.max(time_col)).alias("b"))
    first = span.select("a").scalar() + DAY_HOURS
    last = span.select("b").scalar()
    count, none = F.col("demand_count"), F.lit(0).cast("long")
    laid = [F.struct((F.col("hour") + shift).alias("hour"), *[
        (count if place == i else none).alias(name)
        for i, name in enumerate(("actual", "last_hour", "last_day"))])
        for place, shift in enumerate((0, 1, DAY_HOURS))]
    hours = (hourly_counts(requests, time_col, location)
             .select(location, F.inline(F.array(*laid)))
             .groupBy(location, "hour").agg(*[F.sum(c).alias(c)
                                              for c in ("actual", "last_hour", "last_day")]))
    tested = F.col("hour").between(first, last)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(tested, value)), F.lit(0))

    number = F.greatest(last - first + 1, F.lit(0)).cast("long")
    errors = {f"{c}_error": total(F.abs(F.col("actual") - F.col(c))) for c in ("last_hour", "last_day")}
    sums = hours.groupBy(location).agg(total(F.col("actual")).alias("demand_count"),
                                       *[e.alias(name) for name, e in errors.items()])
    return (sums.withColumn("hours", number)
            .select(location, "hours", "demand_count",
                    *[F.when(F.col("hours") > 0, F.col(e) / F.col("hours")).alias(e) for e in errors]))


def forecast_training_set(requests: DataFrame, time_col: str = "requested_at",
                          arrival: str = "received_at", location: str = "location") -> DataFrame:
    """Hourly demand per location beside what was known of it when the hour began.

    The inputs count only requests that had arrived by then, so a forecaster
    learns from nothing that it will lack in use: ``last_hour``, ``last_day``
    (the same hour yesterday), ``day_total`` (the 24 hours before) and
    ``all_last_hour`` (of all locations). Rows start 24 hours after the first
    request; an hour without demand has one if the day before it had any.

    Requests are counted first. Each count is then laid on its own hour and on those of
    the next 24 that it was known in, so work follows the counts, not the requests.
    """
    timed = requests.where(F.col(time_col).isNotNull())
    first = timed.select(hour_number(F.min(time_col))).scalar() + DAY_HOURS
    last = timed.select(hour_number(F.max(time_col))).scalar()
    # The first hour that begins after both the requested hour and the arrival.
    known = F.greatest(hour_number(time_col), hour_number(arrival)) + 1
    counts = (timed.groupBy(location, hour_number(time_col).alias("asked"), known.alias("known"))
              .agg(F.count(F.lit(1)).alias("n")))
    ago, n = F.col("hour") - F.col("asked"), F.col("n")
    seen = (ago > 0) & (F.col("hour") >= F.col("known"))
    inputs = {"last_hour": seen & (ago == 1), "last_day": seen & (ago == DAY_HOURS), "day_total": seen}

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(F.lit(0)))

    hours = (counts.withColumn("hour", F.explode(F.sequence("asked", F.col("asked") + DAY_HOURS)))
             .where(((ago == 0) | seen) & F.col("hour").between(first, last))
             .groupBy(location, "hour")
             .agg(total(ago == 0).alias("demand_count"), *[total(c).alias(k) for k, c in inputs.items()]))
    everywhere = (counts.where(F.col("known") == F.col("asked") + 1)
                  .groupBy(F.col("known").alias("hour")).agg(F.sum("n").alias("all_last_hour")))
    return (hours.join(everywhere, "hour", "left")
            .select(hour_start().alias("hour_start"), location, "demand_count", *inputs,
                    F.coalesce("all_last_hour", F.lit(0)).alias("all_last_hour")))


def period_counts(requests: DataFrame, time_col: str, location: str = "location") -> DataFrame:
    """Requests per location and clock minute, hour and day: resolution, period_start, demand_count."""
    minutes = (requests.groupBy(location, epoch_floor(time_col, MINUTE_MICROS).alias("minute"))
               .agg(F.count(F.lit(1)).alias("demand_count")))
    periods = [F.struct(F.lit(name).alias("resolution"), epoch_floor("minute", micros).alias("period_start"))
               for name, micros in PERIODS.items()]
    return (minutes.select(location, "demand_count", F.inline(F.array(*periods)))
            .groupBy("resolution", "period_start", location)
            .agg(F.sum("demand_count").alias("demand_count")))


def dashboard_rows(parts: DataFrame, location: str = "location") -> DataFrame:
    """Add up parts of :func:`period_counts`, with one more row per period for all locations.

    That row has ``all_locations`` set, a NULL location, and the number of locations.
    """
    period = ["resolution", "period_start"]
    counts = parts.groupBy(*period, location).agg(F.sum("demand_count").alias("n"))
    keys = [F.col(c) for c in (*period, location)]
    return (counts.groupingSets([keys, keys[:2]], *keys)
            .agg((F.grouping(location) == 1).alias("all_locations"),
                 F.sum("n").alias("demand_count"), F.count(F.lit(1)).alias("locations"))
            .select(*period, "all_locations", location, "demand_count", "locations"))
