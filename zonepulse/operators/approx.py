"""Delay percentiles and approximate per-hour statistics.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), which combine
partially on the map side and keep bounded memory per group. The exact
percentiles use a two-pass refinement so no task sorts a whole day.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timebuckets import epoch_floor, utc_day
from zonepulse.settings import HOUR_MICROS


def distinct_locations_per_hour(requests: DataFrame, time_col: str = "timestamp",
                                rsd: float = 0.01) -> DataFrame:
    """Estimated distinct locations per hour (NULL counting as one) and exact rows."""
    return (requests.select(epoch_floor(time_col, HOUR_MICROS).alias("hour_start"), "location")
            .groupBy("hour_start").agg(
                (F.approx_count_distinct("location", rsd)
                 + F.max(F.col("location").isNull().cast("int"))).cast("double")
                .alias("distinct_locations"),
                F.count(F.lit(1)).alias("records")))


def heavy_locations(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all rows, with their counts.

    Counts per location are exact (a partial aggregation, so a hot location
    costs one row per task); the total is a scalar subquery.
    """
    total = requests.select(F.count(F.lit(1))).scalar()
    counts = requests.groupBy("location").agg(F.count(F.lit(1)).alias("__n"))
    return (counts.where(F.col("__n") >= total * F.lit(share))
            .select("location", F.col("__n").cast("double").alias("est_count")))


def delay_quantiles_per_hour(requests: DataFrame, probabilities=(0.5, 0.9, 0.99),
                             names=("q50", "q90", "q99"), accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles per hour of arrival; rank error about 1/accuracy."""
    timed = requests.where(F.col("requested_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")).cast("double") / 1e6
    staged = timed.select(epoch_floor("received_at", HOUR_MICROS).alias("hour_start"),
                          delay.alias("__d"))
    agg = staged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("__d", list(probabilities), accuracy).alias("__q"))
    return agg.select("hour_start", "requests",
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             probabilities: dict[str, float], coarse: int = 1000,
                             ) -> DataFrame:
    """Exact nearest-rank percentiles, count and maximum of ``value`` per ``group``.

    Percentile p of n values is the ceil(p * n)-th smallest. Pass one counts
    values per (group, value div ``coarse``) bucket and finds, from running
    bucket totals, the bucket holding each wanted rank. Pass two ranks only
    the rows of those few buckets. Windows run over bucket counts or inside
    one bucket, never over a whole group. Output: group, ``n``, ``max``, and
    one column per named probability.
    """
    v = F.col(value)
    staged = values.select(group, v.alias("__v"),
                           ((v - F.pmod(v, F.lit(coarse))) / F.lit(coarse)).cast("long")
                           .alias("__b"))
    hist = staged.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__c"),
                                            F.max("__v").alias("__max"))
    upto = (Window.partitionBy(group).orderBy("__b")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hist = (hist.withColumn("__cum", F.sum("__c").over(upto))
            .withColumn("__n", F.sum("__c").over(Window.partitionBy(group))))

    wanted_p = []
    for name, p in probabilities.items():
        frac = Fraction(str(p))
        wanted_p.append(F.struct(F.lit(name).alias("name"), F.lit(frac.numerator).alias("num"),
                                 F.lit(frac.denominator).alias("den")))
    per_p = hist.select(group, "__b", "__c", "__cum", "__n",
                        F.explode(F.array(*wanted_p)).alias("__p"))
    # ceil(p * n) in integer arithmetic: (num * n + den - 1) div den, at least 1.
    rank = F.greatest(((F.col("__n") * F.col("__p.num") + F.col("__p.den") - 1)
                       / F.col("__p.den")).cast("long"), F.lit(1))
    wanted = (per_p.withColumn("__rank", rank)
              .where((F.col("__cum") - F.col("__c") < F.col("__rank"))
                     & (F.col("__rank") <= F.col("__cum")))
              .select(group, "__b", F.col("__p.name").alias("__name"),
                      (F.col("__rank") - (F.col("__cum") - F.col("__c"))).alias("__k")))

    in_buckets = staged.join(wanted.select(group, "__b").distinct(), on=[group, "__b"],
                             how="left_semi")
    ranked = in_buckets.withColumn(
        "__r", F.row_number().over(Window.partitionBy(group, "__b").orderBy("__v")))
    picked = (ranked.join(wanted, on=[group, "__b"])
              .where(F.col("__r") == F.col("__k"))
              .groupBy(group).pivot("__name", list(probabilities))
              .agg(F.first("__v")))
    totals = hist.groupBy(group).agg(F.sum("__c").cast("long").alias("n"),
                                     F.max("__max").alias("max"))
    return totals.join(picked, on=group, how="left")


def arrival_delay_percentiles(requests: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 of arrival delay per UTC day of arrival."""
    timed = (requests.where(F.col("requested_at").isNotNull())
             .dropDuplicates(["request_id"])
             .select(utc_day("received_at").alias("day"),
                     (F.unix_micros("received_at") - F.unix_micros("requested_at"))
                     .alias("delay_us")))
    picked = nearest_rank_percentiles(timed, "day", "delay_us",
                                      {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    seconds = [(F.col(n).cast("double") / 1e6).alias(n) for n in ("p50", "p95", "p99")]
    return picked.select("day", F.col("n").alias("requests"), *seconds,
                         (F.col("max").cast("double") / 1e6).alias("max_delay"))
