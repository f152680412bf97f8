"""Epoch-aligned time buckets computed on microseconds.

The arithmetic ignores the session time zone, so a 10-second batch, an hour
and a UTC day are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.settings import BATCH_MICROS, DAY_MICROS, HOUR_MICROS, STORE_ORIGIN_MICROS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(ts: Column | str, step_micros: int) -> Column:
    """Start of the epoch-aligned interval of ``step_micros`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def hour_number(ts: Column | str) -> Column:
    """Whole hours from the epoch to a timestamp, rounded down."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / F.lit(HOUR_MICROS)).cast("long")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, microsecond precision, as a double."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(1_000_000.0)


def batch_number(ts: Column | str, origin_micros: int = STORE_ORIGIN_MICROS,
                 step_micros: int = BATCH_MICROS) -> Column:
    """Number of the stored batch holding ``ts``: floor((ts - origin) / step)."""
    offset = F.unix_micros(_col(ts)) - F.lit(origin_micros)
    return ((offset - F.pmod(offset, F.lit(step_micros))) / F.lit(step_micros)).cast("long")
