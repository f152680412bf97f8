"""Turning topic record values into locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_location(value: Column | str) -> Column:
    """UTF-8 text of a record value; every malformed sequence becomes U+FFFD.

    Replacement follows the maximal-subpart rule, as a string deserializer
    does. The whole value is one location, commas included. NULL stays NULL.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_malformed_utf8(value: Column | str) -> Column:
    """True for non-null values that are not well-formed UTF-8."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(False)).otherwise(~F.is_valid_utf8(v.cast("string")))
