"""Turning received lines and topic records into requests.

A request is one location string. Lines carry zero or more requests split by
the line rule; a topic record carries exactly one, its whole decoded value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.decode import decode_location
from zonepulse.functions.split import split_tokens


def split_requests(lines: DataFrame, value: str = "value",
                   keep: Sequence[str] = ("line_id",), position: str | None = "position"
                   ) -> DataFrame:
    """One row per request token of every line, tokens verbatim.

    ``keep`` columns are carried along; ``position`` (1-based) is the token's
    index in its line, or omitted when ``None``. Lines without tokens and
    NULL lines give no rows; repeated lines give their tokens again.
    """
    tokens = split_tokens(value)
    if position is None:
        return lines.select(*keep, F.explode(tokens).alias("location"))
    return (lines.select(*keep, F.posexplode(tokens).alias("__pos", "location"))
            .select(*keep, (F.col("__pos") + 1).cast("int").alias(position), "location"))


def message_requests(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset"),
                     value: str = "value") -> DataFrame:
    """One request per record: ``location`` is the whole value decoded as UTF-8."""
    return messages.select(*keep, decode_location(value).alias("location"))
