"""Console report text: rendering and reading back.

A report line is ``Location: <L> - Demand Count: <D>``. ``L`` may be empty
and may itself contain ' - ' or ': ', so reading takes the longest prefix:
the last ' - Demand Count: ' separates. A NULL location prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.settings import HEADER_PREFIX, HEADER_SUFFIX, REPORT_PREFIX, REPORT_SEPARATOR

# Whole-line pattern of a report line; group 1 is the location, group 2 the count.
REPORT_PATTERN = r"(?s)\ALocation: (.*) - Demand Count: ([0-9]+)\z"
# Whole-line pattern of a batch header; group 1 is the batch end in epoch ms.
HEADER_PATTERN = r"\ATime: ([0-9]+) ms\z"
# A dashed rule line.
RULE_PATTERN = r"\A-+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_line(location: Column | str, count: Column | str) -> Column:
    """The printed report line of one count."""
    return F.concat(
        F.lit(REPORT_PREFIX),
        F.coalesce(_col(location), F.lit("null")),
        F.lit(REPORT_SEPARATOR),
        _col(count).cast("string"),
    )


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing '\\r'."""
    v = _col(line)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def is_report_line(line: Column | str) -> Column:
    """True when the (already '\\r'-stripped) line is a report line."""
    return _col(line).rlike(REPORT_PATTERN)


def report_location(line: Column | str) -> Column:
    """Location text of a report line (NULL when the line is not one)."""
    v = _col(line)
    return F.when(v.rlike(REPORT_PATTERN), F.regexp_extract(v, REPORT_PATTERN, 1))


def report_count(line: Column | str) -> Column:
    """Count of a report line as BIGINT; NULL when not a line or out of range."""
    v = _col(line)
    digits = F.when(v.rlike(REPORT_PATTERN), F.regexp_extract(v, REPORT_PATTERN, 2))
    return digits.try_cast("long")


def header_millis(line: Column | str) -> Column:
    """Batch end in epoch milliseconds printed by a header line, else NULL."""
    v = _col(line)
    digits = F.when(v.rlike(HEADER_PATTERN), F.regexp_extract(v, HEADER_PATTERN, 1))
    return digits.try_cast("long")


__all__ = [
    "HEADER_PATTERN",
    "HEADER_PREFIX",
    "HEADER_SUFFIX",
    "REPORT_PATTERN",
    "RULE_PATTERN",
    "header_millis",
    "is_report_line",
    "report_count",
    "report_line",
    "report_location",
    "strip_carriage_return",
]
