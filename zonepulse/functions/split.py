"""The request-line split rule.

A line holds zero or more requests separated by ','. Tokens are kept verbatim
(no trimming, a trailing '\\r' stays). Trailing empty tokens are dropped, so
',,,' holds no request while '' holds one empty-string request; other empty
tokens count. A NULL line holds none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str) -> Column:
    """array<string> of the requests in ``line``; NULL for a NULL line."""
    value = _col(line)
    stripped = F.rtrim(value, F.lit(","))
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when(value == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def token_count(line: Column | str) -> Column:
    """Number of requests the line holds under the split rule (0 for NULL)."""
    return F.coalesce(F.size(split_tokens(line)).cast("long"), F.lit(0).cast("long"))
