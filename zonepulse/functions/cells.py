"""Wide-column cell encodings of a count.

The keyed demand table is exported as cells (row_key, family, qualifier,
value). The row key is the UTF-8 bytes of the location. The value is either a
4-byte big-endian two's complement integer or the decimal digits as UTF-8.
The two cannot be told apart from the bytes, so the caller names one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string column."""
    return F.encode(_col(text), "UTF-8")


def int32_cell_value(count: Column | str) -> Column:
    """4-byte big-endian two's complement of a count that fits 32 bits.

    Callers must filter out-of-range counts first; under ANSI mode the cast
    raises on overflow rather than wrapping.
    """
    as_int = _col(count).cast("int")
    # hex() of a negative int gives its 32-bit two's complement after masking.
    masked = as_int.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def text_cell_value(count: Column | str) -> Column:
    """Decimal digits of a count as UTF-8 bytes."""
    return F.encode(_col(count).cast("string"), "UTF-8")


def int32_count(value: Column | str) -> Column:
    """The count in a 4-byte big-endian two's complement value; NULL for other lengths."""
    number = F.conv(F.hex(_col(value)), 16, 10).cast("long")
    signed = F.when(number > 0x7FFFFFFF, number - (1 << 32)).otherwise(number)
    return F.when(F.octet_length(_col(value)) == 4, signed)
