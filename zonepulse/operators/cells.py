"""Exporting per-location counts as wide-column cells, and reading them back.

A cell is (row_key, family, qualifier, value): the row key is the location's
UTF-8 bytes, family and qualifier are fixed, and the value encodes the count
as a 4-byte big-endian integer (``int32``) or as decimal text (``text``).
Rows a cell store cannot take - a NULL or empty row key, or a count outside
the 32-bit range for ``int32`` - go to a rejects output with a reason
instead of failing the export or being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.cells import int32_cell_value, int32_count, text_cell_value, utf8_bytes
from zonepulse.functions.decode import decode_location
from zonepulse.settings import CELL_FAMILY, CELL_QUALIFIER, INT32_MAX, INT32_MIN

ENCODINGS = ("int32", "text")


def _reject_reason(encoding: str):
    loc = F.col("location")
    count = F.col("demand_count")
    reason = (F.when(loc.isNull(), "null_location")
              .when(loc == "", "empty_location"))
    if encoding == "int32":
        reason = reason.when((count > F.lit(INT32_MAX)) | (count < F.lit(INT32_MIN)),
                             "out_of_range")
    return reason


def to_cells(counts: DataFrame, encoding: str, family: str = CELL_FAMILY,
             qualifier: str = CELL_QUALIFIER, on_invalid: str = "reject"
             ) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` (location, demand_count) into (cells, rejects).

    Both outputs derive from one reason column, so every input row lands in
    exactly one of them. With ``on_invalid="raise"`` the cells fail to
    compute at the first row that would be rejected, inside the task that
    meets it.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, got {encoding!r}")
    if on_invalid not in ("reject", "raise"):
        raise ValueError(f"on_invalid must be 'reject' or 'raise', got {on_invalid!r}")
    staged = counts.withColumn("reason", _reject_reason(encoding))
    if on_invalid == "raise":
        staged = staged.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("cannot export a cell: "), F.col("reason"))))
            .cast("string"))
    value = (int32_cell_value("demand_count") if encoding == "int32"
             else text_cell_value("demand_count"))
    cells = (staged.where(F.col("reason").isNull())
             .select(utf8_bytes("location").alias("row_key"),
                     F.lit(family).alias("family"),
                     F.lit(qualifier).alias("qualifier"),
                     value.alias("value")))
    rejects = staged.where(F.col("reason").isNotNull())
    return cells, rejects


def cells_as_hex(cells: DataFrame) -> DataFrame:
    """Cells with row key and value shown as upper-case hex, for reading."""
    return cells.select(F.hex("row_key").alias("row_key_hex"), "family", "qualifier",
                        F.hex("value").alias("value_hex"))


def from_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read cells of either encoding back as (counts, rejects).

    ``cells`` has a ``version``, the number of the batch that wrote the cell.
    ASCII digits are decimal text, any other four bytes an integer. Four digits
    could be either and are marked ``doubtful``. Other values, numbers beyond 64
    bits and cells without a row key are rejected.
    """
    digits = F.hex("value").rlike("^(3[0-9])+$")
    four = F.octet_length("value") == 4
    text = F.col("value").cast("string").try_cast("long")
    encoding = F.when(digits & text.isNotNull(), "text").when(~digits & four, "int32")
    staged = cells.withColumn("encoding", F.when(F.octet_length("row_key") > 0, encoding))
    count = F.when(F.col("encoding") == "text", text).otherwise(int32_count("value"))
    counts = (staged.where("encoding is not null")
              .select(decode_location("row_key").alias("location"), F.col("version").alias("batch_id"),
                      count.alias("demand_count"), "encoding", (digits & four).alias("doubtful")))
    return counts, staged.where("encoding is null").drop("encoding")
