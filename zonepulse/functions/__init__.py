"""Column expressions used by the operators. All run inside the JVM."""

from zonepulse.functions.cells import int32_cell_value, text_cell_value, utf8_bytes
from zonepulse.functions.decode import decode_location, is_malformed_utf8
from zonepulse.functions.report import (
    header_millis,
    is_report_line,
    report_count,
    report_line,
    report_location,
    strip_carriage_return,
)
from zonepulse.functions.split import split_tokens, token_count
from zonepulse.functions.timebuckets import (
    batch_number,
    epoch_floor,
    seconds_between,
    utc_day,
)

__all__ = [
    "batch_number",
    "decode_location",
    "epoch_floor",
    "header_millis",
    "int32_cell_value",
    "is_malformed_utf8",
    "is_report_line",
    "report_count",
    "report_line",
    "report_location",
    "seconds_between",
    "split_tokens",
    "strip_carriage_return",
    "text_cell_value",
    "token_count",
    "utc_day",
    "utf8_bytes",
]
