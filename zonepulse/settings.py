"""Constants shared by the jobs.

The values that must equal what the demand jobs have always written are kept
here together: the report text, the wide-column family and qualifier, the
default topic name and the origin of stored batch numbers.
"""

import datetime as _dt

# Length of one arrival batch, as a Spark interval string and in microseconds.
BATCH_INTERVAL = "10 seconds"
BATCH_MICROS = 10_000_000
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000

# Console report line: "Location: <location> - Demand Count: <count>".
REPORT_PREFIX = "Location: "
REPORT_SEPARATOR = " - Demand Count: "
# Console batch header: a dashed line, "Time: <epoch ms> ms", a dashed line.
HEADER_RULE = "-------------------------------------------"
HEADER_PREFIX = "Time: "
HEADER_SUFFIX = " ms"
# Printed after the preview when a batch holds more rows than are shown.
OVERFLOW_MARKER = "..."
# Number of rows the console preview shows per batch.
PREVIEW_ROWS = 10

# Wide-column cell coordinates of the keyed demand table.
CELL_FAMILY = "demand_data"
CELL_QUALIFIER = "count"

# Topic that request messages are published to by default.
DEFAULT_TOPIC = "trip-requests"

# Stored batch numbers count 10-second batches from this instant (UTC):
# batch b covers [origin + 10*b s, origin + 10*(b+1) s).
STORE_ORIGIN = _dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=_dt.timezone.utc)
STORE_ORIGIN_MICROS = int(STORE_ORIGIN.timestamp()) * 1_000_000

# Largest and smallest value of a 4-byte two's complement integer cell.
INT32_MAX = 2_147_483_647
INT32_MIN = -2_147_483_648
