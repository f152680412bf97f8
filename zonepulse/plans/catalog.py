"""Every named batch job with the reference SQL that states its result.

Used by the command line and by tests. SQL is ``None`` where the result is an
estimate with an error bound rather than an exact value.
"""

from __future__ import annotations

from zonepulse.plans import console_logs, lines, messages, requests, store

JOBS = {
    # Request table
    "count_demand": (requests.count_demand, requests.COUNT_DEMAND_SQL),
    "hourly_demand": (requests.hourly_demand, requests.HOURLY_DEMAND_SQL),
    "windowed_demand": (requests.windowed_demand, requests.WINDOWED_DEMAND_SQL),
    "sliding_demand": (requests.sliding_demand, requests.SLIDING_DEMAND_SQL),
    "top_locations_per_hour": (requests.top_locations_per_hour,
                               requests.TOP_LOCATIONS_PER_HOUR_SQL),
    "demand_share": (requests.demand_share, requests.DEMAND_SHARE_SQL),
    "batch_demand": (requests.batch_demand, requests.BATCH_DEMAND_SQL),
    "busiest_batches": (requests.busiest_batches, requests.BUSIEST_BATCHES_SQL),
    "batch_window_mismatch": (requests.batch_window_mismatch, requests.BATCH_WINDOW_MISMATCH_SQL),
    "format_report": (requests.format_report, requests.FORMAT_REPORT_SQL),
    "preview": (requests.preview, requests.PREVIEW_SQL),
    "cells_int32": (requests.cells_int32, requests.CELLS_INT32_SQL),
    "cells_text": (requests.cells_text, requests.CELLS_TEXT_SQL),
    "dedupe_requests": (requests.dedupe_requests, requests.DEDUPE_REQUESTS_SQL),
    "late_requests": (requests.late_requests, requests.LATE_REQUESTS_SQL),
    "clock_skew_requests": (requests.clock_skew_requests, requests.CLOCK_SKEW_REQUESTS_SQL),
    "location_variants": (requests.location_variants, requests.LOCATION_VARIANTS_SQL),
    "arrival_delay_percentiles": (requests.arrival_delay_percentiles,
                                  requests.ARRIVAL_DELAY_PERCENTILES_SQL),
    "approx_delay_quantiles": (requests.approx_delay_quantiles, None),
    "upsert_demand": (requests.upsert_demand, requests.UPSERT_DEMAND_SQL),
    "publish_requests": (messages.publish_requests, messages.PUBLISH_REQUESTS_SQL),
    "forecast_backtest": (requests.forecast_backtest, requests.FORECAST_BACKTEST_SQL),
    "forecast_training_set": (requests.forecast_training_set, requests.FORECAST_TRAINING_SET_SQL),
    "demand_at_request": (requests.demand_at_request, requests.DEMAND_AT_REQUEST_SQL),
    # Topic records
    "demand_surges": (messages.demand_surges, messages.DEMAND_SURGES_SQL),
    "message_requests": (messages.message_requests, messages.MESSAGE_REQUESTS_SQL),
    "message_batch_demand": (messages.message_batch_demand, messages.MESSAGE_BATCH_DEMAND_SQL),
    "daily_message_demand": (messages.daily_message_demand, messages.DAILY_MESSAGE_DEMAND_SQL),
    "batch_totals": (messages.batch_totals, messages.BATCH_TOTALS_SQL),
    "location_first_last_seen": (messages.location_first_last_seen,
                                 messages.LOCATION_FIRST_LAST_SEEN_SQL),
    "dedupe_messages": (messages.dedupe_messages, messages.DEDUPE_MESSAGES_SQL),
    "malformed_value_quarantine": (messages.malformed_value_quarantine,
                                   messages.MALFORMED_VALUE_QUARANTINE_SQL),
    "message_value_audit": (messages.message_value_audit, messages.MESSAGE_VALUE_AUDIT_SQL),
    "offset_gaps": (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    "approx_distinct_locations_per_hour": (messages.approx_distinct_locations_per_hour, None),
    "approx_heavy_locations": (messages.approx_heavy_locations, None),
    # Request lines
    "split_requests": (lines.split_requests, lines.SPLIT_REQUESTS_SQL),
    "file_batch_demand": (lines.file_batch_demand, lines.FILE_BATCH_DEMAND_SQL),
    "cumulative_demand": (lines.cumulative_demand, lines.CUMULATIVE_DEMAND_SQL),
    "quarantine_bad_lines": (lines.quarantine_bad_lines, lines.QUARANTINE_BAD_LINES_SQL),
    "line_file_audit": (lines.line_file_audit, lines.LINE_FILE_AUDIT_SQL),
    "unified_batch_demand": (lines.unified_batch_demand, lines.UNIFIED_BATCH_DEMAND_SQL),
    "zone_directory": (lines.zone_directory, lines.ZONE_DIRECTORY_SQL),
    # Keyed demand table history
    "repair_demand_store": (store.repair_demand_store, store.REPAIR_DEMAND_STORE_SQL),
    "compact_demand_store": (store.compact_demand_store, store.COMPACT_DEMAND_STORE_SQL),
    "demand_warehouse": (store.demand_warehouse, store.DEMAND_WAREHOUSE_SQL),
    "latest_demand": (store.latest_demand, store.LATEST_DEMAND_SQL),
    "stale_locations": (store.stale_locations, store.STALE_LOCATIONS_SQL),
    "demand_change": (store.demand_change, store.DEMAND_CHANGE_SQL),
    "peak_batch_per_location": (store.peak_batch_per_location, store.PEAK_BATCH_PER_LOCATION_SQL),
    "daily_store_snapshots": (store.daily_store_snapshots, store.DAILY_STORE_SNAPSHOTS_SQL),
    "int32_overflow_rows": (store.int32_overflow_rows, store.INT32_OVERFLOW_ROWS_SQL),
    "store_replays": (store.store_replays, store.STORE_REPLAYS_SQL),
    "store_cells_int32": (store.store_cells_int32, store.STORE_CELLS_INT32_SQL),
    "store_cells_text": (store.store_cells_text, store.STORE_CELLS_TEXT_SQL),
    "store_write_latency": (store.store_write_latency, store.STORE_WRITE_LATENCY_SQL),
    # Captured console output
    "parse_report": (console_logs.parse_report, console_logs.PARSE_REPORT_SQL),
    "report_batch_attribution": (console_logs.report_batch_attribution,
                                 console_logs.REPORT_BATCH_ATTRIBUTION_SQL),
    "legacy_report_keys": (console_logs.legacy_report_keys, console_logs.LEGACY_REPORT_KEYS_SQL),
    "console_batch_gaps": (console_logs.console_batch_gaps, console_logs.CONSOLE_BATCH_GAPS_SQL),
    "console_noise_lines": (console_logs.console_noise_lines,
                            console_logs.CONSOLE_NOISE_LINES_SQL),
    "store_from_console": (console_logs.store_from_console, console_logs.STORE_FROM_CONSOLE_SQL),
    "console_store_reconcile": (console_logs.console_store_reconcile,
                                console_logs.CONSOLE_STORE_RECONCILE_SQL),
}

TABLES = ("ride_messages", "timed_requests", "request_lines", "demand_store", "console_log")
