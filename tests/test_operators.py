"""Operators checked against small hand-made tables and brute-force versions."""

import datetime as dt
import math
import random
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zonepulse.operators import console, demand, store
from zonepulse.operators.approx import nearest_rank_percentiles
from zonepulse.operators.cells import cells_as_hex, to_cells
from zonepulse.operators.ingest import message_requests, split_requests
from zonepulse.operators.ordered import fill_forward, previous_value
from zonepulse.operators.quality import WHITE_SPACE, location_variants

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_report_keeps_spaces_after_commas(spark):
    lines = spark.createDataFrame([("Pier 4, Mill Lane,Pier 4",)], "value string")
    counts = demand.count_demand(split_requests(lines, keep=(), position=None))
    got = sorted(r.line for r in console.format_report(counts).collect())
    assert got == ["Location:  Mill Lane - Demand Count: 1", "Location: Pier 4 - Demand Count: 2"]


def test_topic_counts_and_text_cells(spark):
    values = [b"Pier 4"] * 11 + [b"Mill Lane, east"] + [b"\xc3\x98ster"] * 2
    msgs = spark.createDataFrame([(None, bytearray(v)) for v in values], "key binary, value binary")
    counts = demand.count_demand(message_requests(msgs, keep=()))
    assert {r.location: r.demand_count for r in counts.collect()} == {
        "Pier 4": 11, "Mill Lane, east": 1, "\u00d8ster": 2}
    cells, rejects = to_cells(counts, "text")
    got = {r.row_key_hex: r.value_hex for r in cells_as_hex(cells).collect()}
    assert got[b"Pier 4".hex().upper()] == "3131" and got["C39873746572"] == "32"
    assert rejects.count() == 0


def test_headers_and_counts_beyond_range(spark):
    # Made-up log lines with numbers that no timestamp or BIGINT can hold.
    log = spark.createDataFrame(
        [(1, "a", "Time: 9000000000000000000 ms"), (2, "a", "Location: x - Demand Count: 2"),
         (3, "a", "Location: y - Demand Count: 99999999999999999999")],
        "line_no long, log_name string, line string")
    rows = console.attribute_reports(log).collect()
    assert [(r.location, r.batch_time) for r in rows] == [("x", None)]
    kinds = [r.kind for r in console.classify_lines(log).orderBy("line_no").collect()]
    assert kinds == ["header", "report", "report"]


def test_count_keeps_null_and_empty_groups(spark):
    df = spark.createDataFrame([(None,), (None,), ("",), ("a",), ("A",), (" a",)],
                               "location string")
    got = {r.location: r.demand_count for r in demand.count_demand(df).collect()}
    assert got == {None: 2, "": 1, "a": 1, "A": 1, " a": 1}


def test_cells_reject_null_empty_and_out_of_range(spark):
    counts = spark.createDataFrame(
        [("ok", 5), (None, 1), ("", 2), ("big", 2147483648), ("max", 2147483647)],
        "location string, demand_count long")
    cells, rejects = to_cells(counts, "int32")
    assert sorted(r.row_key for r in cells.collect()) == [b"max", b"ok"]
    assert {r.location: r.reason for r in rejects.collect()} == {
        None: "null_location", "": "empty_location", "big": "out_of_range"}
    cells_t, rejects_t = to_cells(counts, "text")
    assert cells_t.count() == 3 and rejects_t.count() == 2


def test_window_edges_batch_form(spark):
    rows = [(ts(2024, 1, 1, 0, 0, 0), "downtown"), (ts(2024, 1, 1, 0, 0, 9, 999999), "downtown"),
            (ts(2024, 1, 1, 0, 0, 10), "downtown"), (ts(2024, 1, 1, 0, 0, 12), "airport"),
            (ts(2024, 1, 1, 0, 0, 45), "airport"), (ts(2024, 1, 1, 0, 0, 46), "station"),
            (ts(2024, 1, 1, 0, 0, 5), "suburb"), (None, "nowhere")]
    df = spark.createDataFrame(rows, "requested_at timestamp, location string")
    got = {(r.window_start.second, r.location): r.demand_count
           for r in demand.windowed_demand(df).collect()}
    assert got == {(0, "downtown"): 2, (0, "suburb"): 1, (10, "downtown"): 1,
                   (10, "airport"): 1, (40, "airport"): 1, (40, "station"): 1}


def test_sliding_matches_brute_force(spark):
    rnd = random.Random(7)
    base = ts(2024, 1, 1)
    rows = [(base + dt.timedelta(microseconds=rnd.randrange(0, 300_000_000)), rnd.choice("abc"))
            for _ in range(300)] + [(None, "a")]
    df = spark.createDataFrame(rows, "requested_at timestamp, location string")
    got = {(r.window_start, r.location): r.demand_count
           for r in demand.sliding_demand(df).collect()}
    want = {}
    for t, loc in rows:
        if t is None:
            continue
        us = int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1e6)
        us = round(us)
        b = us - us % 10_000_000
        for k in range(6):
            start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=b - k * 10_000_000)
            want[(start, loc)] = want.get((start, loc), 0) + 1
    assert got == want


def test_sliding_windows_over_midnight(spark):
    rows = [(ts(1969, 12, 31, 23, 59, 55), "a"), (ts(1970, 1, 1, 0, 0, 15), "a"),
            (ts(1970, 1, 1, 0, 0, 15), "a"), (ts(1970, 1, 1, 0, 0, 5), None)]
    df = spark.createDataFrame(rows, "requested_at timestamp, location string")
    result = demand.sliding_demand(df)
    seconds = lambda t: round((t - dt.datetime(1970, 1, 1)).total_seconds())
    got = sorted((r.location or "", seconds(r.window_start), seconds(r.window_end), r.demand_count)
                 for r in result.collect())
    starts = {-60: 1, -50: 1, -40: 3, -30: 3, -20: 3, -10: 3, 0: 2, 10: 2}
    assert got == [*(("", s, s + 60, 1) for s in range(-50, 10, 10)),
                   *(("a", s, s + 60, n) for s, n in starts.items())]
    # Counts are made once, by bucket: a table of all overlapping windows would fill a task's memory.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1


def test_top_k_orders_by_count_then_code_point_nulls_last(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("É", 5), (None, 5), ("z", 9), ("c", 1)],
                                   "location string, demand_count long")
    got = [(r.rank, r.location) for r in console.preview(counts, 5).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "a"), (3, "b"), (4, "É"), (5, None)]


def test_latest_and_upsert_follow_newest_batch(spark):
    history = spark.createDataFrame(
        [("downtown", 2, 0), ("airport", 1, 0), ("suburb", 1, 0), ("downtown", 1, 1),
         ("airport", 2, 3), ("station", 1, 3), ("station", 1, 3)],
        "location string, demand_count long, batch_id long")
    got = {r.location: (r.demand_count, r.batch_id) for r in store.latest_demand(history).collect()}
    assert got == {"downtown": (1, 1), "airport": (2, 3), "suburb": (1, 0), "station": (1, 3)}
    new = spark.createDataFrame([("airport", 7, 3), ("suburb", 4, 2), ("new", 1, 0), (None, 2, 9)],
                                "location string, demand_count long, batch_id long")
    merged = {r.location: (r.demand_count, r.batch_id, r.source)
              for r in store.upsert(history, new).collect()}
    assert merged == {"downtown": (1, 1, "stored"), "airport": (7, 3, "new"),
                      "suburb": (4, 2, "new"), "station": (1, 3, "stored"),
                      "new": (1, 0, "new"), None: (2, 9, "new")}


def test_daily_snapshots_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None, "c"]), rnd.randrange(1, 50), rnd.randrange(0, 40000))
            for _ in range(200)]
    rows = list({(r[0], r[2]): r for r in rows}.values())
    history = spark.createDataFrame(rows, "location string, demand_count long, batch_id long")
    got = {(r.snapshot_day, r.location): (r.demand_count, r.batch_id)
           for r in store.daily_snapshots(history).collect()}
    origin = dt.date(2026, 3, 2)
    day = {b: origin + dt.timedelta(days=(b * 10) // 86400) for _, _, b in rows}
    days = sorted(set(day.values()))
    span = [days[0] + dt.timedelta(d) for d in range((days[-1] - days[0]).days + 1)]
    want = {}
    for d in span:
        for loc in {r[0] for r in rows}:
            cand = [r for r in rows if r[0] == loc and day[r[2]] <= d]
            if cand:
                best = max(cand, key=lambda r: r[2])
                want[(d, loc)] = (best[1], best[2])
    assert got == want


ordered_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "hot"]), st.integers(0, 400),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ordered_rows, bucket=st.sampled_from([1, 3, 16, 1000]))
def test_fill_forward_and_previous_value_match_brute_force(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    ff = {(r.k, r.o): r.f for r in fill_forward(df, ["k"], "o", "v", "f", bucket).collect()}
    pv = {(r.k, r.o): r.p for r in previous_value(df, ["k"], "o", "v", "p", bucket).collect()}
    for k, o, _ in rows:
        earlier = sorted((r for r in rows if r[0] == k and r[1] <= o), key=lambda r: r[1])
        non_null = [r[2] for r in earlier if r[2] is not None]
        assert ff[(k, o)] == (non_null[-1] if non_null else None)
        before = [r for r in earlier if r[1] < o]
        assert pv[(k, o)] == (before[-1][2] if before else None)


def test_nearest_rank_percentiles_match_sorting(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randrange(-5_000, 2_000_000))
            for g in ("x", "y") for _ in range(rnd.randrange(1, 400))]
    rows += [("z", 42)]
    df = spark.createDataFrame(rows, "g string, v long")
    probs = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r.g: (r.p50, r.p95, r.p99)
           for r in nearest_rank_percentiles(df, "g", "v", probs).collect()}
    for g in ("x", "y", "z"):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        want = tuple(vals[max(math.ceil(round(p * n, 9)), 1) - 1] for p in probs.values())
        assert got[g] == want, g


def test_location_variants_normalise_case_space_and_form(spark):
    # Made-up spellings of one zone: case, tab, no-break space, ideographic
    # space and a decomposed accent.
    spellings = ["Caf\u00e9_Quarter", "caf\u00e9_quarter", "\tcaf\u00e9_quarter",
                 "cafe\u0301_quarter\u00a0", "\u3000CAF\u00c9_QUARTER", "other"]
    df = spark.createDataFrame([(s,) for s in spellings] + [("caf\u00e9_quarter",), (None,)],
                               "location string")
    got = {r.location: (r.canonical, r.demand_count, r.variants)
           for r in location_variants(df).collect()}
    assert set(got) == set(spellings) - {"other"}
    for loc, (canon, n, variants) in got.items():
        assert canon == "café_quarter"
        assert variants == 5
        assert n == (2 if loc == "café_quarter" else 1)
    assert unicodedata.normalize("NFC", "café") == "café"
    assert "　" in WHITE_SPACE and " " in WHITE_SPACE


def test_report_attribution_takes_nearest_earlier_header(spark):
    # A made-up console capture with noise, a report before any header and a CR ending.
    lines = [(1, "Location: early - Demand Count: 1"),
             (2, "-------------------------------------------"),
             (3, "Time: 1772409760000 ms"), (4, "-------------------------------------------"),
             (5, "Location: a - Demand Count: 2\r"), (6, "WARN something"), (7, ""),
             (9, "Time: 1772409770000 ms"), (10, "Location: b - b: c - Demand Count: 3")]
    log = spark.createDataFrame([(n, "log1", s) for n, s in lines],
                                "line_no long, log_name string, line string")
    got = {r.line_no: (r.location, r.demand_count, r.batch_time)
           for r in console.attribute_reports(log, bucket_size=4).collect()}
    assert got == {5: ("a", 2, dt.datetime(2026, 3, 2, 0, 2, 40)),
                   10: ("b - b: c", 3, dt.datetime(2026, 3, 2, 0, 2, 50))}
    kinds = {r.line_no: r.kind for r in console.classify_lines(log).collect()}
    assert kinds[6] == "noise" and kinds[2] == "rule" and kinds[7] == "blank"


def test_mismatch_counts_by_arrival_and_request_time(spark):
    rows = [(ts(2026, 3, 2, 0, 0, 1), ts(2026, 3, 2, 0, 0, 2), "a"),
            (ts(2026, 3, 2, 0, 0, 9), ts(2026, 3, 2, 0, 0, 11), "a"),
            (None, ts(2026, 3, 2, 0, 0, 3), "a")]
    df = spark.createDataFrame(
        rows, "requested_at timestamp, received_at timestamp, location string")
    got = {(r.interval_start.second, r.location): (r.by_arrival, r.by_request, r.difference)
           for r in demand.arrival_request_mismatch(df).collect()}
    assert got == {(0, "a"): (1, 2, -1), (10, "a"): (1, 0, 1)}


def test_int32_hex_of_cells(spark):
    counts = spark.createDataFrame([("x", 1000)], "location string, demand_count long")
    cells, _ = to_cells(counts, "int32")
    r = cells_as_hex(cells).first()
    assert (r.row_key_hex, r.family, r.qualifier, r.value_hex) == (
        "78", "demand_data", "count", "000003E8")


def test_cells_can_refuse_invalid_rows(spark):
    import pytest
    good = spark.createDataFrame([("ok", 5)], "location string, demand_count long")
    cells, _ = to_cells(good, "int32", on_invalid="raise")
    assert cells.count() == 1
    bad = spark.createDataFrame([("ok", 5), ("", 1)], "location string, demand_count long")
    cells, _ = to_cells(bad, "int32", on_invalid="raise")
    with pytest.raises(Exception, match="empty_location"):
        cells.collect()
