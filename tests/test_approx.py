"""Estimates stay inside their stated error bounds against exact answers."""

from tests.compare import duckdb_over
from zonepulse.plans import messages, requests
from zonepulse.plans.sqlparts import decoded, floor_ts


def test_distinct_locations_per_hour_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.hour_start: (r.distinct_locations, r.records)
           for r in messages.approx_distinct_locations_per_hour(spark, base).collect()}
    exact = duckdb_over(base).execute(f"""
        SELECT {floor_ts('"timestamp"', 3_600_000_000)} AS h,
               count(DISTINCT loc) + max(CASE WHEN loc IS NULL THEN 1 ELSE 0 END), count(*)
        FROM (SELECT "timestamp", {decoded('value')} AS loc FROM ride_messages) GROUP BY 1
    """).fetchall()
    assert len(got) == len(exact)
    for hour, distinct, rows in exact:
        est, records = got[hour]
        assert records == rows
        assert abs(est - distinct) <= 0.05 * distinct


def test_heavy_locations_complete_and_accurate(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.location: r.est_count for r in messages.approx_heavy_locations(spark, base).collect()}
    con = duckdb_over(base)
    n = con.execute("SELECT count(*) FROM ride_messages").fetchone()[0]
    exact = dict(con.execute(
        f"SELECT {decoded('value')}, count(*) FROM ride_messages GROUP BY 1").fetchall())
    for loc, c in exact.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - exact[loc]) <= 0.001 * n and est <= n


def test_delay_quantiles_rank_error_within_one_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = duckdb_over(base).execute(f"""
        SELECT {floor_ts('received_at', 3_600_000_000)} AS h,
               list((epoch_us(received_at) - epoch_us(requested_at)) / 1e6)
        FROM timed_requests WHERE requested_at IS NOT NULL GROUP BY 1
    """).fetchall()
    delays = {h: sorted(v) for h, v in rows}
    got = requests.approx_delay_quantiles(spark, base).collect()
    assert len(got) == len(delays)
    for r in got:
        values = delays[r.hour_start]
        n = len(values)
        assert r.requests == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            below = sum(1 for v in values if v < q)
            at_most = sum(1 for v in values if v <= q)
            assert below - 0.01 * n <= p * n <= at_most + 0.01 * n
