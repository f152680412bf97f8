"""Every job with reference SQL agrees with DuckDB over the same tables."""

import pytest

from tests.compare import diff, duckdb_over
from zonepulse.plans import streams
from zonepulse.plans.catalog import JOBS

EXACT = sorted(name for name, (_, sql) in JOBS.items() if sql is not None)
STREAMS = ["lines_to_console", "lines_to_store", "messages_to_store", "messages_to_console",
           "read_topic", "read_lines", "running_demand_stream", "distinct_record_demand_stream",
           "window_corrections", "lines_to_topic", "archive_topic", "dashboard_feed"]


def _check(spark, base, fn, sql):
    df = fn(spark, base)
    con = duckdb_over(base)
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    problem = diff(df.collect(), res.fetchall())
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_batch_job_matches_reference_sql(spark, data_dir, folder, name):
    fn, sql = JOBS[name]
    _check(spark, f"{data_dir}/{folder}", fn, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STREAMS)
def test_stream_replay_matches_reference_sql(spark, data_dir, folder, name):
    _check(spark, f"{data_dir}/{folder}", getattr(streams, name),
           getattr(streams, name.upper() + "_SQL"))
