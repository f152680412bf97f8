"""Physical plans of the batch jobs keep the shapes that scale."""

import re

import pytest

from zonepulse.plans.catalog import JOBS

PYTHON_ALLOWED = {"location_variants"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pair_products_and_no_stray_python(spark, data_dir, name):
    plan = _plan(JOBS[name][0](spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


PRUNED_READS = {
    "count_demand": ["location:string"],
    "message_batch_demand": ["value:binary", "timestamp:timestamp"],
    "latest_demand": ["location:string", "demand_count:bigint", "batch_id:bigint"],
    "file_batch_demand": ["file_name:string", "value:string"],
    "offset_gaps": ["topic:string", "partition:int", "offset:bigint"],
    "late_requests": ["request_id:bigint", "location:string", "requested_at:timestamp",
                      "received_at:timestamp"],
}


@pytest.mark.parametrize("name", sorted(PRUNED_READS))
def test_scans_read_only_the_columns_a_job_needs(spark, data_dir, name):
    plan = _plan(JOBS[name][0](spark, f"{data_dir}/sf0.001"))
    reads = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert reads == {",".join(PRUNED_READS[name])}


def test_counting_job_plans_partial_aggregation_before_its_only_shuffle(spark, data_dir):
    plan = _plan(JOBS["hourly_demand"][0](spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "PushedFilters: [IsNotNull(requested_at)]" in plan
    assert "ReadSchema: struct<location:string,requested_at:timestamp>" in plan
