"""Buckets, days and batch numbers do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from zonepulse.plans.catalog import JOBS

JOBS_WITH_TIME = ["hourly_demand", "daily_message_demand", "batch_demand",
                  "daily_store_snapshots", "arrival_delay_percentiles", "upsert_demand",
                  "report_batch_attribution"]


def _stable(df):
    cols = []
    for field in df.schema.fields:
        name = field.dataType.simpleString()
        if name == "timestamp":
            cols.append(F.unix_micros(field.name).alias(field.name))
        elif name == "date":
            cols.append(F.unix_date(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", JOBS_WITH_TIME)
def test_result_is_the_same_in_any_session_time_zone(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    utc = _stable(JOBS[name][0](spark, base))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = _stable(JOBS[name][0](spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
