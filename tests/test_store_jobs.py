"""Jobs that keep the demand table whole, small and loaded by day."""

import datetime as dt
import random

import pytest

from zonepulse.operators import store
from zonepulse.plans import store as jobs
from zonepulse.sources.tables import SCHEMAS


def test_repaired_table_lacks_nothing_and_keeps_its_rows(spark, data_dir, scratch):
    base, table = f"{data_dir}/sf0.001", f"{scratch}/table"
    before = spark.read.parquet(f"{base}/demand_store.parquet")
    before.write.parquet(table)
    added = jobs.repair_demand_store(spark, base, table).count()
    after = spark.read.schema(SCHEMAS["demand_store"]).parquet(table)
    assert added > 0 and after.count() == before.count() + added
    assert before.exceptAll(after).count() == 0
    assert jobs.repair_demand_store(spark, base, table).count() == 0


def test_compacting_twice_changes_nothing_more(spark, data_dir):
    history = spark.read.parquet(f"{data_dir}/odd/demand_store.parquet")
    once = store.compacted(history, 1000)

    def rows(table):
        return sorted(map(repr, table.collect()))

    assert once.count() < history.count()
    assert rows(store.compacted(once, 1000)) == rows(once)
    assert rows(store.latest_demand(once)) == rows(store.latest_demand(history))


def batches(spark, rows):
    return spark.createDataFrame([(*r, dt.datetime(2026, 3, 9)) for r in rows], SCHEMAS["demand_store"])


@pytest.mark.parametrize("days", [None, ["2026-03-03"]])
def test_reloading_a_day_replaces_that_day_only(spark, scratch, days):
    first = [("pier", 2, 0), ("pier", 5, 7), ("pier", 5, 3), ("pier", 5, 3), (None, 1, 8640)]
    batches(spark, first).write.parquet(f"{scratch}/a/demand_store.parquet")
    loaded = jobs.demand_warehouse(spark, f"{scratch}/a", f"{scratch}/table").collect()
    day = dt.date(2026, 3, 2)
    assert sorted(map(tuple, loaded), key=repr) == [
        (day, "pier", 12, 3, 5, 3), (dt.date(2026, 3, 3), None, 1, 1, 1, 8640)]
    second = [(None, 4, 8641)] + ([("pier", 9, 1)] if days else [])
    batches(spark, second).write.parquet(f"{scratch}/b/demand_store.parquet")
    again = jobs.demand_warehouse(spark, f"{scratch}/b", f"{scratch}/table", days).collect()
    assert sorted(map(tuple, again), key=repr) == [
        (day, "pier", 12, 3, 5, 3), (dt.date(2026, 3, 3), None, 4, 1, 4, 8641)]


@pytest.mark.parametrize("span_seconds", [1, 7, 600])
def test_request_sees_the_newest_batch_written_before_it(spark, span_seconds):
    rng, start = random.Random(2), dt.datetime(2026, 3, 2)
    places = ["pier", "", None, "quiet"]
    # Batches can be written out of order, and at the very moment of a request.
    history = [(rng.choice(places[:3]), n, n, start + dt.timedelta(seconds=n + rng.randrange(9)))
               for n in range(40)]
    asked = [(n, rng.choice(places), None, start + dt.timedelta(seconds=rng.randrange(-5, 60)))
             for n in range(80)]
    expected = {}
    for number, place, _, came in asked:
        shown = max((r for r in history if r[0] == place and r[3] <= came), key=lambda r: r[2],
                    default=(None,) * 4)
        expected[number] = (place, came, *shown[1:])
    found = store.shown_at_arrival(
        spark.createDataFrame(asked + asked[:9], SCHEMAS["timed_requests"]),
        spark.createDataFrame(history + history[:9], SCHEMAS["demand_store"]),
        span_seconds * 1_000_000).collect()
    assert len(found) == len(asked) and {r[0]: tuple(r)[1:] for r in found} == expected


def test_cells_of_both_encodings_come_back_and_others_are_set_aside(spark, scratch):
    values = [b"7", b"1234", b"\0\0\0\x07", b"\xff\xff\xff\xfe", b"0001", b"12a", b"", None,
              b"99999999999999999999", b"-123", b"12345\n"]
    cells = [(b"pier", value, n) for n, value in enumerate(values)] + [(b"", b"7", 50), (None, b"7", 51)]
    table = spark.createDataFrame(cells, "row_key binary, value binary, version long")
    rows = {r.batch_id: (r.demand_count, r.encoding, r.doubtful)
            for r in jobs.import_cells(table, scratch).collect()}
    assert rows == {0: (7, "text", False), 1: (1234, "text", True), 2: (7, "int32", False),
                    3: (-2, "int32", False), 4: (1, "text", True),
                    9: (int.from_bytes(b"-123", "big"), "int32", False)}
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert sorted(r.version for r in rejects.collect()) == [5, 6, 7, 8, 10, 50, 51]
    keyed = spark.read.schema(SCHEMAS["demand_store"]).parquet(f"{scratch}/demand_store")
    assert store.latest_demand(keyed).first().batch_id == 9
