"""Offset ranges against plain sets, for buckets of any size and deliveries in any order."""

import random

import pytest

from zonepulse.operators.offsets import RANGES_SCHEMA, offset_runs, unseen, with_offsets

RECORDS = "topic string, `partition` int, `offset` long, value string"


@pytest.mark.parametrize("bucket", [4, 1 << 16])
def test_ranges_remember_every_offset(spark, bucket):
    rng = random.Random(bucket)
    seen, known = spark.createDataFrame([], RANGES_SCHEMA), set()
    for _ in range(3):
        ids = {("t", rng.randrange(2), rng.randrange(-5, 60)) for _ in range(25)} | {("u", 0, 7)}
        batch = spark.createDataFrame([(*i, f"v{i[2]}") for i in sorted(ids)], RECORDS)
        new = unseen(batch, seen, bucket).collect()
        assert sorted(tuple(r)[:3] for r in new) == sorted(ids - known)
        assert all(r.value == f"v{r.offset}" for r in new)
        fresh = spark.createDataFrame(new, RECORDS)
        ranges = with_offsets(seen, fresh, bucket).collect()
        known |= ids
        covered = [(r.topic, r.partition, o) for r in ranges for o in range(r.first, r.last + 1)]
        assert sorted(covered) == sorted(known)
        starts = [i for i in known if (*i[:2], i[2] - 1) not in known]
        assert len(ranges) == len(starts)
        seen = spark.createDataFrame(ranges, RANGES_SCHEMA)


def test_runs_stand_for_their_offsets(spark):
    offsets = [*range(-3, 9), 11, 12, 20]
    rows = [(topic, 0, o, None) for topic in ("t", None) for o in offsets]
    records = spark.createDataFrame(rows, RECORDS)
    runs = offset_runs(records, 8)
    assert sorted((r.offset, r.last) for r in runs.where("topic = 't'").collect()) == [
        (-3, -1), (0, 7), (8, 8), (11, 12), (20, 20)]
    seen = spark.createDataFrame([("t", 0, -9, -4), ("t", 0, 13, 15)], RANGES_SCHEMA)
    by_run, singly = (sorted(map(repr, with_offsets(seen, x, 8).collect())) for x in (runs, records))
    assert by_run == singly
    ranges = with_offsets(seen, runs, 8).where("topic = 't'").collect()
    assert sorted((r.first, r.last) for r in ranges) == [(-9, 8), (11, 15), (20, 20)]
