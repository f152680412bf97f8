"""Hourly comparisons against plain loops over all hours, gaps included."""

import datetime as dt
import random
from collections import Counter

import pytest

from zonepulse.operators.trends import (
    dashboard_rows,
    demand_surges,
    forecast_training_set,
    naive_forecast_errors,
    period_counts,
)

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def requests(spark):
    """Three days with quiet hours, a burst, a NULL location and a request without a time."""
    rng = random.Random(4)
    rows = [("pier", START + dt.timedelta(hours=rng.randrange(72), seconds=rng.randrange(3600)))
            for _ in range(150)]
    rows += [("mill", START + dt.timedelta(hours=h)) for h in (3, 30, 30, 30, 30, 30, 54, 54)]
    rows += [(None, START + dt.timedelta(hours=71, minutes=59))] * 6 + [("mill", None)]
    return spark.createDataFrame(rows, "location string, at timestamp"), rows


def counts(rows):
    return Counter((place, int((at - START).total_seconds() // 3600)) for place, at in rows if at)


def test_surges(requests):
    table, rows = requests
    hourly, expected = counts(rows), {}
    first = min(h for _, h in hourly)
    for (place, hour), number in hourly.items():
        usual = sum(hourly[place, h] for h in range(hour - 24, hour)) / 24
        if number >= 5 and number >= 2 * usual and hour >= first + 24:
            expected[place, hour] = (number, usual)
    found = {(r.location, int((r.hour_start - START).total_seconds() // 3600)):
             (r.demand_count, r.usual) for r in demand_surges(table, "at").collect()}
    assert found == expected and {("mill", 30), (None, 71)} <= set(found)


def test_forecast_errors(requests):
    table, rows = requests
    hourly = counts(rows)
    tested = range(min(h for _, h in hourly) + 24, max(h for _, h in hourly) + 1)
    rows = naive_forecast_errors(table, "at").collect()
    assert len(rows) == 3
    for r in rows:
        place = r.location
        assert (r.hours, r.demand_count) == (len(tested), sum(hourly[place, h] for h in tested))
        for shift, error in ((1, r.last_hour_error), (24, r.last_day_error)):
            assert error == pytest.approx(
                sum(abs(hourly[place, h] - hourly[place, h - shift]) for h in tested) / len(tested))


def test_less_than_a_day_has_no_tested_hours(spark):
    table = spark.createDataFrame([("pier", START), ("pier", START + dt.timedelta(hours=23))],
                                  "location string, at timestamp")
    assert [tuple(r) for r in naive_forecast_errors(table, "at").collect()] == [("pier", 0, 0, None, None)]
    assert demand_surges(table, "at", 1, 0).count() == 0
    assert naive_forecast_errors(table.where("false"), "at").count() == 0


def test_training_set_knows_only_what_had_arrived(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(300):
        asked = START + dt.timedelta(minutes=rng.randrange(60 * 24 * 3))
        delay = rng.choice([-90, 0, 1, 30, 60, 400, 3000])  # a device clock can run ahead
        rows.append((rng.choice(["pier", "mill", "", None]), asked, asked + dt.timedelta(minutes=delay)))
    rows.append(("pier", None, START))
    table = spark.createDataFrame(rows, "location string, requested_at timestamp, received_at timestamp")
    timed = [(place, int((asked - START).total_seconds() // 3600), came) for place, asked, came in rows if asked]
    expected = {}
    for hour in range(min(h for _, h, _ in timed) + 24, max(h for _, h, _ in timed) + 1):
        begin = START + dt.timedelta(hours=hour)
        known = Counter((place, hour - h) for place, h, came in timed if came < begin and 0 < hour - h <= 24)
        everywhere = sum(n for (_, ago), n in known.items() if ago == 1)
        for place in ("pier", "mill", "", None):
            now = sum((p, h) == (place, hour) for p, h, _ in timed)
            total = sum(known[place, ago] for ago in range(1, 25))
            if now or total:
                expected[begin, place] = (now, known[place, 1], known[place, 24], total, everywhere)
    found = forecast_training_set(table).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert forecast_training_set(table.where("false")).count() == 0


def test_dashboard_tells_the_null_location_from_all_locations(spark):
    late = START + dt.timedelta(hours=1, seconds=59)
    table = spark.createDataFrame([("pier", START), (None, START), (None, late)],
                                  "location string, at timestamp")
    parts = period_counts(table.limit(1), "at").union(period_counts(table.offset(1), "at"))
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in dashboard_rows(parts).collect()}
    hour = START + dt.timedelta(hours=1)
    expected = {("day", START, False, None): (2, 1), ("day", START, False, "pier"): (1, 1),
                ("day", START, True, None): (3, 2)}
    for name in ("minute", "hour"):
        expected |= {(name, START, False, None): (1, 1), (name, START, False, "pier"): (1, 1),
                     (name, START, True, None): (2, 2), (name, hour, False, None): (1, 1),
                     (name, hour, True, None): (1, 1)}
    assert rows == expected
