"""Scenario multipliers on a small hand-built case."""

from __future__ import annotations

import datetime as dt

import pytest

from gridpulse.operators import scenarios, series

SCHEMA = "seq long, household_id string, zone_id string, archetype string, ts timestamp, load_kw double"


def test_single_day_taper(spark):
    start = dt.datetime(2026, 6, 1)
    rows = [(h, "h1", "zone_0", "family", start + dt.timedelta(days=18, hours=h), 10.0) for h in range(24)]
    rows.append((99, "h1", "zone_0", "family", start, 10.0))  # anchors the zone at day 1 00:00
    hourly = series.hourly_by_day(spark.createDataFrame(rows, SCHEMA)).drop("first_ts")
    plan = spark.createDataFrame([("zone_0", start + dt.timedelta(days=18, hours=18), 1, 3, 1.7, "evening")], scenarios.SCENARIO_SCHEMA)
    out = {r.hour.hour: r for r in scenarios.scenario_overlay(hourly, plan).filter("day = 19").collect()}
    assert [out[h].multiplier for h in (18, 19, 20, 21)] == pytest.approx([1.49, 1.63, 1.63, 1.0])
    assert out[19].overlay_load_kw == pytest.approx(16.3)


def test_overlaps_take_the_largest(spark):
    at = lambda day, hour: dt.datetime(2026, 6, day, hour)
    plan = spark.createDataFrame(
        [("z", at(1, 10), 2, 2, 2.0, "a"), ("z", at(2, 11), 1, 1, 1.2, "b"), ("z", at(1, 0), 1, 0, 9.0, "empty")],
        scenarios.SCENARIO_SCHEMA,
    )
    cells = {(r.hour.day, r.hour.hour): r.multiplier for r in scenarios.scenario_multipliers(plan).collect()}
    assert set(cells) == {(1, 10), (1, 11), (2, 10), (2, 11)}
    assert all(m >= 1.0 for m in cells.values())
