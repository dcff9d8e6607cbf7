"""Edge cases of single operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.numeric import exact_avg, exact_sum
from gridpulse.operators.scenarios import scenario_overlay, scenarios_from_events
from gridpulse.operators.series import hourly_by_day
from gridpulse.plans import jobs


def test_scenario_runs_across_midnight(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    events = spark.createDataFrame([("e", "z", at(3, 21), at(4, 2), 12.0, 10.0)], "event_id string, zone_id string, window_start timestamp, window_end timestamp, predicted_peak_kw double, capacity_kw double")
    # A zone first read at 06:00 changes its day then, and not at midnight.
    readings = spark.createDataFrame(
        [("z", at(2, 6) + dt.timedelta(hours=h), 1.0) for h in range(96)], "zone_id string, ts timestamp, load_kw double"
    )
    for anchor in (at(2, 0), at(2, 6)):
        hourly = hourly_by_day(readings.filter(F.col("ts") >= F.lit(anchor))).drop("first_ts")
        raised = scenario_overlay(hourly, scenarios_from_events(events)).filter("multiplier > 1").collect()
        assert sorted(r.hour for r in raised) == [at(3, 21), at(3, 22), at(3, 23), at(4, 0), at(4, 1), at(4, 2)]


def test_fine_and_unusable_loads(spark):
    rows = [("z", 0.1234567891), ("z", 1e-9), ("z", float("nan")), ("z", None), ("z", 2.0), ("y", float("inf")), ("x", None)]
    frame = spark.createDataFrame(rows, "zone_id string, load_kw double").repartition(4)
    found = {r[0]: r[1:] for r in frame.groupBy("zone_id").agg(exact_sum("load_kw"), exact_avg("load_kw")).collect()}
    assert found == {"z": (pytest.approx(2.1234567901, abs=1e-14), pytest.approx(2.1234567901 / 3, abs=1e-14)), "y": (None, None), "x": (None, None)}


def test_backtest_without_origins(spark, small_dir):
    assert jobs.backtest_folds(spark, small_dir, current_day=2).isEmpty()
    overall = jobs.backtest_overall(spark, small_dir, current_day=2)
    assert overall.where("days != 0 OR mape IS NOT NULL").isEmpty() and not overall.isEmpty()
