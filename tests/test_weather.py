"""Forecasts from the temperature: errors, and what they may depend on."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.operators.weather import hourly_weather, weather_forecast
from gridpulse.plans import jobs

SCHEMA = "household_id string, zone_id string, ts timestamp, load_kw double, temperature_c double"
START = dt.datetime(2026, 6, 1)


def test_error_is_below_the_seasonal_forecast(spark, sf_dir):
    rows = jobs.weather_forecast(spark, sf_dir).cache()
    assert rows.where("weather_kw IS NULL OR weather_kw < 0 OR isnan(weather_kw)").isEmpty()
    assert rows.count() == rows.select("zone_id", "day", "ds").distinct().count()
    off = lambda c: F.sum(F.abs(F.col("actual_kw") - F.col(c)))
    weather, seasonal = rows.agg(off("weather_kw"), off("seasonal_kw")).first()
    assert weather < 0.9 * seasonal


def plain_forecast(rows, anchors, origin, zone, ds):
    """The expected load of one hour by a fit in numpy."""
    degrees = lambda t: np.array([max(0, t - 24), max(0, 12 - t)])
    cell = lambda hour: (hour.hour, hour.weekday() >= 5)
    hours = defaultdict(list)
    for _, own, ts, load, temperature in rows:
        hours[own, ts.replace(minute=0)].append((ts, load, temperature))
    systems, cells = {}, defaultdict(list)
    for (own, hour), found in hours.items():
        last = max((ts - anchors[own]) // dt.timedelta(hours=24) + 1 for ts, _, _ in found)
        loads = [load for _, load, _ in found if load is not None and load < 500]
        temperatures = [t for _, _, t in found if t is not None]
        if last <= origin and loads:
            cells[own, cell(hour)].append((sum(loads), np.mean(temperatures) if temperatures else None))
    for (own, _), found in cells.items():
        both = [(y, degrees(t)) for y, t in found if t is not None]
        matrix, right = systems.setdefault(own, (np.zeros((2, 2)), np.zeros(2)))
        if both:
            level, middle = np.mean([y for y, _ in both]), np.mean([x for _, x in both], axis=0)
            for y, x in both:
                matrix += np.outer(x - middle, x - middle)
                right += (x - middle) * (y / level - 1)
    shared = np.linalg.solve(sum(m for m, _ in systems.values()) + np.eye(2), sum(r for _, r in systems.values()))
    matrix, right = systems[zone]
    slopes = np.linalg.solve(matrix + 300 * np.eye(2), right + 300 * shared)
    found = cells[zone, cell(ds)]
    temperatures = [t for _, _, t in hours.get((zone, ds), []) if t is not None]
    middle = [degrees(t) for _, t in found if t is not None]
    effect = slopes @ (degrees(np.mean(temperatures)) - np.mean(middle, axis=0)) if temperatures and middle else 0
    return max(0, np.mean([y for y, _ in found]) * (1 + effect))


@pytest.fixture
def made_up():
    """Two zones, one first read at 05:30, with a hot spell, a fault and gaps."""
    draw, rows = random.Random(3), []
    for zone, minute, first in (("a", 0, 0), ("b", 30, 5)):
        for h in range(first, 14 * 24):
            ts = START + dt.timedelta(hours=h, minutes=minute)
            warm = float(16 + 8 * np.sin(h / 4) + (9 if h > 240 else 0) - (12 if h < 60 else 0))
            for meter in range(3):
                load = round(1 + (h % 24) / 12 + 0.1 * max(0, warm - 24) + draw.random() / 4, 3)
                temperature = None if zone == "b" and h % 7 == 0 else round(warm, 1)
                rows.append((f"{zone}{meter}", zone, ts, None if h % 50 == 3 else 700.0 if h == 100 else load, temperature))
    return rows


def test_forecast_matches_a_plain_fit(spark, made_up):
    anchors = {z: min(r[2] for r in made_up if r[1] == z) for z in "ab"}
    found = weather_forecast(hourly_weather(spark.createDataFrame(made_up, SCHEMA).repartition(5)), 11, 13).collect()
    assert len(found) == 2 * 3 * 24
    for r in found:
        assert r.weather_kw == pytest.approx(plain_forecast(made_up, anchors, r.day - 1, r.zone_id, r.ds), rel=1e-9)


def test_later_loads_change_nothing(spark, made_up):
    anchors = {z: min(r[2] for r in made_up if r[1] == z) for z in "ab"}
    changed = [(m, z, ts, load * 9 if load and ts >= anchors[z] + dt.timedelta(days=11) else load, t) for m, z, ts, load, t in made_up]
    expected = [
        {(r.zone_id, r.ds): r.weather_kw for r in weather_forecast(hourly_weather(spark.createDataFrame(rows, SCHEMA)), 12, 12).collect()}
        for rows in (made_up, changed)
    ]
    assert expected[0] == pytest.approx(expected[1], rel=1e-12)


def test_no_temperatures_and_no_readings(spark, made_up):
    frame = spark.createDataFrame(made_up, SCHEMA)
    assert weather_forecast(hourly_weather(frame.limit(0)), 8, 9).count() == 0
    cold = weather_forecast(hourly_weather(frame.withColumn("temperature_c", F.lit(None).cast("double"))), 8, 9)
    assert cold.where("temperature_c IS NULL AND weather_kw > 0").count() == 2 * 2 * 24
