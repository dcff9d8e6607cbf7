"""Forecast, backtest and stress on small series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import backtest as bt
from gridpulse.operators import forecast as fc
from gridpulse.operators import series, stress

START = dt.datetime(2026, 6, 1)  # a Monday
SCHEMA = "seq long, household_id string, zone_id string, archetype string, ts timestamp, load_kw double"


def readings_from_levels(spark, levels, zone="z1", hours=None):
    """One reading per hour; load constant within each day."""
    rows = []
    for d, level in enumerate(levels):
        for h in hours or range(24):
            ts = START + dt.timedelta(days=d, hours=h)
            rows.append((len(rows), "h1", zone, "family", ts, float(level)))
    return spark.createDataFrame(rows, SCHEMA)


def run_forecast(spark, readings, origin, periods=24):
    state = fc.forecast_state(series.hourly_by_day(readings), origin, origin)
    return {r.step: r for r in fc.forecast(state, periods, with_parts=True).collect()}


@pytest.mark.parametrize(
    "levels, mu, sigma, a, v, yhat, bounds",
    [
        ([10], 10, 1.5, 1.0, 0.0, [10, 10, 10, 10], (8.08, 11.92)),
        ([10, 10, 16], 12, 3.464102, 1.333333, 0.0, [16, 14, 13, 12.280616], (11.565950, 20.434050)),
        ([1, 1, 1, 1, 96], 20, 42.485292, 3.0, 0.0, [60, 40, 30, 22.806155], (5.618827, 114.381173)),
        ([10, 10, 1], 7, 5.196152, 0.4, 0.0, [2.8, 4.9, 5.95, 6.705354], (0.0, 9.451075)),
        ([0], 0, 0, 1.0, 0.1, [0, 0, 0, 0], (0.0, 0.0)),
    ],
    ids=["flat", "step", "high", "low", "zero"],
)
def test_known_forecasts(spark, levels, mu, sigma, a, v, yhat, bounds):
    steps = run_forecast(spark, readings_from_levels(spark, levels), origin=len(levels))
    s0 = steps[0]
    assert s0.mu == pytest.approx(mu, abs=1e-5)
    assert s0.sigma == pytest.approx(sigma, abs=1e-5)
    assert s0.a == pytest.approx(a, abs=1e-5)
    assert s0.v == pytest.approx(v, abs=1e-9)
    assert [steps[i].yhat for i in (0, 6, 12, 23)] == pytest.approx(yhat, abs=1e-5)
    assert (s0.yhat_lower, s0.yhat_upper) == pytest.approx(bounds, abs=1e-5)
    for r in steps.values():
        assert 0 <= r.yhat_lower <= r.yhat <= r.yhat_upper


def test_method_labels_and_short_history(spark):
    low = run_forecast(spark, readings_from_levels(spark, [10]), 1)
    assert low[0].method == "seasonal_trend_low_data"
    full = run_forecast(spark, readings_from_levels(spark, [10, 10, 16]), 3)
    assert full[0].method == "seasonal_trend"
    short = readings_from_levels(spark, [10], hours=range(23))
    assert run_forecast(spark, short, 1) == {}


def test_unseen_hours_use_the_overall_mean(spark):
    rows = []
    for d in range(2):
        for h in range(12):
            rows.append((len(rows), "h1", "z1", "family", START + dt.timedelta(days=d, hours=h), float(h + 1)))
    steps = run_forecast(spark, spark.createDataFrame(rows, SCHEMA), origin=2)
    assert steps[0].ds == START + dt.timedelta(days=1, hours=12)
    assert [steps[i].yhat for i in range(12)] == pytest.approx([6.5] * 12)


def test_day_boundaries_follow_an_off_hour_anchor(spark):
    rows = [
        (0, "h1", "z1", None, START + dt.timedelta(minutes=30), 1.0),
        (1, "h1", "z1", None, START + dt.timedelta(days=1, minutes=10), 1.0),
        (2, "h1", "z1", None, START + dt.timedelta(days=1, minutes=40), 1.0),
    ]
    out = {r.seq: r for r in series.day_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out[1].hours_elapsed, out[1].day) == (23, 1)
    assert out[2].day == 2
    # The 00:00 clock hour of the second day holds rows of two zone days.
    through_1 = series.load_through_day(spark.createDataFrame(rows, SCHEMA), 1).collect()
    by_hour = {r.hour: r.load_kw for r in through_1}
    assert by_hour[START + dt.timedelta(days=1)] == 1.0


def test_backtest_pools_hours_over_folds(spark):
    readings = readings_from_levels(spark, [10, 10, 10, 20])
    first, last = bt.fold_origins(current_day=4, test_days=3)
    assert (first, last) == (2, 3)
    state = fc.forecast_state(series.hourly_by_day(readings), first, last + 1)
    errors = bt.forecast_errors(state, first, last)
    daily = {r.origin_day: r for r in bt.backtest_daily(errors).collect()}
    assert (daily[2].mape, daily[2].rmse) == (0.0, 0.0)
    assert (daily[3].mape, daily[3].rmse) == (50.0, 10.0)
    zones = spark.createDataFrame([("z1", "Zone", 100.0, None)], "zone_id string, zone_name string, capacity_kw double, household_count int")
    overall = bt.backtest_overall(zones, errors).collect()[0]
    assert (overall.days, overall.mape, overall.rmse) == (2, 25.0, 7.071)
    assert [d.origin_day for d in overall.daily] == [2, 3]


def _hourly(spark, loads):
    rows = [("z1", 1, START + dt.timedelta(hours=h), float(loads.get(h, 10.0))) for h in range(24)]
    return spark.createDataFrame(rows, "zone_id string, day int, hour timestamp, load_kw double")


@pytest.mark.parametrize(
    "loads, capacity, expected",
    [
        ({12: 34}, 40, None),
        ({8: 35}, 40, (8, 8, 1, 35.0, -12.5, "moderate")),
        ({8: 35, 12: 34, 19: 40}, 40, (8, 19, 2, 40.0, 0.0, "moderate")),
        ({19: 44}, 40, (19, 19, 1, 44.0, 10.0, "critical")),
    ],
)
def test_stress_cases(spark, loads, capacity, expected):
    cap = spark.createDataFrame([("z1", float(capacity))], "zone_id string, capacity_kw double")
    out = stress.observed_stress(_hourly(spark, loads), cap).collect()
    if expected is None:
        assert out == []
        return
    r = out[0]
    got = (r.window_start.hour, r.window_end.hour, r.hours_stressed, r.predicted_peak_kw, r.overage_pct, r.severity)
    assert got == expected


def test_double_threshold_counts_30_6_as_stressed(spark):
    cap = spark.createDataFrame([("z1", 36.0)], "zone_id string, capacity_kw double")
    out = stress.observed_stress(_hourly(spark, {18: 30.6}), cap).collect()
    assert len(out) == 1 and out[0].hours_stressed == 1


def test_forecast_stress_on_the_step_series(spark):
    readings = readings_from_levels(spark, [10, 10, 16])
    rows = fc.forecast(fc.forecast_state(series.hourly_by_day(readings), 3, 3))
    for capacity, expected in ((15.0, (0, 14, 15, 16.0, 6.7, "critical")), (20.0, None)):
        cap = spark.createDataFrame([("z1", capacity)], "zone_id string, capacity_kw double")
        out = stress.forecast_stress(rows, cap).collect()
        if expected is None:
            assert out == []
        else:
            r = out[0]
            got = (r.window_start.hour, r.window_end.hour, r.hours_stressed, round(r.predicted_peak_kw, 6), r.overage_pct, r.severity)
            assert got == expected


def test_data_after_the_origin_never_changes_the_forecast(spark):
    base = readings_from_levels(spark, [10, 12, 11, 13])
    extra = readings_from_levels(spark, [10, 12, 11, 13, 50, 70]).filter(F.col("ts") >= START + dt.timedelta(days=4))
    a = run_forecast(spark, base, 3)
    b = run_forecast(spark, base.unionByName(extra), 3)
    assert [a[i].yhat for i in range(24)] == pytest.approx([b[i].yhat for i in range(24)])


def test_zones_do_not_affect_each_other(spark):
    z1 = readings_from_levels(spark, [10, 12, 11], zone="z1")
    z2 = readings_from_levels(spark, [50, 5, 70], zone="z2")
    alone = run_forecast(spark, z1, 3)
    state = fc.forecast_state(series.hourly_by_day(z1.unionByName(z2)), 3, 3)
    both = {r.step: r for r in fc.forecast(state).filter("zone_id = 'z1'").collect()}
    assert [alone[i].yhat for i in range(24)] == pytest.approx([both[i].yhat for i in range(24)])
