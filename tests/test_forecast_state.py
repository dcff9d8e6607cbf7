"""The incremental multi-origin forecast state equals a brute-force build
of every origin's history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridpulse.operators import forecast as fc
from gridpulse.operators import series

SCHEMA = "seq long, household_id string, zone_id string, archetype string, ts timestamp, load_kw double"


def brute_history(hourly_days, first, last):
    """Every origin's history built explicitly: each hourly row is copied to
    every origin that includes its day, then summed per clock hour."""
    rows = hourly_days.filter(F.col("day") <= last).select(
        "zone_id", "hour", "load_kw",
        F.explode(F.sequence(F.greatest(F.col("day"), F.lit(first)), F.lit(last))).alias("origin_day"),
    )
    return (
        rows.groupBy("zone_id", "origin_day", F.col("hour").alias("ds"))
        .agg(F.sum("load_kw").alias("y"))
        .filter(F.col("y").isNotNull())
    )


def odd_readings(spark):
    """Three zones: one anchored at 00:30 (split hours), one with gaps and
    NULL loads, one starting late; repeated rows included."""
    rnd = random.Random(7)
    start = dt.datetime(2026, 6, 1)
    rows = []
    for d in range(9):
        for h in range(24):
            for hh in range(2):
                ts = start + dt.timedelta(days=d, hours=h, minutes=30 if (d == 0 and h == 0) else 0)
                rows.append(("za", f"a{hh}", ts, round(rnd.uniform(0, 5), 3)))
                if (d * 24 + h) % 7 != 0:
                    load = None if (d * 24 + h) % 11 == 0 else round(rnd.uniform(0, 9), 3)
                    rows.append(("zb", f"b{hh}", start + dt.timedelta(days=d, hours=h), load))
                if d >= 4:
                    rows.append(("zc", f"c{hh}", start + dt.timedelta(days=d, hours=h, minutes=15), round(rnd.uniform(1, 3), 3)))
    rows.append(("za", "a0", start + dt.timedelta(days=1, minutes=10), 2.5))  # lands in day 1's last hour
    rows.append(rows[10])  # a repeated reading
    data = [(i, hh, z, "family", ts, load) for i, (z, hh, ts, load) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def close(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_state_matches_brute_force(spark):
    hourly = series.hourly_by_day(odd_readings(spark)).cache()
    first, last = 1, 9
    state = fc.forecast_state(hourly, first, last)
    hist = brute_history(hourly, first, last).cache()

    want_gate = {(r.zone_id, r.origin_day): (r.points, r.last_hour) for r in
                 hist.groupBy("zone_id", "origin_day").agg(F.count("*").alias("points"), F.max("ds").alias("last_hour")).collect()}
    got_gate = {(r.zone_id, r.origin_day): (r.points, r.last_hour) for r in state.gate.collect()}
    assert got_gate == want_gate

    cells = hist.groupBy("zone_id", "origin_day", F.hour("ds").alias("hour"), (F.weekday("ds") >= 5).alias("w")).agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("sd")
    )
    want = {(r.zone_id, r.origin_day, r.hour, r.w): (r.n, r.mean, r.mean * 0.15 if r.n == 1 else r.sd) for r in cells.collect()}
    got = {(r.zone_id, r.origin_day, r.hour, r.is_weekend): (r.samples, r.mean, r.std) for r in state.cells.collect()}
    assert set(got) == set(want)
    for k, (n, mean, sd) in want.items():
        assert got[k][0] == n and close(got[k][1], mean) and close(got[k][2], sd), k

    w = Window.partitionBy("zone_id", "origin_day").orderBy(F.col("ds").desc())
    tail = hist.withColumn("p", F.row_number().over(w)).filter("p <= 24")
    want_tail = sorted((r.zone_id, r.origin_day, r.ds, round(r.y, 6)) for r in tail.collect())
    got_tail = sorted((r.zone_id, r.origin_day, r.ds, round(r.y, 6)) for r in state.tail.collect())
    assert got_tail == want_tail


def test_partitioning_does_not_change_results(spark):
    readings = odd_readings(spark)
    one = series.hourly_by_day(readings.repartition(1)).drop("first_ts")
    many = series.hourly_by_day(readings.repartition(7, "seq")).drop("first_ts")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    a = fc.forecast(fc.forecast_state(series.hourly_by_day(readings.repartition(1)), 5, 8))
    b = fc.forecast(fc.forecast_state(series.hourly_by_day(readings.repartition(5, "seq")), 5, 8))
    ra = sorted((r.zone_id, r.origin_day, r.step, r.yhat) for r in a.collect())
    rb = sorted((r.zone_id, r.origin_day, r.step, r.yhat) for r in b.collect())
    assert [x[:3] for x in ra] == [x[:3] for x in rb]
    assert all(abs(x[3] - y[3]) <= 1e-9 * max(1.0, abs(x[3])) for x, y in zip(ra, rb))
