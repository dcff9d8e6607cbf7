"""The lasting hourly table against recounting all readings."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from gridpulse.operators.series import hourly_by_day
from gridpulse.plans import jobs
from gridpulse.sources.hourly_store import HourlyStore

SCHEMA = "zone_id string, ts timestamp, load_kw double, loaded_at timestamp"
COLUMNS = ["zone_id", "day", "hour", "load_kw", "first_ts"]


def rows(df):
    return sorted(map(str, df.collect()))


def test_table_equals_a_recount_after_every_load(spark, tmp_path):
    draw, start = random.Random(2), dt.datetime(2026, 3, 5)
    at = lambda h, minute=0: start + dt.timedelta(hours=h, minutes=minute)
    loads = [[(z, at(h, m), round(draw.random(), 4), at(24 * d + 30)) for z, m in (("a", 0), ("b", 30)) for h in range(24 * d, 24 * d + 24)] for d in range(3)]
    # A repeated reading, a missing load, a new zone, and one before all others that moves its zone's days.
    loads.append([loads[0][3][:3] + (at(200),), ("a", at(5), None, at(200)), ("c", at(9), None, at(200)), ("b", at(-7, 15), 1.0, at(200))])
    store, so_far = HourlyStore(spark, str(tmp_path / "hourly")), []
    assert store.hourly_by_day().count() == 0
    for load in loads:
        so_far += load
        readings = spark.createDataFrame(so_far, SCHEMA)
        store.refresh(readings)
        assert rows(store.hourly_by_day().select(COLUMNS)) == rows(hourly_by_day(readings).select(COLUMNS))
    before = store.taken()
    store.refresh(readings)
    assert store.taken() == before and len(before) == 4
    for day in (1, 2, 9):
        assert rows(store.hourly_by_day(day).select(COLUMNS)) == rows(hourly_by_day(readings).where(F.col("day") == day).select(COLUMNS))


def test_forecasts_read_the_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    jobs.hourly_store_refresh(spark, small_dir, store=store)
    assert rows(jobs.load_for_day(spark, small_dir, store=store)) == rows(jobs.load_for_day(spark, small_dir))
    kept = jobs.forecast(spark, small_dir, store=store)
    assert rows(kept) == rows(jobs.forecast(spark, small_dir))
    # Without any table of readings the forecast is still there.
    assert rows(jobs.forecast(spark, str(tmp_path), store=store)) == rows(kept)
