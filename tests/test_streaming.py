"""The streaming hourly ledger: late rows and compaction."""

from __future__ import annotations

import datetime as dt

from gridpulse.session import new_run_dir
from gridpulse.sources.store import path_exists
from gridpulse.streaming.hourly import HourlyLoadStream


def test_compaction_keeps_totals(spark):
    state = new_run_dir(spark, "compaction") + "/state"
    job = HourlyLoadStream(spark, state, delay_hours=2, compact_every=2)
    start = dt.datetime(2026, 6, 1)
    schema = "zone_id string, ts timestamp, load_kw double"
    batches = [
        [("z1", start + dt.timedelta(hours=h), 1.0) for h in range(5)],
        [("z1", start + dt.timedelta(hours=h), 2.0) for h in range(3, 9)],
        [("z1", start + dt.timedelta(hours=1), 0.5)],  # late row
        [("z2", start + dt.timedelta(hours=12), None)],
    ]
    for epoch, rows in enumerate(batches):
        job.process_batch(spark.createDataFrame(rows, schema), epoch)
    got = {(r.zone_id, r.hour.hour): r.load_kw for r in job.current_hourly_load().collect()}
    assert got[("z1", 1)] == 1.5 and got[("z1", 4)] == 3.0 and got[("z1", 8)] == 2.0
    assert got[("z2", 12)] is None
    assert job._compacted_through() == 2


def test_open_days_wait_and_late_rows_are_kept(spark):
    zones = spark.createDataFrame([("z1", 10.0)], "zone_id string, capacity_kw double")
    state = new_run_dir(spark, "open_days") + "/state"
    job = HourlyLoadStream(spark, state, delay_hours=2, zones=zones)
    at = lambda day, hour: dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)
    batches = [
        [(1, "z1", at(2, h), 20.0) for h in range(12)],
        [(2, "z1", at(2, 3), 5.0)],  # late for its hour, while its day is open
        [(3, "z1", at(3, 4), 1.0)],  # closes the day
        [(4, "z1", at(2, 15), 30.0)],  # late for a closed day
    ]
    days = []
    for epoch, rows in enumerate(batches):
        job.process_batch(spark.createDataFrame(rows, "seq long, zone_id string, ts timestamp, load_kw double"), epoch)
        emitted = spark.read.parquet(state + "/stress").collect() if path_exists(spark, state + "/stress") else []
        days.append([(r.version, r.date.day, r.hours_stressed) for r in sorted(emitted, key=lambda r: r.version)])
    assert days == [[], [], [(2, 2, 12)], [(2, 2, 12), (3, 2, 13)]]
    late = spark.read.parquet(state + "/late").orderBy("seq").collect()
    assert [(r.seq, r.load_kw) for r in late] == [(2, 5.0), (4, 30.0)]
    assert [tuple(r) for r in job.emitted_stress().select(*job.current_daily_stress().columns).collect()] == [tuple(r) for r in job.current_daily_stress().collect()]
