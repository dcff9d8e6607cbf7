"""Jobs that append to a store: a second run on it adds nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import jobs
from gridpulse.sources.store import ReadingStore
from gridpulse.sources.tables import Tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_assessment_twice_on_one_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = rows(jobs.daily_assessment(spark, small_dir, store=store))
    events = rows(spark.read.parquet(f"{store}/stress_events"))
    recs = spark.read.parquet(f"{store}/recommendations")
    assert events and recs.count() == recs.select("rec_id").distinct().count() > 0
    assert recs.where("created_at IS NULL").isEmpty()
    stored = rows(recs)

    assert rows(jobs.daily_assessment(spark, small_dir, store=store)) == first
    assert rows(spark.read.parquet(f"{store}/stress_events")) == events
    assert rows(spark.read.parquet(f"{store}/recommendations")) == stored
    assert jobs.stress_events_append(spark, small_dir, store=store).isEmpty()
    listed = jobs.latest_events(spark, small_dir, n=100_000, store=store).count()
    assert listed == jobs.latest_events(spark, small_dir, n=100_000).count() + len(events)


def test_uploads_twice_on_one_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    assert not jobs.readings_append(spark, small_dir, store=store).isEmpty()
    appended = spark.read.parquet(f"{store}/meter_readings")
    least, n, distinct = appended.agg(F.min("seq"), F.count("*"), F.count_distinct("seq")).first()
    assert n == distinct and least == Tables(spark, small_dir).meter_readings.agg(F.max("seq")).first()[0] + 1
    assert jobs.readings_append(spark, small_dir, store=store).isEmpty()


def test_operations_twice_on_one_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.daily_operations(spark, small_dir, first_day=20, store=store).collect()
    tables = ("stress_events", "recommendations")
    stored = {name: rows(spark.read.parquet(f"{store}/{name}")) for name in tables}
    keys = [(r.zone_id, r.day, r.position) for r in first]
    assert len(set(keys)) == len(keys) == len(stored["recommendations"]) > 0
    # Every stressed zone and day has one row for the operator, and households by their rank.
    utility = {(r.zone_id, r.day) for r in first if r.position == 0}
    assert utility == {(r.zone_id, r.day) for r in first} and len(utility) == len(stored["stress_events"])
    ranked = {(r.zone_id, r["rank"], r.household_id) for r in jobs.top_contributors(spark, small_dir, day=28).collect()}
    assert {(r.zone_id, r.position, r.household_id) for r in first if r.day == 28 and r.position} <= ranked
    assert all((r.recipient is None) == (not r.deliverable) == (r.reason is not None) for r in first)

    # The same days again add nothing.
    assert rows(jobs.daily_operations(spark, small_dir, first_day=20, store=store)) == sorted(map(str, first))
    assert {name: rows(spark.read.parquet(f"{store}/{name}")) for name in tables} == stored


def test_forecasts_last_in_the_store(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    jobs.daily_operations(spark, small_dir, first_day=27, last_day=27, store=store)
    jobs.daily_operations(spark, small_dir, first_day=28, last_day=28, store=store)
    expected = {(r.zone_id, r.ds): r.yhat for r in jobs.forecast(spark, small_dir, origin=27).collect()}
    history = jobs.load_history(spark, small_dir, store=store).where("predicted IS NOT NULL").collect()
    assert history and all(r.predicted == pytest.approx(expected[r.zone_id, r.hour]) for r in history)


def test_compaction_leaves_one_reading_per_meter_and_time(spark, tmp_path):
    at = lambda h: dt.datetime(2026, 3, 2, h)
    base = [
        (1, "a", at(1), 1.0), (2, "a", at(1), 2.0), (3, "a", at(1), None), (4, "a", at(2), None), (5, "a", at(2), None),
        (6, "b", at(1), 3.0), (7, " b", at(1), 4.0),
    ]
    columns = "seq long, household_id string, ts timestamp, load_kw double"
    whole = lambda values: spark.createDataFrame(values, columns).selectExpr(
        "seq", "household_id", "'z' AS zone_id", "'family' AS archetype", "ts", "load_kw", "1.5D AS temperature_c", "1L AS batch_id", "ts AS loaded_at"
    )
    whole(base).repartition(3).write.parquet(str(tmp_path / "base"))
    store = ReadingStore(spark, str(tmp_path / "store"), str(tmp_path / "base"))
    before = store.read()
    found = {(r.household_id, r.ts.hour): (r.seq, r.load_kw, r.replaced) for r in store.compact().collect()}
    assert found == {("a", 1): (2, 2.0, 2), ("a", 2): (5, None, 1), ("b", 1): (6, 3.0, 0), (" b", 1): (7, 4.0, 0)}
    assert before.count() == 7 and store.read().count() == 4
    # Later appends come on top, and compacting again keeps what stands.
    store.append(whole([(0, "b", at(1), 9.0), (0, "c", at(3), 1.0)]).drop("seq").withColumn("batch_id", F.lit(2)))
    assert store.read().count() == 6
    again = {(r.household_id, r.ts.hour): (r.load_kw, r.replaced) for r in store.compact().collect()}
    assert again == {("a", 1): (2.0, 0), ("a", 2): (None, 0), ("b", 1): (9.0, 1), (" b", 1): (4.0, 0), ("c", 3): (1.0, 0)}
    assert sorted(map(str, store.read().collect())) == sorted(map(str, store.compact().drop("replaced").collect()))


def test_compaction_of_the_warehouse(spark, small_dir):
    readings = Tables(spark, small_dir).meter_readings
    compacted = jobs.readings_compact(spark, small_dir)
    rows_, replaced, keys = compacted.agg(F.count("*"), F.sum("replaced"), F.count_distinct("household_id", "ts")).first()
    assert rows_ + replaced == readings.count() and rows_ == keys
    assert compacted.drop("replaced").exceptAll(readings.select(compacted.drop("replaced").columns)).isEmpty()


def test_recommendations_twice_on_one_store(spark, small_dir, tmp_path, monkeypatch):
    # The test tables hold a recommendation for every event already; start without any.
    monkeypatch.setattr(Tables, "recommendations", property(lambda tables: tables.table("recommendations").limit(0)))
    store = str(tmp_path / "store")
    assert not jobs.recommendations_append(spark, small_dir, store=store).isEmpty()
    assert spark.read.parquet(f"{store}/recommendations").where("created_at IS NULL OR rec_id IS NULL").isEmpty()
    assert jobs.recommendations_append(spark, small_dir, store=store).isEmpty()


def test_full_refresh_takes_no_store(spark, small_dir, tmp_path):
    with pytest.raises(ValueError):
        jobs.assessment_backfill(spark, small_dir, full_refresh=True, store=str(tmp_path))
