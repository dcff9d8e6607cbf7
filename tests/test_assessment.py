"""Daily assessment properties on the smallest test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse.operators import assessment
from gridpulse.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_equals_day_by_day(spark, small_dir):
    t = Tables(spark, small_dir)
    backfill = assessment.assess(t.meter_readings, t.grid_zones, t.stress_events, 25, 28)
    daily = None
    for day in range(25, 29):
        one = assessment.assess(t.meter_readings, t.grid_zones, t.stress_events, day).results
        daily = one if daily is None else daily.unionByName(one)
    assert rows(backfill.results) == rows(daily)
    assert rows(backfill.events.select("event_id")) == rows(
        daily.filter("severity IS NOT NULL").select(
            assessment.event_id_expr(F.col("zone_id"), F.col("day")).alias("event_id")
        )
    )


def test_rerun_stores_nothing_twice(spark, small_dir):
    t = Tables(spark, small_dir)
    run = assessment.assess(t.meter_readings, t.grid_zones, t.stress_events, 28)
    events = run.events.cache()
    assert assessment.new_events_only(events, events).count() == 0
    recs = assessment.link_recommendations(
        run.recommendations.withColumn("position", F.lit(None).cast("int")), t.households
    ).cache()
    assert assessment.new_recommendations_only(recs, recs).count() == 0
    per_event = recs.groupBy("event_id").agg(F.count_if(F.col("target_type") == "utility").alias("u"))
    assert all(r.u == 1 for r in per_event.collect())


def test_suppressed_zone_reports_without_details(spark, small_dir):
    t = Tables(spark, small_dir)
    far_future = spark.createDataFrame(
        [("e1", r.zone_id, None, None, "2030-01-01 00:00:00") for r in t.grid_zones.select("zone_id").collect()],
        "event_id string, zone_id string, detected_at string, window_start string, window_end string",
    ).withColumn("window_end", F.to_timestamp("window_end"))
    run = assessment.assess(t.meter_readings, t.grid_zones, far_future, 28)
    out = run.results.collect()
    with_readings = {r.zone_id for r in t.meter_readings.select("zone_id").distinct().collect()}
    for r in out:
        if r.zone_id in with_readings:
            assert r.stress_detected and r.severity is None and r.nudges_generated == 0
        else:
            assert not r.stress_detected
    assert run.events.count() == 0
