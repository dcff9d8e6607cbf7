"""Learned stress probabilities: their error, and what they may depend on."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse.operators.relief import stress_risk
from gridpulse.plans import jobs


def test_risk_is_better_than_the_alert_and_any_constant(spark, sf_dir):
    rows = jobs.stress_risk(spark, sf_dir).cache()
    assert rows.where("risk IS NULL OR risk < 0 OR risk > 1 OR alert IS NULL").isEmpty()
    assert rows.count() == rows.select("zone_id", "day").distinct().count() > 0
    known = rows.where("stressed IS NOT NULL").withColumn("truth", F.col("stressed").cast("int"))
    error = lambda c: F.avg((c - F.col("truth")) * (c - F.col("truth")))
    risk, alert, constant = known.agg(error(F.col("risk")), error(F.col("alert").cast("int")), F.var_pop("truth")).first()
    assert risk < alert and risk < constant


def test_later_days_have_no_influence(spark):
    zones = spark.createDataFrame([("a", 10.0), ("b", 10.0)], "zone_id string, capacity_kw double")
    forecasts = spark.createDataFrame([(z, d, 8.0 + d % 3) for z in "ab" for d in range(1, 9)], "zone_id string, origin_day int, yhat double")
    loads = [(z, d, float(7 + d % 4)) for z in "ab" for d in range(2, 10)]
    risk = lambda rows: {
        (r.zone_id, r.day): r.risk for r in stress_risk(zones, forecasts, spark.createDataFrame(rows, "zone_id string, day int, load_kw double"), 3).collect()
    }
    before, after = risk(loads), risk([(z, d, x if d < 6 else 99.0) for z, d, x in loads])
    assert len(before) == 14 and all(before[k] == after[k] for k in before if k[1] <= 6)
    assert any(before[k] != after[k] for k in before if k[1] > 6)
