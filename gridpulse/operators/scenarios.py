"""What-if scenarios over existing readings.

A scenario raises a zone's load on ``duration_days`` days in a row, each day
for ``hours`` clock hours from the time of day of ``first_hour``.  For
scenario day k of n and hour j of m:

    m = 1 + (peak - 1) * sin(pi * (k + 0.5) / n) * (1 - 0.3 * |j - m / 2| / (m / 2))

so the effect swells towards the middle day and tapers towards the edges of
the hour window.  Overlapping scenarios take the largest m; the multiplier
is never below 1.

The scenario table is expanded to one row per zone and clock hour it touches
and reduced to the largest multiplier there, so the join with the load
series is an equi-join on a small table, never a range join over readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCENARIO_SCHEMA = "zone_id string, first_hour timestamp, duration_days int, hours int, peak_multiplier double, label string"


def scenario_multipliers(scenarios: DataFrame) -> DataFrame:
    """``zone_id, hour, multiplier`` for every clock hour a scenario touches.

    Hours may run past midnight into the following day.
    """
    valid = scenarios.filter((F.col("duration_days") >= 1) & (F.col("hours") >= 1))
    cells = valid.select("*", F.explode(F.sequence(F.lit(0), F.col("duration_days") - 1)).alias("k")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("j")
    )
    half = F.col("hours") / F.lit(2.0)
    envelope = F.sin(F.pi() * (F.col("k") + F.lit(0.5)) / F.col("duration_days"))
    taper = F.lit(1.0) - F.lit(0.3) * F.abs(F.col("j") - half) / half
    m = F.lit(1.0) + (F.col("peak_multiplier") - F.lit(1.0)) * envelope * taper
    hour = F.timestamp_add("HOUR", F.col("k") * 24 + F.col("j"), F.date_trunc("hour", "first_hour"))
    return cells.groupBy("zone_id", hour.alias("hour")).agg(F.greatest(F.lit(1.0), F.max(m)).alias("multiplier"))


def scenario_overlay(hourly_days: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Hourly zone load with the scenarios applied.

    ``hourly_days`` is :func:`gridpulse.operators.series.hourly_by_day`.
    Columns: ``zone_id, day, hour, load_kw, multiplier, overlay_load_kw``.
    """
    return (
        hourly_days.join(scenario_multipliers(scenarios), ["zone_id", "hour"], "left")
        .select(
            "zone_id",
            "day",
            "hour",
            "load_kw",
            F.coalesce(F.col("multiplier"), F.lit(1.0)).alias("multiplier"),
        )
        .withColumn("overlay_load_kw", F.col("load_kw") * F.col("multiplier"))
    )


def scenarios_from_events(events: DataFrame) -> DataFrame:
    """One scenario per stored stress event: its window replayed hour for
    hour, scaled to the event's peak over capacity."""
    first, last = F.date_trunc("hour", "window_start"), F.date_trunc("hour", "window_end")
    return events.filter(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull() & (F.col("capacity_kw") > 0)
    ).select(
        "zone_id",
        first.alias("first_hour"),
        F.lit(1).alias("duration_days"),
        (F.timestamp_diff("HOUR", first, last) + 1).cast("int").alias("hours"),
        F.greatest(F.lit(1.0), F.col("predicted_peak_kw") / F.col("capacity_kw")).alias("peak_multiplier"),
        F.col("event_id").alias("label"),
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB): stored events replayed as scenarios over the
# hourly zone load (follows the series anchor CTE).

SCENARIO_OVERLAY_SELECT = """,
hourly AS (
    SELECT zone_id, day, date_trunc('hour', ts) AS hour,
           sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 AS load_kw
    FROM anchored GROUP BY 1, 2, 3
),
plan AS (
    SELECT zone_id, date_trunc('hour', window_start) AS first_hour,
           date_diff('hour', date_trunc('hour', window_start), date_trunc('hour', window_end)) + 1 AS hours,
           greatest(1.0, predicted_peak_kw / capacity_kw) AS peak_multiplier
    FROM stress_events WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND capacity_kw > 0
),
cells AS (
    SELECT zone_id, first_hour + j * INTERVAL 1 HOUR AS hour,
           greatest(1.0, max(1 + (peak_multiplier - 1) * (1 - 0.3 * abs(j - hours / 2.0) / (hours / 2.0)))) AS multiplier
    FROM plan, range(hours) u(j) WHERE hours >= 1 GROUP BY 1, 2
)
SELECT h.zone_id, h.day, h.hour, h.load_kw, coalesce(c.multiplier, 1.0) AS multiplier,
       h.load_kw * coalesce(c.multiplier, 1.0) AS overlay_load_kw
FROM hourly h LEFT JOIN cells c ON c.zone_id = h.zone_id AND c.hour = h.hour"""
