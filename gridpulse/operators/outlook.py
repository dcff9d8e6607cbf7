"""Next-day outlook: which registered zones will pass 85% of capacity on
day N, when and by how much, from a forecast trained through day N-1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators import forecast as fc
from gridpulse.operators import series, stress


def _keep(df: DataFrame) -> DataFrame:
    return df


def forecast_for_origins(readings: DataFrame, first_origin: int, last_origin: int, periods: int = 24, with_parts=False, cut=_keep):
    """Forecast rows and gate rows for a range of origin days.

    ``cut`` materialises the hourly table, which the profile, the ratios
    and the gate all read.
    """
    state = fc.forecast_state(cut(series.hourly_by_day(readings)), first_origin, last_origin)
    return fc.forecast(state, periods, with_parts=with_parts), state.gate


def next_day_outlook(readings: DataFrame, zones: DataFrame, day: int, cut=_keep) -> DataFrame:
    """One row per registered zone with its forecast stress for ``day``."""
    if day < 2:
        raise ValueError("day must be >= 2")
    origin = day - 1
    rows, gate = forecast_for_origins(readings, origin, origin, cut=cut)
    events = stress.forecast_stress(rows, stress.zone_capacity(zones))
    ok = gate.filter(F.col("method").isNotNull()).select("zone_id", F.lit(True).alias("forecast_ok"))
    return (
        zones.select("zone_id", "zone_name", "capacity_kw")
        .join(ok, "zone_id", "left")
        .join(events.drop("capacity_kw", "origin_day", "confidence"), "zone_id", "left")
        .select(
            "zone_id",
            "zone_name",
            "capacity_kw",
            F.coalesce(F.col("forecast_ok"), F.lit(False)).alias("forecast_ok"),
            F.col("window_start").isNotNull().alias("stress_detected"),
            "severity",
            "window_start",
            "window_end",
            "hours_stressed",
            "predicted_peak_kw",
            "overage_pct",
        )
    )
