"""Stress detection on forecast or actual hourly zone load.

An hour is stressed when ``load > capacity * 0.85`` (strictly, in double
arithmetic).  Per zone and key, the event covers the first to the last
stressed hour (one window even with a morning and an evening peak), with
the highest stressed load as its peak; it is critical when the peak is above
capacity, otherwise moderate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.numeric import round_half_away

from gridpulse.config import STRESS_THRESHOLD

STRESS_COLUMNS = [
    "window_start",
    "window_end",
    "hours_stressed",
    "predicted_peak_kw",
    "capacity_kw",
    "overage_pct",
    "severity",
    "confidence",
]


def zone_capacity(zones: DataFrame) -> DataFrame:
    """``zone_id, capacity_kw`` of registered zones (one row per zone)."""
    return zones.groupBy("zone_id").agg(F.max("capacity_kw").alias("capacity_kw"))


def detect_stress(
    loads: DataFrame,
    capacity: DataFrame,
    keys: list[str],
    hour_col: str = "hour",
    load_col: str = "load_kw",
    confidence: str = "observed",
    threshold: float = STRESS_THRESHOLD,
) -> DataFrame:
    """Stress records for hourly loads keyed by ``keys`` (zone first).

    Zones absent from ``capacity`` are skipped; groups without a stressed
    hour give no row.  Columns: ``keys`` then :data:`STRESS_COLUMNS`.
    """
    stressed = (
        loads.filter(F.col(load_col).isNotNull())
        .join(capacity, "zone_id")
        .filter(F.col(load_col) > F.col("capacity_kw") * F.lit(threshold))
    )
    agg = stressed.groupBy(*keys, "capacity_kw").agg(
        F.min(hour_col).alias("window_start"),
        F.max(hour_col).alias("window_end"),
        F.count("*").cast("int").alias("hours_stressed"),
        F.max(load_col).alias("predicted_peak_kw"),
    )
    return agg.select(
        *keys,
        "window_start",
        "window_end",
        "hours_stressed",
        "predicted_peak_kw",
        "capacity_kw",
        round_half_away(
            (F.col("predicted_peak_kw") - F.col("capacity_kw")) / F.col("capacity_kw") * F.lit(100.0), 1
        ).alias("overage_pct"),
        F.when(F.col("predicted_peak_kw") > F.col("capacity_kw"), F.lit("critical"))
        .otherwise(F.lit("moderate"))
        .alias("severity"),
        F.lit(confidence).alias("confidence"),
    )


def forecast_stress(forecast_rows: DataFrame, capacity: DataFrame) -> DataFrame:
    """Stress of forecast hours (``yhat`` at ``ds``) per zone and origin."""
    return detect_stress(
        forecast_rows,
        capacity,
        ["zone_id", "origin_day"],
        hour_col="ds",
        load_col="yhat",
        confidence="point_forecast",
    )


def observed_stress(day_loads: DataFrame, capacity: DataFrame) -> DataFrame:
    """Stress of actual hourly loads keyed by ``zone_id, day``."""
    return detect_stress(day_loads, capacity, ["zone_id", "day"], confidence="observed")


def stress_with_fallback(
    zone_days: DataFrame, forecast_events: DataFrame, observed_events: DataFrame
) -> DataFrame:
    """One row per registered zone and day: forecast stress if any, else
    observed stress, else calm.

    ``zone_days`` has ``zone_id, day``; ``forecast_events`` is keyed by
    ``zone_id, day`` (origin + 1) and ``observed_events`` by ``zone_id, day``.
    """
    fc = forecast_events.select("zone_id", "day", *STRESS_COLUMNS).withColumn("outcome", F.lit("forecast"))
    obs = (
        observed_events.select("zone_id", "day", *STRESS_COLUMNS)
        .join(fc.select("zone_id", "day"), ["zone_id", "day"], "left_anti")
        .withColumn("outcome", F.lit("observed"))
    )
    chosen = fc.unionByName(obs)
    return zone_days.join(chosen, ["zone_id", "day"], "left").select(
        "zone_id",
        "day",
        F.coalesce(F.col("outcome"), F.lit("calm")).alias("outcome"),
        "severity",
        "confidence",
        "window_start",
        "window_end",
        "hours_stressed",
        "predicted_peak_kw",
        "capacity_kw",
        "overage_pct",
    )


def active_event_suppression(zones: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Registered zones with stored events whose window ends after ``as_of``.

    ``as_of`` is a timestamp (or Column).  Columns: ``zone_id, suppressed,
    active_events, last_window_end``.
    """
    as_of_col = as_of if hasattr(as_of, "alias") else F.lit(as_of).cast("timestamp")
    active = (
        events.filter(F.col("window_end") > as_of_col)
        .groupBy("zone_id")
        .agg(F.count("*").alias("active_events"), F.max("window_end").alias("last_window_end"))
    )
    return (
        zones.select("zone_id")
        .distinct()
        .join(active, "zone_id", "left")
        .select(
            "zone_id",
            F.col("active_events").isNotNull().alias("suppressed"),
            F.coalesce(F.col("active_events"), F.lit(0)).cast("bigint").alias("active_events"),
            "last_window_end",
        )
    )


def alert_backtest(zones: DataFrame, forecast_rows: DataFrame, day_loads: DataFrame) -> DataFrame:
    """How day-ahead alerts matched what happened, per registered zone.

    ``forecast_rows`` holds the forecasts by ``origin_day`` and ``day_loads`` the
    hourly loads of the days after (``zone_id, day, hour, load_kw``).  A day counts
    when it has both.  Columns: ``zone_id, days, hits, misses, false_alarms, quiet,
    precision, recall``; a fraction without cases is NULL.
    """
    capacity = zone_capacity(zones)
    key = ["zone_id", "day"]
    day = (F.col("origin_day") + 1).cast("int").alias("day")
    alerts = forecast_stress(forecast_rows, capacity).select("zone_id", day, F.lit(True).alias("alert"))
    truths = observed_stress(day_loads, capacity).select(*key, F.lit(True).alias("truth"))
    seen = day_loads.filter(F.col("load_kw").isNotNull()).select(*key).distinct()
    scored = forecast_rows.select("zone_id", day).distinct().join(seen, key).join(alerts, key, "left").join(truths, key, "left")
    alert, truth = F.coalesce("alert", F.lit(False)), F.coalesce("truth", F.lit(False))
    cases = {"days": F.lit(True), "hits": alert & truth, "misses": ~alert & truth, "false_alarms": alert & ~truth, "quiet": ~alert & ~truth}
    counts = scored.groupBy("zone_id").agg(*[F.count_if(case).alias(name) for name, case in cases.items()])
    known = capacity.select("zone_id").join(counts, "zone_id", "left").select("zone_id", *[F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in cases])
    part = lambda other: F.col("hits") / F.nullif(F.col("hits") + F.col(other), F.lit(0))
    return known.select("*", part("false_alarms").alias("precision"), part("misses").alias("recall"))


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB).  STRESS_CTE_SQL expects a CTE
# ``loads(zone_id, k, hour, load)`` and yields ``stress`` keyed by zone and k.

STRESS_CTE_SQL = """stress AS (
    SELECT l.zone_id, l.k, min(l.hour) AS window_start, max(l.hour) AS window_end,
           CAST(count(*) AS INTEGER) AS hours_stressed, max(l.load) AS predicted_peak_kw, z.capacity_kw,
           CAST(round(CAST((max(l.load) - z.capacity_kw) / z.capacity_kw * 100 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS overage_pct,
           CASE WHEN max(l.load) > z.capacity_kw THEN 'critical' ELSE 'moderate' END AS severity
    FROM loads l JOIN grid_zones z ON z.zone_id = l.zone_id
    WHERE l.load IS NOT NULL AND l.load > z.capacity_kw * CAST(0.85 AS DOUBLE)
    GROUP BY l.zone_id, l.k, z.capacity_kw
)"""

FORECAST_LOADS_CTE_SQL = """loads AS (SELECT zone_id, origin_day AS k, ds AS hour, yhat AS load FROM forecast)"""

FORECAST_STRESS_SELECT = """
SELECT zone_id, CAST(k AS INTEGER) AS origin_day, window_start, window_end, hours_stressed, predicted_peak_kw,
       capacity_kw, overage_pct, severity, 'point_forecast' AS confidence
FROM stress"""

OBSERVED_STRESS_SQL = """
WITH {anchored},
loads AS (
    SELECT zone_id, CAST(day AS INTEGER) AS k, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load
    FROM anchored WHERE day = {day} GROUP BY 1, 2, 3
),
{stress}
SELECT zone_id, k AS day, window_start, window_end, hours_stressed, predicted_peak_kw, capacity_kw,
       overage_pct, severity, 'observed' AS confidence
FROM stress"""

NEXT_DAY_OUTLOOK_SELECT = """
SELECT z.zone_id, z.zone_name, z.capacity_kw, coalesce(g.method IS NOT NULL, false) AS forecast_ok,
       s.window_start IS NOT NULL AS stress_detected, s.severity, s.window_start, s.window_end,
       s.hours_stressed, s.predicted_peak_kw, s.overage_pct
FROM grid_zones z LEFT JOIN gate g ON g.zone_id = z.zone_id
LEFT JOIN stress s ON s.zone_id = z.zone_id"""

ACTIVE_EVENT_SUPPRESSION_SQL = """
WITH active AS (
    SELECT zone_id, count(*) AS n, max(window_end) AS last_end FROM stress_events
    WHERE window_end > (SELECT max(ts) FROM meter_readings) GROUP BY zone_id
)
SELECT z.zone_id, a.n IS NOT NULL AS suppressed, coalesce(a.n, 0) AS active_events, a.last_end AS last_window_end
FROM (SELECT DISTINCT zone_id FROM grid_zones) z LEFT JOIN active a USING (zone_id)"""

# Forecast stress keyed by target day, observed stress per day, and the
# choice between them; needs the forecast CTEs for origins first-1..last-1.
STRESS_WITH_FALLBACK_CTES_SQL = """fc_loads AS (SELECT zone_id, origin_day + 1 AS k, ds AS hour, yhat AS load FROM forecast),
obs_loads AS (
    SELECT zone_id, day AS k, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load
    FROM anchored WHERE day BETWEEN {first_day} AND {last_day} GROUP BY 1, 2, 3
),
fc_stress AS ({fc_stress}),
obs_stress AS ({obs_stress}),
zone_days AS (
    SELECT z.zone_id, CAST(d.day AS INTEGER) AS day
    FROM (SELECT DISTINCT zone_id FROM grid_zones) z CROSS JOIN range({first_day}, {last_day} + 1) d(day)
),
outcomes AS (
    SELECT zd.zone_id, zd.day,
           CASE WHEN f.zone_id IS NOT NULL THEN 'forecast' WHEN o.zone_id IS NOT NULL THEN 'observed' ELSE 'calm' END AS outcome,
           coalesce(f.severity, o.severity) AS severity,
           CASE WHEN f.zone_id IS NOT NULL THEN 'point_forecast' WHEN o.zone_id IS NOT NULL THEN 'observed' END AS confidence,
           CASE WHEN f.zone_id IS NOT NULL THEN f.window_start ELSE o.window_start END AS window_start,
           CASE WHEN f.zone_id IS NOT NULL THEN f.window_end ELSE o.window_end END AS window_end,
           CASE WHEN f.zone_id IS NOT NULL THEN f.hours_stressed ELSE o.hours_stressed END AS hours_stressed,
           CASE WHEN f.zone_id IS NOT NULL THEN f.predicted_peak_kw ELSE o.predicted_peak_kw END AS predicted_peak_kw,
           CASE WHEN f.zone_id IS NOT NULL THEN f.capacity_kw ELSE o.capacity_kw END AS capacity_kw,
           CASE WHEN f.zone_id IS NOT NULL THEN f.overage_pct ELSE o.overage_pct END AS overage_pct
    FROM zone_days zd
    LEFT JOIN fc_stress f ON f.zone_id = zd.zone_id AND f.k = zd.day
    LEFT JOIN obs_stress o ON o.zone_id = zd.zone_id AND o.k = zd.day
)"""

STRESS_WITH_FALLBACK_SELECT = """
SELECT zone_id, day, outcome, severity, confidence, window_start, window_end, hours_stressed,
       predicted_peak_kw, capacity_kw, overage_pct
FROM outcomes"""

# Needs the same CTEs as the choice between forecast and observed stress.
ALERT_BACKTEST_SELECT = """
SELECT z.zone_id, CAST(count(s.k) AS INTEGER) AS days, CAST(count(*) FILTER (s.a AND s.t) AS INTEGER) AS hits,
       CAST(count(*) FILTER (NOT s.a AND s.t) AS INTEGER) AS misses, CAST(count(*) FILTER (s.a AND NOT s.t) AS INTEGER) AS false_alarms,
       CAST(count(*) FILTER (NOT s.a AND NOT s.t) AS INTEGER) AS quiet,
       count(*) FILTER (s.a AND s.t) / nullif(count(*) FILTER (s.a), 0) AS precision, count(*) FILTER (s.a AND s.t) / nullif(count(*) FILTER (s.t), 0) AS recall
FROM (SELECT DISTINCT zone_id FROM grid_zones) z LEFT JOIN (
    SELECT f.zone_id, f.k, EXISTS (SELECT 1 FROM fc_stress x WHERE x.zone_id = f.zone_id AND x.k = f.k) AS a,
           EXISTS (SELECT 1 FROM obs_stress x WHERE x.zone_id = f.zone_id AND x.k = f.k) AS t
    FROM (SELECT DISTINCT zone_id, k FROM fc_loads) f
    WHERE EXISTS (SELECT 1 FROM obs_loads o WHERE o.zone_id = f.zone_id AND o.k = f.k AND o.load IS NOT NULL)
) s ON s.zone_id = z.zone_id
GROUP BY z.zone_id"""


def stress_body(loads_cte: str) -> str:
    """The stress aggregation over a named loads CTE (for nesting)."""
    body = STRESS_CTE_SQL[len("stress AS ("):-1]
    return body.replace("FROM loads l", f"FROM {loads_cte} l")
