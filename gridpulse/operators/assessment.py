"""Daily stress assessment of every registered zone, for one day or a range.

For day N the forecast is trained through day N-1; forecast stress wins,
otherwise observed stress on day N, otherwise the zone is calm.  A zone with
a stored event whose window ends after the day's start (``as_of`` = zone
anchor + (N-1) * 24 h) is suppressed: it reports stress without details and
keeps its old forecast.  Stressed zones get an event (id derived from zone
and day, so reruns store nothing twice), one household recommendation per
top contributor and one utility recommendation.

All days of a range are assessed in one plan with ``day`` as a column.  An
event produced for an earlier day of the range can never suppress a later
day: its window ends inside its own day (observed) or within 24 hours after
the last history hour (forecast), both before the later day's ``as_of``.  So
the range result equals running the days one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.config import TOP_CONTRIBUTORS
from gridpulse.functions.numeric import exact_avg, exact_sum, round_half_away
from gridpulse.functions.time import day_number, whole_hours_between
from gridpulse.operators import advice, stress
from gridpulse.operators import forecast as fc
from gridpulse.operators.series import (
    anchors_from_hourly,
    hourly_by_day,
    rank_contributors,
    within_bounds,
    zone_day_bounds,
)


@dataclass
class Assessment:
    results: DataFrame  # one row per zone and day
    forecasts: DataFrame  # forecast rows of processed zone-days (zone_id, origin_day, ds, yhat, day)
    events: DataFrame  # new stress events
    recommendations: DataFrame  # new recommendations
    outcomes: DataFrame  # stress_with_fallback rows per zone and day
    anchors: DataFrame  # zone_id, anchor
    processed: DataFrame  # zone_id, day: zones that were not suppressed


def event_id_expr(zone_col, day_col):
    """Deterministic event id from zone and day."""
    return F.sha2(F.concat_ws("|", F.lit("stress"), zone_col, day_col.cast("string")), 256)


def latest_event_ends(stored_events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per zone the latest window end of the events that can suppress it.

    Events that an assessment stored itself are left out: they never suppress a
    later day (see above), and must not suppress their own day when it is
    assessed again.
    """
    detected = F.col("detected_at").cast("timestamp")
    dated = stored_events.join(anchors, "zone_id").withColumn("day", day_number(whole_hours_between("anchor", detected)))
    own = F.coalesce(F.col("event_id") == event_id_expr(F.col("zone_id"), F.col("day")), F.lit(False))
    return dated.filter(~own).groupBy("zone_id").agg(F.max("window_end").alias("latest_end"))


def _keep(df: DataFrame) -> DataFrame:
    return df


def outcomes_for_days(
    readings: DataFrame, zones: DataFrame, first_day: int, last_day: int, periods: int = 24, cut=_keep, hourly=None
):
    """stress_with_fallback rows for days ``first..last`` plus the forecast rows used.

    ``cut`` materialises the hourly table, which several branches of the
    plan read.
    """
    if first_day < 2 or last_day < first_day:
        raise ValueError("days must satisfy 2 <= first <= last")
    hourly = cut(hourly_by_day(readings)) if hourly is None else hourly
    cap = stress.zone_capacity(zones)
    state = fc.forecast_state(hourly, first_day - 1, last_day - 1)
    rows = cut(
        fc.forecast(state, periods)
        .withColumn("day", (F.col("origin_day") + 1).cast("int"))
        .select("zone_id", "origin_day", "day", "step", "ds", "yhat")
    )
    fc_events = stress.forecast_stress(rows, cap).withColumn("day", (F.col("origin_day") + 1).cast("int"))
    day_loads = (
        hourly.filter((F.col("day") >= first_day) & (F.col("day") <= last_day))
        .groupBy("zone_id", "day", "hour")
        .agg(exact_sum("load_kw").alias("load_kw"))
    )
    obs_events = stress.observed_stress(day_loads, cap)
    zone_days = zones.select("zone_id").distinct().select(
        "zone_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    return stress.stress_with_fallback(zone_days, fc_events, obs_events), rows


def _no_cut(df: DataFrame) -> DataFrame:
    return df


def assess(
    readings: DataFrame,
    zones: DataFrame,
    stored_events: DataFrame,
    first_day: int,
    last_day: int | None = None,
    k: int = TOP_CONTRIBUTORS,
    cut=_no_cut,
) -> Assessment:
    """Assess days ``first_day..last_day``.

    ``cut`` materialises the shared intermediate tables (zone-day states,
    forecast rows, contributors) so that the several outputs written from
    them do not each recompute the forecast; jobs pass a reliable
    checkpoint.
    """
    last_day = first_day if last_day is None else last_day
    hourly = cut(hourly_by_day(readings))
    outcomes, fc_rows = outcomes_for_days(readings, zones, first_day, last_day, cut=cut, hourly=hourly)
    anchors = anchors_from_hourly(hourly)
    latest_end = latest_event_ends(stored_events, anchors)
    names = zones.groupBy("zone_id").agg(F.first("zone_name", ignorenulls=True).alias("zone_name"))
    df = (
        outcomes.join(anchors, "zone_id", "left")
        .join(latest_end, "zone_id", "left")
        .join(names, "zone_id", "left")
        .withColumn("as_of", F.timestamp_add("HOUR", (F.col("day") - 1) * 24, F.col("anchor")))
        .withColumn("has_readings", F.col("anchor").isNotNull())
        .withColumn("suppressed", F.coalesce(F.col("latest_end") > F.col("as_of"), F.lit(False)))
        .withColumn("stressed", F.col("has_readings") & ~F.col("suppressed") & (F.col("outcome") != "calm"))
    )
    df = cut(df)

    stressed = df.filter("stressed")
    wanted = stressed.select("zone_id", "day")
    bounds = zone_day_bounds(wanted, anchors)
    rows = (
        within_bounds(readings, bounds)
        .select("zone_id", "household_id", "archetype", "ts", "load_kw")
        .join(anchors, "zone_id")
        .withColumn("day", day_number(whole_hours_between("anchor", "ts")))
        .join(wanted, ["zone_id", "day"], "left_semi")
    )
    loads = (
        rows.groupBy("zone_id", "day", "household_id", "archetype")
        .agg(exact_avg("load_kw").alias("mean_load_kw"))
        .withColumn("avg_load_kw", round_half_away("mean_load_kw", 3))
    )
    top = cut(rank_contributors(loads, k, keys=("zone_id", "day")))

    events = stressed.select(
        event_id_expr(F.col("zone_id"), F.col("day")).alias("event_id"),
        "zone_id",
        F.col("day").cast("int").alias("day"),
        F.col("as_of").alias("detected_at"),
        "window_start",
        "window_end",
        "severity",
        "predicted_peak_kw",
        "capacity_kw",
        F.format_string(
            "%s stress (%s): peak %s kW against %s kW capacity, %s hour(s) above 85%% of capacity.",
            F.initcap("severity"),
            "confidence",
            F.format_number("predicted_peak_kw", 1),
            F.format_number("capacity_kw", 1),
            F.col("hours_stressed").cast("string"),
        ).alias("reasoning"),
        "confidence",
    )
    nudges = advice.archetype_nudges(
        top.join(events.select("event_id", "zone_id", "day"), ["zone_id", "day"]), keep=("rank",)
    )
    household_recs = nudges.select(
        "event_id",
        F.lit("household").alias("target_type"),
        "household_id",
        "message",
        F.col("suggested_shift").alias("action_suggested"),
        # A household that reports under two archetypes gets a row for each.
        F.concat(F.lit("archetype "), "archetype").alias("position"),
        "rank",
    )
    utility_text = F.format_string(
        "Expect %s stress from %s to %s UTC (peak %s kW, capacity %s kW): ask the top households to shift load and prepare demand response.",
        F.col("severity"),
        F.date_format("window_start", "yyyy-MM-dd HH:mm"),
        F.date_format("window_end", "yyyy-MM-dd HH:mm"),
        F.format_number("predicted_peak_kw", 1),
        F.format_number("capacity_kw", 1),
    )
    utility_recs = events.select(
        "event_id",
        F.lit("utility").alias("target_type"),
        F.lit(None).cast("string").alias("household_id"),
        utility_text.alias("message"),
        utility_text.alias("action_suggested"),
        F.lit(None).cast("string").alias("position"),
        F.lit(0).alias("rank"),
    )
    recs = household_recs.unionByName(utility_recs)

    counts = nudges.groupBy("event_id").agg(F.count("*").alias("nudges"))
    results = (
        df.withColumn("event_id", event_id_expr(F.col("zone_id"), F.col("day")))
        .join(counts, "event_id", "left")
        .select(
            "zone_id",
            "zone_name",
            F.col("day").cast("int").alias("day"),
            F.when(~F.col("has_readings"), F.lit(False))
            .when(F.col("suppressed"), F.lit(True))
            .otherwise(F.col("outcome") != "calm")
            .alias("stress_detected"),
            F.when(F.col("stressed"), F.col("severity")).alias("severity"),
            F.when(F.col("stressed"), F.col("confidence")).alias("confidence"),
            F.when(F.col("stressed"), F.col("predicted_peak_kw")).alias("predicted_peak_kw"),
            F.when(F.col("stressed"), F.coalesce(F.col("nudges"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("nudges_generated"),
        )
    )
    processed = df.filter(~F.col("suppressed")).select("zone_id", "day")
    forecasts = fc_rows.join(processed, ["zone_id", "day"], "left_semi")
    return Assessment(results, forecasts, events, recs, outcomes, anchors, processed)


def replace_forecasts(stored: DataFrame, new_rows: DataFrame, processed_zones: DataFrame) -> DataFrame:
    """New forecast table: processed zones get exactly their new rows (possibly
    none); other zones keep theirs.  ``new_rows`` has ``zone_id, ds, yhat,
    created_at``."""
    fresh = new_rows.select(
        F.xxhash64("zone_id", "ds").alias("forecast_id"),
        "zone_id",
        F.col("ds").alias("forecast_for"),
        F.col("yhat").alias("predicted_load_kw"),
        F.lit(None).cast("double").alias("actual_load_kw"),
        "created_at",
    )
    kept = stored.select(
        "forecast_id", "zone_id", "forecast_for", "predicted_load_kw", "actual_load_kw", "created_at"
    ).join(processed_zones.select("zone_id").distinct(), "zone_id", "left_anti")
    return kept.unionByName(fresh)


def latest_forecasts(forecasts: DataFrame, processed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For a range of days: per zone, its last processed day and that day's
    forecast rows (none when the zone had too little history then)."""
    last = processed.groupBy("zone_id").agg(F.max("day").alias("day"))
    return forecasts.join(last, ["zone_id", "day"], "left_semi"), last.select("zone_id")


def new_events_only(events: DataFrame, stored: DataFrame) -> DataFrame:
    return events.join(stored.select("event_id"), "event_id", "left_anti")


def link_recommendations(recs: DataFrame, households: DataFrame) -> DataFrame:
    """Unsent rows with ``household_linked`` set for registered households."""
    registered = households.select(F.col("household_id").alias("_hh")).distinct()
    return (
        recs.join(registered, recs.household_id == registered._hh, "left")
        .withColumn("household_linked", F.col("_hh").isNotNull())
        .drop("_hh")
        .withColumn("sent", F.lit(False))
        .withColumn("sent_at", F.lit(None).cast("timestamp"))
    )


def new_recommendations_only(recs: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose (event, target type, household) is not stored yet (NULL-safe)."""
    s = stored.select(
        F.col("event_id").alias("_e"), F.col("target_type").alias("_t"), F.col("household_id").alias("_h")
    ).distinct()
    cond = (recs.event_id == s._e) & (recs.target_type == s._t) & recs.household_id.eqNullSafe(s._h)
    return recs.join(s, cond, "left_anti")


def recommendation_ids(recs: DataFrame) -> DataFrame:
    """Deterministic ``rec_id`` per row: event, target, household and position."""
    return recs.withColumn(
        "rec_id",
        F.sha2(
            F.concat_ws(
                "|",
                F.lit("rec"),
                "event_id",
                "target_type",
                F.coalesce(F.col("household_id"), F.lit("")),
                F.coalesce(F.col("position").cast("string"), F.lit("")),
            ),
            256,
        ),
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB): follows the forecast CTEs (origins first-1 ..
# last-1) and the stress-with-fallback CTEs (days first..last).

ASSESSMENT_CTES_SQL = """anchors AS (SELECT zone_id, min(ts) AS anchor FROM meter_readings GROUP BY zone_id),
latest_end AS (SELECT zone_id, max(window_end) AS latest_end FROM stress_events GROUP BY zone_id),
states AS (
    SELECT o.*, a.anchor IS NOT NULL AS has_readings,
           coalesce(le.latest_end > a.anchor + (o.day - 1) * INTERVAL 24 HOUR, false) AS suppressed
    FROM outcomes o LEFT JOIN anchors a ON a.zone_id = o.zone_id LEFT JOIN latest_end le ON le.zone_id = o.zone_id
),
flagged AS (SELECT *, has_readings AND NOT suppressed AND outcome <> 'calm' AS stressed FROM states),
hh AS (
    SELECT zone_id, day, household_id, archetype,
           sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 / count(load_kw) AS mean_load
    FROM anchored WHERE (zone_id, day) IN (SELECT zone_id, day FROM flagged WHERE stressed)
    GROUP BY 1, 2, 3, 4
),
nudge_counts AS (
    SELECT zone_id, day, least(count(*), 8) AS n FROM hh
    WHERE mean_load IS NOT NULL AND household_id IS NOT NULL GROUP BY 1, 2
)"""

ASSESSMENT_SELECT = """
SELECT f.zone_id, z.zone_name, CAST(f.day AS INTEGER) AS day,
       CASE WHEN NOT f.has_readings THEN false WHEN f.suppressed THEN true ELSE f.outcome <> 'calm' END AS stress_detected,
       CASE WHEN f.stressed THEN f.severity END AS severity,
       CASE WHEN f.stressed THEN f.confidence END AS confidence,
       CASE WHEN f.stressed THEN f.predicted_peak_kw END AS predicted_peak_kw,
       CAST(CASE WHEN f.stressed THEN coalesce(n.n, 0) ELSE 0 END AS INTEGER) AS nudges_generated
FROM flagged f
LEFT JOIN (SELECT zone_id, max(zone_name) AS zone_name FROM grid_zones GROUP BY zone_id) z ON z.zone_id = f.zone_id
LEFT JOIN nudge_counts n ON n.zone_id = f.zone_id AND n.day = f.day"""

STRESS_EVENTS_APPEND_SELECT = """
SELECT zone_id, CAST(day AS INTEGER) AS day, window_start, window_end, severity, predicted_peak_kw, capacity_kw
FROM outcomes WHERE outcome <> 'calm'"""

FORECASTS_REPLACE_SELECT = """
SELECT zone_id, forecast_for, predicted_load_kw, actual_load_kw FROM zone_forecasts
WHERE zone_id NOT IN (SELECT zone_id FROM grid_zones WHERE zone_id IS NOT NULL)
UNION ALL
SELECT zone_id, ds, yhat, CAST(NULL AS DOUBLE) FROM forecast WHERE zone_id IN (SELECT zone_id FROM grid_zones)"""
