"""Operator reports over the stored tables: event and recommendation
listings, zone summaries, peak statistics and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import STRESS_THRESHOLD
from gridpulse.functions.numeric import exact_avg, exact_sum, round_half_away
from gridpulse.functions.ranking import global_position
from gridpulse.functions.time import hour_start
from gridpulse.operators.series import within_bounds


def _top_n(df: DataFrame, order, n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` (a distributed top-k), numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_within(df: DataFrame, keys: list[str], order, n: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= n)


def event_detail(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Stored events of registered zones with the zone name."""
    return events.join(zones.select("zone_id", "zone_name"), "zone_id").select(
        "event_id", "zone_id", "zone_name", "detected_at", "window_start", "window_end",
        "severity", "predicted_peak_kw", "capacity_kw", "reasoning",
    )


def latest_events(events: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """Newest ``n`` events across zones (detected_at desc, event_id)."""
    order = [F.col("detected_at").desc(), F.col("event_id").asc()]
    return _top_n(event_detail(events, zones), order, n).select(
        "rank", "event_id", "zone_id", "zone_name", "detected_at", "severity", "predicted_peak_kw", "capacity_kw"
    )


def event_recommendations(recs: DataFrame) -> DataFrame:
    """Each event's recommendations numbered by target type, creation time, id."""
    w = Window.partitionBy("event_id").orderBy("target_type", "created_at", "rec_id")
    return recs.select(
        "event_id",
        F.row_number().over(w).cast("int").alias("position"),
        "rec_id", "target_type", "household_id", "message", "action_suggested", "sent", "sent_at", "created_at",
    )


def latest_recommendations(recs: DataFrame, n: int = 50, unsent_only: bool = False) -> DataFrame:
    """Newest ``n`` recommendations, optionally only unsent ones."""
    df = recs.filter(~F.col("sent")) if unsent_only else recs
    order = [F.col("created_at").desc(), F.col("rec_id").asc()]
    return _top_n(df, order, n).select(
        "rank", "rec_id", "event_id", "target_type", "household_id", "message", "action_suggested", "sent", "created_at"
    )


def recent_events_per_zone(events: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("detected_at").desc(), F.col("event_id").asc()]
    return _ranked_within(events, ["zone_id"], order, n).select(
        "zone_id", "rank", "event_id", "detected_at", "severity", "window_start", "window_end", "predicted_peak_kw"
    )


def recent_recs_per_household(recs: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("created_at").desc(), F.col("rec_id").asc()]
    return _ranked_within(recs.filter(F.col("household_id").isNotNull()), ["household_id"], order, n).select(
        "household_id", "rank", "rec_id", "event_id", "target_type", "message", "action_suggested", "sent", "created_at"
    )


def list_zones(zones: DataFrame) -> DataFrame:
    """All zones numbered by name (binary order), then id."""
    return global_position(zones, [F.col("zone_name").asc(), F.col("zone_id").asc()]).select(
        F.col("position").cast("int").alias("position"), "zone_id", "zone_name", "capacity_kw", "household_count"
    )


def zone_overview(zones: DataFrame, households: DataFrame, events: DataFrame) -> DataFrame:
    hh = households.groupBy("zone_id").agg(F.count("*").alias("households"))
    ev = events.groupBy("zone_id").agg(F.count("*").alias("events"))
    return zones.join(hh, "zone_id", "left").join(ev, "zone_id", "left").select(
        "zone_id", "zone_name", "capacity_kw",
        F.coalesce(F.col("households"), F.lit(0)).cast("bigint").alias("households"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def completeness_check(readings: DataFrame, days: int = 28) -> DataFrame:
    """Stored readings per zone against meters x days x 24."""
    per_pair = readings.groupBy("zone_id", "household_id", "ts").agg(F.count("*").alias("n"))
    per_meter = per_pair.groupBy("zone_id", "household_id").agg(
        F.sum("n").alias("rows"), F.count("*").alias("pairs")
    )
    z = per_meter.groupBy("zone_id").agg(
        F.count("household_id").alias("meters"),
        F.sum("rows").alias("actual_rows"),
        F.sum("pairs").alias("distinct_readings"),
    )
    return z.select(
        "zone_id",
        F.col("meters").cast("bigint").alias("meters"),
        (F.col("meters") * F.lit(days * 24)).cast("bigint").alias("expected_rows"),
        F.col("actual_rows").cast("bigint").alias("actual_rows"),
        F.col("distinct_readings").cast("bigint").alias("distinct_readings"),
        (F.col("actual_rows") == F.col("meters") * F.lit(days * 24)).alias("complete"),
    )


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Highest zone total per UTC date; totals are per exact reading time."""
    totals = readings.filter(F.col("load_kw").isNotNull()).groupBy("zone_id", "ts").agg(exact_sum("load_kw").alias("total"))
    return totals.groupBy("zone_id", F.to_date("ts").alias("date")).agg(F.max("total").alias("peak_kw"))


def peak_breach_stats(peaks: DataFrame, zones: DataFrame) -> DataFrame:
    cap = zones.select("zone_id", "capacity_kw")
    over = F.col("peak_kw") > F.col("capacity_kw") * F.lit(STRESS_THRESHOLD)
    return peaks.join(cap, "zone_id").groupBy("zone_id").agg(
        F.count("*").alias("days"),
        F.avg("peak_kw").alias("mean_peak_kw"),
        F.max("peak_kw").alias("max_peak_kw"),
        (F.avg(over.cast("double")) * F.lit(100.0)).alias("pct_days_over"),
    )


def temperature_range(readings: DataFrame) -> DataFrame:
    return readings.groupBy("zone_id").agg(
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.count("temperature_c").alias("readings_with_temp"),
    )


def event_window_peaks(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Peak actual hour inside each event window against capacity.

    Only the event zones' readings inside the overall window span are
    summed; missing hours count as 0 and the earliest hour wins ties.
    """
    ev = events.filter(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull() & F.col("capacity_kw").isNotNull()
    ).select(
        "event_id", "zone_id", "capacity_kw",
        hour_start("window_start").alias("h0"),
        hour_start("window_end").alias("h1"),
    )
    hours = ev.select(
        "event_id", "zone_id", "capacity_kw",
        F.explode(F.sequence("h0", F.greatest("h0", "h1"), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    wanted = hours.select("zone_id", "hour").distinct()
    span = wanted.agg(
        F.date_format(F.min("hour"), "yyyy-MM-dd HH:mm:ss").alias("lo"),
        F.date_format(F.max("hour") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd HH:mm:ss").alias("hi"),
    ).first()
    bounds = None if span is None or span["lo"] is None else (span["lo"], span["hi"])
    loads = (
        within_bounds(readings, bounds)
        .filter(F.col("load_kw").isNotNull())
        .select("zone_id", hour_start("ts").alias("hour"), "load_kw")
        .join(wanted, ["zone_id", "hour"], "left_semi")
        .groupBy("zone_id", "hour")
        .agg(exact_sum("load_kw").alias("load"))
    )
    joined = hours.join(loads, ["zone_id", "hour"], "left").withColumn("load", F.coalesce(F.col("load"), F.lit(0.0)))
    best = joined.groupBy("event_id", "zone_id", "capacity_kw").agg(
        F.min_by("hour", F.struct(-F.col("load"), F.col("hour"))).alias("peak_hour"),
        F.max("load").alias("peak_kw"),
    )
    return best.select(
        "event_id", "zone_id", "peak_hour", "peak_kw",
        (F.col("peak_kw") / F.col("capacity_kw") * F.lit(100.0)).alias("pct_of_capacity"),
        F.when(F.col("peak_kw") > F.col("capacity_kw"), F.lit("over"))
        .when(F.col("peak_kw") > F.col("capacity_kw") * F.lit(STRESS_THRESHOLD), F.lit("warn"))
        .otherwise(F.lit("ok"))
        .alias("verdict"),
    )


def unregistered_zones(readings: DataFrame, zones: DataFrame) -> DataFrame:
    # Count per meter first (partial aggregation), so the anti-join shuffles
    # one row per meter rather than every reading of a busy zone.
    per_meter = (
        readings.groupBy("zone_id", "household_id")
        .agg(F.count("*").alias("n"))
        .join(zones.select("zone_id"), "zone_id", "left_anti")
    )
    return per_meter.groupBy("zone_id").agg(
        F.sum("n").cast("bigint").alias("readings"), F.count("household_id").alias("meters")
    )


def integrity_audit(zones: DataFrame, households: DataFrame, forecasts: DataFrame, events: DataFrame, recs: DataFrame) -> DataFrame:
    """Violations of unique, not-null and foreign-key rules, one row per
    table, rule and offending value of the column the rule is on."""

    def nulls(df, table, col):
        return df.filter(F.col(col).isNull()).agg(F.count("*").alias("rows")).filter(F.col("rows") > 0).select(
            F.lit(table).alias("table_name"), F.lit("null_key").alias("rule"), F.lit(None).cast("string").alias("key_value"), "rows"
        )

    def dups(df, table, key):
        return df.filter(key.isNotNull()).groupBy(key.alias("key_value")).agg(F.count("*").alias("rows")).filter(
            F.col("rows") > 1
        ).select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "key_value", "rows")

    def orphans(df, table, col, parent, parent_col):
        keys = parent.select(F.col(parent_col).alias(col)).distinct()
        return df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti").groupBy(F.col(col).alias("key_value")).agg(
            F.count("*").alias("rows")
        ).select(F.lit(table).alias("table_name"), F.lit("missing_parent").alias("rule"), "key_value", "rows")

    pair = F.concat_ws("|", F.col("zone_id"), F.date_format("forecast_for", "yyyy-MM-dd HH:mm:ss"))
    parts = [
        nulls(zones, "grid_zones", "zone_id"),
        dups(zones, "grid_zones", F.col("zone_id")),
        nulls(households, "households", "household_id"),
        dups(households, "households", F.col("household_id")),
        orphans(households, "households", "zone_id", zones, "zone_id"),
        dups(forecasts.filter(F.col("zone_id").isNotNull() & F.col("forecast_for").isNotNull()), "zone_forecasts", pair),
        orphans(forecasts, "zone_forecasts", "zone_id", zones, "zone_id"),
        dups(events, "stress_events", F.col("event_id")),
        orphans(events, "stress_events", "zone_id", zones, "zone_id"),
        dups(recs, "recommendations", F.col("rec_id")),
        orphans(recs, "recommendations", "event_id", events, "event_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "key_value", F.col("rows").cast("bigint").alias("rows"))


def context_documents(households: DataFrame, zones: DataFrame, events: DataFrame, recs: DataFrame) -> DataFrame:
    """A text digest per household: its zone, the zone's 5 latest events and
    its own 10 latest recommendations (each list bounded before collecting)."""
    ev = recent_events_per_zone(events, 5).groupBy("zone_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "event_id", "severity", "detected_at"))).alias("ev")
    )
    rc = recent_recs_per_household(recs, 10).groupBy("household_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "rec_id", "target_type", "message"))).alias("rc")
    )
    names = zones.groupBy("zone_id").agg(F.first("zone_name", ignorenulls=True).alias("zone_name"))
    df = (
        households.select("household_id", "zone_id")
        .join(names, "zone_id", "left")
        .join(ev, "zone_id", "left")
        .join(rc, "household_id", "left")
        .withColumn("ev", F.coalesce("ev", F.array()))
        .withColumn("rc", F.coalesce("rc", F.array()))
    )
    ev_text = F.array_join(
        F.transform("ev", lambda e: F.format_string("%s (%s, detected %s)", e["event_id"], F.coalesce(e["severity"], F.lit("unknown")), F.date_format(e["detected_at"], "yyyy-MM-dd HH:mm"))), "; "
    )
    rc_text = F.array_join(
        F.transform("rc", lambda r: F.format_string("%s [%s] %s", r["rec_id"], r["target_type"], F.coalesce(r["message"], F.lit("")))), "; "
    )
    digest = F.concat(
        F.lit("Household "), F.col("household_id"),
        F.lit(" is in zone "), F.coalesce(F.col("zone_id"), F.lit("unknown")),
        F.when(F.col("zone_name").isNotNull(), F.concat(F.lit(" ("), F.col("zone_name"), F.lit(")"))).otherwise(F.lit(" (not registered)")),
        F.lit(". Recent stress events: "), F.when(F.size("ev") > 0, ev_text).otherwise(F.lit("none")),
        F.lit(". Recent recommendations: "), F.when(F.size("rc") > 0, rc_text).otherwise(F.lit("none")), F.lit("."),
    )
    return df.select(
        "household_id", "zone_id", "zone_name",
        F.transform("ev", lambda e: e["event_id"]).cast("array<string>").alias("recent_event_ids"),
        F.transform("rc", lambda r: r["rec_id"]).cast("array<string>").alias("recent_rec_ids"),
        digest.alias("digest"),
    )


def zone_day_weather(readings: DataFrame) -> DataFrame:
    """Temperature beside load per zone and UTC date, to see how heat drives
    the daily peak: ``zone_id, date, mean_temp_c, min_temp_c, max_temp_c,
    readings_with_temp, peak_kw``."""
    temps = readings.groupBy("zone_id", F.to_date("ts").alias("date")).agg(
        F.avg("temperature_c").alias("mean_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.count("temperature_c").alias("readings_with_temp"),
    )
    return temps.join(daily_peaks(readings), ["zone_id", "date"], "left").select(
        "zone_id", "date", "mean_temp_c", "min_temp_c", "max_temp_c", "readings_with_temp", "peak_kw"
    )


def household_load_profile(readings: DataFrame) -> DataFrame:
    """Each household's mean load per UTC hour of day and day type, so that
    nudges can name the hours it actually uses: ``zone_id, household_id,
    hour, is_weekend, samples, mean_load_kw`` (3 places)."""
    return (
        readings.filter(F.col("load_kw").isNotNull())
        .groupBy("zone_id", "household_id", F.hour("ts").alias("hour"), (F.weekday("ts") >= 5).alias("is_weekend"))
        .agg(F.count("*").alias("samples"), exact_avg("load_kw").alias("mean"))
        .select("zone_id", "household_id", "hour", "is_weekend", "samples", round_half_away("mean", 3).alias("mean_load_kw"))
    )


def zone_load_growth(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Week-over-week growth of each zone's daily peak, to flag zones trending
    toward capacity before a stress day.

    Weeks start on Monday (UTC).  Columns: ``zone_id, week_start, days,
    mean_peak_kw, max_peak_kw, peak_change_pct`` (mean peak against the
    zone's previous week with data, NULL for its first) and
    ``pct_of_capacity`` (max peak over capacity, NULL when unregistered).
    The window runs per zone over its weeks only.
    """
    weekly = (
        daily_peaks(readings)
        .withColumn("week_start", F.date_trunc("week", F.col("date").cast("timestamp")).cast("date"))
        .groupBy("zone_id", "week_start")
        .agg(F.count("*").alias("days"), F.avg("peak_kw").alias("mean_peak_kw"), F.max("peak_kw").alias("max_peak_kw"))
    )
    prev = F.lag("mean_peak_kw").over(Window.partitionBy("zone_id").orderBy("week_start"))
    cap = zones.groupBy("zone_id").agg(F.max("capacity_kw").alias("capacity_kw"))
    return (
        weekly.withColumn("prev", prev)
        .join(cap, "zone_id", "left")
        .select(
            "zone_id",
            "week_start",
            "days",
            "mean_peak_kw",
            "max_peak_kw",
            round_half_away(F.try_divide(F.col("mean_peak_kw") - F.col("prev"), F.col("prev")) * F.lit(100.0), 1).alias(
                "peak_change_pct"
            ),
            round_half_away(F.try_divide(F.col("max_peak_kw"), F.col("capacity_kw")) * F.lit(100.0), 1).alias(
                "pct_of_capacity"
            ),
        )
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB).

EVENT_DETAIL_SQL = """
SELECT e.event_id, e.zone_id, z.zone_name, e.detected_at, e.window_start, e.window_end, e.severity,
       e.predicted_peak_kw, e.capacity_kw, e.reasoning
FROM stress_events e JOIN grid_zones z ON z.zone_id = e.zone_id"""

LATEST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.detected_at DESC, e.event_id) AS INTEGER) AS rank, e.event_id, e.zone_id,
       z.zone_name, e.detected_at, e.severity, e.predicted_peak_kw, e.capacity_kw
FROM stress_events e JOIN grid_zones z ON z.zone_id = e.zone_id
QUALIFY rank <= {n}"""

EVENT_RECOMMENDATIONS_SQL = """
SELECT event_id,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY target_type, created_at, rec_id) AS INTEGER) AS position,
       rec_id, target_type, household_id, message, action_suggested, sent, sent_at, created_at
FROM recommendations"""

LATEST_RECOMMENDATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, rec_id) AS INTEGER) AS rank, rec_id, event_id, target_type,
       household_id, message, action_suggested, sent, created_at
FROM recommendations
QUALIFY rank <= {n}"""

RECENT_EVENTS_PER_ZONE_SQL = """
SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY detected_at DESC, event_id) AS INTEGER) AS rank,
       event_id, detected_at, severity, window_start, window_end, predicted_peak_kw
FROM stress_events
QUALIFY rank <= {n}"""

RECENT_RECS_PER_HOUSEHOLD_SQL = """
SELECT household_id, CAST(row_number() OVER (PARTITION BY household_id ORDER BY created_at DESC, rec_id) AS INTEGER) AS rank,
       rec_id, event_id, target_type, message, action_suggested, sent, created_at
FROM recommendations WHERE household_id IS NOT NULL
QUALIFY rank <= {n}"""

LIST_ZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY zone_name, zone_id) AS INTEGER) AS position,
       zone_id, zone_name, capacity_kw, household_count
FROM grid_zones"""

ZONE_OVERVIEW_SQL = """
SELECT z.zone_id, z.zone_name, z.capacity_kw,
       coalesce((SELECT count(*) FROM households h WHERE h.zone_id = z.zone_id), 0) AS households,
       coalesce((SELECT count(*) FROM stress_events e WHERE e.zone_id = z.zone_id), 0) AS events
FROM grid_zones z"""

TABLE_COUNTS_SQL = """
SELECT 'households' AS table_name, count(*) AS rows FROM households
UNION ALL SELECT 'grid_zones', count(*) FROM grid_zones"""

COMPLETENESS_CHECK_SQL = """
SELECT zone_id, count(DISTINCT household_id) AS meters, count(DISTINCT household_id) * {days} * 24 AS expected_rows,
       count(*) AS actual_rows, count(DISTINCT (household_id, ts)) AS distinct_readings,
       count(*) = count(DISTINCT household_id) * {days} * 24 AS complete
FROM meter_readings GROUP BY zone_id"""

DAILY_PEAKS_CTE_SQL = """daily_peaks AS (
    SELECT zone_id, CAST(ts AS DATE) AS date, max(total) AS peak_kw FROM (
        SELECT zone_id, ts, sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 AS total
        FROM meter_readings WHERE load_kw IS NOT NULL GROUP BY zone_id, ts
    ) GROUP BY 1, 2
)"""

DAILY_PEAKS_SQL = "WITH " + DAILY_PEAKS_CTE_SQL + "\nSELECT zone_id, date, peak_kw FROM daily_peaks"

PEAK_BREACH_STATS_SQL = "WITH " + DAILY_PEAKS_CTE_SQL + """
SELECT p.zone_id, count(*) AS days, avg(p.peak_kw) AS mean_peak_kw, max(p.peak_kw) AS max_peak_kw,
       100.0 * avg(CASE WHEN p.peak_kw > z.capacity_kw * CAST(0.85 AS DOUBLE) THEN 1.0 ELSE 0.0 END) AS pct_days_over
FROM daily_peaks p JOIN grid_zones z ON z.zone_id = p.zone_id GROUP BY p.zone_id"""

TEMPERATURE_RANGE_SQL = """
SELECT zone_id, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c, count(temperature_c) AS readings_with_temp
FROM meter_readings GROUP BY zone_id"""

EVENT_WINDOW_PEAKS_SQL = """
WITH ev AS (
    SELECT event_id, zone_id, capacity_kw, date_trunc('hour', window_start) AS h0, date_trunc('hour', window_end) AS h1
    FROM stress_events WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND capacity_kw IS NOT NULL
),
hours AS (
    SELECT event_id, zone_id, capacity_kw, unnest(generate_series(h0, greatest(h0, h1), INTERVAL 1 HOUR)) AS hour FROM ev
),
loads AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour, sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 AS load
    FROM meter_readings WHERE load_kw IS NOT NULL GROUP BY 1, 2
),
joined AS (
    SELECT h.*, coalesce(l.load, 0.0) AS load FROM hours h LEFT JOIN loads l ON l.zone_id = h.zone_id AND l.hour = h.hour
),
best AS (
    SELECT event_id, zone_id, capacity_kw, arg_min(hour, (-load, hour)) AS peak_hour, max(load) AS peak_kw
    FROM joined GROUP BY 1, 2, 3
)
SELECT event_id, zone_id, peak_hour, peak_kw, peak_kw / capacity_kw * 100 AS pct_of_capacity,
       CASE WHEN peak_kw > capacity_kw THEN 'over' WHEN peak_kw > capacity_kw * CAST(0.85 AS DOUBLE) THEN 'warn' ELSE 'ok' END AS verdict
FROM best"""

UNREGISTERED_ZONES_SQL = """
SELECT zone_id, count(*) AS readings, count(DISTINCT household_id) AS meters
FROM meter_readings WHERE zone_id NOT IN (SELECT zone_id FROM grid_zones WHERE zone_id IS NOT NULL)
GROUP BY zone_id"""

INTEGRITY_AUDIT_SQL = """
SELECT * FROM (
    SELECT 'grid_zones' AS table_name, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows
    FROM grid_zones WHERE zone_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'grid_zones', 'duplicate_key', zone_id, count(*) FROM grid_zones WHERE zone_id IS NOT NULL
    GROUP BY zone_id HAVING count(*) > 1
    UNION ALL SELECT 'households', 'null_key', NULL, count(*) FROM households WHERE household_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'households', 'duplicate_key', household_id, count(*) FROM households WHERE household_id IS NOT NULL
    GROUP BY household_id HAVING count(*) > 1
    UNION ALL SELECT 'households', 'missing_parent', zone_id, count(*) FROM households
    WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM grid_zones WHERE zone_id IS NOT NULL) GROUP BY zone_id
    UNION ALL SELECT 'zone_forecasts', 'duplicate_key', zone_id || '|' || strftime(forecast_for, '%Y-%m-%d %H:%M:%S'), count(*)
    FROM zone_forecasts WHERE zone_id IS NOT NULL AND forecast_for IS NOT NULL GROUP BY 3 HAVING count(*) > 1
    UNION ALL SELECT 'zone_forecasts', 'missing_parent', zone_id, count(*) FROM zone_forecasts
    WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM grid_zones WHERE zone_id IS NOT NULL) GROUP BY zone_id
    UNION ALL SELECT 'stress_events', 'duplicate_key', event_id, count(*) FROM stress_events WHERE event_id IS NOT NULL
    GROUP BY event_id HAVING count(*) > 1
    UNION ALL SELECT 'stress_events', 'missing_parent', zone_id, count(*) FROM stress_events
    WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM grid_zones WHERE zone_id IS NOT NULL) GROUP BY zone_id
    UNION ALL SELECT 'recommendations', 'duplicate_key', rec_id, count(*) FROM recommendations WHERE rec_id IS NOT NULL
    GROUP BY rec_id HAVING count(*) > 1
    UNION ALL SELECT 'recommendations', 'missing_parent', event_id, count(*) FROM recommendations
    WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM stress_events WHERE event_id IS NOT NULL) GROUP BY event_id
)"""

CSV_EXPORT_SQL = """
SELECT 'grid_zones' AS table_name, count(*) AS rows_written FROM grid_zones
UNION ALL SELECT 'households', count(*) FROM households
UNION ALL SELECT 'meter_readings', count(*) FROM meter_readings"""

DERIVED_RESET_SQL = """
SELECT 'zone_forecasts' AS table_name, count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM zone_forecasts
UNION ALL SELECT 'stress_events', count(*), 0 FROM stress_events
UNION ALL SELECT 'recommendations', count(*), 0 FROM recommendations"""

ZONE_DAY_WEATHER_SQL = "WITH " + DAILY_PEAKS_CTE_SQL + """
SELECT t.zone_id, t.date, t.mean_temp_c, t.min_temp_c, t.max_temp_c, t.readings_with_temp, p.peak_kw
FROM (
    SELECT zone_id, CAST(ts AS DATE) AS date, avg(temperature_c) AS mean_temp_c, min(temperature_c) AS min_temp_c,
           max(temperature_c) AS max_temp_c, count(temperature_c) AS readings_with_temp
    FROM meter_readings GROUP BY 1, 2
) t LEFT JOIN daily_peaks p ON p.zone_id = t.zone_id AND p.date = t.date"""

HOUSEHOLD_LOAD_PROFILE_SQL = """
SELECT zone_id, household_id, CAST(hour(ts) AS INTEGER) AS hour, isodow(ts) >= 6 AS is_weekend, count(*) AS samples,
       CAST(round(CAST(sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 / count(*) AS DECIMAL(38, 9)), 3) AS DOUBLE) AS mean_load_kw
FROM meter_readings WHERE load_kw IS NOT NULL GROUP BY 1, 2, 3, 4"""

ZONE_LOAD_GROWTH_SQL = "WITH " + DAILY_PEAKS_CTE_SQL + """,
weekly AS (
    SELECT zone_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
           avg(peak_kw) AS mean_peak_kw, max(peak_kw) AS max_peak_kw
    FROM daily_peaks GROUP BY 1, 2
)
SELECT w.zone_id, w.week_start, w.days, w.mean_peak_kw, w.max_peak_kw,
       CAST(round(CAST((w.mean_peak_kw - lag(w.mean_peak_kw) OVER (PARTITION BY w.zone_id ORDER BY w.week_start))
            / nullif(lag(w.mean_peak_kw) OVER (PARTITION BY w.zone_id ORDER BY w.week_start), 0) * 100
            AS DECIMAL(38, 9)), 1) AS DOUBLE) AS peak_change_pct,
       CAST(round(CAST(w.max_peak_kw / nullif(z.capacity_kw, 0) * 100 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS pct_of_capacity
FROM weekly w LEFT JOIN (SELECT zone_id, max(capacity_kw) AS capacity_kw FROM grid_zones GROUP BY zone_id) z
     ON z.zone_id = w.zone_id"""
