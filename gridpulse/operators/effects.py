"""Did the warned households use less? Loads in each event's window against
matched hours of other days, for warned households and their neighbours.

No event reads the zone's history.  The baseline of a group is its load over
all dates in the hours of day and day types of the window, less what falls on
the window's own dates; and the neighbours are the zone less the warned
households.  So an event needs the 48 totals of its zone, the hours of its own
dates, and the same of the few households it warned.  Loads are summed as whole
numbers, which makes the differences exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.numeric import FINE_SCALE, LOAD_SCALE, fine_units, finite, micro_units
from gridpulse.functions.time import hour_start, is_weekend

WEEK_HOURS = 7 * 24


def hour_cell(hour: Column) -> Column:
    """Hour of day and day type as one number below 48."""
    return F.hour(hour) * 2 + is_weekend(hour).cast("int")


def hourly_sums(readings: DataFrame, *unit: str) -> DataFrame:
    """Exact load and number of loads per unit and clock hour: ``units, n``."""
    sums = readings.groupBy(*unit, hour_start("ts").alias("hour")).agg(
        F.sum(micro_units("load_kw")).alias("micro"), F.sum(fine_units("load_kw")).alias("fine"), F.count(finite("load_kw")).alias("n")
    )
    units = F.col("micro").cast("decimal(28,0)") * int(FINE_SCALE / LOAD_SCALE) + F.col("fine")
    return sums.filter("n > 0").select(*unit, "hour", units.cast("decimal(38,0)").alias("units"), "n")


def window_and_baseline(hours: DataFrame, windows: DataFrame, *unit: str) -> DataFrame:
    """Per event the load in its window and in its baseline hours:
    ``event, window_units, window_n, base_units, base_n``.

    ``windows`` has the event's unit, ``event`` (what tells it from others), ``first`` and
    ``last`` (the first and last hour) and ``cells`` (those of the window).
    """
    hours = hours.withColumns({"cell": hour_cell(F.col("hour")), "date": F.to_date("hour")})
    totals = hours.groupBy(*unit, "cell").agg(F.sum("units").alias("units"), F.sum("n").alias("n"))
    all_dates = windows.select("event", *unit, F.explode("cells").alias("cell")).join(totals, [*unit, "cell"]).select(
        "event", F.lit(False).alias("inside"), "units", "n"
    )
    dates = F.sequence(F.to_date("first"), F.to_date("last"))
    own = windows.select("*", F.explode(dates).alias("date")).join(hours, [*unit, "date"])
    less = own.filter(F.array_contains("cells", F.col("cell"))).select("event", F.lit(False).alias("inside"), (-F.col("units")).alias("units"), (-F.col("n")).alias("n"))
    inside = own.filter(F.col("hour").between(F.col("first"), F.col("last"))).select("event", F.lit(True).alias("inside"), "units", "n")
    pick = lambda c, inside: F.sum(F.when(F.col("inside") == inside, F.col(c)))
    return all_dates.unionAll(less).unionAll(inside).groupBy("event").agg(
        pick("units", True).alias("window_units"), pick("n", True).alias("window_n"),
        pick("units", False).alias("base_units"), pick("n", False).alias("base_n"),
    )


def change(sums: dict[str, Column]) -> Column:
    """Mean load in the window over that of the baseline, less 1."""
    mean = lambda part: sums[f"{part}_units"].cast("double") / F.nullif(sums[f"{part}_n"], F.lit(0))
    return mean("window") / F.when(mean("base") > 0, mean("base")) - 1


def nudge_effect(events: DataFrame, recs: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per stored event with both window times: ``event_id, zone_id,
    warned, others, warned_change, others_change, effect``.

    Warned households were sent a recommendation of the event before its window
    began and have readings in its zone; the others are all else with readings
    there.  A change is NULL where a group has no load in the window or no
    positive baseline.  A window that ends before it begins holds no hours.
    """
    key = ["event_id", "zone_id", "window_start", "window_end"]
    timed = events.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()).select(key)
    first, last = hour_start("window_start"), hour_start("window_end")
    # A week of hours holds every hour of day on both day types.
    week = F.sequence(first, F.least(last, F.timestamp_add("HOUR", F.lit(WEEK_HOURS), first)), F.expr("INTERVAL 1 HOUR"))
    windows = timed.distinct().select(
        F.struct(*key).alias("event"), *key, first.alias("first"), last.alias("last"),
        F.when(first <= last, F.array_distinct(F.transform(week, hour_cell))).alias("cells"),
    )
    held = windows.filter("first <= last")

    households = readings.groupBy("zone_id", "household_id").agg(F.count("*").alias("rows"))
    sent = recs.filter((F.col("target_type") == "household") & F.col("sent")).select("event_id", "household_id", "sent_at")
    warned = (
        windows.join(sent, "event_id")
        .filter(F.col("sent_at") < F.col("window_start"))
        .select("event", "zone_id", "household_id", "first", "last", "cells")
        .dropDuplicates(["event", "household_id"])
        .join(households.select("zone_id", "household_id"), ["zone_id", "household_id"])
    )
    unit = ["zone_id", "household_id"]
    own = readings.join(warned.select(*unit).distinct(), unit, "left_semi")
    of_warned = window_and_baseline(hourly_sums(own, *unit), warned.filter("first <= last"), *unit)
    of_zone = window_and_baseline(hourly_sums(readings, "zone_id"), held, "zone_id")

    sums = ("window_units", "window_n", "base_units", "base_n")
    warned_sums = {c: F.coalesce(F.col(f"warned_{c}"), F.lit(0)) for c in sums}
    others_sums = {c: F.coalesce(F.col(c), F.lit(0)) - warned_sums[c] for c in sums}
    counted = (
        windows.select("event", *key)
        .join(households.groupBy("zone_id").agg(F.count("*").alias("households")), "zone_id", "left")
        .join(warned.groupBy("event").agg(F.count("*").alias("warned")), "event", "left")
        .join(of_zone, "event", "left")
        .join(of_warned.withColumnsRenamed({c: f"warned_{c}" for c in sums}), "event", "left")
        .withColumns({"warned_change": change(warned_sums), "others_change": change(others_sums)})
    )
    number = F.coalesce(F.col("warned"), F.lit(0))
    results = counted.select(
        "event", number.alias("warned"), (F.coalesce(F.col("households"), F.lit(0)) - number).alias("others"), "warned_change", "others_change"
    )
    # Stored rows that repeat an event each get its figures.
    return timed.withColumn("event", F.struct(*key)).join(results, "event").select(
        "event_id", "zone_id", "warned", "others", "warned_change", "others_change", (F.col("warned_change") - F.col("others_change")).alias("effect")
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB): every event against all readings of its zone.

NUDGE_EFFECT_SQL = """
WITH timed AS (
    SELECT row_number() OVER () AS n, event_id, zone_id, window_start,
           date_trunc('hour', window_start) AS first_hour, date_trunc('hour', window_end) AS last_hour
    FROM stress_events WHERE window_start IS NOT NULL AND window_end IS NOT NULL
),
warned AS (
    SELECT DISTINCT e.n, r.household_id
    FROM timed e JOIN recommendations r ON r.event_id = e.event_id
    WHERE r.target_type = 'household' AND r.sent AND r.sent_at < e.window_start
),
cells AS (
    SELECT DISTINCT n, hour(h) AS hod, isodow(h) >= 6 AS weekend
    FROM timed, generate_series(first_hour, last_hour, INTERVAL 1 HOUR) s(h)
),
marked AS (
    SELECT e.n, r.household_id, r.load_kw, w.household_id IS NOT NULL AS is_warned,
           date_trunc('hour', r.ts) BETWEEN e.first_hour AND e.last_hour AS inside,
           c.n IS NOT NULL AND NOT CAST(r.ts AS DATE) BETWEEN CAST(e.first_hour AS DATE) AND CAST(e.last_hour AS DATE) AS base
    FROM timed e JOIN meter_readings r ON r.zone_id = e.zone_id
    LEFT JOIN warned w ON w.n = e.n AND w.household_id = r.household_id
    LEFT JOIN cells c ON c.n = e.n AND c.hod = hour(r.ts) AND c.weekend = (isodow(r.ts) >= 6)
),
groups AS (
    SELECT n, is_warned, count(DISTINCT household_id) AS households,
           avg(load_kw) FILTER (inside) AS in_window, avg(load_kw) FILTER (base) AS in_base
    FROM marked GROUP BY n, is_warned
),
changes AS (
    SELECT n, is_warned, households, CASE WHEN in_base > 0 THEN in_window / in_base - 1 END AS change FROM groups
)
SELECT e.event_id, e.zone_id, coalesce(w.households, 0) AS warned, coalesce(o.households, 0) AS others,
       w.change AS warned_change, o.change AS others_change, w.change - o.change AS effect
FROM timed e LEFT JOIN changes w ON w.n = e.n AND w.is_warned LEFT JOIN changes o ON o.n = e.n AND NOT o.is_warned"""
