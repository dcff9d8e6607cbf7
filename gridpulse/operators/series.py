"""Zone day numbering and hourly load series.

A zone's *day* is not a calendar date: day N covers whole elapsed hours
``(N-1)*24`` to ``N*24-1`` counted from the zone's earliest reading (its
anchor), so a day need not start on the hour.  Hourly series sum the loads of
a zone per clock hour (UTC); hours without readings have no row.

Plan shape: readings are first summed per (zone, exact timestamp) with a
map-side partial aggregate, so the join with the per-zone anchors and the day
filter touch one row per zone-instant rather than one per meter, and a busy
zone never funnels raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.numeric import exact_avg, exact_sum, round_half_away
from gridpulse.functions.time import day_number, hour_start, whole_hours_between


def zone_anchors(readings: DataFrame) -> DataFrame:
    """Earliest reading time per zone: ``zone_id, anchor``.

    Every row counts, whatever its load.
    """
    return readings.groupBy("zone_id").agg(F.min("ts").alias("anchor"))


def day_index(readings: DataFrame) -> DataFrame:
    """Every reading with its whole elapsed hours and day number.

    Columns: ``seq, zone_id, ts, anchor, hours_elapsed, day``.
    """
    anchors = zone_anchors(readings)
    h = whole_hours_between("anchor", "ts")
    return (
        readings.select("seq", "zone_id", "ts")
        .join(anchors, "zone_id")
        .select(
            "seq",
            "zone_id",
            "ts",
            "anchor",
            h.cast("bigint").alias("hours_elapsed"),
            day_number(h).alias("day"),
        )
    )


def with_day(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Attach ``day`` (from ``ts`` and the zone anchor) to any zone-keyed rows."""
    return df.join(anchors, "zone_id").withColumn(
        "day", day_number(whole_hours_between("anchor", "ts"))
    )


def with_own_day(instants: DataFrame) -> DataFrame:
    """Attach ``day`` to rows that hold every reading time of their zones.

    The anchor is the earliest of them, so neither a join nor a second scan is
    needed.  There is one row per zone and reading time, however many meters a
    zone has.
    """
    anchor = F.min("ts").over(Window.partitionBy("zone_id"))
    return instants.withColumn("day", day_number(whole_hours_between(anchor, "ts")))


def instant_totals(readings: DataFrame) -> DataFrame:
    """Zone totals per exact reading time: ``zone_id, ts, load_kw``.

    ``load_kw`` sums the non-NULL loads and is NULL when all are NULL.  This
    is the partial aggregate that every hourly series starts from.
    """
    return readings.groupBy("zone_id", "ts").agg(exact_sum("load_kw").alias("load_kw"))


def anchors_from_hourly(hourly_days: DataFrame) -> DataFrame:
    """Zone anchors from an hourly table (its ``first_ts`` column), without
    scanning the readings again."""
    return hourly_days.groupBy("zone_id").agg(F.min("first_ts").alias("anchor"))


def hourly_by_day(readings: DataFrame) -> DataFrame:
    """Zone load per zone day and clock hour: ``zone_id, day, hour, load_kw``
    and ``first_ts`` (the earliest reading time in the row).

    With an anchor off the hour one clock hour can belong to two days; it
    then has one row per day, so a day filter followed by a sum over days
    gives exactly the rows of the chosen days.
    """
    return (
        with_own_day(instant_totals(readings))
        .groupBy("zone_id", "day", hour_start("ts").alias("hour"))
        .agg(exact_sum("load_kw").alias("load_kw"), F.min("ts").alias("first_ts"))
    )


def _sum_over_days(hourly_days: DataFrame) -> DataFrame:
    return hourly_days.groupBy("zone_id", "hour").agg(exact_sum("load_kw").alias("load_kw"))


def load_through_day(readings: DataFrame, day: int) -> DataFrame:
    """Hourly zone load for days 1..day: ``zone_id, hour, load_kw``."""
    if day < 1:
        raise ValueError("day must be >= 1")
    return _sum_over_days(hourly_by_day(readings).filter(F.col("day") <= day))


def load_for_day(readings: DataFrame, day: int) -> DataFrame:
    """Hourly zone load for one zone day: ``zone_id, hour, load_kw``."""
    if day < 1:
        raise ValueError("day must be >= 1")
    return _sum_over_days(hourly_by_day(readings).filter(F.col("day") == day))


def hourly_load(readings: DataFrame, as_of=None, days_back: int = 30) -> DataFrame:
    """Zone load per clock hour for readings at or after ``as_of - days_back``.

    ``as_of`` is a timestamp, by default that of the latest reading.  There is
    no upper bound.
    """
    back = lambda end: F.timestamp_add("DAY", F.lit(-days_back), end)
    # The subquery gives the bound itself, so that it reaches the Parquet scan.
    start = readings.select(back(F.max("ts"))).scalar() if as_of is None else back(F.lit(as_of).cast("timestamp"))
    recent = readings.filter(F.col("ts") >= start)
    return (
        instant_totals(recent)
        .groupBy("zone_id", hour_start("ts").alias("hour"))
        .agg(exact_sum("load_kw").alias("load_kw"))
    )


def latest_reading_time(readings: DataFrame):
    """Scalar-subquery Column holding the latest reading time."""
    return readings.select(F.max("ts")).scalar()


def chart_series(hourly: DataFrame) -> DataFrame:
    """Chart-ready rows: ``zone_id, hour, label ('MM-dd HH:mm'), load_kw`` (2 places)."""
    return hourly.select(
        "zone_id",
        "hour",
        F.date_format("hour", "MM-dd HH:mm").alias("label"),
        round_half_away("load_kw", 2).alias("load_kw"),
    )


def series_tail(series: DataFrame, n: int = 24, keys=("zone_id",)) -> DataFrame:
    """The ``n`` latest rows of each series by hour, numbered ``pos`` from 1.

    ``series`` has ``hour`` and ``load_kw``; rows with a NULL load are
    dropped first, so with gaps the tail spans more than ``n`` hours.  The
    rank filter lets Spark cut each partition to its top rows before the
    shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
    return (
        series.filter(F.col("load_kw").isNotNull())
        .withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= n)
    )


def zone_day_bounds(zone_days: DataFrame, anchors: DataFrame) -> tuple[str, str] | None:
    """Earliest start and latest end (UTC text) of the given zone days.

    A filter on the derived ``day`` cannot reach the Parquet scan; a plain
    time range computed from these two values can, so the scan skips row
    groups (and date partitions) outside the days of interest.
    """
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    row = (
        zone_days.join(anchors, "zone_id")
        .agg(
            F.date_format(F.min(F.timestamp_add("HOUR", (F.col("day") - 1) * 24, F.col("anchor"))), fmt).alias("lo"),
            F.date_format(F.max(F.timestamp_add("HOUR", F.col("day") * 24, F.col("anchor"))), fmt).alias("hi"),
        )
        .first()
    )
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


def within_bounds(readings: DataFrame, bounds: tuple[str, str] | None) -> DataFrame:
    """Readings inside ``bounds`` (none when there are no bounds)."""
    if bounds is None:
        return readings.filter(F.lit(False))
    lo, hi = bounds
    return readings.filter((F.col("ts") >= F.to_timestamp(F.lit(lo))) & (F.col("ts") < F.to_timestamp(F.lit(hi))))


def household_day_load(readings: DataFrame, day: int) -> DataFrame:
    """Mean load per zone, household and archetype on one zone day.

    Columns ``zone_id, household_id, archetype, avg_load_kw`` (3 places) plus
    the unrounded ``mean_load_kw`` used for ranking.
    """
    anchors = zone_anchors(readings)
    bounds = zone_day_bounds(anchors.select("zone_id", F.lit(day).alias("day")), anchors)
    rows = with_day(
        within_bounds(readings, bounds).select("zone_id", "household_id", "archetype", "ts", "load_kw"), anchors
    ).filter(F.col("day") == day)
    return (
        rows.groupBy("zone_id", "household_id", "archetype")
        .agg(exact_avg("load_kw").alias("mean_load_kw"))
        .withColumn("avg_load_kw", round_half_away("mean_load_kw", 3))
    )


def rank_contributors(household_load: DataFrame, k: int = 8, keys=("zone_id",)) -> DataFrame:
    """Top ``k`` households by unrounded mean load within each key group.

    Ties break on household id, then archetype (NULL last).  Columns: the
    keys, ``rank, household_id, archetype, avg_load_kw``.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col("mean_load_kw").desc(),
        F.col("household_id").asc(),
        F.col("archetype").asc_nulls_last(),
    )
    return (
        household_load.filter(F.col("mean_load_kw").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*keys, "rank", "household_id", "archetype", "avg_load_kw")
    )


def top_contributors(readings: DataFrame, day: int, k: int = 8) -> DataFrame:
    """Households drawing the most load per zone on one zone day."""
    return rank_contributors(household_day_load(readings, day), k)


def zone_ids(readings: DataFrame) -> DataFrame:
    """Distinct zone ids present in the readings."""
    return readings.select("zone_id").distinct()


def load_history(
    readings: DataFrame, zones: DataFrame, forecasts: DataFrame, day: int, days: int = 3
) -> DataFrame:
    """Actual hourly load of registered zones over their last ``days`` days
    through ``day``, paired with the stored prediction of the same minute.

    Columns: ``zone_id, hour, label, actual, predicted``.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    registered = zones.select("zone_id").distinct()
    tail = series_tail(
        load_through_day(readings, day).join(registered, "zone_id", "left_semi"), n=days * 24
    )
    predicted = (
        forecasts.select(
            "zone_id",
            F.date_trunc("minute", "forecast_for").alias("minute"),
            F.col("predicted_load_kw").alias("predicted"),
        )
        .groupBy("zone_id", "minute")
        .agg(F.max("predicted").alias("predicted"))
    )
    return (
        tail.withColumn("minute", F.date_trunc("minute", "hour"))
        .join(predicted, ["zone_id", "minute"], "left")
        .select(
            "zone_id",
            "hour",
            F.date_format("hour", "yyyy-MM-dd HH:mm").alias("label"),
            round_half_away("load_kw", 2).alias("actual"),
            "predicted",
        )
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views by name, session time zone UTC).
# The tests compare each job with these statements.

# Readings with their zone anchor, whole elapsed hours and zone day.
ANCHORED_READINGS_CTE = """anchored AS (
    SELECT r.*, a.anchor,
           date_sub('hour', a.anchor, r.ts) AS hours_elapsed,
           CAST(date_sub('hour', a.anchor, r.ts) // 24 + 1 AS INTEGER) AS day
    FROM meter_readings r
    JOIN (SELECT zone_id, min(ts) AS anchor FROM meter_readings GROUP BY zone_id) a USING (zone_id)
)"""

DAY_INDEX_SQL = "WITH " + ANCHORED_READINGS_CTE + """
SELECT seq, zone_id, ts, anchor, hours_elapsed, day FROM anchored"""

HOURLY_LOAD_SQL = """
SELECT zone_id, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load_kw
FROM meter_readings
WHERE ts >= (SELECT max(ts) FROM meter_readings) - INTERVAL {days_back} DAY
GROUP BY 1, 2"""

LOAD_THROUGH_DAY_SQL = "WITH " + ANCHORED_READINGS_CTE + """
SELECT zone_id, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load_kw
FROM anchored WHERE day <= {day} GROUP BY 1, 2"""

LOAD_FOR_DAY_SQL = "WITH " + ANCHORED_READINGS_CTE + """
SELECT zone_id, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load_kw
FROM anchored WHERE day = {day} GROUP BY 1, 2"""

HOUSEHOLD_DAY_LOAD_SQL = "WITH " + ANCHORED_READINGS_CTE + """
SELECT zone_id, household_id, archetype, CAST(round(CAST((sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 / count(load_kw)) AS DECIMAL(38, 9)), 3) AS DOUBLE) AS avg_load_kw
FROM anchored WHERE day = {day} GROUP BY 1, 2, 3"""

TOP_CONTRIBUTORS_SQL = "WITH " + ANCHORED_READINGS_CTE + """,
loads AS (
    SELECT zone_id, household_id, archetype, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0 / count(load_kw)) AS mean_load
    FROM anchored WHERE day = {day} GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id
        ORDER BY mean_load DESC, household_id ASC, archetype ASC NULLS LAST) AS rank
    FROM loads WHERE mean_load IS NOT NULL
)
SELECT zone_id, CAST(rank AS INTEGER) AS rank, household_id, archetype, CAST(round(CAST(mean_load AS DECIMAL(38, 9)), 3) AS DOUBLE) AS avg_load_kw
FROM ranked WHERE rank <= {k}"""

SERIES_TAIL_SQL = "WITH " + ANCHORED_READINGS_CTE + """,
series AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load_kw
    FROM anchored WHERE day <= {day} GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hour DESC) AS pos
    FROM series WHERE load_kw IS NOT NULL
)
SELECT zone_id, hour, load_kw, CAST(pos AS INTEGER) AS pos FROM ranked WHERE pos <= {n}"""

ZONE_IDS_SQL = "SELECT DISTINCT zone_id FROM meter_readings"

CHART_SERIES_SQL = """
SELECT zone_id, date_trunc('hour', ts) AS hour, strftime(date_trunc('hour', ts), '%m-%d %H:%M') AS label,
       CAST(round(CAST((sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS load_kw
FROM meter_readings
WHERE ts >= (SELECT max(ts) FROM meter_readings) - INTERVAL {days_back} DAY
GROUP BY 1, 2, 3"""

LOAD_HISTORY_SQL = "WITH " + ANCHORED_READINGS_CTE + """,
series AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS load_kw
    FROM anchored WHERE day <= {day} AND zone_id IN (SELECT zone_id FROM grid_zones) GROUP BY 1, 2
),
tail AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hour DESC) AS pos
    FROM series WHERE load_kw IS NOT NULL
),
pred AS (
    SELECT zone_id, date_trunc('minute', forecast_for) AS minute, max(predicted_load_kw) AS predicted
    FROM zone_forecasts GROUP BY 1, 2
)
SELECT t.zone_id, t.hour, strftime(t.hour, '%Y-%m-%d %H:%M') AS label, CAST(round(CAST(t.load_kw AS DECIMAL(38, 9)), 2) AS DOUBLE) AS actual, p.predicted
FROM tail t LEFT JOIN pred p ON p.zone_id = t.zone_id AND p.minute = date_trunc('minute', t.hour)
WHERE t.pos <= {days} * 24"""
