"""What to do about a forecast: how likely stress is, and whom to ask to prevent it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import STRESS_THRESHOLD
from gridpulse.functions.numeric import exact_sum
from gridpulse.functions.text import is_blank
from gridpulse.operators.series import with_day, zone_anchors
from gridpulse.operators.stress import zone_capacity

BAND = 0.05  # width of the bands of forecast peak over threshold
NEAR_BANDS = 2  # neighbouring bands on each side that count too, with less weight
PRIOR_DAYS = 2.0
RELIEF_BANDS = 8  # bands of household relief for each doubling


def stress_risk(zones: DataFrame, forecast_rows: DataFrame, day_loads: DataFrame, first_day: int) -> DataFrame:
    """The probability of stress per registered zone and day from ``first_day`` on.

    Earlier days show how often stress followed a forecast peak that far above or
    below the threshold.  Peaks are put into bands, and the days before are counted
    per band over all zones; neighbouring bands count too, with falling weight.
    While few days are known, the probability stays near a curve that passes one
    half where the peak meets the threshold.

    ``forecast_rows`` and ``day_loads`` are those of
    :func:`gridpulse.operators.stress.alert_backtest`; they should begin before
    ``first_day``.  Columns: ``zone_id, day, alert, risk, stressed`` (NULL for a day
    without loads).
    """
    capacity = zone_capacity(zones).withColumn("threshold", F.col("capacity_kw") * F.lit(STRESS_THRESHOLD))
    day = (F.col("origin_day") + 1).cast("int").alias("day")
    peaks = forecast_rows.groupBy("zone_id", day).agg(F.max("yhat").alias("expected"))
    actual = day_loads.groupBy("zone_id", "day").agg(F.max("load_kw").alias("actual"))
    ratio = F.least(F.lit(3.0), F.col("expected") / F.col("threshold"))
    days = peaks.join(capacity, "zone_id").join(actual, ["zone_id", "day"], "left").select(
        "zone_id", "day", (F.col("expected") > F.col("threshold")).alias("alert"), (F.col("actual") > F.col("threshold")).alias("stressed"),
        F.coalesce(ratio, F.lit(3.0)).alias("ratio"),
    ).withColumn("band", F.floor(F.col("ratio") / F.lit(BAND)).cast("int"))

    spread = F.explode(F.sequence(F.lit(-NEAR_BANDS), F.lit(NEAR_BANDS)))
    weight = F.pow(F.lit(0.5), F.abs("off"))
    known = days.filter(F.col("stressed").isNotNull()).groupBy("day", "band").agg(F.count("*").alias("n"), F.count_if("stressed").alias("hits"))
    near = known.select("*", spread.alias("off")).groupBy("day", (F.col("band") + F.col("off")).alias("band")).agg(
        F.sum(F.col("n") * weight).alias("n"), F.sum(F.col("hits") * weight).alias("hits")
    )
    # Counts run over the days before; there is one row per day and band.
    wanted = days.select("day", "band").distinct().join(near, ["day", "band"], "full_outer")
    before = Window.partitionBy("band").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    seen = wanted.select("day", "band", *[F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(c) for c in ("n", "hits")])
    curve = 1 / (1 + F.exp(F.lit(-6.0) * (F.col("ratio") - 1)))
    risk = (F.col("hits") + curve * PRIOR_DAYS) / (F.col("n") + PRIOR_DAYS)
    return days.filter(F.col("day") >= first_day).join(seen, ["day", "band"]).select("zone_id", "day", "alert", risk.alias("risk"), "stressed")


def relief_plan(readings: DataFrame, households: DataFrame, alerts: DataFrame, shift: float = 0.3) -> DataFrame:
    """The fewest reachable households that could bring a forecast peak down.

    ``alerts`` has ``zone_id, day, peak_hour, needed_kw``.  A household can give
    ``shift`` of its mean load before that day at the peak's hour of day, and is
    reachable with an email address.  Columns: ``zone_id, day, rank, household_id,
    peak_hour, needed_kw, relief_kw, total_kw``, the largest relief first, up to the
    household with which the total suffices.  An alert nobody can help with has one
    row of rank 0.
    """
    wanted = alerts.withColumn("hour_of_day", F.hour("peak_hour"))
    reachable = households.filter(~is_blank("email")).select("household_id").distinct()
    loads = (
        with_day(readings.select("zone_id", "household_id", "ts", "load_kw"), zone_anchors(readings))
        .withColumn("hour_of_day", F.hour("ts"))
        .join(wanted.select("zone_id", "hour_of_day").distinct(), ["zone_id", "hour_of_day"], "left_semi")
        .groupBy("zone_id", "household_id", "hour_of_day", "day")
        .agg(exact_sum("load_kw").alias("kw"), F.count("load_kw").alias("n"))
        .join(reachable, "household_id", "left_semi")
    )
    before = loads.withColumnRenamed("day", "loaded_day").join(wanted, ["zone_id", "hour_of_day"]).filter(F.col("loaded_day") < F.col("day"))
    relief = before.groupBy("zone_id", "day", "household_id", "peak_hour", "needed_kw").agg(
        (F.lit(shift) * exact_sum("kw") / F.nullif(F.sum("n"), F.lit(0))).alias("relief_kw")
    ).filter("relief_kw > 0")
    # One zone may have very many candidates.  Totals therefore run over bands of similar
    # relief first, and households are only ordered within the bands that are needed.
    key = ["zone_id", "day"]
    banded = relief.withColumn("band", F.floor(F.log2("relief_kw") * RELIEF_BANDS))
    above = Window.partitionBy(*key).orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy(*key, "band").agg(F.count("*").alias("n"), exact_sum("relief_kw").alias("kw")).select(
        *key, "band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"), F.coalesce(F.sum("kw").over(above), F.lit(0.0)).alias("kw_above")
    )
    best = Window.partitionBy(*key, "band").orderBy(F.col("relief_kw").desc(), "household_id")
    so_far = best.rowsBetween(Window.unboundedPreceding, 0)
    planned = banded.join(bands, [*key, "band"]).filter((F.col("n_above") == 0) | (F.col("kw_above") < F.col("needed_kw"))).withColumns({
        "rank": (F.col("n_above") + F.row_number().over(best)).cast("int"),
        "total_kw": F.col("kw_above") + F.sum("relief_kw").over(so_far),
    })
    order = [*key, "rank", "household_id", "peak_hour", "needed_kw", "relief_kw", "total_kw"]
    chosen = planned.filter((F.col("rank") == 1) | (F.col("total_kw") - F.col("relief_kw") < F.col("needed_kw"))).select(order)
    nobody = alerts.join(bands.select(*key).distinct(), key, "left_anti").select(
        *key, F.lit(0).alias("rank"), F.lit(None).cast("string").alias("household_id"), "peak_hour", "needed_kw",
        F.lit(0.0).alias("relief_kw"), F.lit(0.0).alias("total_kw"),
    )
    return chosen.unionByName(nobody)


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB): follows the forecast CTEs and the stress per day.

RELIEF_PLAN_SELECT = """
, alerts AS (
    SELECT s.zone_id, s.k AS day, s.predicted_peak_kw - s.capacity_kw * CAST(0.85 AS DOUBLE) AS needed_kw, min(l.hour) AS peak_hour
    FROM fc_stress s JOIN fc_loads l ON l.zone_id = s.zone_id AND l.k = s.k AND l.load = s.predicted_peak_kw GROUP BY ALL
),
relief AS (
    SELECT a.zone_id, a.day, a.peak_hour, a.needed_kw, r.household_id, 
           CAST(0.3 AS DOUBLE) * (sum(CAST(round(r.load_kw * 1000000) AS BIGINT)) / 1000000.0) / count(r.load_kw) AS relief_kw
    FROM alerts a JOIN anchored r ON r.zone_id = a.zone_id AND r.day < a.day AND hour(r.ts) = hour(a.peak_hour)
    WHERE r.household_id IN (SELECT household_id FROM households WHERE trim(email, ' ' || chr(9) || chr(10) || chr(13)) <> '')
    GROUP BY ALL HAVING avg(r.load_kw) > 0
),
planned AS (
    SELECT *, row_number() OVER w AS rank, sum(relief_kw) OVER (w ROWS UNBOUNDED PRECEDING) AS total_kw
    FROM relief WINDOW w AS (PARTITION BY zone_id, day ORDER BY relief_kw DESC, household_id)
)
SELECT zone_id, CAST(day AS INTEGER) AS day, CAST(rank AS INTEGER) AS rank, household_id, peak_hour, needed_kw, relief_kw, total_kw
FROM planned WHERE rank = 1 OR total_kw - relief_kw < needed_kw
UNION ALL
SELECT zone_id, CAST(day AS INTEGER), 0, NULL, peak_hour, needed_kw, 0, 0 FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM relief r WHERE r.zone_id = a.zone_id AND r.day = a.day)"""
