"""Expanding-window backtest of the zone forecast.

Origins run from ``current_day - test_days`` to ``current_day - 1`` and are
never below 2.  Each origin's 24-hour forecast is paired with the actual
hourly load through day ``origin + 1``; pairs with an actual above 0.01 kW
count.  Overall figures pool the hourly errors of all folds (they are not
means of the daily figures).

One hourly table serves every zone and fold: the history for all origins
(and their next days) is built in a single generator pass, not refetched
per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.numeric import round_half_away

from gridpulse.config import (
    BACKTEST_CURRENT_DAY,
    BACKTEST_MIN_ACTUAL_KW,
    BACKTEST_MIN_ORIGIN,
    BACKTEST_TEST_DAYS,
    FORECAST,
)
from gridpulse.operators import forecast as fc

DAILY_TYPE = "array<struct<origin_day:int,hours:bigint,mape:double,rmse:double>>"


def fold_origins(current_day: int = BACKTEST_CURRENT_DAY, test_days: int = BACKTEST_TEST_DAYS) -> tuple[int, int] | None:
    """First and last origin of the folds, or None when there are none."""
    first = max(current_day - test_days, BACKTEST_MIN_ORIGIN)
    last = current_day - 1
    return (first, last) if last >= first else None


def forecast_errors(state: fc.ForecastState, first: int, last: int, periods: int = 24) -> DataFrame:
    """Forecast/actual pairs for origins ``first..last``.

    ``state`` must cover origins ``first..last + 1`` (see
    :func:`gridpulse.operators.forecast.forecast_state`) so that the actual
    load through day ``origin + 1`` is known.  Columns:
    ``zone_id, origin_day, ds, actual, yhat, ape, se``.
    """
    rows = fc.forecast(state, periods).filter(
        (F.col("origin_day") >= first) & (F.col("origin_day") <= last)
    )
    paired = fc.actual_next_day(state, rows).filter(F.col("actual") > BACKTEST_MIN_ACTUAL_KW)
    return paired.select(
        "zone_id",
        "origin_day",
        "ds",
        "actual",
        "yhat",
        (F.abs(F.col("actual") - F.col("yhat")) / F.col("actual") * F.lit(100.0)).alias("ape"),
        F.pow(F.col("actual") - F.col("yhat"), 2).alias("se"),
    )


def backtest_folds(zones: DataFrame, state: fc.ForecastState, first: int, last: int) -> DataFrame:
    """One row per registered zone and origin with the fold's history size."""
    gate = state.gate.filter(F.col("origin_day") <= last)
    origins = zones.select("zone_id").distinct().select(
        "zone_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("origin_day")
    )
    return origins.join(gate, ["zone_id", "origin_day"], "left").select(
        "zone_id",
        F.col("origin_day").cast("int").alias("origin_day"),
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("history_points"),
        (F.coalesce(F.col("points"), F.lit(0)) >= FORECAST.min_points).alias("forecast_ok"),
        "last_hour",
    )


def backtest_daily(errors: DataFrame) -> DataFrame:
    """Per zone and origin: ``hours, mape, rmse``."""
    return errors.groupBy("zone_id", "origin_day").agg(
        F.count("*").alias("hours"),
        round_half_away(F.avg("ape"), 2).alias("mape"),
        round_half_away(F.sqrt(F.avg("se")), 3).alias("rmse"),
    )


def backtest_overall(zones: DataFrame, errors: DataFrame) -> DataFrame:
    """Per registered zone: pooled metrics and the per-fold list."""
    daily = backtest_daily(errors)
    lists = daily.groupBy("zone_id").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("origin_day").cast("int").alias("origin_day"), "hours", "mape", "rmse"))
        ).alias("daily"),
        F.count("*").cast("int").alias("days"),
    )
    pooled = errors.groupBy("zone_id").agg(
        F.count("*").alias("hours"),
        round_half_away(F.avg("ape"), 2).alias("mape"),
        round_half_away(F.sqrt(F.avg("se")), 3).alias("rmse"),
    )
    return (
        zones.select("zone_id")
        .distinct()
        .join(lists, "zone_id", "left")
        .join(pooled, "zone_id", "left")
        .select(
            "zone_id",
            F.coalesce(F.col("days"), F.lit(0)).alias("days"),
            F.coalesce(F.col("hours"), F.lit(0)).cast("bigint").alias("hours"),
            "mape",
            "rmse",
            F.coalesce(F.col("daily"), F.array().cast(DAILY_TYPE)).cast(DAILY_TYPE).alias("daily"),
            F.when(
                F.col("days").isNull(),
                F.lit("No backtest fold had enough history or actual load to compare."),
            )
            .otherwise(F.format_string("Pooled over %d hours in %d folds.", F.col("hours"), F.col("days")))
            .alias("note"),
        )
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB): needs the forecast CTEs over origins
# first..last+1; ``errors`` keeps origins up to {last}.

ERRORS_CTE_SQL = """errors AS (
    SELECT f.zone_id, f.origin_day, f.ds, h.y AS actual, f.yhat,
           abs(h.y - f.yhat) / h.y * 100 AS ape, power(h.y - f.yhat, 2) AS se
    FROM forecast f JOIN hist h ON h.zone_id = f.zone_id AND h.origin_day = f.origin_day + 1 AND h.ds = f.ds
    WHERE h.y > 0.01 AND f.origin_day <= {last}
),
reg_errors AS (SELECT * FROM errors WHERE zone_id IN (SELECT zone_id FROM grid_zones)),
daily AS (
    SELECT zone_id, origin_day, count(*) AS hours, CAST(round(CAST(avg(ape) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mape, CAST(round(CAST(sqrt(avg(se)) AS DECIMAL(38, 9)), 3) AS DOUBLE) AS rmse
    FROM reg_errors GROUP BY 1, 2
)"""

FORECAST_ERRORS_SELECT = "SELECT zone_id, origin_day, ds, actual, yhat, ape, se FROM errors"

BACKTEST_DAILY_SELECT = "SELECT zone_id, origin_day, hours, mape, rmse FROM daily"

BACKTEST_FOLDS_SELECT = """
SELECT z.zone_id, CAST(o.origin_day AS INTEGER) AS origin_day, coalesce(g.points, 0) AS history_points,
       coalesce(g.points, 0) >= 24 AS forecast_ok, g.last_hour
FROM (SELECT DISTINCT zone_id FROM grid_zones) z CROSS JOIN range({first}, {last} + 1) o(origin_day)
LEFT JOIN gate g ON g.zone_id = z.zone_id AND g.origin_day = o.origin_day"""

BACKTEST_OVERALL_SELECT = """
SELECT z.zone_id, CAST(coalesce(d.days, 0) AS INTEGER) AS days, coalesce(p.hours, 0) AS hours, p.mape, p.rmse,
       coalesce(d.daily, []) AS daily,
       CASE WHEN d.days IS NULL THEN 'No backtest fold had enough history or actual load to compare.'
            ELSE format('Pooled over {} hours in {} folds.', p.hours, d.days) END AS note
FROM (SELECT DISTINCT zone_id FROM grid_zones) z
LEFT JOIN (
    SELECT zone_id, count(*) AS days,
           list(struct_pack(origin_day := origin_day, hours := hours, mape := mape, rmse := rmse) ORDER BY origin_day) AS daily
    FROM daily GROUP BY zone_id
) d USING (zone_id)
LEFT JOIN (
    SELECT zone_id, count(*) AS hours, CAST(round(CAST(avg(ape) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mape, CAST(round(CAST(sqrt(avg(se)) AS DECIMAL(38, 9)), 3) AS DOUBLE) AS rmse
    FROM reg_errors GROUP BY zone_id
) p USING (zone_id)"""
