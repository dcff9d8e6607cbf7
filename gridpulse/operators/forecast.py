"""Day-ahead zone forecast: a seasonal profile scaled by a decaying
recent-anomaly multiplier, with uncertainty bands.

Everything is keyed by ``(zone_id, origin_day)``, so one plan forecasts all
zones for one origin, a range of backtest origins, or a backfill.  For
origin O the history H of a zone is its hourly load over days 1..O with
NULL hours dropped (columns ``ds``, ``y``); :func:`forecast_state` derives
what the forecast needs for every origin without building H per origin.

* profile cell (hour of day h, weekend flag w): mean and sample std of y;
  one sample gives std = 0.15 * mean.
* lookup(h, w): the cell, else (h, 1-w), else the plain mean over cells.
* ratios r = y / cell mean for the latest 24 rows of H (zero means skipped);
  a = clip(median r, 0.4, 3.0) or 1.0; v = sample std of r or 0.1.
* step i: ds = max(H.ds) + (i+1) h; yhat = max(0, mu * (1 + (a-1) * 0.5^(i/6)));
  spread = sigma * (1+v) * (1 + i/P); bounds yhat -/+ 1.28 * spread, lower >= 0.

All per-zone state is tiny (at most 48 profile cells and 24 ratios per zone
and origin), so after the hourly aggregate the plan shuffles only
aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import FORECAST, METHOD_FULL, METHOD_LOW_DATA, ForecastSettings
from gridpulse.functions.numeric import LOAD_SCALE, micro_units
from gridpulse.functions.time import add_hours, is_weekend

KEYS = ["zone_id", "origin_day"]


@dataclass
class ForecastState:
    """Per zone and origin: everything the forecast needs, for many origins.

    ``gate``: ``zone_id, origin_day, points, last_hour, method``;
    ``cells``: profile cells (``hour, is_weekend, samples, mean, std``);
    ``tail``: the latest ``tail_rows`` history rows (``ds, y``);
    ``present``: one row per zone and clock hour with the day it enters the
    history and its load before and after a split boundary hour.
    """

    gate: DataFrame
    cells: DataFrame
    tail: DataFrame
    present: DataFrame


def _running(df: DataFrame, keys: list[str], cols: dict) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("origin_day").rowsBetween(Window.unboundedPreceding, 0)
    return df.select("*", *[agg(F.col(c)).over(w).alias(name) for name, (agg, c) in cols.items()])


def hour_parts(hourly_days: DataFrame) -> DataFrame:
    """Each zone-day part of a clock hour with the hour's running total.

    ``cum`` is the hour's non-NULL total through that day in micro-kW (NULL
    while every part so far is NULL) and ``prev`` the total through the
    previous part.  A clock hour has one part, or two when the zone's
    anchor is off the hour.
    """
    w = Window.partitionBy("zone_id", "hour").orderBy("day")
    return (
        hourly_days.select("zone_id", "day", "hour", micro_units("load_kw").alias("part"))
        .withColumn("cum", F.sum("part").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("prev", F.lag("cum").over(w))
    )


def _running_state(hourly_days: DataFrame, inc: DataFrame, first_origin: int, last_origin: int):
    """Gate and cell totals for every origin from running sums over days.

    Days before the first origin collapse into one base row
    (origin_day = first - 1); a dense grid of zones x days (x 48 cells)
    carries the running sums to every origin.
    """
    cell_inc = inc.groupBy("zone_id", "origin_day", "k").agg(
        F.sum("dn").alias("dn"), F.sum("dsum").alias("dsum"), F.sum("dsq").alias("dsq")
    )
    zone_inc = inc.groupBy("zone_id", "origin_day").agg(F.sum("dn").alias("dn"), F.max("seen").alias("seen"))
    zones = hourly_days.select("zone_id").distinct()
    days = zones.select("zone_id", F.explode(F.sequence(F.lit(first_origin - 1), F.lit(last_origin))).alias("origin_day"))
    gate_run = _running(
        days.join(zone_inc, ["zone_id", "origin_day"], "left"),
        ["zone_id"],
        {"points": (F.sum, "dn"), "last_hour": (F.max, "seen")},
    ).filter((F.col("origin_day") >= first_origin) & (F.coalesce(F.col("points"), F.lit(0)) > 0))
    grid = days.select("zone_id", "origin_day", F.explode(F.sequence(F.lit(0), F.lit(47))).alias("k"))
    cell_run = _running(
        grid.join(cell_inc, ["zone_id", "origin_day", "k"], "left"),
        ["zone_id", "k"],
        {"n": (F.sum, "dn"), "sum_micro": (F.sum, "dsum"), "sq_micro": (F.sum, "dsq")},
    ).filter((F.col("origin_day") >= first_origin) & (F.coalesce(F.col("n"), F.lit(0)) > 0))
    return gate_run, cell_run


def forecast_state(
    hourly_days: DataFrame, first_origin: int, last_origin: int, s: ForecastSettings = FORECAST
) -> ForecastState:
    """Gate, profile cells and anomaly tails for origins ``first..last``.

    The history of origin O is never materialised per origin.  Each clock
    hour contributes, on the day it enters the history (and again when a
    split hour grows), exact increments of (count, sum, sum of squares) in
    integer micro-kW to its profile cell; running sums over days give every
    origin's cells.  Because zone days follow time, the history of origin O
    is a prefix of the zone's hours, so its latest rows are found by
    position.  Work grows with zones x origins x 48, not with hours x
    origins.
    """
    if first_origin < 1 or last_origin < first_origin:
        raise ValueError("origins must satisfy 1 <= first <= last")
    parts = hour_parts(hourly_days.filter(F.col("day") <= last_origin))
    present_now = F.col("cum").isNotNull()
    prev0 = F.coalesce(F.col("prev"), F.lit(0)).cast("decimal(20,0)")
    cum = F.col("cum").cast("decimal(20,0)")
    inc = parts.select(
        "zone_id",
        F.greatest(F.col("day"), F.lit(first_origin - 1)).alias("origin_day"),
        _cell_key(F.hour("hour"), is_weekend("hour")).alias("k"),
        "hour",
        F.when(present_now & F.col("prev").isNull(), 1).otherwise(0).alias("dn"),
        F.when(present_now, F.col("cum") - F.coalesce(F.col("prev"), F.lit(0))).otherwise(0).cast("decimal(38,0)").alias("dsum"),
        F.when(present_now, cum * cum - prev0 * prev0).otherwise(0).cast("decimal(38,0)").alias("dsq"),
        F.when(present_now, F.col("hour")).alias("seen"),
    )
    if first_origin == last_origin:
        # One origin: its history is every increment, so plain aggregates do.
        gate_run = (
            inc.groupBy("zone_id")
            .agg(F.sum("dn").alias("points"), F.max("seen").alias("last_hour"))
            .withColumn("origin_day", F.lit(first_origin))
            .filter(F.col("points") > 0)
        )
        cell_run = (
            inc.groupBy("zone_id", "k")
            .agg(F.sum("dn").alias("n"), F.sum("dsum").alias("sum_micro"), F.sum("dsq").alias("sq_micro"))
            .withColumn("origin_day", F.lit(first_origin))
            .filter(F.col("n") > 0)
        )
    else:
        gate_run, cell_run = _running_state(hourly_days, inc, first_origin, last_origin)
    gate = gate_run.select(
        "zone_id",
        F.col("origin_day").cast("int").alias("origin_day"),
        F.col("points").cast("bigint").alias("points"),
        "last_hour",
        F.when(F.col("points") < s.min_points, F.lit(None).cast("string"))
        .when(F.col("points") < s.full_points, F.lit(METHOD_LOW_DATA))
        .otherwise(F.lit(METHOD_FULL))
        .alias("method"),
    )

    n = F.col("n")
    mean = (F.col("sum_micro").cast("double") / n) / F.lit(float(LOAD_SCALE))
    spread_num = (n.cast("decimal(38,0)") * F.col("sq_micro") - F.col("sum_micro") * F.col("sum_micro")).cast("double")
    sample_sd = F.sqrt(spread_num / (n * (n - 1)).cast("double")) / F.lit(float(LOAD_SCALE))
    cells = cell_run.select(
        "zone_id",
        F.col("origin_day").cast("int").alias("origin_day"),
        (F.col("k") / 2).cast("int").alias("hour"),
        (F.col("k") % 2 == 1).alias("is_weekend"),
        n.cast("bigint").alias("samples"),
        mean.alias("mean"),
        F.when(n == 1, mean * F.lit(s.single_sample_std_ratio)).otherwise(sample_sd).alias("std"),
    )

    present = (
        parts.filter(present_now)
        .groupBy("zone_id", "hour")
        .agg(
            F.min("day").alias("first_day"),
            F.min_by("cum", "day").alias("first_micro"),
            F.max("day").alias("last_day"),
            F.max_by("cum", "day").alias("last_micro"),
        )
        .withColumn("idx", F.row_number().over(Window.partitionBy("zone_id").orderBy("hour")))
    )
    wanted = gate.select(
        "zone_id",
        "origin_day",
        F.explode(F.sequence(F.greatest(F.lit(1), F.col("points") - F.lit(s.tail_rows - 1)), F.col("points"))).alias("idx"),
    )
    tail = wanted.join(present, ["zone_id", "idx"]).select(
        "zone_id", "origin_day", F.col("hour").alias("ds"), load_at(F.col("origin_day")).alias("y")
    )
    return ForecastState(gate, cells, tail, present)


def load_at(day_col: Column) -> Column:
    """An hour's history load as seen at zone day ``day_col`` (present rows)."""
    micro = F.when(day_col >= F.col("last_day"), F.col("last_micro")).otherwise(F.col("first_micro"))
    return micro / F.lit(float(LOAD_SCALE))


def history_gate(state: ForecastState) -> DataFrame:
    """Per zone and origin: ``points, last_hour, method`` (NULL: no forecast)."""
    return state.gate


def seasonal_profile(state: ForecastState) -> DataFrame:
    """Profile cells: ``zone_id, origin_day, hour, is_weekend, samples, mean, std``."""
    return state.cells


def _cell_key(hour_col, weekend_col):
    return hour_col * F.lit(2) + weekend_col.cast("int")


def profile_maps(profile: DataFrame) -> DataFrame:
    """One row per zone and origin holding its (at most 48) cells as a map
    keyed by ``hour * 2 + is_weekend``, plus the overall means of mean and std."""
    return profile.groupBy(*KEYS).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    _cell_key(F.col("hour"), F.col("is_weekend")).alias("k"),
                    F.struct("mean", "std").alias("v"),
                )
            )
        ).alias("cells"),
        F.avg("mean").alias("overall_mean"),
        F.avg("std").alias("overall_std"),
    )


def lookup_expr(cells_col, hour_col, weekend_col):
    """(mean, std, source) for an hour and day type from a profile map."""
    own = F.try_element_at(cells_col, _cell_key(hour_col, weekend_col))
    other = F.try_element_at(cells_col, _cell_key(hour_col, ~weekend_col))
    mean = F.coalesce(own["mean"], other["mean"], F.col("overall_mean"))
    std = F.when(own.isNotNull(), own["std"]).when(other.isNotNull(), other["std"]).otherwise(
        F.col("overall_std")
    )
    source = (
        F.when(own.isNotNull(), F.lit("cell"))
        .when(other.isNotNull(), F.lit("other_day_type"))
        .otherwise(F.lit("overall"))
    )
    return mean, std, source


def profile_lookup(maps: DataFrame) -> DataFrame:
    """All 48 (hour, day type) lookups per zone and origin with their source."""
    grid = maps.select(
        *KEYS,
        "cells",
        "overall_mean",
        "overall_std",
        F.explode(F.sequence(F.lit(0), F.lit(47))).alias("k"),
    ).select(
        "*",
        (F.col("k") / 2).cast("int").alias("hour"),
        (F.col("k") % 2 == 1).alias("is_weekend"),
    )
    mean, std, source = lookup_expr(F.col("cells"), F.col("hour"), F.col("is_weekend"))
    return grid.select(
        *KEYS, "hour", "is_weekend", mean.alias("mean"), std.alias("std"), source.alias("source")
    )


def anomaly_ratios(state: ForecastState, maps: DataFrame) -> DataFrame:
    """Actual / expected for the latest history rows of each zone and origin.

    Columns ``zone_id, origin_day, ds, y, expected, ratio``; rows whose cell
    mean is zero are omitted.
    """
    own = F.try_element_at(F.col("cells"), _cell_key(F.hour("ds"), is_weekend("ds")))
    return (
        state.tail.join(maps, KEYS)
        .select(*KEYS, "ds", "y", own["mean"].alias("expected"))
        .filter(F.col("expected") != 0)
        .withColumn("ratio", F.col("y") / F.col("expected"))
    )


def anomaly_multiplier(
    gate: DataFrame, ratios: DataFrame, s: ForecastSettings = FORECAST
) -> DataFrame:
    """Per zone and origin with enough history: ``ratios, median_ratio, a, v``."""
    stats = ratios.groupBy(*KEYS).agg(
        F.count("*").alias("ratios"),
        F.median("ratio").alias("median_ratio"),
        F.stddev_samp("ratio").alias("ratio_sd"),
    )
    return (
        gate.filter(F.col("points") >= s.min_points)
        .select(*KEYS)
        .join(stats, KEYS, "left")
        .select(
            *KEYS,
            F.coalesce(F.col("ratios"), F.lit(0)).cast("bigint").alias("ratios"),
            "median_ratio",
            F.least(
                F.greatest(
                    F.coalesce(F.col("median_ratio"), F.lit(1.0)), F.lit(s.multiplier_floor)
                ),
                F.lit(s.multiplier_cap),
            ).alias("a"),
            F.when(F.col("ratios") >= 2, F.col("ratio_sd"))
            .otherwise(F.lit(s.default_volatility))
            .alias("v"),
        )
    )


def forecast_horizon(gate: DataFrame, periods: int = 24, s: ForecastSettings = FORECAST) -> DataFrame:
    """Steps to forecast: ``zone_id, origin_day, step, ds`` (plus ``method``)."""
    if periods < 1:
        raise ValueError("periods must be >= 1")
    return (
        gate.filter(F.col("points") >= s.min_points)
        .select(*KEYS, "last_hour", "method", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("step"))
        .withColumn("ds", add_hours("last_hour", F.col("step") + 1))
    )


def _model(state: ForecastState, s: ForecastSettings) -> DataFrame:
    """One row per zone and origin with enough history: profile map, gate
    fields and the anomaly multiplier ``a`` and volatility ``v``.

    The (at most ``tail_rows``) latest history rows travel as an array, so
    the ratios, their median and their spread are array expressions on that
    row rather than extra joins and aggregations.
    """
    maps = profile_maps(state.cells)
    tails = state.tail.groupBy(*KEYS).agg(F.collect_list(F.struct("ds", "y")).alias("tail"))
    model = (
        state.gate.filter(F.col("points") >= s.min_points)
        .select(*KEYS, "last_hour", "method")
        .join(maps, KEYS)
        .join(tails, KEYS, "left")
    )
    pairs = F.transform(
        F.coalesce(F.col("tail"), F.array().cast("array<struct<ds:timestamp,y:double>>")),
        lambda t: F.struct(
            t["y"].alias("y"),
            F.try_element_at(F.col("cells"), _cell_key(F.hour(t["ds"]), is_weekend(t["ds"])))["mean"].alias("e"),
        ),
    )
    ratios = F.array_sort(F.transform(F.filter(pairs, lambda p: p["e"] != 0), lambda p: p["y"] / p["e"]))
    n = F.size(F.col("r"))
    middle = F.element_at(F.col("r"), ((n + 1) / 2).cast("int"))
    median = (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(n % 2 == 1, middle)
        .otherwise((F.element_at(F.col("r"), (n / 2).cast("int")) + F.element_at(F.col("r"), (n / 2 + 1).cast("int"))) / 2)
    )
    mean_r = F.aggregate(F.col("r"), F.lit(0.0), lambda acc, x: acc + x) / n
    sd = F.sqrt(F.aggregate(F.col("r"), F.lit(0.0), lambda acc, x: acc + (x - mean_r) * (x - mean_r)) / (n - 1))
    return (
        model.withColumn("r", ratios)
        .withColumn("median_ratio", median)
        .withColumn(
            "a",
            F.least(
                F.greatest(F.coalesce(F.col("median_ratio"), F.lit(1.0)), F.lit(s.multiplier_floor)),
                F.lit(s.multiplier_cap),
            ),
        )
        .withColumn("v", F.when(n >= 2, sd).otherwise(F.lit(s.default_volatility)))
        .drop("tail", "r")
    )


def forecast(
    state: ForecastState, periods: int = 24, s: ForecastSettings = FORECAST, with_parts: bool = False
) -> DataFrame:
    """Forecast rows ``zone_id, origin_day, step, ds, yhat, yhat_lower, yhat_upper, method``.

    With ``with_parts`` the looked-up ``mu``, ``sigma``, ``a``, ``v`` and
    ``spread`` are kept too.
    """
    if periods < 1:
        raise ValueError("periods must be >= 1")
    steps = (
        _model(state, s)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("step"))
        .withColumn("ds", add_hours("last_hour", F.col("step") + 1))
    )
    mu, sigma, _ = lookup_expr(F.col("cells"), F.hour("ds"), is_weekend("ds"))
    decay = F.pow(F.lit(0.5), F.col("step") / F.lit(s.half_life_hours))
    yhat = F.greatest(F.lit(0.0), F.col("mu") * (F.lit(1.0) + (F.col("a") - F.lit(1.0)) * decay))
    spread = F.col("sigma") * (F.lit(1.0) + F.col("v")) * (F.lit(1.0) + F.col("step") / F.lit(float(periods)))
    out = (
        steps.select(*KEYS, "step", "ds", "method", "a", "v", mu.alias("mu"), sigma.alias("sigma"))
        .withColumn("yhat", yhat)
        .withColumn("spread", spread)
        .withColumn("yhat_lower", F.greatest(F.lit(0.0), F.col("yhat") - F.lit(s.band_z) * F.col("spread")))
        .withColumn("yhat_upper", F.col("yhat") + F.lit(s.band_z) * F.col("spread"))
    )
    cols = [*KEYS, F.col("step").cast("int").alias("step"), "ds", "yhat", "yhat_lower", "yhat_upper", "method"]
    if with_parts:
        cols += ["mu", "sigma", "a", "v", "spread"]
    return out.select(*cols)


def actual_next_day(state: ForecastState, rows: DataFrame) -> DataFrame:
    """Forecast rows paired with the actual hourly load as seen through day
    ``origin + 1``; hours not in that history drop out.  Adds ``actual``."""
    present = state.present.select("zone_id", F.col("hour").alias("ds"), "first_day", "last_day", "first_micro", "last_micro")
    seen = F.col("origin_day") + 1
    return (
        rows.join(present, ["zone_id", "ds"])
        .filter(F.col("first_day") <= seen)
        .withColumn("actual", load_at(seen))
        .drop("first_day", "last_day", "first_micro", "last_micro")
    )


def forecast_bands(forecast_rows: DataFrame) -> DataFrame:
    """``zone_id, origin_day, step, spread, lower, upper`` from a forecast with parts."""
    return forecast_rows.select(
        *KEYS,
        "step",
        "spread",
        F.col("yhat_lower").alias("lower"),
        F.col("yhat_upper").alias("upper"),
    )


# ----------------------------------------------------------------------
# Expected-result SQL (DuckDB).  The template covers origins
# {first_origin}..{last_origin} and a horizon of {periods} steps; the
# series anchor CTE comes first.

FORECAST_CTES_SQL = """hist AS (
    SELECT zone_id, o.origin_day, date_trunc('hour', ts) AS ds, (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) AS y
    FROM anchored JOIN range({first_origin}, {last_origin} + 1) o(origin_day) ON anchored.day <= o.origin_day
    GROUP BY 1, 2, 3 HAVING (sum(CAST(round(load_kw * 1000000) AS BIGINT)) / 1000000.0) IS NOT NULL
),
gate AS (
    SELECT zone_id, CAST(origin_day AS INTEGER) AS origin_day, count(*) AS points, max(ds) AS last_hour,
           CASE WHEN count(*) < 24 THEN NULL WHEN count(*) < 72 THEN 'seasonal_trend_low_data'
                ELSE 'seasonal_trend' END AS method
    FROM hist GROUP BY 1, 2
),
cells AS (
    SELECT zone_id, CAST(origin_day AS INTEGER) AS origin_day, CAST(hour(ds) AS INTEGER) AS hour,
           isodow(ds) >= 6 AS is_weekend, count(*) AS samples, avg(y) AS mean,
           CASE WHEN count(*) = 1 THEN avg(y) * 0.15 ELSE stddev_samp(y) END AS std
    FROM hist GROUP BY 1, 2, 3, 4
),
overall AS (SELECT zone_id, origin_day, avg(mean) AS o_mean, avg(std) AS o_std FROM cells GROUP BY 1, 2),
lookup AS (
    SELECT g.zone_id, g.origin_day, CAST(h.hour AS INTEGER) AS hour, w.is_weekend,
           coalesce(c1.mean, c2.mean, o.o_mean) AS mean,
           CASE WHEN c1.samples IS NOT NULL THEN c1.std WHEN c2.samples IS NOT NULL THEN c2.std ELSE o.o_std END AS std,
           CASE WHEN c1.samples IS NOT NULL THEN 'cell' WHEN c2.samples IS NOT NULL THEN 'other_day_type'
                ELSE 'overall' END AS source
    FROM gate g CROSS JOIN range(24) h(hour) CROSS JOIN (VALUES (false), (true)) w(is_weekend)
    JOIN overall o ON o.zone_id = g.zone_id AND o.origin_day = g.origin_day
    LEFT JOIN cells c1 ON c1.zone_id = g.zone_id AND c1.origin_day = g.origin_day AND c1.hour = h.hour
                      AND c1.is_weekend = w.is_weekend
    LEFT JOIN cells c2 ON c2.zone_id = g.zone_id AND c2.origin_day = g.origin_day AND c2.hour = h.hour
                      AND c2.is_weekend = NOT w.is_weekend
),
tail AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id, origin_day ORDER BY ds DESC) AS pos FROM hist
),
ratios AS (
    SELECT t.zone_id, CAST(t.origin_day AS INTEGER) AS origin_day, t.ds, t.y, c.mean AS expected, t.y / c.mean AS ratio
    FROM tail t JOIN cells c ON c.zone_id = t.zone_id AND c.origin_day = t.origin_day
        AND c.hour = hour(t.ds) AND c.is_weekend = (isodow(t.ds) >= 6)
    WHERE t.pos <= 24 AND c.mean <> 0
),
mult AS (
    SELECT g.zone_id, g.origin_day, count(r.ratio) AS ratios, median(r.ratio) AS median_ratio,
           least(greatest(coalesce(median(r.ratio), 1.0), 0.4), 3.0) AS a,
           CASE WHEN count(r.ratio) >= 2 THEN stddev_samp(r.ratio) ELSE 0.1 END AS v
    FROM gate g LEFT JOIN ratios r ON r.zone_id = g.zone_id AND r.origin_day = g.origin_day
    WHERE g.points >= 24 GROUP BY 1, 2
),
horizon AS (
    SELECT g.zone_id, g.origin_day, CAST(s.step AS INTEGER) AS step,
           g.last_hour + (s.step + 1) * INTERVAL 1 HOUR AS ds, g.method
    FROM gate g CROSS JOIN range({periods}) s(step) WHERE g.points >= 24
),
fc AS (
    SELECT h.zone_id, h.origin_day, h.step, h.ds, h.method, l.std AS sigma, m.v,
           greatest(0, l.mean * (1 + (m.a - 1) * power(0.5, h.step / 6.0))) AS yhat,
           l.std * (1 + m.v) * (1 + h.step / {periods}.0) AS spread
    FROM horizon h JOIN mult m ON m.zone_id = h.zone_id AND m.origin_day = h.origin_day
    JOIN lookup l ON l.zone_id = h.zone_id AND l.origin_day = h.origin_day
        AND l.hour = hour(h.ds) AND l.is_weekend = (isodow(h.ds) >= 6)
),
forecast AS (
    SELECT zone_id, origin_day, step, ds, yhat, greatest(0, yhat - 1.28 * spread) AS yhat_lower,
           yhat + 1.28 * spread AS yhat_upper, method, spread
    FROM fc
)"""

HISTORY_GATE_SELECT = "SELECT zone_id, origin_day, points, last_hour, method FROM gate"
SEASONAL_PROFILE_SELECT = "SELECT zone_id, origin_day, hour, is_weekend, samples, mean, std FROM cells"
PROFILE_LOOKUP_SELECT = "SELECT zone_id, origin_day, hour, is_weekend, mean, std, source FROM lookup"
ANOMALY_RATIOS_SELECT = "SELECT zone_id, origin_day, ds, y, expected, ratio FROM ratios"
ANOMALY_MULTIPLIER_SELECT = "SELECT zone_id, origin_day, ratios, median_ratio, a, v FROM mult"
FORECAST_HORIZON_SELECT = "SELECT zone_id, origin_day, step, ds FROM horizon"
FORECAST_SELECT = "SELECT zone_id, origin_day, step, ds, yhat, yhat_lower, yhat_upper, method FROM forecast"
FORECAST_BANDS_SELECT = (
    "SELECT zone_id, origin_day, step, spread, yhat_lower AS lower, yhat_upper AS upper FROM forecast"
)


def expected_sql(select: str, first_origin: int, last_origin: int, periods: int = 24, extra_ctes: str = "") -> str:
    """Assemble a expected-result statement: anchors, forecast CTEs, optional
    extra CTEs, then ``select``."""
    from gridpulse.operators.series import ANCHORED_READINGS_CTE

    ctes = FORECAST_CTES_SQL.format(first_origin=first_origin, last_origin=last_origin, periods=periods)
    return "WITH " + ANCHORED_READINGS_CTE + ",\n" + ctes + (",\n" + extra_ctes if extra_ctes else "") + "\n" + select
