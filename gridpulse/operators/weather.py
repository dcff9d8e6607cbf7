"""Day-ahead zone load from the hour, the day type and the temperature.

The load of an hour is taken as

    level * (1 + a * (cooling - mean cooling) + b * (heating - mean heating))

where cooling and heating are the degrees above and below a comfortable
range.  Level and means belong to the hour of day and day type (a *cell*) of
each zone; a and b belong to the zone.  They minimise the squared relative
error over the zone's history, drawn towards the values that fit all zones
together, so that a zone which has not seen a hot day yet can still expect one.

A fit needs only sums over hours.  These are added up per zone day and cell
and then run over the days, so all origins are fitted in one pass; what
reaches the two-by-two systems is one row per zone and origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.config import COOLING_ABOVE_C, HEATING_BELOW_C, LOAD_CAP_KW, WEATHER_PRIOR
from gridpulse.functions.numeric import exact_sum
from gridpulse.functions.time import hour_start, is_weekend
from gridpulse.operators import forecast as fc
from gridpulse.operators.series import with_own_day

KEYS = ["zone_id", "origin_day"]
CELL = [*KEYS, "cell"]


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Zone load and temperature per zone day and clock hour, from one scan.

    Columns of :func:`gridpulse.operators.series.hourly_by_day`, and
    ``usable_kw`` (without readings of ``LOAD_CAP_KW`` or more, which are meter
    faults), ``degrees`` (summed temperatures) and ``measured`` (how many).
    """
    usable = F.when(F.col("load_kw") < LOAD_CAP_KW, F.col("load_kw"))
    instants = readings.groupBy("zone_id", "ts").agg(
        exact_sum("load_kw").alias("load_kw"),
        exact_sum(usable).alias("usable_kw"),
        exact_sum("temperature_c").alias("degrees"),
        F.count("temperature_c").alias("measured"),
    )
    return (
        with_own_day(instants)
        .groupBy("zone_id", "day", hour_start("ts").alias("hour"))
        .agg(
            *[exact_sum(c).alias(c) for c in ("load_kw", "usable_kw", "degrees")],
            F.sum("measured").alias("measured"),
            F.min("ts").alias("first_ts"),
        )
    )


def whole_hours(hourly: DataFrame) -> DataFrame:
    """One row per zone and clock hour.

    An hour that the start of a zone day splits has a part in each day: ``day``
    is the later one, ``first_day`` and ``first_kw`` belong to the earlier part.
    """
    return hourly.groupBy("zone_id", "hour").agg(
        F.max("day").alias("day"),
        F.min("day").alias("first_day"),
        exact_sum("load_kw").alias("load_kw"),
        F.min_by("load_kw", "day").alias("first_kw"),
        exact_sum("usable_kw").alias("usable_kw"),
        (F.sum("degrees") / F.nullif(F.sum("measured"), F.lit(0))).alias("temperature_c"),
    )


def cell_of(hour: Column) -> Column:
    return F.hour(hour) * 2 + is_weekend(hour).cast("int")


def cooling(temperature: Column) -> Column:
    return F.greatest(F.lit(0.0), temperature - F.lit(COOLING_ABOVE_C))


def heating(temperature: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(HEATING_BELOW_C) - temperature)


def running_sums(hours: DataFrame, first_origin: int, last_origin: int) -> DataFrame:
    """Sums over each zone's history per origin and cell, for all 48 cells.

    ``n`` and ``y`` cover all hours with a load; the others only those with a
    temperature too: ``nt``, ``yt``, the degrees ``c`` and ``h`` and products.
    """
    known = hours.filter(F.col("usable_kw").isNotNull() & (F.col("day") <= last_origin))
    warm = F.col("temperature_c").isNotNull()
    y, c, h = F.col("usable_kw"), cooling(F.col("temperature_c")), heating(F.col("temperature_c"))
    terms = {
        "n": F.lit(1.0), "y": y,
        "nt": F.when(warm, 1.0), "yt": F.when(warm, y), "c": c, "h": h,
        "cc": c * c, "ch": c * h, "hh": h * h, "cy": c * y, "hy": h * y,
    }
    # Days before the first origin count as one.
    origin = F.greatest(F.col("day"), F.lit(first_origin))
    daily = known.groupBy("zone_id", origin.alias("origin_day"), cell_of(F.col("hour")).alias("cell")).agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    grid = (
        known.select("zone_id").distinct()
        .select("zone_id", F.explode(F.sequence(F.lit(first_origin), F.lit(last_origin))).alias("origin_day"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(47))).alias("cell"))
    )
    so_far = Window.partitionBy("zone_id", "cell").orderBy("origin_day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(daily, CELL, "left").select(*CELL, *[F.coalesce(F.sum(name).over(so_far), F.lit(0.0)).alias(name) for name in terms])


def solve(cc: Column, ch: Column, hh: Column, cy: Column, hy: Column) -> tuple[Column, Column]:
    """The solution of [[cc, ch], [ch, hh]] x = [cy, hy]."""
    determinant = cc * hh - ch * ch
    return (cy * hh - hy * ch) / determinant, (hy * cc - cy * ch) / determinant


def fit(sums: DataFrame, prior: float = WEATHER_PRIOR) -> DataFrame:
    """The relative effect of a degree per zone and origin: ``per_cooling, per_heating``."""
    nt, level = F.nullif(F.col("nt"), F.lit(0.0)), F.nullif(F.col("yt") / F.nullif(F.col("nt"), F.lit(0.0)), F.lit(0.0))
    centred = lambda product, a, b: F.coalesce(F.col(product) - F.col(a) * F.col(b) / nt, F.lit(0.0))
    names = ("cc", "ch", "hh", "cy", "hy")
    cells = sums.select(
        *KEYS,
        centred("cc", "c", "c").alias("cc"), centred("ch", "c", "h").alias("ch"), centred("hh", "h", "h").alias("hh"),
        F.coalesce(centred("cy", "c", "yt") / level, F.lit(0.0)).alias("cy"),
        F.coalesce(centred("hy", "h", "yt") / level, F.lit(0.0)).alias("hy"),
    )
    zones = cells.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in names])
    cc, ch, hh, cy, hy = (F.col(name) for name in names)
    everywhere = zones.groupBy("origin_day").agg(*[F.sum(name).alias(name) for name in names])
    all_c, all_h = solve(cc + 1.0, ch, hh + 1.0, cy, hy)
    shared = everywhere.select("origin_day", all_c.alias("all_c"), all_h.alias("all_h"))
    own_c, own_h = solve(cc + prior, ch, hh + prior, cy + F.col("all_c") * prior, hy + F.col("all_h") * prior)
    return zones.join(shared, "origin_day").select(*KEYS, own_c.alias("per_cooling"), own_h.alias("per_heating"))


def cell_levels(sums: DataFrame) -> DataFrame:
    """Level and mean degrees of every cell.

    A cell without hours takes the level of the other day type, or else the
    zone's mean level, and expects no effect of the temperature.
    """
    own = F.col("y") / F.nullif(F.col("n"), F.lit(0.0))
    nt = F.nullif(F.col("nt"), F.lit(0.0))
    pair = Window.partitionBy(*KEYS, (F.col("cell") / 2).cast("int"))
    levels = sums.select(*CELL, own.alias("own"), (F.col("c") / nt).alias("mean_c"), (F.col("h") / nt).alias("mean_h"))
    level = F.coalesce("own", F.max("own").over(pair), F.avg("own").over(Window.partitionBy(*KEYS)))
    return levels.select(*CELL, level.alias("level"), "mean_c", "mean_h")


def weather_forecast(hourly: DataFrame, first_day: int, last_day: int, periods: int = 24) -> DataFrame:
    """Hourly load of each zone day from the history before it and its weather.

    ``hourly`` is :func:`hourly_weather`; store it first, since several branches
    read it.  One row per zone, day and hour of the seasonal forecast for that
    day: ``zone_id, day, ds, seasonal_kw, temperature_c, actual_kw, weather_kw``.
    The measured temperature stands for its forecast.  Hours without one expect
    the cell's level; loads of the day itself and later are never used.
    """
    if first_day < 2 or last_day < first_day:
        raise ValueError("days must satisfy 2 <= first_day <= last_day")
    seasonal = fc.forecast(fc.forecast_state(hourly, first_day - 1, last_day - 1), periods)
    hours = whole_hours(hourly)
    sums = running_sums(hours, first_day - 1, last_day - 1)
    day = F.col("origin_day") + 1
    actual = F.when(day >= F.col("day"), F.col("load_kw")).when(day >= F.col("first_day"), F.col("first_kw"))
    effect = F.col("per_cooling") * (cooling(F.col("temperature_c")) - F.col("mean_c")) + F.col("per_heating") * (
        heating(F.col("temperature_c")) - F.col("mean_h")
    )
    expected = F.col("level") * (1 + F.when(F.col("temperature_c").isNotNull(), F.coalesce(effect, F.lit(0.0))).otherwise(0.0))
    return (
        seasonal.withColumn("cell", cell_of(F.col("ds")))
        .join(hours.withColumnRenamed("hour", "ds"), ["zone_id", "ds"], "left")
        .join(cell_levels(sums), CELL, "left")
        .join(fit(sums), KEYS, "left")
        .select(
            "zone_id",
            day.cast("int").alias("day"),
            "ds",
            F.col("yhat").alias("seasonal_kw"),
            "temperature_c",
            actual.alias("actual_kw"),
            F.greatest(F.lit(0.0), F.coalesce(expected, F.col("yhat"))).alias("weather_kw"),
        )
    )
