"""Infer a meter's archetype from when it draws how much load.

A meter's *profile* has one value per hour of day and day type, its mean load
there as a share of its overall mean, and one for the overall mean itself.
Meters that report an archetype show what its profiles look like; every meter
is then given the archetype whose mean profile is nearest, each value measured
by how far meters of one archetype spread there.

A reporting meter is judged by the others only: its own profile is taken out
of the sums first, so its own label cannot decide what it is judged to be.  All
sums are whole numbers, which makes that exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import ARCHETYPES, DEFAULT_ARCHETYPE, LOAD_CAP_KW
from gridpulse.functions.numeric import micro_units
from gridpulse.functions.time import is_weekend

LEVEL = 48  # place of the overall mean behind the 48 hours
UNIT = 1_000_000  # profile values are whole millionths
LEAST_SPREAD = 0.01 * UNIT


def meter_cells(readings: DataFrame) -> DataFrame:
    """Loads per meter, reported archetype, hour of day and day type.

    ``rows`` counts all readings and ``loads`` those with a load; ``n`` and
    ``micro_kw`` leave out meter faults of ``LOAD_CAP_KW`` and more and take
    solar export as no load.
    """
    load = F.when(F.col("load_kw") < LOAD_CAP_KW, F.greatest(F.lit(0.0), F.col("load_kw")))
    return readings.groupBy("household_id", "archetype", (F.hour("ts") * 2 + is_weekend("ts").cast("int")).alias("cell")).agg(
        F.count("*").alias("rows"), F.count("load_kw").alias("loads"), F.count(load).alias("n"), F.sum(micro_units(load)).alias("micro_kw")
    )


def known_archetypes(cells: DataFrame) -> DataFrame:
    """The archetype each meter reports most often: ``household_id, known``."""
    reported = cells.filter(F.col("archetype").isin(*ARCHETYPES)).groupBy("household_id", "archetype").agg(F.sum("rows").alias("rows"))
    return reported.groupBy("household_id").agg(F.min_by("archetype", F.struct(-F.col("rows"), "archetype")).alias("known"))


def meter_profiles(cells: DataFrame) -> DataFrame:
    """Profile values of every meter with a positive mean load: ``household_id, cell, value``."""
    hours = cells.groupBy("household_id", "cell").agg(F.sum("n").alias("n"), F.sum("micro_kw").alias("micro_kw")).filter("n > 0")
    whole = hours.groupBy("household_id").agg(
        (F.sum("micro_kw") / F.sum("n")).alias("mean"), F.collect_list(F.struct("cell", (F.col("micro_kw") / F.col("n")).alias("load"))).alias("hours")
    ).filter("mean > 0")
    value = lambda share: F.round(share * UNIT).cast("bigint").alias("value")
    shares = F.transform("hours", lambda h: F.struct(h["cell"].alias("cell"), value(h["load"] / F.col("mean"))))
    level = F.struct(F.lit(LEVEL).alias("cell"), value(F.log("mean")))
    return whole.select("household_id", F.inline(F.concat(shares, F.array(level))))


def labelled_sums(labelled: DataFrame) -> DataFrame:
    """Number, sum and sum of squares of the values of each archetype, per cell."""
    value = F.col("value").cast("decimal(18,0)")
    sums = []
    for name in ARCHETYPES:
        own = F.when(F.col("known") == name, value)
        sums += [F.count(own).alias(f"n_{name}"), F.sum(own).alias(f"sum_{name}"), F.sum(own * own).alias(f"squares_{name}")]
    return labelled.groupBy("cell").agg(*sums)


def squared_distances() -> dict[str, Column]:
    """For one profile value: its squared distance to each archetype's mean,
    over the spread within archetypes, with the meter itself left out."""
    value = F.col("value").cast("decimal(18,0)")
    counts, means, within = {}, {}, F.lit(0.0)
    for name in ARCHETYPES:
        own = F.coalesce(F.col("known") == name, F.lit(False))
        less = lambda column, part: F.coalesce(F.col(column), F.lit(0)) - F.when(own, part).otherwise(F.lit(0))
        n = less(f"n_{name}", F.lit(1)).cast("double")
        total, squares = less(f"sum_{name}", value).cast("double"), less(f"squares_{name}", value * value).cast("double")
        counts[name], means[name] = n, total / F.nullif(n, F.lit(0.0))
        within = within + F.coalesce(squares - total * means[name], F.lit(0.0))
    spread = F.greatest(F.lit(0.0), within) / F.greatest(F.lit(1.0), sum(counts.values())) + LEAST_SPREAD**2
    return {name: (F.col("value") - means[name]) * (F.col("value") - means[name]) / spread for name in ARCHETYPES}


def archetype_inference(cells: DataFrame) -> DataFrame:
    """Known and inferred archetype of every meter: ``household_id, known, inferred, archetype``.

    ``cells`` is :func:`meter_cells`; store it first, since several branches read
    it.  ``inferred`` is NULL for a meter without any load.  One whose loads show
    no pattern, or that no reporting meter can be compared with, counts as the
    first archetype, whose advice is also the default.
    """
    known = known_archetypes(cells)
    profiles = meter_profiles(cells).join(known, "household_id", "left")
    judged = profiles.join(labelled_sums(profiles.filter("known IS NOT NULL")), "cell", "left")
    distances = judged.groupBy("household_id").agg(*[F.avg(d).alias(name) for name, d in squared_distances().items()])
    nearest = F.array_min(F.filter(F.array(*[F.struct(F.col(name).alias("d"), F.lit(name).alias("name")) for name in ARCHETYPES]), lambda x: x["d"].isNotNull()))
    inferred = distances.select("household_id", nearest["name"].alias("nearest"))
    meters = cells.groupBy("household_id").agg(F.sum("loads").alias("loads"))
    judged_as = F.when(F.col("loads") > 0, F.coalesce("nearest", F.lit(ARCHETYPES[0])))
    return meters.join(known, "household_id", "left").join(inferred, "household_id", "left").select(
        "household_id", "known", judged_as.alias("inferred"), F.coalesce("known", judged_as, F.lit(DEFAULT_ARCHETYPE)).alias("archetype")
    )
