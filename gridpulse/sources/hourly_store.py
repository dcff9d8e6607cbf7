"""A lasting table of hourly zone load, kept current load by load.

Readings come in loads.  Taking a load sums its readings per zone and exact
time and adds the sums to the store, together with the first reading time of
each of its zones.  Work per load grows with that load alone, however long the
history is, and forecasts and day queries read these sums, never the readings.

Zone days depend on the zone's first reading, which a late reading can move.
They are therefore derived when the table is read, from the stored first times:
a moved anchor corrects every day of its zone at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.numeric import fine_units, from_units, micro_units
from gridpulse.functions.time import hour_start
from gridpulse.operators.series import with_day, within_bounds, zone_day_bounds
from gridpulse.sources.store import path_exists


class HourlyStore:
    """Hourly load and first reading times of all zones under one shared folder.

    The sums of a load are written first.  Its zones' first times follow in one
    file, which names the load and its sums and is the commit: a run that dies in
    between leaves nothing visible, and the load can be taken again.  Runs on one
    store must not overlap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _firsts(self) -> DataFrame | None:
        """First reading time per zone and load: ``zone_id, anchor, load, part``."""
        path = f"{self.path}/first_readings"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def taken(self) -> set[str]:
        """The loads taken so far."""
        firsts = self._firsts()
        return set() if firsts is None else {r.load for r in firsts.select("load").distinct().collect()}

    def take(self, readings: DataFrame, load: str) -> None:
        """Add the readings of a load that was not taken before."""
        part = uuid.uuid4().hex
        sums = readings.groupBy("zone_id", "ts").agg(
            F.count("*").alias("readings"), F.sum(micro_units("load_kw")).alias("micro"), F.sum(fine_units("load_kw")).alias("fine")
        )
        folder = f"{self.path}/sums/part={part}"
        sums.sortWithinPartitions("ts").write.parquet(folder)
        firsts = self.spark.read.parquet(folder).groupBy("zone_id").agg(F.min("ts").alias("anchor"))
        firsts.select("zone_id", "anchor", F.lit(load).alias("load"), F.lit(part).alias("part")).coalesce(1).write.mode("append").parquet(
            f"{self.path}/first_readings"
        )

    def refresh(self, readings: DataFrame) -> None:
        """Take every load of ``readings`` that is new, in order of time.

        The readings that arrived (``loaded_at``) on one UTC date are one load.
        """
        taken = self.taken()
        dates = readings.select(F.date_format("loaded_at", "yyyy-MM-dd").alias("load")).distinct().collect()
        for load in sorted({r.load for r in dates} - taken):
            start = F.lit(load).cast("timestamp")
            own = readings.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < F.timestamp_add("DAY", F.lit(1), start)))
            self.take(own, load)

    def anchors(self) -> DataFrame:
        """The first reading time of every zone: ``zone_id, anchor``."""
        firsts = self._firsts()
        if firsts is None:
            return self.spark.createDataFrame([], "zone_id string, anchor timestamp")
        return firsts.groupBy("zone_id").agg(F.min("anchor").alias("anchor"))

    def hourly_by_day(self, day: int | None = None) -> DataFrame:
        """Zone load per zone day and clock hour: ``zone_id, day, hour, load_kw,
        first_ts, anchor, readings``, of one ``day`` or all.

        For one day the scan skips what lies outside the zones' days of that number.
        An hour that the start of a zone day splits has a row in each of the days.
        """
        firsts, anchors = self._firsts(), self.anchors()
        if firsts is None:
            sums = self.spark.createDataFrame([], "zone_id string, ts timestamp, readings long, micro long, fine long")
        else:
            sums = self.spark.read.parquet(f"{self.path}/sums").join(firsts.select("part").distinct(), "part", "left_semi").drop("part")
        if day is not None:
            sums = within_bounds(sums, zone_day_bounds(anchors.select("zone_id", F.lit(day).alias("day")), anchors))
        days = with_day(sums, anchors)
        if day is not None:
            days = days.filter(F.col("day") == day)
        return days.groupBy("zone_id", "day", hour_start("ts").alias("hour")).agg(
            from_units(F.sum("micro"), F.sum("fine")).alias("load_kw"),
            F.min("ts").alias("first_ts"),
            F.min("anchor").alias("anchor"),
            F.sum("readings").alias("readings"),
        )


# Expected content of a refreshed store (DuckDB, session time zone UTC): a full recount.
HOURLY_STORE_SQL = """
SELECT r.zone_id, CAST(date_sub('hour', a.anchor, r.ts) // 24 + 1 AS INTEGER) AS day, date_trunc('hour', r.ts) AS hour,
       a.anchor, count(*) AS readings, sum(r.load_kw) AS load_kw
FROM meter_readings r JOIN (SELECT zone_id, min(ts) AS anchor FROM meter_readings GROUP BY zone_id) a USING (zone_id)
GROUP BY 1, 2, 3, 4"""
