"""Streaming hourly zone load with late-row corrections, and daily stress.

Readings arrive as a stream of files.  Each micro-batch is folded into a
ledger of partial hourly sums (exact micro-kW integers), written per epoch
so that a replayed epoch overwrites its own slice and nothing is counted
twice.  The event-time watermark is the latest reading time seen minus
``delay``: an hour closes once a reading at least ``delay`` past its end
has arrived.

Per epoch the job writes

* ``emitted``: hours that closed in this epoch, with their totals;
* ``late``: the rows that arrived for hours already closed, and
  ``corrections``: the new totals of those hours;
* ``stress`` (when zones are given): observed stress of every UTC date that
  closed in this epoch, or closed earlier and was changed by late rows, one row per zone and
  date with a ``stressed`` flag so that a correction can also clear a day.

The current hourly load at any time is the ledger summed per zone and hour,
which equals the batch hourly load over every row received so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.config import STRESS_THRESHOLD
from gridpulse.functions.numeric import fine_units, from_units, micro_units, round_half_away
from gridpulse.functions.time import hour_start
from gridpulse.sources.store import path_exists


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """``zone_id, hour, load_kw`` from ledger slices (NULL when no load was given)."""
    return ledger.groupBy("zone_id", "hour").agg(
        F.sum("micro_kw").alias("micro_kw"), F.sum("fine_kw").alias("fine_kw")
    ).select("zone_id", "hour", from_units(F.col("micro_kw"), F.col("fine_kw")).alias("load_kw"))


def daily_stress(hourly: DataFrame, zones: DataFrame, threshold: float = STRESS_THRESHOLD) -> DataFrame:
    """Observed stress per registered zone and UTC date from hourly totals.

    Columns ``zone_id, date, window_start, window_end, hours_stressed,
    predicted_peak_kw, capacity_kw, overage_pct, severity``.
    """
    cap = zones.groupBy("zone_id").agg(F.max("capacity_kw").alias("capacity_kw"))
    stressed = (
        hourly.filter(F.col("load_kw").isNotNull())
        .join(cap, "zone_id")
        .filter(F.col("load_kw") > F.col("capacity_kw") * F.lit(threshold))
    )
    agg = stressed.groupBy("zone_id", F.to_date("hour").alias("date"), "capacity_kw").agg(
        F.min("hour").alias("window_start"),
        F.max("hour").alias("window_end"),
        F.count("*").cast("int").alias("hours_stressed"),
        F.max("load_kw").alias("predicted_peak_kw"),
    )
    return agg.select(
        "zone_id",
        "date",
        "window_start",
        "window_end",
        "hours_stressed",
        "predicted_peak_kw",
        "capacity_kw",
        round_half_away((F.col("predicted_peak_kw") - F.col("capacity_kw")) / F.col("capacity_kw") * F.lit(100.0), 1).alias(
            "overage_pct"
        ),
        F.when(F.col("predicted_peak_kw") > F.col("capacity_kw"), F.lit("critical"))
        .otherwise(F.lit("moderate"))
        .alias("severity"),
    )


def in_utc(t: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp, which is in the driver's own time zone, in UTC."""
    return None if t is None else t.astimezone(dt.timezone.utc)


class HourlyLoadStream:
    """Keeps hourly zone load (and optionally daily stress) current from a
    stream of readings.

    ``state_dir`` holds the ledger and the per-epoch outputs; it must be
    shared storage.  ``zones`` (static) enables the daily stress output.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        delay_hours: int = 2,
        zones: DataFrame | None = None,
        compact_every: int = 50,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.delay_hours = delay_hours
        self.zones = zones
        self.compact_every = compact_every

    # ledger ----------------------------------------------------------------
    def _compacted_through(self) -> int | None:
        marks = _read_if_exists(self.spark, self._p("compacted"))
        if marks is None:
            return None
        return marks.agg(F.max("through")).first()[0]

    def ledger(self) -> DataFrame:
        """Hourly slices: the latest compaction plus every later epoch."""
        through = self._compacted_through()
        slices = self.spark.read.parquet(self._p("ledger")).select("zone_id", "hour", "micro_kw", "fine_kw", "epoch")
        if through is None:
            return slices.drop("epoch")
        base = self.spark.read.parquet(self._p(f"compacted/through={through}")).select("zone_id", "hour", "micro_kw", "fine_kw")
        return base.unionByName(slices.filter(F.col("epoch") > through).drop("epoch"))

    def compact(self, through_epoch: int) -> None:
        """Fold every slice up to ``through_epoch`` into one table per zone and
        hour, so later reads touch one compacted table instead of many small
        epoch folders.  Earlier slices are left in place and ignored."""
        through = self._compacted_through()
        slices = self.spark.read.parquet(self._p("ledger")).filter(F.col("epoch") <= through_epoch)
        parts = slices.select("zone_id", "hour", "micro_kw", "fine_kw")
        if through is not None:
            parts = self.spark.read.parquet(self._p(f"compacted/through={through}")).select(
                "zone_id", "hour", "micro_kw", "fine_kw"
            ).unionByName(slices.filter(F.col("epoch") > through).select("zone_id", "hour", "micro_kw", "fine_kw"))
        folded = parts.groupBy("zone_id", "hour").agg(F.sum("micro_kw").alias("micro_kw"), F.sum("fine_kw").alias("fine_kw"))
        folded.sortWithinPartitions("zone_id", "hour").write.mode("overwrite").parquet(
            self._p(f"compacted/through={through_epoch}")
        )

    # paths -------------------------------------------------------------
    def _p(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _watermark_before(self, epoch: int):
        """Latest reading time seen in epochs before ``epoch`` (None at start)."""
        progress = _read_if_exists(self.spark, self._p("progress"))
        if progress is None:
            return None
        row = progress.filter(F.col("epoch") < epoch).agg(F.max("max_ts").alias("m")).first()
        return in_utc(row["m"]) if row else None

    # one micro-batch -----------------------------------------------------
    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        rows = batch.filter(F.col("ts").isNotNull())
        slices = rows.groupBy("zone_id", hour_start("ts").alias("hour")).agg(
            F.sum(micro_units("load_kw")).alias("micro_kw"),
            F.sum(fine_units("load_kw")).alias("fine_kw"),
        )
        slices.write.mode("overwrite").parquet(self._p(f"ledger/epoch={epoch}"))
        seen = in_utc(rows.agg(F.max("ts").alias("max_ts")).first()["max_ts"])
        spark.createDataFrame([(seen,)], "max_ts timestamp").write.mode("overwrite").parquet(
            self._p(f"progress/epoch={epoch}")
        )
        if seen is None:
            return
        before = self._watermark_before(epoch)
        now = max(t for t in (before, seen) if t is not None)
        delay = dt.timedelta(hours=self.delay_hours)
        # An hour closes when a reading at least `delay` past its end has arrived.
        hour_cut_before = before - delay - dt.timedelta(hours=1) if before is not None else None
        hour_cut_now = now - delay - dt.timedelta(hours=1)
        ledger = self.ledger()
        hour = F.col("hour")

        newly_rows = ledger.filter(hour <= F.lit(hour_cut_now))
        if hour_cut_before is not None:
            newly_rows = newly_rows.filter(hour > F.lit(hour_cut_before))
        ledger_totals(newly_rows).write.mode("overwrite").parquet(self._p(f"emitted/epoch={epoch}"))

        closed_before = hour_start("ts") <= F.lit(hour_cut_before) if hour_cut_before is not None else F.lit(False)
        rows.filter(closed_before).write.mode("overwrite").parquet(self._p(f"late/epoch={epoch}"))
        late_rows = spark.read.schema(rows.schema).parquet(self._p(f"late/epoch={epoch}"))
        late = late_rows.select("zone_id", hour_start("ts").alias("hour")).distinct()
        span = late.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
        if span["lo"] is not None:
            slices = ledger.filter((hour >= F.lit(span["lo"])) & (hour <= F.lit(span["hi"])))
            corrected = ledger_totals(slices.join(late, ["zone_id", "hour"], "left_semi"))
        else:
            corrected = late.select("zone_id", "hour", F.lit(None).cast("double").alias("load_kw"))
        corrected.write.mode("overwrite").parquet(self._p(f"corrections/epoch={epoch}"))

        if self.zones is not None:
            self._emit_days(ledger, late, before, now, delay, epoch)
        if self.compact_every and epoch > 0 and epoch % self.compact_every == 0:
            self.compact(epoch)

    def _emit_days(self, ledger: DataFrame, late: DataFrame, before, now, delay, epoch: int) -> None:
        """Daily stress for dates that closed in this epoch, and for those closed
        earlier that got late rows.  A date still open is left for its close."""
        one_day = dt.timedelta(days=1)

        def midnight(t):
            return dt.datetime(t.year, t.month, t.day, tzinfo=t.tzinfo)

        # A date closes when a reading at least `delay` past its end has arrived.
        last_start = midnight(now - delay - one_day)
        first_start = midnight(before - delay - one_day) + one_day if before is not None else None
        ranges = []
        if first_start is None or first_start <= last_start:
            ranges.append((first_start, last_start + one_day))
        if first_start is not None:
            closed = late.filter(F.col("hour") < F.lit(first_start)).select(F.to_date("hour").alias("date")).distinct()
            for d in (r["date"] for r in closed.collect()):
                start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
                ranges.append((start, start + one_day))
        if not ranges:
            return
        hour = F.col("hour")
        cond = None
        for lo, hi in ranges:
            c = hour < F.lit(hi) if lo is None else (hour >= F.lit(lo)) & (hour < F.lit(hi))
            cond = c if cond is None else cond | c
        totals = ledger_totals(ledger.filter(cond))
        days = totals.select("zone_id", F.to_date("hour").alias("date")).distinct()
        stress = daily_stress(totals, self.zones)
        versions = (
            days.join(self.zones.select("zone_id").distinct(), "zone_id", "left_semi")
            .join(stress, ["zone_id", "date"], "left")
            .withColumn("stressed", F.col("window_start").isNotNull())
            .withColumn("version", F.lit(epoch))
        )
        versions.write.mode("overwrite").parquet(self._p(f"stress/epoch={epoch}"))

    def start(self, source: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    # results -------------------------------------------------------------
    def current_hourly_load(self) -> DataFrame:
        """Hourly load over every row received so far (late rows included)."""
        return ledger_totals(self.ledger())

    def current_daily_stress(self) -> DataFrame:
        """Observed stress per registered zone and date over every row received."""
        if self.zones is None:
            raise ValueError("zones are needed for daily stress")
        return daily_stress(self.current_hourly_load(), self.zones)

    def emitted_stress(self) -> DataFrame:
        """Latest emitted version per zone and date, stressed days only."""
        versions = self.spark.read.parquet(self._p("stress"))
        latest = versions.groupBy("zone_id", "date").agg(F.max("version").alias("version"))
        return versions.join(latest, ["zone_id", "date", "version"], "left_semi").filter("stressed")
