"""Continuous ingestion of readings uploads.

The stream source is the upload manifest: one row per arriving file
(``upload_files`` layout), in arrival order.  Each micro-batch runs the same
admission, cleaning, store append, quarantine and report as the batch
upload job for the files it announces; their lines are read from the
landing table of upload rows, pruned to those uploads.

Restarts are safe: Spark's checkpoint records which manifest files were
processed, and every output of an epoch (store rows, quarantine, report) is
written to that epoch's own folder with overwrite, so a replayed epoch
replaces its earlier partial output.  The skip check only looks at the
store manifest of earlier epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.plans.ingest import ingest_readings
from gridpulse.sources.store import ReadingStore, write_snapshot


class UploadStream:
    """Runs the readings upload job on each micro-batch of arriving files."""

    def __init__(
        self,
        spark: SparkSession,
        lines: DataFrame,
        zone_rows: DataFrame,
        household_rows: DataFrame,
        zones: DataFrame,
        store_base: str | None,
        state_dir: str,
    ):
        self.spark = spark
        self.lines = lines
        self.zone_rows = zone_rows
        self.household_rows = household_rows
        self.zones = zones
        self.store_base = store_base
        self.state_dir = state_dir.rstrip("/")

    @property
    def store_path(self) -> str:
        return self.state_dir + "/store"

    def process_batch(self, manifest: DataFrame, epoch: int) -> None:
        run_dir = f"{self.state_dir}/epochs/epoch={epoch}"
        # Every step below asks for the manifest rows, so the arrived files are opened once.
        files = write_snapshot(manifest.filter(F.col("kind") == "readings").repartition(1), run_dir + "/files", replace=True)
        # The few ids of a batch as literals: a filter that the scan of the lines can use.
        own = F.col("upload_id").isin([r.upload_id for r in files.select("upload_id").collect()])
        store = ReadingStore(self.spark, self.store_path, self.store_base)
        result = ingest_readings(
            self.spark,
            files,
            self.lines.filter(own),
            self.zone_rows.filter(own),
            self.household_rows.filter(own),
            self.zones,
            store,
            run_dir + "/work",
            epoch=epoch,
        )
        result.report.write.mode("overwrite").parquet(f"{self.state_dir}/reports/epoch={epoch}")
        result.quarantine.write.mode("overwrite").parquet(f"{self.state_dir}/quarantine/epoch={epoch}")

    def start(self, manifest_stream: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return (
            manifest_stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )

    def reports(self) -> DataFrame:
        """Per-file reports over the whole stream so far."""
        return self.spark.read.parquet(f"{self.state_dir}/reports").drop("epoch")

    def appended(self) -> DataFrame | None:
        """Rows the stream committed to the store so far."""
        return ReadingStore(self.spark, self.store_path, None).appended_rows()
