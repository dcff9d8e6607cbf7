"""Access to the stored tables of the grid warehouse.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads
are lazy; Catalyst pushes the filters and column choices of each job down to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.session import ensure_utc

# Operational tables of the warehouse.
TABLE_NAMES = (
    "meter_readings",
    "reading_uploads",
    "upload_files",
    "zone_uploads",
    "household_uploads",
    "grid_zones",
    "households",
    "zone_forecasts",
    "stress_events",
    "recommendations",
    "delivery_receipts",
    "model_answers",
)


class Tables:
    """Lazy handles on the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def meter_readings(self) -> DataFrame:
        return self.table("meter_readings")

    @property
    def reading_uploads(self) -> DataFrame:
        return self.table("reading_uploads")

    @property
    def upload_files(self) -> DataFrame:
        return self.table("upload_files")

    @property
    def zone_uploads(self) -> DataFrame:
        return self.table("zone_uploads")

    @property
    def household_uploads(self) -> DataFrame:
        return self.table("household_uploads")

    @property
    def grid_zones(self) -> DataFrame:
        return self.table("grid_zones")

    @property
    def households(self) -> DataFrame:
        return self.table("households")

    @property
    def zone_forecasts(self) -> DataFrame:
        return self.table("zone_forecasts")

    @property
    def stress_events(self) -> DataFrame:
        return self.table("stress_events")

    @property
    def recommendations(self) -> DataFrame:
        return self.table("recommendations")

    @property
    def delivery_receipts(self) -> DataFrame:
        return self.table("delivery_receipts")

    @property
    def model_answers(self) -> DataFrame:
        return self.table("model_answers")
