"""Session helpers: UTC time, shuffle sizing and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "gridpulse.warehouse.dir"


def build_session(
    app_name: str = "gridpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    Adaptive execution stays on so that joins against dimension tables become
    broadcast joins only when their measured size is under the broadcast
    threshold, and skewed shuffle partitions (one busy substation) are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: hours, dates and weekdays are UTC.

    Written timestamps are 64-bit microseconds, for which Parquet keeps the
    statistics that let later reads skip row groups by time.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    Uses ``gridpulse.warehouse.dir`` when set, otherwise a ``gridpulse``
    folder under the cluster's ``spark.checkpoint.dir``.  Both must name
    storage every executor can reach.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            "set spark.checkpoint.dir (or gridpulse.warehouse.dir) to a shared folder"
        )
    return checkpoint.rstrip("/") + "/gridpulse"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return f"{warehouse_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(warehouse_dir(spark) + "/_checkpoints")
