"""Writable tables on shared storage.

* :class:`ReadingStore`: the reading store as a base Parquet dataset plus
  appended parts committed through a manifest.  Appends never rewrite
  existing parts.
* :class:`VersionedTable`: a table that is replaced as a whole while readers
  keep the version they started with.
* :func:`write_snapshot`: write a complete table to a new folder and read it
  back, cutting the lineage of the plan that built it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions.ranking import global_position

STORE_COLUMNS = [
    "seq",
    "household_id",
    "zone_id",
    "archetype",
    "ts",
    "load_kw",
    "temperature_c",
    "batch_id",
    "loaded_at",
]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back.

    The path must be new unless ``replace`` is set (used for folders owned
    by one streaming epoch, which a replay rewrites).
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table on shared storage whose content is replaced in one step.

    Every version is written to a folder of its own and then entered in a small
    list of versions, which is the commit: readers see the latest entry, and a
    job that dies before it leaves the table as it was.  Folders of earlier
    versions stay for those still reading them.  Runs that replace the same
    table must not overlap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self):
        """The latest entry (``version, folder, through``), None for a new table."""
        if not path_exists(self.spark, f"{self.path}/versions"):
            return None
        return self.spark.read.parquet(f"{self.path}/versions").orderBy(F.desc("version")).first()

    def read(self) -> DataFrame | None:
        entry = self.latest()
        return None if entry is None else self.spark.read.parquet(f"{self.path}/{entry.folder}")

    def replace(self, rows: DataFrame, through: int | None = None) -> DataFrame:
        """Make ``rows`` the content, which may be derived from the current one.

        ``through`` is a number kept with the version, such as the highest
        ``seq`` that went into it.
        """
        before = self.latest()
        folder = f"data-{uuid.uuid4().hex}"
        written = write_snapshot(rows, f"{self.path}/{folder}")
        entry = [(before.version + 1 if before else 1, folder, through)]
        self.spark.createDataFrame(entry, "version long, folder string, through long").coalesce(1).write.mode("append").parquet(
            f"{self.path}/versions"
        )
        return written


class ReadingStore:
    """Reading store: an optional read-only base dataset plus appended parts.

    Every append writes its rows to a new ``part=<id>`` folder first and
    then records the part and its batch ids in a small manifest.  Readers
    only see parts listed in the manifest, so the manifest entry is the
    commit: a job that dies between the two writes leaves an invisible
    folder, and its retry loads the batch again, once.  Rows carry
    ``batch_id`` = their upload id, so a committed batch is never loaded
    twice.
    """

    def __init__(self, spark: SparkSession, append_path: str, base_path: str | None = None):
        self.spark = spark
        self.append_path = append_path.rstrip("/")
        self.base_path = base_path

    @property
    def compacted(self) -> VersionedTable:
        """The compacted readings, which replace the base and the parts before them."""
        return VersionedTable(self.spark, self.append_path + "_compacted")

    @property
    def manifest_path(self) -> str:
        """Small table of committed parts and the batch ids they hold."""
        return self.append_path + "_manifest"

    def _manifest(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.parquet(self.manifest_path).select("batch_id", "part", "epoch", "last_seq")

    def appended_rows(self, after_seq: int = 0) -> DataFrame | None:
        """Rows of committed parts numbered above ``after_seq`` (None without parts)."""
        manifest = self._manifest()
        if manifest is None or not path_exists(self.spark, self.append_path):
            return None
        parts = manifest.filter(F.col("last_seq") > after_seq).select("part").distinct()
        if parts.isEmpty():
            return None
        return self.spark.read.parquet(self.append_path).join(parts, "part", "left_semi").drop("part")

    def read(self) -> DataFrame:
        parts = []
        version = self.compacted.latest()
        if version is not None:
            parts.append(self.compacted.read().select(STORE_COLUMNS))
        elif self.base_path:
            parts.append(self.spark.read.parquet(self.base_path))
        appended = self.appended_rows(version.through if version else 0)
        if appended is not None:
            parts.append(appended)
        if not parts:
            raise FileNotFoundError("reading store is empty")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def stored_batches(self, candidates: DataFrame, before_epoch: int | None = None) -> DataFrame:
        """Which of the candidate ``batch_id`` values the store already holds.

        Appended batches are looked up in the manifest (for a streaming
        epoch, only earlier epochs count).  The base dataset is probed only
        between the least and greatest candidate, a filter that Parquet prunes
        by row-group statistics.
        """
        least, greatest = candidates.agg(F.min("batch_id"), F.max("batch_id")).first()
        found = []
        if self.base_path and least is not None:
            base = self.spark.read.parquet(self.base_path).select("batch_id")
            found.append(base.filter(F.col("batch_id").between(least, greatest)))
        manifest = self._manifest()
        if manifest is not None:
            if before_epoch is not None:
                manifest = manifest.filter(F.col("epoch").isNull() | (F.col("epoch") < before_epoch))
            found.append(manifest.select("batch_id"))
        if not found:
            return self.spark.createDataFrame([], "batch_id bigint")
        out = found[0]
        for p in found[1:]:
            out = out.unionByName(p)
        return out.join(candidates.select("batch_id"), "batch_id", "left_semi").distinct()

    def last_seq(self, part: str) -> int:
        """The highest ``seq`` stored outside ``part``; 0 for an empty store.

        The manifest knows it after the first append; before that one column of
        the base dataset is read.
        """
        manifest = self._manifest()
        found = manifest and manifest.filter(F.col("part") != part).agg(F.max("last_seq")).first()[0]
        if found is None and self.base_path:
            found = self.spark.read.parquet(self.base_path).agg(F.max("seq")).first()[0]
        return found or 0

    def append(self, rows: DataFrame, epoch: int | None = None) -> None:
        """Append rows as a new part, then commit it in the manifest.

        Rows are numbered in ``seq`` from the highest stored number on.
        With ``epoch`` (streaming) the part is named after the epoch, so a
        retried epoch rewrites the same part and manifest entry.
        """
        part = f"e{epoch}" if epoch is not None else uuid.uuid4().hex
        before = self.last_seq(part)
        order = [F.col(c) for c in ("loaded_at", "batch_id", "household_id", "ts") if c in rows.columns]
        rows = global_position(rows, order, "seq").withColumn("seq", F.col("seq") + before)
        rows = rows.select(*[c for c in STORE_COLUMNS if c in rows.columns])
        rows.write.mode("overwrite").parquet(f"{self.append_path}/part={part}")
        committed = self.spark.read.parquet(f"{self.append_path}/part={part}")
        entry = committed.groupBy("batch_id").agg(F.max("seq").alias("last_seq")).select(
            "batch_id", "last_seq", F.lit(part).alias("part"), F.lit(epoch).cast("int").alias("epoch")
        )
        entry.write.mode("overwrite").parquet(f"{self.manifest_path}/entry={part}")

    def compact(self) -> DataFrame:
        """Rewrite the store with one reading per meter and time.

        Of rows with the same ``household_id`` and ``ts`` the one loaded last with
        a load stands, or the one loaded last if none has a load.  Returns the
        stored rows with ``replaced``, the number of rows each stands for besides
        itself.

        The rows are dealt by ranges of time, which serves the comparison and
        leaves files that a query over a few days can skip.
        """
        same = Window.partitionBy("household_id", "ts")
        latest = same.orderBy(F.col("load_kw").isNotNull().desc(), F.col("seq").desc())
        rows = self.read()
        through = rows.agg(F.max("seq")).first()[0]
        ranked = rows.repartitionByRange("ts", "household_id").select(
            *STORE_COLUMNS, (F.count("*").over(same) - 1).alias("replaced"), F.row_number().over(latest).alias("_rank")
        )
        return self.compacted.replace(ranked.filter("_rank = 1").drop("_rank"), through=through or 0)


def with_appended(base: DataFrame, store: str | None, name: str) -> DataFrame:
    """``base`` plus the rows that earlier runs appended to ``store``."""
    path = f"{store}/{name}"
    if store is None or not path_exists(base.sparkSession, path):
        return base
    return base.unionByName(base.sparkSession.read.schema(base.schema).parquet(path))


def append_rows(rows: DataFrame, store: str | None, name: str, like: DataFrame, extra: tuple[str, ...] = ()) -> None:
    """Append ``rows`` to the table ``name`` of ``store`` with the columns of ``like``
    and the ``extra`` ones; columns of ``like`` that ``rows`` lacks are NULL.
    Without a store nothing is kept."""
    if store is not None:
        columns = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema
        ]
        rows.select(*columns, *extra).write.mode("append").parquet(f"{store}/{name}")


def table_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("rows"))


# Expected result of a compaction (DuckDB, session time zone UTC).
READINGS_COMPACT_SQL = """
SELECT seq, household_id, zone_id, archetype, ts, load_kw, temperature_c, batch_id, loaded_at, replaced
FROM (
    SELECT *, count(*) OVER (PARTITION BY household_id, ts) - 1 AS replaced,
           row_number() OVER (PARTITION BY household_id, ts ORDER BY load_kw IS NULL, seq DESC) AS n
    FROM meter_readings
) WHERE n = 1"""
