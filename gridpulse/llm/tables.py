"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import gridpulse
from gridpulse.session import new_run_dir

BATCH_BYTES = 4 << 20
_passing: ContextVar[list[str] | None] = ContextVar("passing_folders", default=None)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder of the shared storage for an intermediate table."""
    folder = new_run_dir(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append(folder)
    return folder


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that operators make inside the block at its end.

    Results are read from them, so whatever is to last must be written by then.
    """
    folders: list[str] = []
    outer = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(outer)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh run folder of the shared storage and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before, and Spark plans what follows with the table's real size.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@lru_cache(maxsize=1)
def _library_archive() -> str:
    """A zip file of this package's modules."""
    package = Path(gridpulse.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="gridpulse-")) / "gridpulse.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    return str(archive)


def send_library(spark: SparkSession) -> None:
    """Give the executors this package, so that they need no installation."""
    context = spark.sparkContext
    if not any(name.endswith("/gridpulse.zip") for name in context.listFiles):
        context.addPyFile(_library_archive())


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package sent along."""
    send_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``BATCH_BYTES`` from now on in this session.

    Spark counts rows only by default, so that 10,000 long texts are held at
    once by each task, in the JVM and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_groups(df: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """``applyInArrow`` for each group, with this package sent along."""
    send_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(function, schema)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``limit`` bytes of text, binary and array data each."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 16 + sum(len(v) if isinstance(v, (str, bytes)) else getattr(v, "nbytes", 0) for v in row)
        if size >= limit:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
