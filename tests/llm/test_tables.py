"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse.llm.exact_dedup import group_copies
from gridpulse.llm.tables import passing_tables, stored
from gridpulse.session import warehouse_dir


def folders(spark):
    """All run folders below the shared one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{warehouse_dir(spark)}/*/run-*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return {str(f.getPath()) for f in found or []}


def test_intermediate_tables_go_with_their_block(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], "doc_id long, text string")
    lasting = stored(docs, "lasting")
    before = folders(spark)
    with passing_tables(spark):
        group_copies(docs).write.parquet(f"{tmp_path}/groups")
        inner = stored(docs, "inner")
        assert inner.count() == 3 and folders(spark) > before
    assert folders(spark) == before and lasting.count() == 3
    assert spark.read.parquet(f"{tmp_path}/groups").where(F.col("kept")).count() == 2


def test_tables_of_a_failed_block_go_too(spark):
    before = folders(spark)
    try:
        with passing_tables(spark):
            stored(spark.range(3).toDF("n"), "inner")
            raise ValueError("made up for the test")
    except ValueError:
        pass
    assert folders(spark) == before
