"""Dealing rows to tasks by key, with tasks of a bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def task_count(rows: int, df: DataFrame) -> int:
    """Tasks for ``rows`` rows: one per core, and more once they would get too large."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def deal_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with all rows of a key in one partition.

    The number of partitions grows with the rows, so sorting and grouping one of
    them takes the same memory however large the table is.
    """
    return df.repartition(task_count(df.count(), df), *keys)
