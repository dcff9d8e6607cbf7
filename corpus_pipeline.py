"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before kept and is stored before
the next begins; what it wrote on the way is deleted then.  A failed run can be
continued after its last stored stage: give ``run`` the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.credentials import find_secrets, mask_secrets
from gridpulse.llm.exact_dedup import drop_copies
from gridpulse.llm.language_id import keep_known_languages
from gridpulse.llm.near_dedup import drop_near_copies
from gridpulse.llm.packing import pack_documents
from gridpulse.llm.tables import documents, passing_tables
from gridpulse.session import new_run_dir
from gridpulse.sources.store import VersionedTable


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and fill in missing languages."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials inside texts by a mark."""
    found = find_secrets(docs)
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("secret_spans")))
    return masked.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, none across documents."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply all stages to the corpus, leaving out those that ``run_dir`` holds
    already (by default a new folder)."""
    run_dir = run_dir or new_run_dir(spark, "corpus_pipeline")
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        kept = VersionedTable(spark, f"{run_dir}/{name.replace(' ', '_')}")
        done = kept.read()
        if done is None:
            with passing_tables(spark):
                done = kept.replace(stage(spark, docs, tables_dir))
        docs = done
    return docs
