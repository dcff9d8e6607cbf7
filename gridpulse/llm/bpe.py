"""Encode documents to token ids and decode them again."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents, in_batches, map_batches
from gridpulse.llm.tokenizer import WordEncoder, encoder, read_spec

ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids and decoded text of every document.

    Returns one row per row of ``docs`` with doc_id, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``.  A null or blank text has no
    ids and decodes to an empty text; repeated and null doc_ids keep a row
    each; columns other than doc_id and text are ignored.  ``vocabulary`` is
    the path of a tokenizer file (see :func:`read_spec`).
    """
    spec = read_spec(docs.sparkSession, vocabulary)

    def encode(batches):
        words = encoder(spec.value, WordEncoder)
        for batch in batches:
            rows = ((i.as_py(), words.encode(t.as_py())) for i, t in zip(batch["doc_id"], batch["text"]))
            yield from in_batches(((i, ids, words.decode(ids)) for i, ids in rows), ENCODED)

    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(chosen, encode, "doc_id long, ids binary, decoded string")


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for the whole corpus."""
    return encode_documents(documents(spark, tables_dir)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
