"""Pack documents into training sequences of power-of-two length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents, in_batches, map_batches
from gridpulse.llm.tokenizer import encoder, read_spec

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
])


def binary_lengths(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of pieces that cover ``n`` tokens: as many of the longest
    as fit, then the powers of two that make up the rest, largest first."""
    start = 0
    while start < n:
        length = min(longest, 1 << ((n - start).bit_length() - 1))
        yield start, length
        start += length


def pack_documents(docs: DataFrame, vocabulary: str | None = None, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into pieces whose lengths are powers of two.

    A document is its token ids followed by ``end_id``.  Each piece is a
    sequence of its own, so no sequence crosses documents and none needs
    padding; a training batch takes sequences of one ``bucket`` (the exponent
    of the length).  ``longest`` must be a power of two.

    Returns one row per piece: doc_id, start, length, doc_tokens, ids
    (little-endian unsigned 32-bit), sequence_id, offset (always 0) and
    bucket.  A null or blank text gives one piece with the end id alone;
    repeated doc_ids are packed once per row; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spec = read_spec(docs.sparkSession, vocabulary)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        words = encoder(spec.value)

        def pieces(batch):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, ids = doc_id.as_py(), words.encode(text.as_py()) + end
                n = len(ids) // 4
                for start, length in binary_lengths(n, longest):
                    yield doc_id, start, length, n, ids[4 * start : 4 * (start + length)]

        for batch in batches:
            yield from in_batches(pieces(batch), PIECES)

    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    packed = map_batches(chosen, pack, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return packed.select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the corpus lies, with a checksum per piece."""
    return pack_documents(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket",
    )
