"""Group documents whose texts are equal after white space is normalised."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.sieve import build_sieve, passes
from gridpulse.llm.tables import documents, in_batches, map_batches, stored

# Two primes below 2**31 with a base for each.
FIELDS = ((2147483647, 1103515245), (2147483629, 1664525621))
CHUNK = 4096
COMPARED = 16 * CHUNK
PRINTS = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("print", pa.binary())])
CHUNKS = pa.schema([("print", pa.binary()), ("number", pa.int64()), ("chunk", pa.binary())])


def base_powers(field: int) -> np.ndarray:
    """base ** (CHUNK - 1), ..., base, 1 modulo the prime."""
    prime, base = FIELDS[field]
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], np.uint64)


POWERS = [base_powers(0), base_powers(1)]
Fingerprint = tuple[int, int, int]  # length, then a value for each field


def chunk_fingerprint(chunk: np.ndarray) -> Fingerprint:
    """Fingerprint of up to ``CHUNK`` bytes, read as digits of a number."""
    digits = chunk.astype(np.uint64) + np.uint64(1)
    n = len(chunk)
    values = [int(digits @ powers[CHUNK - n :]) % prime for powers, (prime, _) in zip(POWERS, FIELDS)]
    return n, *values


def join_fingerprints(first: Fingerprint, second: Fingerprint) -> Fingerprint:
    """Fingerprint of two parts one after the other, from theirs alone: the
    first is shifted by the length of the second."""
    n = second[0]
    values = [(a * pow(base, n, prime) + b) % prime for a, b, (prime, base) in zip(first[1:], second[1:], FIELDS)]
    return first[0] + n, *values


def fingerprint(data: bytes) -> bytes:
    """Length and fingerprint of a text of any length, as 16 bytes."""
    whole: Fingerprint = (0, 0, 0)
    values = np.frombuffer(data, np.uint8)
    for start in range(0, len(data), CHUNK):
        whole = join_fingerprints(whole, chunk_fingerprint(values[start : start + CHUNK]))
    return whole[0].to_bytes(8, "big") + whole[1].to_bytes(4, "big") + whole[2].to_bytes(4, "big")


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def take_fingerprints(batches):
    for batch in batches:
        rows = zip(batch["doc_id"], batch["text_sha256"], batch["content"])
        yield from in_batches(((i.as_py(), sha.as_py(), fingerprint(c.as_py())) for i, sha, c in rows), PRINTS)


def differing_groups(texts: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints that stand for more than one text: column ``print``.

    Documents with a fingerprint of their own are left out by a sieve.  The
    others are compared chunk by chunk: a group's texts are equal if the least
    and the greatest of their n-th chunks are, for every n.  Copies meet in
    partial aggregation, so no task sees a whole group.
    """
    shared = prints.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sieve = build_sieve(shared, "print")

    def cut(batches):
        bits = sieve.value

        def chunks(batch):
            for content in batch["content"]:
                data = content.as_py()
                key = fingerprint(data)
                if passes(bits, key):
                    for start in range(0, len(data), COMPARED):
                        yield key, start, data[start : start + COMPARED]

        for batch in batches:
            yield from in_batches(chunks(batch), CHUNKS)

    pieces = map_batches(texts.select("content"), cut, "print binary, number long, chunk binary")
    spread = pieces.groupBy("print", "number").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    return spread.where("least != greatest").select("print").distinct()


def group_copies(docs: DataFrame) -> DataFrame:
    """For every document the copy that stays.

    Returns one row per row of ``docs``: doc_id, keep_id (the smallest doc_id
    of the equal texts), group_size, kept and text_sha256.  A null text counts
    as empty, and all empty texts are copies of each other.  If the row that
    stays is itself repeated, each repetition is marked as kept.  Columns
    other than doc_id and text are ignored.
    """
    content = normalised(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long"), content.alias("content"))
    texts = texts.select("doc_id", F.sha2("content", 256).alias("text_sha256"), F.col("content").cast("binary"))
    prints = stored(map_batches(texts, take_fingerprints, "doc_id long, text_sha256 string, print binary"), "fingerprints")
    # Texts that differ under one fingerprint are told apart by their digests.
    clashing = stored(differing_groups(texts, prints), "clashing_fingerprints").withColumn("clash", F.lit(True))
    split = F.when(F.col("clash"), F.col("text_sha256")).otherwise("")
    keyed = prints.join(clashing, "print", "left").select("doc_id", "text_sha256", F.concat("print", split.cast("binary")).alias("copy_of"))
    keyed = stored(keyed, "document_groups")
    groups = stored(keyed.groupBy("copy_of").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy_groups")
    return keyed.join(groups, "copy_of").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    row = lambda digest: F.concat_ws(" ", "doc_id", digest).alias("_row")
    gone = group_copies(docs).where("NOT kept").select(row("text_sha256")).distinct()
    tagged = docs.withColumn("_row", row(F.sha2(normalised(F.col("text")), 256)))
    # What is left of a group is one row, or repetitions of it.
    return tagged.join(gone, "_row", "left_anti").dropDuplicates(["_row"]).drop("_row")


def corpus_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the corpus and which one of each group stays."""
    return group_copies(documents(spark, tables_dir))
