"""Count tokens without encoding every document."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents, in_batches, map_batches, stored
from gridpulse.llm.tokenizer import encoder, read_spec, split_chunks

WORD_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
DOCUMENT_WORDS = pa.schema([
    ("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("known_tokens", pa.int64()),
    ("word", pa.string()), ("n", pa.int64()),
])
COMMON_WORDS = 50_000
COMMON_LENGTH = 32


def word_frequencies(docs: DataFrame, spec) -> DataFrame:
    """Distinct pre-tokens of the corpus with their number of occurrences."""

    def count(batches):
        words = encoder(spec.value)
        for batch in batches:
            chunks: Counter[str] = Counter()
            for text in batch["text"]:
                chunks.update(split_chunks(text.as_py() or ""))
            found: Counter[str] = Counter()
            for chunk, n in chunks.items():
                for word in words.pre_tokens(chunk):
                    found[word] += n
            yield from in_batches(found.items(), WORD_COUNTS)

    return map_batches(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pieces(frequencies: DataFrame, spec) -> DataFrame:
    """Number of tokens of each distinct pre-token: word, n, pieces."""

    def pieces(batches):
        words = encoder(spec.value)
        for batch in batches:
            counts = [len(words.encode_word(w.as_py())) // 4 for w in batch["word"]]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(counts, pa.int64())], ["word", "n", "pieces"])

    return map_batches(frequencies, pieces, "word string, n long, pieces long")


def short_name(word: str) -> str:
    """The word itself, or the digest of a long one."""
    return word if len(word) <= COMMON_LENGTH else hashlib.sha256(word.encode()).hexdigest()


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Token count of every document: doc_id, n_bytes, n_tokens, over_limit.

    Each distinct pre-token of the corpus is encoded once.  The counts of the
    ``COMMON_WORDS`` most frequent ones (long ones by their digest, so a few MB
    whatever the corpus) go to every task, which sums them per document; the
    frequencies of all other pre-tokens are joined to the stored counts, so no
    single word gathers many rows.

    One row per row of ``docs``; a null text counts as empty, with 0 bytes and
    0 tokens; repeated and null doc_ids keep a row each; columns other than
    doc_id and text are ignored.
    """
    spark = docs.sparkSession
    spec = read_spec(spark, vocabulary)
    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    counted = stored(count_pieces(word_frequencies(chosen, spec), spec), "word_pieces")
    name = F.when(F.length("word") <= COMMON_LENGTH, F.col("word")).otherwise(F.sha2("word", 256)).alias("name")
    top = counted.select(name, "n", "pieces").orderBy(F.desc("n"), "name").limit(COMMON_WORDS)
    common = spark.sparkContext.broadcast({r.name: r.pieces for r in top.select("name", "pieces").collect()})

    def look_up(batches):
        words, known = encoder(spec.value), common.value
        # Of a chunk: the tokens of its common words, and its other words.
        parts: dict[str, tuple[int, list[str]]] = {}

        def part(chunk: str) -> tuple[int, list[str]]:
            found = parts.get(chunk)
            if found is None:
                inside = words.pre_tokens(chunk)
                counts = [known.get(short_name(w)) for w in inside]
                found = sum(n for n in counts if n), [w for w, n in zip(inside, counts) if n is None]
                if len(parts) < words.remembered and len(chunk) < 64:
                    parts[chunk] = found
            return found

        def rows(batch):
            for row_id, doc_id, text in zip(batch["row_id"], batch["doc_id"], batch["text"]):
                row_id, text, total, others = row_id.as_py(), text.as_py() or "", 0, Counter()
                for tokens, rest in map(part, split_chunks(text)):
                    total += tokens
                    if rest:
                        others.update(rest)
                yield row_id, doc_id.as_py(), len(text.encode()), total, None, None
                for word, n in others.items():
                    yield row_id, None, None, None, word, n

        for batch in batches:
            yield from in_batches(rows(batch), DOCUMENT_WORDS)

    # doc_ids may repeat, so rows get a number of their own, kept in the stored table.
    numbered = chosen.withColumn("row_id", F.monotonically_increasing_id())
    found = stored(
        map_batches(numbered, look_up, "row_id long, doc_id long, n_bytes long, known_tokens long, word string, n long"),
        "document_words",
    )
    others = found.where("word IS NOT NULL").join(counted.select("word", "pieces"), "word")
    nothing = F.lit(None).cast("long")
    tokens = found.where("word IS NULL").select("row_id", "doc_id", "n_bytes", F.col("known_tokens").alias("tokens")).unionAll(
        others.select("row_id", nothing.alias("doc_id"), nothing.alias("n_bytes"), (F.col("n") * F.col("pieces")).alias("tokens"))
    )
    totals = tokens.groupBy("row_id").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens")
    )
    return totals.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document of the corpus, marking those over 2048."""
    return count_tokens(documents(spark, tables_dir))
