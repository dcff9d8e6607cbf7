"""Ranked search: the documents that match each query text best.

Documents are searched in shards.  A shard lists, for every term of the
queries, the documents that hold it by falling impact.  A query reads its lists
from the top, side by side, and knows for every document the least and the most
it can still score: what was read so far, and on top of it the last impact read
from each list where the document has not turned up.  Reading goes on until it
is certain which documents rank highest and what each of them scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.tables import bound_batches, documents, in_batches, map_batches, stored

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TO_TERMS = bytes.maketrans(SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(SEPARATORS) + bytes(range(0x61, 0x7B)))
QUERY_BYTES = 8 << 20  # text of the queries that are answered together
SHARD_POSTINGS = 4 << 20
FIRST_READ = 64
STATISTICS = pa.schema([("term", pa.int64()), ("n", pa.int64())])
FOUND = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
DOCUMENTS, TERMS = -1, -2  # rows of the statistics that are not about one term


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode().translate(TO_TERMS).split()


def collect_statistics(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each numbered term, all documents with a term, and their terms."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = split_terms(text.as_py())
                if terms:
                    found.update(map(known.value.get, known.value.keys() & set(terms)))
                    found[DOCUMENTS] += 1
                    found[TERMS] += len(terms)
        yield from in_batches(found.items(), STATISTICS)

    rows = map_batches(docs.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in rows.collect()}  # one row per term of the queries


class Shard:
    """The lists of some documents: per term, documents by falling impact."""

    def __init__(self, doc_ids: list, terms: list[int], docs: list[int], impacts: list[int]):
        self.doc_ids = doc_ids
        terms, docs, impacts = (np.array(x, np.int64) for x in (terms, docs, impacts))
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.ends = dict(zip(self.terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        # Ties go to the smaller doc_id, null last.
        self.place = np.argsort(sorted(range(len(doc_ids)), key=lambda i: (doc_ids[i] is None, doc_ids[i] or 0)))

    def search(self, query: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best documents of a query of terms and weights, with their scores."""
        lists = [(self.docs[slice(*self.ends[t])], self.impacts[slice(*self.ends[t])] * w) for t, w in query if w and t in self.ends]
        score = np.zeros(len(self.doc_ids), np.int64)
        candidates, read, step = None, 0, FIRST_READ
        while lists:
            rest = np.array([impacts[read + step - 1] if read + step < len(impacts) else 0 for _, impacts in lists])
            for docs, impacts in lists:
                score[docs[read : read + step]] += impacts[read : read + step]
            read += step
            step = read
            chosen = np.flatnonzero(score) if candidates is None else candidates
            bound = np.partition(score[chosen], -k)[-k] if len(chosen) >= k else 0
            # From here on no document that has not turned up can get in.
            if not rest.any() or rest.sum() < bound or candidates is not None:
                turned_up = np.zeros(len(score), np.int64)
                for (docs, _), left in zip(lists, rest):
                    if left:
                        turned_up[docs[:read]] += left
                open_ = rest.sum() - turned_up[chosen]
                # A document that can only tie with the bound may still be the one to stay.
                candidates = chosen[score[chosen] + open_ >= bound]
                if not (rest.sum() - turned_up[candidates]).any():
                    break
        else:
            return []
        best = candidates[np.lexsort((self.place[candidates], -score[candidates]))][:k]
        return [(int(d), int(score[d])) for d in best if score[d] > 0]


def search_block(docs: DataFrame, queries: list[set[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents of every shard for each query: query, doc_id, score."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    found = collect_statistics(docs, numbers)
    n, total = found.get(DOCUMENTS, 0), found.get(TERMS, 0)
    weights = {i: math.floor(1000 * math.log((2 * n + 2) / (2 * found[i] + 1))) for i in numbers.values() if i in found}
    weighted = [[(numbers[t], weights[numbers[t]]) for t in sorted(q) if numbers[t] in weights] for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((numbers, weighted))

    def search(batches):
        known, asked = shared.value

        def best(*lists) -> Iterator[tuple]:
            shard = Shard(*lists)
            for number, query in enumerate(asked):
                for doc, score in shard.search(query, k):
                    yield number, shard.doc_ids[doc], score

        doc_ids, terms, places, impacts = [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = split_terms(text.as_py())
                length = 50 + 50 * len(words) * n // max(total, 1)
                counts = Counter(map(known.get, words))
                counts.pop(None, None)
                if counts:
                    terms += counts.keys()
                    impacts += [10**9 * tf // (1000 * tf + 20 * length) for tf in counts.values()]
                    places += [len(doc_ids)] * len(counts)
                    doc_ids.append(doc_id.as_py())
            if len(terms) >= SHARD_POSTINGS:
                yield from in_batches(best(doc_ids, terms, places, impacts), FOUND)
                doc_ids, terms, places, impacts = [], [], [], []
        yield from in_batches(best(doc_ids, terms, places, impacts), FOUND)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Rare terms weigh more, and occurrences count less the longer the
    document.  Only documents that score above 0 are ranked, equal scores by
    doc_id, null last.  Null and empty texts match nothing.  Repeated documents
    each take a rank of their own; repeated rows of ``items`` count once, while
    different texts under one item_id are ranked each for itself.

    Items are answered in blocks of about ``QUERY_BYTES`` of text, each of which
    reads the documents twice: for the statistics and for the search.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / QUERY_BYTES)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = stored(search_block(docs, [set(split_terms(r.text)) for r in own], k), "shard_ranks")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], "query long, item_id long")
        ranked = ranked.unionAll(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
