"""Ranks against scoring every document."""

from __future__ import annotations

import math
import random
import re

from gridpulse.llm import ranked_search

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    split = [(i, plain_terms(text)) for i, text in docs]
    with_terms = [terms for _, terms in split if terms]
    n, total = len(with_terms), sum(map(len, with_terms))
    ranks = []
    for item_id, text in items:
        scores = {}
        for term in set(plain_terms(text)):
            df = sum(term in terms for terms in with_terms)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for place, (_, terms) in enumerate(split):
                if tf := terms.count(term):
                    scores[place] = scores.get(place, 0) + weight * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * len(terms) * n // total)))
        best = sorted((-s, split[p][0] is None, split[p][0] or 0) for p, s in scores.items() if s > 0)[:k]
        ranks += [(item_id, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(best, 1)]
    return sorted(ranks, key=str)


def test_ranks_match_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "字", "Σ9", "a_b", "İx"]
    text = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n)).title()
    docs = [(i, text(draw.choice((0, 1, 3, 10, 80)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1] + " w50") for i in range(30)] + [(500, None), (None, "w50 w51"), (501, "..."), (3, docs[3][1]), (502, "w1 " * 20_000)]
    items = [(1, "w1 w50 W50, w59"), (2, text(30)), (3, None), (4, "??"), (5, "unseen"), (6, "w0"), (7, text(5)), (7, "w58")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score long, rank int").repartition(3)
    asked = spark.createDataFrame([(i, t, 9) for i, t in items + items[:1]], "item_id long, text string, query int")
    for limit, block in ((4 << 20, 8 << 20), (50, 60)):
        monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", limit)
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", block)
        for k in (50, 3):
            found = ranked_search.rank_documents(frame, asked, k).collect()
            # Two texts share item 7, so its ranks are compared as sets.
            assert sorted(map(tuple, found), key=str) == plain_ranks(docs, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(docs.unionByName(spark.createDataFrame([(1, "a")], docs.schema)), items.limit(0)).count() == 0
