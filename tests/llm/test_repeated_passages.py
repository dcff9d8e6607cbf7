"""Removed passages against looking up every window."""

from __future__ import annotations

import random
import re

import pytest

from gridpulse.llm import repeated_passages


def plain_removal(docs, size):
    words = [(doc, re.findall("[^\x20\x09-\x0d]+", text or "")) for doc, text in docs]
    order = lambda doc: (doc is None, doc or 0)
    first = {}
    for doc, own in words:
        for i in range(len(own) - size + 1):
            window = tuple(own[i : i + size])
            first[window] = min(first.get(window, (order(doc), i)), (order(doc), i))
    result = []
    for doc, own in words:
        gone = {j for i in range(len(own) - size + 1) if first[tuple(own[i : i + size])] != (order(doc), i) for j in range(i, i + size)}
        result.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(result, key=str)


@pytest.mark.parametrize(("size", "group", "chunk"), [(20, 2000, 20_000), (20, 3, 5), (3, 4, 50), (1, 10, 7)])
def test_removal_matches_looking_up_every_window(spark, monkeypatch, size, group, chunk):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", group)
    monkeypatch.setattr(repeated_passages, "SPREAD", 3)
    monkeypatch.setattr(repeated_passages, "CHUNK_RUNS", chunk)
    monkeypatch.setattr(repeated_passages, "LONGEST_RUN", 100 if group == 3 else 4096)
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choice(("aa", "AA", "é", "b\xa0c", "d", "字", "x\x1cy", "e,")) + str(draw.randint(0, 40)) for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 60)]
    docs = [(i, " \n".join((text(draw.randint(0, 30)), draw.choice(shared), text(draw.randint(0, 30))))) for i in range(80)]
    docs += [(200, None), (201, ""), (202, " \t"), (203, "same " * 500), (204, "same\r" * 300), (None, shared[3]), (5, docs[5][1]), (205, (shared[2] + " ") * 9)]
    # Short phrases said over and over, each within one run of one key.
    docs += [(300 + i, " ".join((text(i + 1).split() * 60)[: 21 + 9 * i])) for i in range(20)]
    frame = spark.createDataFrame([(i, t, "k", 1) for i, t in docs], "doc_id long, text string, key string, start int").repartition(4)
    assert sorted(map(tuple, repeated_passages.remove_repeats(frame, size).collect()), key=str) == plain_removal(docs, size)


def test_copies_of_one_text_are_dealt_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", 10)
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.range(200).selectExpr("id AS doc", "7L AS text_key", f"'{text}' AS text")
    keys = spark.createDataFrame([(k, 200) for k in set(repeated_passages.key_places(text.encode().split(), 20).tolist())], "key long, n long")
    name = keys["key"].cast("string")
    pack = repeated_passages.pack_runs(20, repeated_passages.build_sieve(keys, name), repeated_passages.frequent_keys(keys, name))
    runs = repeated_passages.map_batches(docs, pack, "key long, part long, doc long, text_key long, start long, words binary")
    assert all(r["count"] < 20 for r in runs.groupBy("key", "part").count().collect())


def test_empty_table(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
