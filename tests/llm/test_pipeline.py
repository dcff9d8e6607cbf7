"""The corpus pipeline from documents to sequences.

The documents and the credentials in them are made up for the test.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SECRET = "AKIA" + "ABCDEFGH" * 2


@pytest.fixture
def tables(spark, tmp_path):
    draw = random.Random(7)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    long, near = text(200), text(200)
    texts = [long, long.replace(" ", "  "), near, near + " more words", f"key {SECRET} end " + text(40), None, "123 ...", text(3000), text(5)]
    rows = [(i, t, None if i % 2 else "en", "web", len(t or ""), "x") for i, t in enumerate(texts)]
    rows.append(rows[0])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_id string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, tables, tmp_path, monkeypatch):
    run_dir = str(tmp_path / "run")
    pieces = corpus_pipeline.run(spark, tables, run_dir)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {}
    for p in pieces.orderBy("doc_id", "start").collect():
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
    # Copies, texts without letters and null texts are gone; clean documents stay.
    assert set(texts) - {2, 3} == {0, 4, 7, 8} and len(set(texts) & {2, 3}) == 1
    read = {i: library.decode(np.frombuffer(ids, np.uint32)[:-1].tolist(), skip_special_tokens=False) for i, ids in texts.items()}
    read = {i: text.replace("</w>", "").replace(" ", "") for i, text in read.items()}
    assert read[4].startswith("key<secret>end")

    # Continued in the same folder, the run does none of the stored stages again.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES])
    again = corpus_pipeline.run(spark, tables, run_dir)
    assert again.exceptAll(pieces).isEmpty() and again.count() == pieces.count()


def test_empty_corpus(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
