"""Predict the language of documents with a network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from gridpulse.llm.recurrent import ByteLabeller
from gridpulse.llm.tables import bound_batches, documents, map_batches

UNKNOWN = "und"
READ_BYTES = 1 << 20  # texts that a task reads at a time


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_labeller(labelled: DataFrame, per_label: int = 150, characters: int = 3000, steps: int = 500) -> ByteLabeller:
    """Fit the network to ``labelled`` (doc_id, text, lang).

    It learns from at most ``per_label`` documents of each language, chosen by
    a hash of their id, and from the first ``characters`` of each: a bounded
    sample that one machine can train on.  Predictions read whole texts.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = known.select("lang", F.substring("text", 1, characters).alias("text"), F.xxhash64("doc_id").alias("order"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    rows = chosen.withColumn("rank", rank).where(F.col("rank") <= per_label).orderBy("lang", "rank").collect()
    labels = sorted({row.lang for row in rows})
    model = ByteLabeller(labels)
    model.train([row.text.encode() for row in rows], [labels.index(row.lang) for row in rows], steps)
    return model


def parts_of(texts: list[bytes]) -> Iterator[slice]:
    """Ranges of texts of about ``READ_BYTES`` each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= READ_BYTES or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def predict_language(docs: DataFrame, model: ByteLabeller) -> DataFrame:
    """``docs`` with lang_pred and score, the mean probability of that language
    over all bytes of the text.

    A text that is null or has no letter gets ``und`` and a score of 0, as does
    every text if the model has learned no language.  All columns of ``docs``
    stay, except any named lang_pred or score; repeated rows all stay.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def predict(batches):
        for batch in batches:
            texts = [t.as_py().encode() if ok.as_py() else b"" for t, ok in zip(batch["text"], batch["_readable"])]
            languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for part in parts_of(texts) if model.labels else ():
                found = model.predict(texts[part])
                scores[part] = found.max(axis=1)
                for i, best in enumerate(found.argmax(axis=1), part.start):
                    if texts[i]:
                        languages[i] = model.labels[best]
            columns = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages), pa.array(np.minimum(scores, 1.0))], [*names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return map_batches(docs.withColumn("_readable", has_letters(F.col("text"))), predict, schema)


def keep_known_languages(docs: DataFrame, least_score: float = 0.0) -> DataFrame:
    """``docs`` without those that have no letters; where lang is null, the
    predicted language takes its place.

    A higher ``least_score`` also drops texts whose language stays unclear,
    which clean but unusual texts can share.  It has no effect if there are no
    labelled documents to learn from.
    """
    model = train_labeller(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs, model)
    clear = F.col("score") >= (least_score if model.labels else 0.0)
    learned = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.where(has_letters(F.col("text")) & clear).withColumn("lang", F.coalesce("lang", learned)).select(docs.columns)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a network that has not seen a quarter of
    them."""
    docs = documents(spark, tables_dir)
    model = train_labeller(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
