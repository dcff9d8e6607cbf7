"""Remove passages that already stand earlier in the corpus.

A window is a fixed number of consecutive words.  Its key is the least hash of
the short word sequences inside, so neighbouring windows mostly share a key and
equal windows always do.  Each run of windows under one key travels as one
packed string to the task of that key, where sorting its windows shows which of
them stand earlier somewhere else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.shingles import ORDER, mixed
from gridpulse.llm.sieve import build_sieve, passes
from gridpulse.llm.tables import bound_batches, documents, in_batches, map_batches, stored

KEY_WORDS = 8  # words of the sequences that keys are made of
LONGEST_RUN = 4096  # windows in one packed string
GROUP_RUNS = 2000  # places of one key whose runs a task compares at a time
SPREAD = 16  # times as many parts at each further level of frequency
CHUNK_RUNS = 20_000
NO_ID = (1 << 63) - 1  # stands for a null doc_id, so that it comes last
RUNS = pa.schema([("key", pa.int64()), ("part", pa.int64()), ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("words", pa.binary())])
REPEATS = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("window", pa.binary())])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def window_keys(content: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short sequences, and the key of every window.

    Different windows may share a key, as it only decides where they meet.
    """
    if len(content) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = np.fromiter(map(zlib.crc32, content), np.uint64, len(content))
    short = min(KEY_WORDS, size)
    total = np.full(len(words) - short + 1, short, np.uint64)
    for i in range(short):
        total += words[i : len(words) - short + 1 + i] * ORDER[i]
    hashes = mixed(total)
    return hashes, sliding(hashes, size - short + 1, np.minimum)


def key_places(content: list[bytes], size: int) -> np.ndarray:
    """One key for each place where it stands, which may be several in one run.

    Equal windows have their key at different places, so the windows of a key with
    a single place are all different from any other.
    """
    hashes, keys = window_keys(content, size)
    if not len(keys):
        return keys.view(np.int64)
    # A sequence gives the key of a window around it if it equals the greatest of their keys.
    width = len(hashes) - len(keys) + 1
    around = sliding(np.pad(keys, width - 1), width, np.maximum)
    return hashes[hashes == around].view(np.int64)


def key_runs(content: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: first window, the one after the last, key."""
    _, keys = window_keys(content, size)
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.union1d(cuts, np.arange(0, len(keys), LONGEST_RUN)).astype(np.int64)
    return starts, np.append(starts[1:], len(keys))[: len(starts)], keys[starts].view(np.int64)


def split_words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().split()


def take_keys(size: int):
    """A function giving the keys of each batch with the number of their places."""

    def take(batches):
        for batch in batches:
            keys = [key_places(split_words(text), size) for text in batch["text"]]
            found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])

    return take


def frequent_keys(again: DataFrame, name: Column) -> list[Broadcast]:
    """Keys with more than ``GROUP_RUNS`` places, those with ``SPREAD`` times as many, and so on."""
    largest, bound, levels = again.agg(F.max("n")).first()[0] or 0, GROUP_RUNS, []
    while largest > bound:
        levels.append(build_sieve(again.where(F.col("n") > bound), name))
        bound *= SPREAD
    return levels


def pack_runs(size: int, repeated: Broadcast, frequent: list[Broadcast]):
    """A function giving the runs whose key occurs again as packed strings.

    The runs of a frequent key are dealt into parts, the more the more frequent it
    is, so that copies of one text do not all meet in one task.  Part 0 is that of all
    other keys.
    """

    def part_of(name: bytes, place: tuple[int, int, int]) -> int:
        level = next((i for i, keys in enumerate(frequent) if not passes(keys.value, name)), len(frequent))
        return 1 + zlib.crc32(b"%d %d %d" % place) % SPREAD**level if level else 0

    def rows(batch) -> Iterator[tuple]:
        for doc, text_key, text in zip(batch["doc"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
            words = split_words(text)
            for start, stop, key in zip(*(x.tolist() for x in key_runs(words, size))):
                name = b"%d" % key
                if passes(repeated.value, name):
                    yield key, part_of(name, (doc, text_key, start)), doc, text_key, start, b" ".join(words[start : stop + size - 1])

    def pack(batches):
        for batch in batches:
            yield from in_batches(rows(batch), RUNS)

    return pack


def whole_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches put together to tables that hold every key and part whole."""
    held, rows, enough = [], 0, CHUNK_RUNS
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < enough:
            continue
        table = pa.Table.from_batches(held)
        key, part = table["key"].to_numpy(), table["part"].to_numpy()
        others = np.flatnonzero((key != key[-1]) | (part != part[-1]))
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), rows - cut
        enough = max(CHUNK_RUNS, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def pair_numbers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair, equal for equal pairs only."""
    n = min(len(left), len(right))
    return pd.factorize(left[:n] * (right.max(initial=0) + 1) + right[:n])[0]


def window_numbers(words: np.ndarray, size: int) -> np.ndarray:
    """A number for the window at each place, equal for equal windows only.

    Windows of 2, 4, 8, ... words are numbered as pairs of shorter ones, and a
    window of any size is put together from these.
    """
    doubled, span, whole, length = words.astype(np.int64), 1, None, 0
    while length < size:
        if size & span:
            whole = doubled if whole is None else pair_numbers(whole, doubled[length:])
            length += span
        doubled, span = pair_numbers(doubled, doubled[span:]), 2 * span
    return whole


def compare_runs(size: int):
    """A function of packed runs, sorted by key and part.

    It gives spans of words that are covered by windows standing earlier in the
    same part.  Of frequent keys it also gives the first place of each window
    there, with its words, as another part may have an earlier one.
    """

    def later(table: pa.Table) -> Iterator[tuple]:
        split = pc.split_pattern(table["words"].combine_chunks(), pattern=b" ")
        words, lengths = split.flatten(), pc.list_value_length(split).to_numpy()
        counts = lengths - size + 1
        row = np.repeat(np.arange(len(lengths)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = (np.cumsum(lengths) - lengths)[row] + offset
        number = window_numbers(words.dictionary_encode().indices.to_numpy(), size)[place]
        part, doc, text_key, start = (table[c].to_numpy() for c in ("part", "doc", "text_key", "start"))
        begins = start[row] + offset
        order = np.lexsort((begins, doc[row], number))
        new = np.append(True, np.diff(number[order]) != 0)
        first = np.empty(len(row), np.int64)
        first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = (doc[row] != doc[row[first]]) | (begins != begins[first])
        # Neighbouring windows of a run make one span.
        goes_on = np.append(False, again[1:] & again[:-1] & (row[1:] == row[:-1]))
        opens = np.flatnonzero(again & ~goes_on)
        closes = np.flatnonzero(again & ~np.append(goes_on[1:], False))
        for i, j in zip(opens.tolist(), closes.tolist()):
            yield int(doc[row[i]]), int(text_key[row[i]]), int(begins[i]), int(begins[j]) + size, None
        for i in np.flatnonzero(~again & (part[row] > 0)).tolist():
            window = b" ".join(words.slice(int(place[i]), size).to_pylist())
            yield int(doc[row[i]]), int(text_key[row[i]]), int(begins[i]), int(begins[i]) + size, window

    def compare(batches):
        for table in whole_keys(batches):
            yield from in_batches(later(table), REPEATS)

    return compare


def find_repeats(docs: DataFrame, size: int) -> DataFrame:
    """Spans of words that stand earlier in the corpus: doc, text_key, start, stop.

    ``docs`` has doc, text_key and text.
    """
    keys = map_batches(docs.select("text"), take_keys(size), "key long, n long")
    again = stored(keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"), "repeated_keys")
    name = F.col("key").cast("string")
    pack = pack_runs(size, build_sieve(again, name), frequent_keys(again, name))
    runs = map_batches(docs, pack, "key long, part long, doc long, text_key long, start long, words binary")
    runs = runs.repartition("key", "part").sortWithinPartitions("key", "part")
    found = stored(map_batches(runs, compare_runs(size), "doc long, text_key long, start long, stop long, window binary"), "repeated_windows")
    # The parts of a frequent key leave one place each for a window.
    place = F.struct("doc", "start")
    firsts = found.where("window IS NOT NULL").withColumn("least", F.min(place).over(Window.partitionBy("window")))
    return found.where("window IS NULL").unionByName(firsts.where(place != F.col("least")).drop("least")).drop("window")


def remove_spans(batches):
    """What is left of each text without its spans."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def rows(batch):
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            words = split_words(text)
            kept = np.ones(len(words), bool)
            if spans.is_valid:
                for start, stop in zip(*(spans.values.field(i).to_pylist() for i in (0, 1))):
                    kept[start:stop] = False
            left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
            yield doc_id.as_py(), len(words), len(words) - len(left), b" ".join(left).decode()

    for batch in batches:
        yield from in_batches(rows(batch), schema)


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and
    kept_text, the words that stay, joined by single spaces.  A word goes if any
    window of ``size`` words around it also starts earlier: in a document with a
    smaller doc_id, or further up in the same one.  Words are what stands
    between ASCII white space, upper and lower case apart.

    A null or empty text has no words.  Rows with the same doc_id count as one
    document, so a repeated row is not removed for its repetition; a null doc_id
    comes after all others.  Columns other than doc_id and text are ignored.

    Only windows whose key occurs at least twice leave their task.  The runs of
    a key with more than ``GROUP_RUNS`` of them are dealt over several tasks.
    """
    bound_batches(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    keyed = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    spans = find_repeats(keyed.drop("doc_id"), size).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = keyed.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans")
    return map_batches(joined, remove_spans, "doc_id long, n_words long, n_removed long, kept_text string")


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once repeated passages of 20 words are gone."""
    kept = remove_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
