"""Byte-pair encoding with a segment tree over adjacent pair ranks.

A :class:`WordEncoder` gives the ids that the ``tokenizers`` library gives for
a vocabulary whose pre-tokens never span white space and which drops white
space.  A text is therefore a sequence of white-space separated chunks that
are encoded independently, and each chunk's ids are remembered: running text
repeats most of them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

NO_PAIR = 1 << 62
# str.split() also splits at these four, which are not white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def split_chunks(text: str) -> list[str]:
    """The parts of a text between runs of Unicode white space."""
    if any(c in text for c in SEPARATORS):
        return [part for part in WHITE_SPACE.split(text) if part]
    return text.split()


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Apply the merges to a word, lowest rank first and leftmost among equals.

    ``ranks`` maps a pair of symbols, as ``first << 32 | second``, to its rank,
    and ``merged`` a rank to the symbol that replaces the pair.  Leaf ``i`` of
    the tree holds rank and position of the pair that starts at symbol ``i``;
    every inner node holds the smaller of its children, so the root is the
    next merge.  A merge changes three leaves and their ancestors.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    bits = (n - 1).bit_length()
    size = 1 << bits
    rank_of = ranks.get
    pairs = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
    leaves = [NO_PAIR if rank < 0 else rank << bits | i for i, rank in enumerate(pairs)]
    level = leaves + [NO_PAIR] * (size - n + 1)
    levels = [level]
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        levels.append(level)
    tree = [0]
    for level in reversed(levels):
        tree += level
    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (root := tree[1]) != NO_PAIR:
        i = root & (size - 1)
        gone = after[i]
        following, left = after[gone], before[i]
        symbol = symbols[i] = merged[root >> bits]
        symbols[gone] = -1
        after[i] = following
        changed = [(gone, -1)]
        if following < n:
            before[following] = i
            changed.append((i, rank_of(symbol << 32 | symbols[following], -1)))
        else:
            changed.append((i, -1))
        if left >= 0:
            changed.append((left, rank_of(symbols[left] << 32 | symbol, -1)))
        for leaf, rank in changed:
            node = size + leaf
            least = NO_PAIR if rank < 0 else rank << bits | leaf
            while node and tree[node] != least:
                tree[node] = least
                beside = tree[node ^ 1] if node > 1 else NO_PAIR
                if beside < least:
                    least = beside
                node >>= 1
    return [s for s in symbols if s >= 0]


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves, the others for the characters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids and decoded text of chunks for one vocabulary.

    At most ``remembered`` pre-tokens and as many chunks are kept; further
    ones are encoded each time they occur, which changes no result.
    """

    def __init__(self, spec: str, remembered: int = 600_000):
        settings = json.loads(spec)
        model = settings["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or settings["decoder"]:
            raise ValueError("a BPE vocabulary with word ends and no decoder is needed")
        self.suffix = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        self.tokens = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(pairs):
            self.ranks[self.vocab[a] << 32 | self.vocab[b]] = rank
            self.merged.append(self.vocab[a + b])
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def pre_tokens(self, chunk: str) -> list[str]:
        """The chunk's pre-tokens; special tokens stand as they are."""
        if self.special_pattern and "<" in chunk:
            parts = self.special_pattern.split(chunk)
        else:
            parts = [chunk]
        found: list[str] = []
        for part in parts:
            if part in self.special:
                found.append(part)
            elif part:
                # Letters are lowered one by one: a final sigma stays an ordinary one.
                normal = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.split.findall(normal)
        return found

    def merge(self, letters: list[str]) -> list[int]:
        """Ids of the letters of one pre-token."""
        letters[-1] += self.suffix
        return merge_pairs([self.vocab[c] for c in letters], self.ranks, self.merged)

    def encode_word(self, word: str) -> bytes:
        """Ids of one pre-token as little-endian unsigned 32-bit integers."""
        ids = self.words.get(word)
        if ids is None:
            if word in self.special:
                ids = self.special[word].to_bytes(4, "little")
            else:
                ids = array("I", self.merge([self.letters[b] for b in word.encode()])).tobytes()
            if len(self.words) < self.remembered and len(word) < 64:
                self.words[word] = ids
        return ids

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of one chunk as little-endian unsigned 32-bit integers."""
        found = b"".join(map(self.encode_word, self.pre_tokens(chunk)))
        if len(self.chunks) < self.remembered and len(chunk) < 64:
            self.chunks[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        chunks = split_chunks(text or "")
        parts = list(map(self.chunks.get, chunks))
        if None in parts:
            parts = [self.encode_chunk(c) if p is None else p for c, p in zip(chunks, parts)]
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The tokens of some ids, joined as a tokenizer without decoder does."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class LibraryEncoder(WordEncoder):
    """The same ids, with new words merged by the ``tokenizers`` library: for
    operators that only use ids."""

    def __init__(self, spec: str, remembered: int = 600_000):
        super().__init__(spec, remembered)
        self.model = Tokenizer.from_str(spec).model

    def merge(self, letters: list[str]) -> list[int]:
        return [token.id for token in self.model.tokenize("".join(letters))]


@lru_cache(maxsize=1)
def encoder(spec: str, kind: type[WordEncoder] = LibraryEncoder) -> WordEncoder:
    """The worker's encoder: what it remembers serves all tasks of the worker."""
    return kind(spec)


def read_spec(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary file's text for all tasks (a few MB, whatever the corpus).

    ``path`` may be left out where the environment variable TOKENIZER_DIR
    names the folder that holds ``word_bpe_49k.json``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
