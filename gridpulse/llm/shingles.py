"""Word shingles of documents as 64-bit numbers, computed with numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
SLICE = 1 << 20
STEP = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the output."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def fixed_numbers(n: int, first: int) -> np.ndarray:
    """``n`` odd numbers without a pattern, the same on every machine."""
    return mixed(np.arange(first, first + n, dtype=np.uint64) * np.uint64(STEP)) | np.uint64(1)


# A number for each byte, the same for A-Z and a-z, none for white space.
BYTE_NUMBERS = fixed_numbers(256, 1)
BYTE_NUMBERS[ord("A") : ord("Z") + 1] = BYTE_NUMBERS[ord("a") : ord("z") + 1]
BYTE_NUMBERS[WHITE_SPACE] = 0
IS_SPACE = np.isin(np.arange(256), WHITE_SPACE)
ORDER = fixed_numbers(64, 1000)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


class WordNumbers:
    """Numbers of the words of a text; words are lower-cased from A to Z and
    separated by ASCII white space."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def of(self, text: bytes) -> np.ndarray:
        """One number per word.  A word's bytes are the digits of a number, so
        equal words get equal numbers wherever they stand."""
        data = np.frombuffer(text, np.uint8)
        spaces = IS_SPACE[data]
        starts = np.flatnonzero(~spaces & np.concatenate(([True], spaces[:-1]))) if len(data) else np.zeros(0, np.int64)
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(data) > len(self.up):
            n = max(len(data), SLICE // 8)
            self.up, self.down = powers(STEP, n), powers(pow(STEP, -1, 1 << 64), n)
        sums = np.add.reduceat(BYTE_NUMBERS[data] * self.up[: len(data)], starts)
        return mixed(sums * self.down[starts])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words, sorted; with fewer words, the whole
    sequence is the only one."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * ORDER[i]
    return np.unique(mixed(total))


def set_digest(shingles: np.ndarray) -> bytes:
    """16 bytes that stand for a whole set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def shingle_sets(texts, size: int) -> Iterator[np.ndarray]:
    """The set of each text; null counts as empty."""
    words = WordNumbers()
    for text in texts:
        yield shingle_set(words.of((text or "").encode()), size)
