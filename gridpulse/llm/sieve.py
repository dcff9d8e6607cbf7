"""A bit map of keys, of fixed size whatever the number of keys.

Tasks use it to leave out rows whose key is surely not wanted before any
shuffle.  A set bit may also stand for another key, so what passes is still
joined or compared exactly.
"""

from __future__ import annotations

import zlib

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
PER_ROW = 8 * 4096


def build_sieve(keys: DataFrame, key: str | Column) -> Broadcast:
    """The bits of all binary keys, 8 MiB at most, for every task."""
    bit = F.crc32(key).bitwiseAND(BITS - 1)
    rows = (
        keys.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    whole = bytearray(BITS // 8 + PER_ROW // 8)
    for row in rows:
        # Bucket n holds the bits from (n - 1) * PER_ROW + 1 on for n > 0, and bit 0 lies in bucket 0.
        start = row.bucket * PER_ROW // 8
        whole[start : start + len(row.bits)] = row.bits
    return keys.sparkSession.sparkContext.broadcast(bytes(whole))


def passes(sieve: bytes, key: bytes) -> bool:
    """Whether the key may be among those of the sieve."""
    bit = zlib.crc32(key) & (BITS - 1)
    bucket, position = (0, 0) if bit == 0 else (1 + (bit - 1) // PER_ROW, (bit - 1) % PER_ROW)
    place = bucket * PER_ROW + position
    return bool(sieve[place >> 3] >> (place & 7) & 1)
