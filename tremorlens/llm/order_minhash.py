"""Document fingerprints that reflect edit distance (Order MinHash).

A text's character k-mers are numbered by occurrence and hashed. The hashes
fall into a fixed number of bins; each bin keeps its smallest few, puts them
back into text order and hashes that tuple. Two texts agree in a bin if they
share those k-mers in the same order, so moved passages count as changes,
which a plain MinHash does not see. (Marçais et al., "Locality-sensitive
hashing for the edit distance"; one hash per k-mer serves all bins.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.shards import key_ranges, range_number

K = 16  # characters, a power of two
BINS = 64
KEPT = 2  # k-mers per bin
SHARD_BYTES = 16 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93],
                np.uint64)
_BIN_BITS = BINS.bit_length() - 1
_RANK = np.uint64((1 << (64 - _BIN_BITS)) - 1)
_PLACE_BITS = np.uint64(24)
RESULT = ("key long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[3]
    return h ^ (h >> np.uint64(29))


def signature(text: str) -> np.ndarray:
    """One unsigned 16-bit number per bin, 0 for a bin without k-mers."""
    found = np.zeros(BINS, np.uint16)
    if not text:
        return found
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if len(h) < K:
        h = np.pad(h, (0, K - len(h)))
    width, step = 1, 0
    while width < K:  # hashes of twice the width from two neighbours
        h = h[:-width] * _ODD[step % 3] + _mixed(h[width:])
        width, step = 2 * width, step + 1
    # Equal k-mers become neighbours, in text order.
    value = _mixed(h) >> _PLACE_BITS
    if len(value) < 1 << int(_PLACE_BITS):
        packed = np.sort(value << _PLACE_BITS | np.arange(len(value), dtype=np.uint64))
        value, place = packed >> _PLACE_BITS, packed & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    else:  # places of a text this long don't fit beside the hash
        place = np.argsort(value, kind="stable")
        value = value[place]
    new = np.empty(len(value), bool)
    new[0], new[1:] = True, value[1:] != value[:-1]
    index = np.arange(len(value))
    occurrence = index - np.maximum.accumulate(np.where(new, index, 0))
    value = _mixed(value * _ODD[0] + occurrence.astype(np.uint64) * _ODD[1])
    # Only small ranks can be a bin's smallest; look at all where too few are small.
    limit = int(_RANK) * 12 * BINS // max(len(value), 12 * BINS)
    small = (value & _RANK) <= np.uint64(limit)
    bins = value[small] >> np.uint64(64 - _BIN_BITS)
    if np.bincount(bins.astype(np.int64), minlength=BINS).min() >= KEPT:
        value, place = value[small], place[small]
    order = np.argsort(value, kind="stable")  # by bin, then by rank
    value, place = value[order], place[order]
    starts = np.searchsorted(value >> np.uint64(64 - _BIN_BITS), np.arange(BINS + 1, dtype=np.uint64))
    picked = starts[:-1, None] + np.arange(KEPT)
    there = picked < starts[1:, None]
    picked = np.minimum(picked, len(value) - 1)
    places = np.where(there, place[picked], np.iinfo(np.int64).max)
    in_order = np.take_along_axis(np.where(there, value[picked], 0), np.argsort(places, axis=1), 1)
    total = np.zeros(BINS, np.uint64)
    for column in in_order.T:
        total = _mixed(total * _ODD[0] + column)
    return np.where(there[:, 0], (total % np.uint64(65535)).astype(np.uint16) + 1, 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the bins filled in either text that agree; 1 for two empty texts."""
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted documents, each against the one before it."""
    last, last_print = "", None
    for batch in batches:
        rows = []
        for context, key, text in zip(batch.column(0), batch.column(1), batch.column(2)):
            text = text.as_py()
            if context.as_py():
                last, last_print = text, None
                continue
            own = signature(text)
            if last_print is None:
                last_print = signature(last)
            cut = len(text) // 3
            edited = text[:len(text) - cut] + last[:cut]
            edited_print = signature(edited)
            rows.append((key.as_py(), len(text), hashlib.sha256(edited.encode()).hexdigest(),
                         own.astype(">u2").tobytes().hex(), edited_print.astype(">u2").tobytes().hex(),
                         likeness(own, edited_print), likeness(own, last_print)))
            last, last_print = text, own
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()))],
                names=[c.split()[0] for c in RESULT.split(", ")])


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare with the next document.

    The next document is that with the next smaller key; after the smallest
    comes the largest. The edited text has its last third replaced by as many
    characters of the next text. Returns the columns of ``RESULT``, with ``key``
    named as in ``docs``. Null texts are empty; rows with equal keys follow each
    other by a hash of their text. One shuffle brings neighbours together: each
    range of keys also receives the last document of the range before it.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = key_ranges(rows.select("key", (F.octet_length("text") + 64).alias("size")), shard_bytes)
    if not ranges:
        return docs.sparkSession.createDataFrame([], RESULT).withColumnRenamed("key", key)
    own = rows.select(range_number(F.col("key"), ranges).alias("range"), "*")
    ends = docs.sparkSession.createDataFrame(
        [((i + 1) % len(ranges), hi) for i, (_, hi) in enumerate(ranges)], "next int, end long")
    # One row per range, so its size is total size over shard size.
    lasts = own.join(F.broadcast(ends), F.col("key").eqNullSafe(F.col("end"))).select(
        F.col("next").alias("range"), F.lit(True).alias("context"), "key", "text")
    dealt = (own.select("range", F.lit(False).alias("context"), "key", "text").union(lasts)
             .repartitionById(len(ranges), F.col("range"))
             .sortWithinPartitions("range", F.desc("context"), "key", F.xxhash64("text")))
    return (dealt.select("context", "key", "text").mapInArrow(_compare, RESULT)
            .withColumnRenamed("key", key))
