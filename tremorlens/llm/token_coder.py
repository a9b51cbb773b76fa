"""Compact coding of token ids: predictions of three orders drive a range coder.

A block of ids is coded by itself. Its head lists the ids that occur in it, and
only their ranks are coded. The model starts empty in every block and learns as
it goes; encoder and decoder keep it in step. For each rank it mixes

- order 2: the rank that last followed the same two ranks,
- order 1: the rank that last followed the same one,
- order 0: how often each rank occurred so far.

The weight of a prediction is how often predictions with as many hits behind
them came true. Blocks don't depend on one another, so many are coded at a time,
one array element each: a loop over positions does the work of all blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

# Ids of a block, and how many blocks are coded side by side.
BLOCK = 1 << 14
SIDE_BY_SIDE = 512

_TOTAL = 24  # bits of a probability
_COUNTED = 20  # bits of an order-0 probability
_SLOTS = 14  # bits of an order-2 context
_HITS = 16  # a prediction has fewer hits behind it, kept in 4 bits
_NEXT_HITS = np.array([h // 2 for h in range(_HITS)] + [min(h + 1, _HITS - 1) for h in range(_HITS)])
_LEARN = 5  # a hit rate moves by 1 / 2^5 of its error
_REFRESH = 1024  # order-0 frequencies are taken over at least so often
_HEAD = "<4sIIII"  # mark, ids, distinct ids, bytes of their list, checksum
_HEAD_SIZE = struct.calcsize(_HEAD)
_MARK = b"TIB1"


class _Model:
    """The predictions for the next rank of every block; arrays of two rows hold orders 1 and 2."""

    def __init__(self, distinct: np.ndarray):
        blocks, self.width = len(distinct), int(distinct.max()) + 1
        self.distinct = distinct[:, None]
        self.row = np.arange(blocks) * self.width
        self.slot = (np.arange(blocks) << _SLOTS) + blocks * self.width
        self.rates = np.full(3 * _HITS * blocks, 1 << 14)  # how often predictions came true, of 2^16
        self.rate_row = np.arange(blocks) * 3 * _HITS + [[0], [2 * _HITS]]
        self.follows = np.zeros(blocks * self.width + (blocks << _SLOTS), np.int64)  # rank, then hits
        self.counts = np.zeros(blocks * self.width, np.int64)
        self.before = self.before2 = np.zeros(blocks, np.int64)
        self.seen, self.refresh_at = 0, 32
        self._refresh()

    def _refresh(self) -> None:
        """Cumulative order-0 frequencies; every rank keeps a share, seen or not."""
        rank = np.minimum(np.arange(self.width), self.distinct)
        if self.seen:
            counts = self.counts.reshape(-1, self.width)
            below = np.cumsum(counts, axis=1) - counts
            rank += ((1 << _COUNTED) - self.distinct) * below // self.seen
        else:
            rank = (rank << _COUNTED) // self.distinct
        # Rising over all blocks, so that one search serves them all.
        self.base = np.arange(len(rank)) << (_COUNTED + 1)
        self.frequency = (rank + self.base[:, None]).ravel()

    def narrow(self, blocks: int) -> None:
        """Go on with the first ``blocks`` alone; the others are complete."""
        self.row, self.slot, self.before, self.before2 = (
            a[:blocks] for a in (self.row, self.slot, self.before, self.before2))
        self.rate_row = self.rate_row[:, :blocks]

    def predict(self) -> None:
        """Set the predicted ranks and the weights of all orders."""
        context = (self.before2 * 40503 + self.before * 9973) & ((1 << _SLOTS) - 1)
        self.at = np.stack((self.row + self.before, self.slot + context))
        found = self.follows.take(self.at)
        self.ranks, self.hits = found >> 4, found & (_HITS - 1)
        self.rated = self.rate_row + self.hits
        # Where both orders agree, order 1 adds nothing once order 2 failed.
        self.rated[0] += (self.ranks[0] == self.ranks[1]) * _HITS
        self.rate = self.rates.take(self.rated)
        most = (1 << _TOTAL) - (1 << _COUNTED)
        weight2 = self.rate[1] * most >> 16
        weight1 = self.rate[0] * (most - weight2) >> 16
        self.weights = np.stack((weight1, weight2))
        self.weight0 = (1 << _TOTAL) - weight1 - weight2

    def span(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of a rank's part of all probability."""
        at = self.row + rank
        bounds = self.frequency.take(np.stack((at, at + 1))) & ((2 << _COUNTED) - 1)
        bounds = (self.weight0 * bounds >> _COUNTED)
        for order in (0, 1):
            bounds[0] += self.weights[order] * (self.ranks[order] < rank)
            bounds[1] += self.weights[order] * (self.ranks[order] <= rank)
        return bounds[0], bounds[1]

    def find(self, point: np.ndarray) -> np.ndarray:
        """The rank whose part holds ``point``."""
        start, end = self.span(self.ranks)
        counted = point - (self.weights * (point >= end)).sum(0)
        most = (((counted + 1) << _COUNTED) - 1) // self.weight0
        rank = np.searchsorted(self.frequency, self.base[:len(most)] + most, "right") - 1 - self.row
        inside = (start <= point) & (point < end)
        return np.where(inside[1], self.ranks[1], np.where(inside[0], self.ranks[0], rank))

    def learn(self, rank: np.ndarray) -> None:
        hit = self.ranks == rank
        moved = ((hit << 16) - self.rate) >> _LEARN
        moved[0] *= ~hit[1]
        self.rates[self.rated] = self.rate + moved
        # A prediction that fails loses half its hits; without any, it is replaced.
        kept = (self.ranks << 4) + _NEXT_HITS.take(self.hits + (hit << 4))
        self.follows[self.at] = np.where(hit | (self.hits > 0), kept, rank << 4)
        self.counts[self.row + rank] += 1
        self.before2, self.before = self.before, rank
        self.seen += 1
        if self.seen == self.refresh_at:
            self._refresh()
            self.refresh_at += min(self.refresh_at, _REFRESH)


_WORD = np.uint64(32)
_LEAST = np.uint64(1 << 32)
_TOTAL_BITS = np.uint64(_TOTAL)


def _encode(ranks: list[np.ndarray], distinct: np.ndarray) -> list[bytes]:
    """Range-coded ranks; blocks come longest first."""
    lengths = np.array([len(r) for r in ranks])
    padded = np.zeros((lengths[0], len(ranks)), np.int64)
    for i, r in enumerate(ranks):
        padded[:len(r), i] = r
    model = _Model(distinct)
    low, size = np.zeros(len(ranks), np.uint64), np.full(len(ranks), 2**64 - 1, np.uint64)
    # Word 0 takes the carry of the first one. A rank gives one word at most.
    words, at = np.zeros((len(ranks), lengths[0] + 3), np.uint64), np.ones(len(ranks), np.int64)
    active = len(ranks)
    for t in range(lengths[0]):
        now = int(np.searchsorted(-lengths, -t))
        if now < active:
            active = now
            model.narrow(active)
        model.predict()
        rank = padded[t, :active]
        start, end = model.span(rank)
        unit = size[:active] >> _TOTAL_BITS
        added = low[:active] + start.astype(np.uint64) * unit
        carry = np.flatnonzero(added < low[:active])
        words[carry, at[carry] - 1] += np.uint64(1)
        low[:active], size[:active] = added, (end - start).astype(np.uint64) * unit
        full = np.flatnonzero(size[:active] < _LEAST)
        words[full, at[full]] = low[full] >> _WORD
        at[full] += 1
        low[full] <<= _WORD
        size[full] <<= _WORD
        model.learn(rank)
    block = np.arange(len(ranks))
    words[block, at], words[block, at + 1] = low >> _WORD, low & (_LEAST - np.uint64(1))
    while (over := words >> _WORD).any():  # carries that run on
        words &= _LEAST - np.uint64(1)
        words[:, :-1] += over[:, 1:]
    return [w[1:n + 2].astype("<u4").tobytes() for w, n in zip(words, at)]


def _decode(coded: list[bytes], lengths: np.ndarray, distinct: np.ndarray) -> list[np.ndarray]:
    words = np.zeros((len(coded), max(map(len, coded)) // 4 + 1), np.uint64)
    for i, c in enumerate(coded):
        words[i, :len(c) // 4] = np.frombuffer(c, "<u4")
    model = _Model(distinct)
    out = np.zeros((lengths[0], len(coded)), np.int64)
    point, size = words[:, 0] << _WORD | words[:, 1], np.full(len(coded), 2**64 - 1, np.uint64)
    at, active = np.full(len(coded), 2), len(coded)
    for t in range(lengths[0]):
        now = int(np.searchsorted(-lengths, -t))
        if now < active:
            active = now
            model.narrow(active)
        model.predict()
        unit = size[:active] >> _TOTAL_BITS
        rank = model.find(np.minimum(point[:active] // unit, np.uint64((1 << _TOTAL) - 1)).astype(np.int64))
        start, end = model.span(rank)
        point[:active] -= start.astype(np.uint64) * unit
        size[:active] = (end - start).astype(np.uint64) * unit
        full = np.flatnonzero(size[:active] < _LEAST)
        point[full] = point[full] << _WORD | words[full, at[full]]
        at[full] += 1
        size[full] <<= _WORD
        out[t, :active] = rank
        model.learn(rank)
    return [out[:n, i] for i, n in enumerate(lengths)]


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Each block of one or more unsigned 32-bit ids as bytes that can be decoded alone."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    out: list[bytes] = [b""] * len(blocks)
    for some in (order[i:i + SIDE_BY_SIDE] for i in range(0, len(order), SIDE_BY_SIDE)):
        ids, ranks = zip(*(np.unique(blocks[i], return_inverse=True) for i in some))
        coded = _encode(list(ranks), np.array([len(i) for i in ids]))
        for i, own, code in zip(some, ids, coded):
            listed = zlib.compress(np.diff(own.astype("<u4"), prepend=np.uint32(0)).astype("<u4")
                                   .view(np.uint8).reshape(-1, 4).T.tobytes())
            out[i] = struct.pack(_HEAD, _MARK, len(blocks[i]), len(own), len(listed),
                                 zlib.crc32(listed + code)) + listed + code
    return out


def decode_blocks(coded: Sequence[bytes]) -> list[np.ndarray]:
    """The ids of each block. A block that is damaged raises an error."""
    heads = [struct.unpack_from(_HEAD, c) for c in coded]
    for c, (mark, *_, check) in zip(coded, heads):
        if mark != _MARK or zlib.crc32(c[_HEAD_SIZE:]) != check:
            raise ValueError("damaged block of token ids")
    order = sorted(range(len(coded)), key=lambda i: -heads[i][1])
    out: list[np.ndarray] = [np.empty(0, "<u4")] * len(coded)
    for some in (order[i:i + SIDE_BY_SIDE] for i in range(0, len(order), SIDE_BY_SIDE)):
        codes = [coded[i][_HEAD_SIZE + heads[i][3]:] for i in some]
        ranks = _decode(codes, np.array([heads[i][1] for i in some]), np.array([heads[i][2] for i in some]))
        for i, own in zip(some, ranks):
            listed = zlib.decompress(coded[i][_HEAD_SIZE:_HEAD_SIZE + heads[i][3]])
            steps = np.frombuffer(listed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            out[i] = np.cumsum(steps, dtype="<u4")[own]
    return out
