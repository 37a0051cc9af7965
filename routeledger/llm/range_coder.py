"""Adaptive range coder for blocks of token ids, for numpy.

A block is cut into equally long lanes that are coded in step, so each operation works on one id of every lane. All
lanes share one model, which starts empty in each block and learns after every step: the id that last followed the
same two ids (order 2), the id that last followed the same id (order 1), and the frequency of each id (order 0). How
far each prediction is trusted is learned for every combination of their records so far; the resulting mixture of the
three gives the interval that the range coder narrows to.
"""

from __future__ import annotations

import zlib

import numpy as np

STEPS = 256
PAIR_SLOTS = 1 << 18
EVENT_BITS = 12
#: An event keeps at least this much of ``1 << EVENT_BITS``, so that a range stays wide enough for the ids.
LEAST_EVENT = 16
SURE = 3
WORD = np.uint64(32)
LOW_HALF = np.uint64(0xFFFFFFFF)


class _Model:
    """Predictions shared by the lanes of a block; coder and decoder feed it the same ids in the same order."""

    def __init__(self, alphabet: int, lanes: int) -> None:
        self.pair_next = np.zeros(PAIR_SLOTS, np.int32)
        self.pair_record = np.zeros(PAIR_SLOTS, np.int8)
        self.one_next = np.zeros(alphabet, np.int32)
        self.one_record = np.zeros(alphabet, np.int8)
        self.counts = np.ones(alphabet, np.int64)
        self.events = np.tile(np.array([2, 2, 4], np.int64), ((SURE + 1) ** 2 * 2, 1))
        self.last = np.zeros(lanes, np.int32)
        self.before = np.zeros(lanes, np.int32)
        self.below = np.zeros(alphabet + 1, np.int64)

    def predict(self) -> None:
        """Both predicted ids of each lane, the event intervals, and the id intervals of order 0."""
        self.pair = (self.before * np.int32(40503) ^ self.last * np.int32(2654435)) & np.int32(PAIR_SLOTS - 1)
        self.second, self.first = self.pair_next[self.pair], self.one_next[self.last]
        self.case = ((self.pair_record[self.pair].astype(np.int64) * (SURE + 1) + self.one_record[self.last]) * 2
                     + (self.first == self.second))
        free = (1 << EVENT_BITS) - 3 * LEAST_EVENT
        total = self.events.sum(axis=1)
        edge_1 = self.events[:, 0] * free // total + LEAST_EVENT
        edge_2 = (self.events[:, 0] + self.events[:, 1]) * free // total + 2 * LEAST_EVENT
        self.edges = np.stack([np.zeros_like(edge_1), edge_1, edge_2, np.full_like(edge_1, 1 << EVENT_BITS)], axis=1)
        np.cumsum(self.counts, out=self.below[1:])

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        np.add.at(self.events, (self.case, event), 8)
        if self.events.max() > 1 << 16:
            self.events = (self.events + 1) // 2
        self.counts += np.bincount(ids, minlength=len(self.counts))
        for follows, record, at, guess in ((self.pair_next, self.pair_record, self.pair, self.second),
                                           (self.one_next, self.one_record, self.last, self.first)):
            trust = record[at]
            right = guess == ids
            record[at] = np.where(right, np.minimum(trust + 1, SURE), np.maximum(trust - 1, 0))
            follows[at] = np.where(right | (trust == 0), ids, guess)
        self.before, self.last = self.last, ids


def _lanes(count: int) -> int:
    return -(-count // STEPS)


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """Code ids below ``alphabet``; ``decode_block`` needs their number and the same alphabet."""
    if not len(ids):
        return b""
    lanes = _lanes(len(ids))
    table = np.zeros(lanes * STEPS, np.int32)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, STEPS).T)
    model = _Model(alphabet, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    words, owners = [], []
    for now in table:
        model.predict()
        event = np.where(now == model.second, 0, np.where(now == model.first, 1, 2))
        left = model.edges[model.case, event].astype(np.uint64)
        width = model.edges[model.case, event + 1].astype(np.uint64) - left
        unit = span >> np.uint64(EVENT_BITS)
        low += unit * left
        span = unit * width
        rest = np.flatnonzero(event == 2)
        some = now[rest]
        unit = span[rest] // np.uint64(model.below[-1])
        low[rest] += unit * model.below[some].astype(np.uint64)
        span[rest] = unit * model.counts[some].astype(np.uint64)
        ready = np.flatnonzero(span <= LOW_HALF)
        if len(ready):
            words.append((low[ready] >> WORD).astype(np.uint32))
            owners.append(ready)
            low[ready], span[ready] = _narrowed(low[ready], span[ready])
        model.learn(now, event)
    words += [(low >> WORD).astype(np.uint32), (low & LOW_HALF).astype(np.uint32)]
    owners += [np.arange(lanes), np.arange(lanes)]
    return _in_reading_order(np.concatenate(words), np.concatenate(owners), lanes).astype("<u4").tobytes()


def _narrowed(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the upper half after cutting a range that reaches into the next one, so nothing is ever carried."""
    room = LOW_HALF - (low & LOW_HALF)
    return low << WORD, np.minimum(span - np.uint64(1), room) + np.uint64(1) << WORD


def _in_reading_order(words: np.ndarray, owners: np.ndarray, lanes: int) -> np.ndarray:
    """A decoder holds two words of a lane, so it needs each word two places before the coder made it."""
    by_lane = np.argsort(owners, kind="stable")
    starts = np.searchsorted(owners[by_lane], np.arange(lanes))
    place = np.empty(len(words), np.int64)
    place[by_lane] = np.arange(len(words))
    later = words[by_lane][np.minimum(place[:-2 * lanes] + 2, len(words) - 1)]
    return np.concatenate([words[by_lane[starts]], words[by_lane[starts + 1]], later])


def decode_block(data: bytes, count: int, alphabet: int) -> np.ndarray:
    """The ids of a block."""
    if not count:
        return np.zeros(0, np.uint32)
    lanes = _lanes(count)
    stream = np.frombuffer(data, "<u4").astype(np.uint64)
    code = stream[:lanes] << WORD | stream[lanes:2 * lanes]
    used = 2 * lanes
    model = _Model(alphabet, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    table = np.empty((STEPS, lanes), np.int32)
    for step in range(STEPS):
        model.predict()
        edges = model.edges[model.case].astype(np.uint64)
        unit = span >> np.uint64(EVENT_BITS)
        at = np.minimum((code - low) // unit, np.uint64((1 << EVENT_BITS) - 1))
        event = (at >= edges[:, 1]).astype(np.int64) + (at >= edges[:, 2])
        left = model.edges[model.case, event].astype(np.uint64)
        width = model.edges[model.case, event + 1].astype(np.uint64) - left
        low += unit * left
        span = unit * width
        now = np.where(event == 0, model.second, model.first)
        rest = np.flatnonzero(event == 2)
        unit = span[rest] // np.uint64(model.below[-1])
        at = np.minimum((code[rest] - low[rest]) // unit, np.uint64(model.below[-1] - 1))
        some = np.searchsorted(model.below, at.astype(np.int64), "right") - 1
        low[rest] += unit * model.below[some].astype(np.uint64)
        span[rest] = unit * model.counts[some].astype(np.uint64)
        now[rest] = some
        ready = np.flatnonzero(span <= LOW_HALF)
        if len(ready):
            low[ready], span[ready] = _narrowed(low[ready], span[ready])
            code[ready] = code[ready] << WORD | stream[used:used + len(ready)]
            used += len(ready)
        table[step] = now
        model.learn(now, event)
    return table.T.reshape(-1)[:count].astype(np.uint32)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").data)
