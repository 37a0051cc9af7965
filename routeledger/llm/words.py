"""Hashes of words and of word shingles for whole Arrow batches of texts, in numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A batch is hashed in chunks of a few
megabytes, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)



def random_odd(seed: int, count: int, dtype=np.uint64) -> np.ndarray:
    """Odd multipliers, the same for a seed in every process."""
    values = np.random.Generator(np.random.PCG64(seed)).integers(0, np.iinfo(dtype).max, count, dtype, endpoint=True)
    return values | dtype(1)


BYTE_VALUE = random_odd(1, 256)
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True
BASE = int(random_odd(2, 1)[0])
INVERSE = pow(BASE, -1, 1 << 64)
MIX = random_odd(3, 2)
PLACE = random_odd(4, 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * MIX[0]
    values = (values ^ (values >> np.uint64(29))) * MIX[1]
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            size = 1 << (length - 1).bit_length()
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
                                  for x in (BASE, INVERSE))
        return self.up[:length], self.down[:length]


_powers = _Powers()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each; a longer text is alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def run_hashes(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes, from one running sum over the text."""
    up, down = _powers.upto(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * up[:-1], out=total[1:])
    return mixed((total[stops] - total[starts]) * down[starts])


def run_edges(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the first and last bytes of runs of ``inside``; no run crosses a row's edge."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = edges[:-1][edges[:-1] < len(inside)]
    first[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return first, last


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = BYTE_VALUE,
                marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in order, and where each row's words begin (one more entry than rows).

    ``values`` gives the value of each byte; ``marks`` the bytes that are words of their own between an ASCII letter
    and the end of a run.
    """
    base = int(offsets[0])
    text, edges = data[base:int(offsets[-1])], offsets - base
    first, last = run_edges(IS_WORD[text], edges)
    if marks is not None and len(text):
        alone = marks[text[1:]] & last[1:] & ~first[1:] & IS_LETTER[text[:-1]]
        first[1:] |= alone
        last[:-1] |= alone
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return run_hashes(text, starts, stops, values), starts + base, stops + base, np.searchsorted(starts, edges)


def shingle_sets(hashes: np.ndarray, firsts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its word shingles; a shorter row is one shingle, an empty one none."""
    count = max(0, len(hashes) - width + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(width):
        rolled += hashes[k:k + count] * PLACE[k]
    rolled = mixed(rolled)
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        n = last - first
        if n >= width:
            yield np.unique(rolled[first:last - width + 1])
        elif n:
            yield mixed((hashes[first:last] * PLACE[:n]).sum(keepdims=True) + PLACE[width + n])
        else:
            yield rolled[:0]


def text_shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of a column, in order."""
    data, offsets = text_buffers(column)
    for first, last in chunks(offsets):
        hashes, _, _, firsts = word_hashes(data, offsets[first:last + 1])
        yield from shingle_sets(hashes, firsts, width)
