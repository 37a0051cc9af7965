"""Token ids of whole Arrow batches of texts by a file of the tokenizers library.

Where a tokenizer treats white space as a separator only, a text's ids are those of its words in order. Each distinct
word is then encoded once and found again by a 64-bit hash in numpy; other tokenizers encode whole texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from routeledger.llm.words import chunks, random_odd, text_buffers, word_hashes

#: Words remembered at a time; the memory starts anew beyond them.
MOST_WORDS = 1 << 20

BYTE_VALUE = random_odd(21, 256)
#: A full stop or comma after a word is a token of its own.
MARKS = np.zeros(256, bool)
MARKS[[0x2C, 0x2E]] = True


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: ``starts[i], starts[i] + 1, ...`` for ``counts[i]`` places, one run after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)


class WordNumbers:
    """Open-addressing table from word hashes to consecutive numbers, looked up and filled for whole arrays."""

    def __init__(self, most: int) -> None:
        slots = 1 << (2 * most - 1).bit_length()
        self.last = slots - 1
        self.keys = np.zeros(slots, np.uint64)
        self.numbers = np.zeros(slots, np.int32)
        self.count = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        slots = (hashes & np.uint64(self.last)).astype(np.int64)
        keys = self.keys[slots]
        hit = keys == hashes
        found[hit] = self.numbers[slots[hit]]
        left = np.flatnonzero(~hit & (keys != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & self.last
            keys = self.keys[slots[left]]
            hit = keys == hashes[left]
            found[left[hit]] = self.numbers[slots[left[hit]]]
            left = left[~hit & (keys != 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that are not in the table yet."""
        numbers = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        slots = (hashes & np.uint64(self.last)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = hashes[free]
            placed = self.keys[slots[left]] == hashes[left]
            self.numbers[slots[left[placed]]] = numbers[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.last


class TextEncoder:
    """Encodes texts without adding special tokens."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        samples = {"Ab 1,c.\nD": ["Ab", "1,c", ".", "D"], " 'S  x'\t é, Is.": ["'S", "x'", "é", ",", "Is", "."]}
        self.by_word = all(self._plain(x) == sum(map(self._plain, parts), []) for x, parts in samples.items())
        self.by_model = self.by_word and all(
            self._plain(x) == self._letters(x) for x in ("a", "The", "unworded", "UPPER"))
        self._reset()

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of ASCII letters, which normalisation only puts in lower case."""
        return [token.id for token in self.tokenizer.model.tokenize(word.lower())]

    def _reset(self, most: int = MOST_WORDS) -> None:
        self.most = most
        self.words = WordNumbers(most)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        rest = [x for x in texts if not (self.by_model and x.isascii() and x.isalpha())]
        others = dict(zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        found = [others[x].ids if x in others else self._letters(x) for x in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for x in found for i in x), np.uint32, int(counts.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each; a null text has none."""
        if not self.by_word:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(
                ["" if x is None else x for x in texts.to_pylist()], add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for x in found for i in x), np.uint32, int(counts.sum())), counts
        data, offsets = text_buffers(texts)
        parts = [self._encode_chunk(data, offsets[first:last + 1]) for first, last in chunks(offsets)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, starts, stops, firsts = word_hashes(data, offsets, BYTE_VALUE, MARKS)
        if self.words.count + len(hashes) > self.most:
            self._reset(max(MOST_WORDS, len(hashes)))
        numbers = self.words.find(hashes)
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            fresh, places = np.unique(hashes[unknown], return_index=True)
            places = unknown[places]
            self._learn([data[a:b].tobytes() for a, b in zip(starts[places].tolist(), stops[places].tolist())])
            self.words.add(fresh)
            numbers[unknown] = self.words.find(hashes[unknown])
        counts = np.diff(self.starts)[numbers] if len(numbers) else np.zeros(0, np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(self.starts[numbers], counts)], np.diff(before[firsts])


_loaded: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = TextEncoder(tokenizer_file)
    return _loaded[tokenizer_file]
