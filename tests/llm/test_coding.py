"""Range coder, word-wise encoding, packing plans and the classifier on their own."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from routeledger.llm.packing import plan_sequences
from routeledger.llm.range_coder import decode_block, encode_block
from routeledger.llm.toxicity import THRESHOLD, character_grams, fit, scored
from routeledger.llm.word_tokens import text_encoder

ALPHABET = 49408


@pytest.mark.parametrize("count", [0, 1, 257, 5000])
def test_blocks_of_ids_come_back(count):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, ALPHABET, count), np.zeros(count, int), np.full(count, ALPHABET - 1),
                np.minimum(rng.geometric(0.01, count), 900)):
        coded = encode_block(ids.astype(np.uint32), ALPHABET)
        assert (decode_block(coded, count, ALPHABET) == ids).all()


def test_repetitive_ids_take_little_room():
    ids = np.tile(np.arange(40, dtype=np.uint32), 2500)
    assert len(encode_block(ids, ALPHABET)) < len(ids) / 4


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_wise_encoding_equals_that_of_whole_texts(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = text_encoder(os.path.join(folder, name))
    # made up: white space, marks and letters whose forms depend on their neighbours
    letters = list(" \n\t\x0b\x1c\xa0　​aAbBsTΣσς1½é́̈İß") + ["<|endoftext|>", "'re", "가", "🙂", "a. ", "c.. "]
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)] + ["", "word " * 5000]
    ids, counts = encoder.encode(pa.array([*texts, None]))
    ends = np.cumsum(counts)
    for text, last, count in zip(texts, ends, counts):
        assert ids[last - count:last].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert counts[-1] == 0


def test_plans_place_every_piece_once_without_gaps():
    rng = random.Random(7)
    for _ in range(60):
        capacity = rng.choice([10, 50, 2048])
        histogram = {rng.randint(1, capacity): rng.randint(1, 60) for _ in range(rng.randint(0, 40))}
        sequences, ranks = {}, set()
        for length, first, last, copies, sequence, offset in plan_sequences(histogram, capacity):
            for rank in range(first, last):
                assert (length, rank) not in ranks
                ranks.add((length, rank))
                turn, copy = divmod(rank - first, copies)
                sequences.setdefault(sequence + turn, []).append((offset + copy * length, length))
        assert ranks == {(length, rank) for length, count in histogram.items() for rank in range(count)}
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_classifier_finds_held_out_texts_with_marked_words(spark):
    # made-up words stand for toxic ones
    rng = random.Random(9)
    plain = ["river", "stone", "garden", "window", "paper", "lamp", "bridge", "cloud", "forest", "table"]
    texts, toxic = [], []
    for row in range(400):
        words = rng.choices(plain, k=30)
        if row % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["grumblefex", "zorkwit", "snazzlord"])
        texts.append(" ".join(words))
        toxic.append(row % 4 == 0)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(toxic[:300])], "doc_id long, toxic int")
    found = {r.doc_id: r.score >= THRESHOLD for r in scored(documents, fit(documents, labels)).collect()}
    assert np.mean([found[i] == toxic[i] for i in range(300, 400)]) > 0.97
    assert character_grams(None).tolist() == character_grams("").tolist()
