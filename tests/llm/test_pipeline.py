"""The corpus pipeline on small made-up tables: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = "amber birch cedar delta ember fjord glade heron islet jetty knoll larch".split()


def _prose(seed, count=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(count))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # "zorkwit" stands for a toxic word
    rows = [(i, _prose(i) + (" zorkwit zorkwit" if i % 4 == 0 else "")) for i in range(120)]
    question = _prose(1000, 30)
    rows += [(200, _prose(1)), (201, _prose(1) + " end"), (202, "Look: " + question), (203, ""), (204, None),
             (None, _prose(300)), (None, _prose(301) + " zorkwit zorkwit"), (205, "Write to Mr. Paul Jones."),
             (None, _prose(302) + " " + question), (206, _prose(400)), (206, _prose(401)), (206, _prose(401))]
    documents = [(i, text, "en", "made", len(text or "")) for i, text in rows]
    for name, values, schema in (
            ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, question)], "item_id long, text string")):
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept, unnamed = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted((r.doc_id, r.text) for r in docs.where("doc_id is not null").collect() if r.text is not None)
        unnamed[name] = docs.where("doc_id is null").count()
    clean = [i for i in range(120) if i % 4]
    ids = {name: [i for i, _ in found] for name, found in kept.items()}
    assert ids["toxicity"] == [*clean, 200, 201, 202, 203, 205, 206, 206, 206]
    assert ids["near_duplicates"] == [*clean, 202, 203, 205, 206, 206]
    assert ids["benchmark_passages"] == ids["personal_data"] == [*clean, 203, 205, 206, 206]
    assert unnamed == {"toxicity": 2, "near_duplicates": 2, "benchmark_passages": 1, "personal_data": 1}
    assert "Jones" not in dict(kept["personal_data"])[205]
    placed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r.doc_id for r in placed.collect()} == {*clean, 203, 204, 205, 206, None}
