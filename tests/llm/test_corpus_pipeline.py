"""The pipeline: every stage keeps the columns of documents, and its decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from robocount.llm.near_copies import near_copies
from robocount.llm.tables import load, saved


def test_stages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = load(spark, root, "documents")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, root), "stage")
        if name != "packing":
            assert docs.columns == columns
            left[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        if name == "near copies":
            assert near_copies(docs).where("doc_id != component_id").count() == 0
            assert docs.count() == len(left[name])
    labels = {r.doc_id: r.quality for r in load(spark, root, "labels").collect()}
    good = [i for i, quality in labels.items() if quality]
    assert sum(i in left["quality classifier"] for i in good) >= 0.98 * len(good)
    assert sum(i in left["quality classifier"] for i in labels if not labels[i]) <= 0.05 * len(labels)
    words = sum(len(t.split()) for t in left["source mix"].values())
    assert docs.agg({"words": "sum"}).first()[0] >= words


def test_what_is_left_of_a_repetitive_text_stays(spark):
    pick = random.Random(3)
    paragraph, shared, unique = (["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(count)] for count in (80, 2000, 100))
    texts = [" ".join(paragraph * 20), " ".join(["start", *paragraph, "end"]), " ".join(shared), " ".join(shared + unique), " ".join(shared)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text.split() for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left[0][:80] == paragraph and left[2] == shared
    assert left[3][-100:] == unique


def test_different_texts_of_one_id_stay(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, one), (2, one + " end"), (2, other), (2, other), (None, third), (None, third + " end"), (None, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.text[:2] for r in left) == ["a0", "b0", "c0"]
    assert {(1, one), (2, other)} < {tuple(r) for r in left}
