"""Quality classifier: the linear-time score, held-out accuracy, odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql import functions as F

from robocount.llm import quality


def test_score_equals_the_sum_over_all_pairs():
    random = np.random.default_rng(2)
    width = quality.WORDS + (quality.STATISTICS + 1) * quality.BINS
    model = quality.Model(0.1, random.normal(size=width), random.normal(size=(width, quality.RANK)) / 9)
    texts = pa.array(["One two, two three!", None, "", "é 12 " * 40])
    (x,) = quality.document_features(texts, [pa.array([1.0, None, 3.0, float("inf")])])
    for i, score in enumerate(quality.predict(model, x)):
        own = range(x.starts[i], x.starts[i + 1])
        total = model.bias + sum(model.weights[x.numbers[a]] * x.values[a] for a in own)
        for a, b in itertools.combinations(own, 2):
            total += model.vectors[x.numbers[a]] @ model.vectors[x.numbers[b]] * x.values[a] * x.values[b]
        assert np.isclose(score, 1 / (1 + np.exp(-total)), atol=1e-5)


def test_held_out_accuracy(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train_quality(documents, labels, F.col("doc_id") % 4 != 2)
    scored = quality.score_quality(documents, model).join(labels.where("doc_id % 4 = 2"), "doc_id")
    right = scored.select(F.avg(((F.col("quality_score") >= 0.7).cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.98


def test_odd_rows(spark):
    rows = [Row(doc_id=1, text=None, n_chars=None, row="x"), Row(doc_id=None, text="", n_chars=0, row="y"),
            Row(doc_id=2, text="a b " * 60_000, n_chars=9, row=None), Row(doc_id=2, text="a b " * 60_000, n_chars=9, row=None)]
    documents = spark.createDataFrame(rows)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id int, quality int")
    model = quality.train_quality(documents, none, F.lit(True))
    scored = quality.score_quality(documents, model)
    assert scored.columns == [*documents.columns, "quality_score"]
    assert [r.quality_score for r in scored.collect()] == [0.5] * 4
    assert quality.score_quality(documents.limit(0), model).count() == 0
