"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Every pair of features interacts through the product of two short vectors, so the model learns
combinations it has hardly seen. The sum over all pairs is half the difference of the squared sum and
the sum of squares, so a document is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from robocount.llm.words import hash_words, pieces, text_buffer

#: Hashed words are numbered below this; structure statistics and metadata follow, each in BINS steps.
WORDS, BINS = 1 << 16, 16
#: Length of the interaction vectors.
RANK = 8
#: Labelled documents that the fit uses at most (about), picked by a hash of their id.
SAMPLE = 16_000
#: Passes over the sample and steps of the fit, both at least; documents a step, step size, decay and seed.
PASSES, STEPS, BATCH, STEP, DECAY, SEED = 4, 600, 64, 0.05, 1e-5, 11
#: Value of a structure or metadata feature; all words of a text together have length 1.
SHAPE_VALUE = 0.7

_UPPER, _DIGIT, _SYMBOL, _LINE = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = _LINE[10] = True
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()"]] = True
#: Statistics of one text, as `_structure` lists them.
STATISTICS = 10


@dataclass
class Features:
    """Features of consecutive documents: those of document i lie from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    numbers: np.ndarray
    values: np.ndarray


@dataclass
class Model:
    """Bias, one weight and one interaction vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; rows may be empty."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _structure(part: np.ndarray, bounds: np.ndarray, words: np.ndarray, rows: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Shares and lengths between 0 and 1 that describe each text's shape, one line a text."""
    size, count = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(rows), 1)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    shares = [_per_row(kind[part], bounds) / size for kind in (_UPPER, _DIGIT, _SYMBOL)]
    lines = _per_row(_LINE[part], bounds)
    return np.stack(
        [
            *(np.sqrt(share) for share in shares),
            np.minimum(lines / count * 4, 1),
            _per_row(again, rows) / count,
            distinct / count,
            distinct / np.sqrt(count) / 32,
            np.log1p(count) / 12,
            np.minimum(size / count / 24, 1),
            np.minimum(_per_row(part > 127, bounds) / size * 2, 1),
        ],
        axis=1,
    )


def document_features(texts: pa.Array, metadata: Sequence[pa.Array]) -> Iterator[Features]:
    """Features of a column of whole texts, a piece of the column at a time.

    A word's value is the root of its share of the text. Metadata are numbers of any size; null has a
    step of its own.
    """
    data, offsets = text_buffer(texts)
    steps = []
    for column in metadata:
        values = column.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
        scaled = np.log2(1 + np.abs(np.nan_to_num(values, posinf=1e300, neginf=-1e300)))
        steps.append(np.where(np.isnan(values), 0, 1 + np.minimum(scaled, BINS - 2)).astype(np.int64))
    for first, past in pieces(offsets):
        bounds = offsets[first : past + 1]
        words, rows = hash_words(data, bounds, fold=False)
        owner = np.repeat(np.arange(past - first), np.diff(rows))
        keys, counts = np.unique(owner * WORDS + (words % np.uint64(WORDS)).astype(np.int64), return_counts=True)
        owner = keys // WORDS
        distinct = np.bincount(owner, minlength=past - first)
        shape = _structure(data[bounds[0] : bounds[-1]], bounds - bounds[0], words, rows, distinct)
        shape = np.minimum(shape * BINS, BINS - 1).astype(np.int64)
        shape = np.concatenate([shape, *(s[first:past, None] for s in steps)], axis=1)
        width = shape.shape[1]
        numbers = np.concatenate([keys % WORDS, (WORDS + np.arange(width) * BINS + shape).ravel()])
        values = np.concatenate([np.sqrt(counts / np.diff(rows)[owner]), np.full(shape.size, SHAPE_VALUE)])
        order = np.argsort(np.concatenate([owner, np.repeat(np.arange(past - first), width)]), kind="stable")
        starts = np.concatenate([[0], np.cumsum(distinct + width)])
        yield Features(starts, numbers[order].astype(np.int32), values[order].astype(np.float32))


def _raw_scores(model: Model, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each document, and its sum of scaled interaction vectors."""
    scaled = model.vectors[x.numbers] * x.values[:, None]
    sums = np.add.reduceat(scaled, x.starts[:-1], axis=0)
    squares = np.add.reduceat((scaled * scaled).sum(axis=1), x.starts[:-1])
    linear = np.add.reduceat(model.weights[x.numbers] * x.values, x.starts[:-1])
    return model.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, sums


def predict(model: Model, x: Features) -> np.ndarray:
    """Probability of label 1 for each document."""
    return 1 / (1 + np.exp(-np.clip(_raw_scores(model, x)[0].astype(np.float64), -30, 30)))


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int) -> Model:
    """A model of the given documents' (numbers, values), by stochastic gradient steps.

    Without two kinds of label the model gives every document their mean, or one half without any.
    """
    random = np.random.default_rng(SEED)
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Model(float(np.log(mean / (1 - mean))), np.zeros(width, np.float32), np.zeros((width, RANK), np.float32))
    if len(set(labels.tolist())) < 2:
        return model
    model.vectors = random.normal(0, 0.05, (width, RANK)).astype(np.float32)
    seen, seen_vectors = np.full(width, 1e-3, np.float32), np.full((width, RANK), 1e-3, np.float32)
    for _ in range(max(PASSES, -(-STEPS * BATCH // len(labels)))):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            sizes = [len(documents[i][0]) for i in batch]
            x = Features(np.concatenate([[0], np.cumsum(sizes)]), *(np.concatenate([documents[i][k] for i in batch]) for k in (0, 1)))
            raw, sums = _raw_scores(model, x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]).astype(np.float32)
            model.bias -= STEP * float(error.mean())
            pull = np.repeat(error, sizes) * x.values
            numbers, at = np.unique(x.numbers, return_inverse=True)
            towards = pull[:, None] * (np.repeat(sums, sizes, axis=0) - model.vectors[x.numbers] * x.values[:, None])
            slope = np.bincount(at, pull, len(numbers)) + DECAY * model.weights[numbers]
            slopes = np.stack([np.bincount(at, towards[:, k], len(numbers)) for k in range(RANK)], axis=1)
            slopes += DECAY * model.vectors[numbers]
            seen[numbers] += slope**2
            seen_vectors[numbers] += slopes**2
            model.weights[numbers] -= STEP * slope / np.sqrt(seen[numbers])
            model.vectors[numbers] -= STEP * slopes / np.sqrt(seen_vectors[numbers])
    return model


def train_quality(
    documents: DataFrame, labels: DataFrame, trains: Column, label: str = "quality", metadata: Sequence[str] = ("n_chars",),
    key: str = "doc_id", text: str = "text",
) -> Model:
    """A model of the 0/1 column `label`, learnt from label rows that meet `trains`.

    About SAMPLE of them at most are used; their features, not their texts, come to the driver. Rows
    with a null key or label teach nothing, and neither do labels without a document.
    """
    usable = labels.where(trains & F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    share = min(1.0, SAMPLE / max(usable.count(), 1))
    picked = usable.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), *(F.col(m).cast("double").alias(f"m{i}") for i, m in enumerate(metadata)))
    rows = texts.join(F.broadcast(picked), "key").select("label", "text", *(f"m{i}" for i in range(len(metadata))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, values = [], []
            for x in document_features(batch.column(1), batch.columns[2:]):
                for start, end in zip(x.starts[:-1], x.starts[1:], strict=True):
                    numbers.append(x.numbers[start:end].tobytes())
                    values.append(x.values[start:end].tobytes())
            columns = [batch.column(0).cast(pa.float64()), pa.array(numbers, pa.binary()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "numbers", "values"])

    found = sorted(rows.mapInArrow(describe, "label double, numbers binary, values binary").collect())
    features = [(np.frombuffer(r["numbers"], np.int32), np.frombuffer(r["values"], np.float32)) for r in found]
    return fit(features, np.array([r["label"] for r in found]), WORDS + (STATISTICS + len(metadata)) * BINS)


def score_quality(documents: DataFrame, model: Model, metadata: Sequence[str] = ("n_chars",), text: str = "text") -> DataFrame:
    """The rows with `quality_score` between 0 and 1, which replaces a column of that name.

    Null and empty texts are scored by their structure and metadata; repeated rows score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("quality_score")
    given = documents.select(
        F.struct(*documents.columns).alias("row"), F.col(text).alias("text"), *(F.col(m).cast("double").alias(f"m{i}") for i, m in enumerate(metadata))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [predict(shared.value, x) for x in document_features(batch.column(1), batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["row", "quality_score"])

    schema = StructType([given.schema["row"], StructField("quality_score", DoubleType())])
    return given.mapInArrow(score, schema).select("row.*", "quality_score")
