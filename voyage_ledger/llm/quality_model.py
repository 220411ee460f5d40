"""A quality score for texts by a factorisation machine.

Features are hashed words, each with the share of the text it makes up, and
measures of structure and size.  Every feature has a weight and a short vector;
pairs interact through the products of their vectors, and the sum over all
pairs is half the square of the summed vectors less the summed squares, so a
text is scored in time linear in its words (Rendle, "Factorization Machines",
2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage_ledger.llm.words import (
    LOWER, Slice, Words, find_words, ragged, shingle_sets, slices, with_columns, with_fields)

WORD_FEATURES = 1 << 14
FACTORS = 8
#: Labelled documents to learn from, at most about this many.
SAMPLE_DOCS = 4000
MEASURES = ("marks", "capitals", "digits", "bars", "line_breaks", "distinct_pairs", "word_length", "size", "empty")


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def measures(piece: Slice, words: Words) -> np.ndarray:
    """The structure of each text, scaled to about 0 to 1 (texts by MEASURES)."""
    data, offsets = piece.data, piece.offsets
    size = np.maximum(np.diff(offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        ends = np.concatenate(([0], np.cumsum(mask)))
        return (ends[offsets[1:]] - ends[offsets[:-1]]) / size

    small = LOWER[data]
    digits = (data >= 48) & (data <= 57)
    letters = (small >= 97) & (small <= 122)
    counts = np.diff(words.first)
    pairs = np.diff(shingle_sets(words, 2)[1])
    return np.stack([
        np.minimum(1, 4 * share((data > 32) & (data < 127) & ~digits & ~letters)), share(letters & (small != data)),
        share(digits), np.minimum(1, 10 * share(data == 124)), np.minimum(1, 20 * share(data == 10)),
        pairs / np.maximum(counts - 1, 1), np.minimum(size / np.maximum(counts, 1) / 20, 2), np.log1p(size) / 12,
        counts == 0], axis=1).astype(np.float32)


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - 14)).astype(np.int64)


def scores(piece: Slice, model: Model) -> np.ndarray:
    words = find_words(piece)
    counts = np.diff(words.first)
    table = np.concatenate([model.weights[:, None], model.vectors, (model.vectors**2).sum(axis=1, keepdims=True)], axis=1)
    taken = table[: WORD_FEATURES][_buckets(words)]
    sums = np.zeros((len(counts), table.shape[1]))
    full = counts > 0
    if len(taken):
        sums[full] = np.add.reduceat(taken, words.first[:-1][full], axis=0)
    share = 1 / np.sqrt(np.maximum(counts, 1))[:, None]
    other, own = measures(piece, words), table[WORD_FEATURES:]
    linear = sums[:, 0] * share[:, 0] ** 2 + other @ own[:, 0]
    summed = sums[:, 1:-1] * share**2 + other @ own[:, 1:-1]
    squares = sums[:, -1] * share[:, 0] ** 4 + other**2 @ own[:, -1]
    return 1 / (1 + np.exp(-np.clip(model.bias + linear + 0.5 * ((summed**2).sum(axis=1) - squares), -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts to word buckets and measures."""
    for batch in batches:
        for piece in slices(batch["text"]):
            words = find_words(piece)
            n = len(words.first) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["label"].slice(piece.first, n), ragged(_buckets(words), words.first, pa.int32()),
                 ragged(measures(piece, words).ravel(), np.arange(n + 1) * len(MEASURES), pa.float32())],
                names=["label", "words", "measures"])


def fit(labels: np.ndarray, words: list[np.ndarray], other: np.ndarray, epochs: int = 40, rate: float = 0.03) -> Model:
    """Least logistic loss by Adam over small batches; both labels weigh alike."""
    pick = np.random.default_rng(11)
    size = WORD_FEATURES + other.shape[1]
    params = np.concatenate([np.zeros((size, 1)), pick.normal(0, 0.05, (size, FACTORS))], axis=1).astype(np.float32)
    params = np.concatenate([params, np.zeros((1, 1 + FACTORS), np.float32)])
    first, second, step = np.zeros_like(params), np.zeros_like(params), 0
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    for _ in range(epochs):
        order = pick.permutation(len(labels))
        for some in np.array_split(order, max(1, len(order) // 200)):
            counts = np.array([len(words[i]) for i in some])
            ids = np.concatenate([words[i] for i in some]).astype(np.int64)
            row = np.repeat(np.arange(len(some)), counts)
            value = (1 / np.maximum(counts, 1))[row].astype(np.float32)
            x = other[some]
            vectors, own = params[ids], params[WORD_FEATURES:-1]
            summed = x @ own
            for k in range(1 + FACTORS):
                summed[:, k] += np.bincount(row, weights=vectors[:, k] * value, minlength=len(some))
            squares = x**2 @ (own[:, 1:] ** 2).sum(axis=1) + np.bincount(
                row, weights=(vectors[:, 1:] ** 2).sum(axis=1) * value**2, minlength=len(some))
            raw = params[-1, 0] + summed[:, 0] + 0.5 * ((summed[:, 1:] ** 2).sum(axis=1) - squares)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]) * weight[some] / len(some)).astype(np.float32)
            change = np.zeros_like(params)
            pull = (error[row] * value)[:, None]
            part = np.concatenate([pull, pull * (summed[row, 1:] - vectors[:, 1:] * value[:, None])], axis=1)
            for k in range(1 + FACTORS):
                change[:WORD_FEATURES, k] = np.bincount(ids, weights=part[:, k], minlength=WORD_FEATURES)
            change[WORD_FEATURES:-1, 0] = error @ x
            change[WORD_FEATURES:-1, 1:] = (x * error[:, None]).T @ summed[:, 1:] - (
                (x**2 * error[:, None]).sum(axis=0)[:, None] * own[:, 1:])
            change[-1, 0] = error.sum()
            change += 1e-5 * params
            step += 1
            first += 0.1 * (change - first)
            second += 0.001 * (change**2 - second)
            params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(float(params[-1, 0]), params[:-1, 0], params[:-1, 1:])


def learn(labelled: DataFrame, key_col: str, text_col: str, label_col: str) -> Model:
    """A model from a sample of about SAMPLE_DOCS rows, drawn by a hash of the key."""
    usable = labelled.filter(F.col(label_col).isin(0, 1))
    total = usable.count()
    sample = usable.filter(F.pmod(F.xxhash64(key_col), F.lit(1 << 40)) < (1 << 40) * min(1.0, SAMPLE_DOCS / max(total, 1)))
    rows = sample.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")).mapInArrow(
        _examples, "label int, words array<int>, measures array<float>").toArrow()
    if not rows.num_rows:
        return Model(0.0, np.zeros(WORD_FEATURES + len(MEASURES)), np.zeros((WORD_FEATURES + len(MEASURES), FACTORS)))
    words = [np.asarray(x.values) for x in rows["words"]]
    other = np.stack([np.asarray(x.values) for x in rows["measures"]])
    return fit(rows["label"].to_numpy(), words, other)


def score_quality(docs: DataFrame, labelled: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Adds score, from 0 to 1, to every row of `docs`: how likely label 1 is.

    The model learns from a bounded sample of `labelled` (key, text and label);
    other labels than 0 and 1 are left out, and without any label all scores
    are 0.5.  NULL texts are scored as empty.  A column named score is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled, key_col, text_col, label_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(piece, model.value) for piece in slices(batch["_text"])]
            yield with_columns(batch, {"score": pa.array(np.concatenate(found) if found else [], pa.float64())})

    given = docs.withColumn("_text", F.col(text_col))
    return given.mapInArrow(run, with_fields(given.schema, score=T.DoubleType())).drop("_text")
