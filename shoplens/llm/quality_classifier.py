"""A text quality classifier over hashed word and character n-gram vectors, trained by numpy.

A document is the average of the vectors of its words and character n-grams, and a softmax over that
average gives the two labels. Since the output is linear in the average, a trained model boils down
to one number per hash bucket, and scoring reads each text once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import SPACE, mix, split_words, text_parts

BUCKETS = 1 << 15
DIMENSIONS = 8
MAX_TRAINING_TEXTS = 3000
EPOCHS = 12
LEARNING_RATE = 0.5
GRAM_BYTES = 4


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and character n-grams, and the text that each belongs to."""
    words = split_words(texts, lower=False)
    word_buckets = words.hashes() % np.uint64(BUCKETS)
    if len(words.data) < GRAM_BYTES:
        return word_buckets.astype(np.int64), words.doc
    # An n-gram may begin with the space before a word but holds no other one and stays in its text.
    grams = np.ndarray(shape=(len(words.data) - GRAM_BYTES + 1,), dtype="<u4", buffer=np.ascontiguousarray(words.data), strides=(1,))
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    space = SPACE[words.data]
    inside = doc[: len(grams)] == doc[GRAM_BYTES - 1 :]
    for step in range(1, GRAM_BYTES):
        inside &= ~space[step : step + len(grams)]
    gram_buckets = mix(grams[inside].astype(np.uint64)) % np.uint64(BUCKETS)
    return np.concatenate([word_buckets, gram_buckets]).astype(np.int64), np.concatenate([words.doc, doc[: len(grams)][inside]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        buckets, doc = _features(part.column("text"))
        keys, counts = np.unique(doc * BUCKETS + buckets, return_counts=True)
        edges = np.searchsorted(keys, np.arange(part.num_rows + 1) * BUCKETS)
        packed = [
            [(keys[a:b] % BUCKETS).astype("<u2").tobytes(), (counts[a:b] / max(1, counts[a:b].sum())).astype("<f4").tobytes()]
            for a, b in zip(edges[:-1], edges[1:], strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
            names=["label", "buckets", "shares"])


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = LEARNING_RATE) -> tuple[np.ndarray, float]:
    """Trains vectors and softmax weights by stochastic gradient descent: log-odds by bucket, and their base."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for number in random.permutation(len(rows)):
            label, buckets, shares = rows[number]
            average = shares @ vectors[buckets]
            scores = np.exp(weights @ average + bias - (weights @ average + bias).max())
            error = scores / scores.sum()
            error[label] -= 1
            pull = weights.T @ error
            weights -= step * np.outer(error, average)
            bias -= 0.1 * step * error
            vectors[buckets] -= step * 10 * np.outer(shares, pull)
    return vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0])


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no training row comes from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 4, fold: int = 2,
          max_texts: int = MAX_TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Fits the classifier on labelled texts outside the held-out fold (crc32 of doc_id).

    At most `max_texts` labelled texts are used, chosen by a hash of their doc_id; rows without a 0 or
    1 as label are no examples. Without examples the model gives every text the same score.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    known = known.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold)).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    examples = texts.join(known, "doc_id").select("label", "text").mapInArrow(_counted, "label int, buckets binary, shares binary")
    rows = [(r["label"], np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "<f4")) for r in examples.toLocalIterator()]
    rows.sort(key=lambda r: (r[0], zlib.crc32(r[1].tobytes())))
    return fit(rows)


def quality_scores(documents: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.7) -> DataFrame:
    """`(doc_id, score, predicted)`: the probability of label 1 for each whole text.

    A null or empty text has no features and gets the model's base probability. Other columns are ignored.
    """
    odds, base = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            buckets, doc = _features(part.column("text"))
            total = np.bincount(doc, weights=odds[buckets], minlength=part.num_rows)
            score = 1 / (1 + np.exp(-(total / np.maximum(np.bincount(doc, minlength=part.num_rows), 1) + base)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, score double, predicted int")
