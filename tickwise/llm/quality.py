"""Text quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse index vector and describes a word by the sum of its
neighbours' index vectors over the whole corpus. A document is the mean and the spread of its words'
vectors; the spread tells running prose from text that repeats few words. A network with one hidden layer
turns that into a probability, which a temperature fitted on unseen rows calibrates.

Words are hashed into a table of fixed size, so the model doesn't grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import labels as label_tools
from tickwise.llm.text_batches import byte_parts, token_hashes, word_and_mark_kinds

WORD_BUCKETS = 1 << 13
DIMENSIONS = 24
CHUNKS = 64
HIDDEN = 24


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two nonzero entries of each word's index vector, as (dimension, sign)."""
    for shift in (20, 40):
        bits = hashes >> np.uint64(shift)
        yield (bits >> np.uint64(1)).astype(np.uint16) % DIMENSIONS, np.where(bits & np.uint64(1), 1.0, -1.0)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """WORD_BUCKETS vectors of DIMENSIONS, from the neighbours of every word of every document.

    Each task adds up its words' neighbours in one table of fixed size and emits it in CHUNKS slices. These
    are summed in two steps, first within groups of tasks and then by slice, so no task reads more than a share
    of them and only one table reaches the driver.
    """
    kinds = word_and_mark_kinds()
    width = WORD_BUCKETS * DIMENSIONS // CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(WORD_BUCKETS * DIMENSIONS)
        for batch in batches:
            for part, starts, _ in byte_parts(batch.column(0)):
                hashes, piece = token_hashes(part, starts, kinds)
                beside = piece[1:] == piece[:-1]
                left, right = hashes[:-1][beside], hashes[1:][beside]
                for word, context in ((left, right), (right, left)):
                    row = _buckets(word) * DIMENSIONS
                    for dimension, sign in _index_entries(context):
                        table += np.bincount(row + dimension, sign, len(table))
        yield slices(dict(enumerate(table.reshape(CHUNKS, width))))

    def slices(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = pa.array([x.astype("<f4").tobytes() for x in sums.values()], pa.binary())
        return pa.record_batch([pa.array(list(sums), pa.int32()), data], ["chunk", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, sums in zip(batch["chunk"].to_pylist(), batch["sums"]):
                total[chunk] = total.get(chunk, 0.0) + np.frombuffer(sums.as_buffer(), "<f4").astype(float)
        yield slices(total)

    schema = "chunk int, sums binary"
    tables = docs.select(F.col(text_col).cast("string")).mapInArrow(count, schema)
    groups = tables.repartition(16, F.xxhash64("sums")).mapInArrow(add, schema)
    total = np.zeros((CHUNKS, width))
    for chunk, sums in groups.repartition(16, "chunk").mapInArrow(add, schema).collect():  # CHUNKS rows
        total[chunk] = np.frombuffer(sums, "<f4")
    vectors = total.reshape(WORD_BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text, side by side; zeros without words."""
    kinds = word_and_mark_kinds()
    sums, squares = np.zeros((2, len(texts), DIMENSIONS))
    words = np.zeros(len(texts))
    for part, starts, rows in byte_parts(texts):
        hashes, piece = token_hashes(part, starts, kinds)
        if not len(hashes):
            continue
        found = vectors[_buckets(hashes)]
        firsts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        row = rows[piece[firsts]]
        np.add.at(words, row, np.diff(np.r_[firsts, len(piece)]))
        np.add.at(sums, row, np.add.reduceat(found, firsts, axis=0))
        np.add.at(squares, row, np.add.reduceat(found * found, firsts, axis=0))
    count = np.maximum(words, 1)[:, None]
    mean = sums / count
    return np.hstack([mean, np.sqrt(np.maximum(squares / count - mean * mean, 0))]).astype(np.float32)


def pooled(text: Column, vectors: np.ndarray) -> Column:
    """The inputs of the network for each text, as array<float>."""

    def pool(texts: pa.Array) -> pa.Array:
        ends = pa.array(np.arange(len(texts) + 1) * 2 * DIMENSIONS, pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(_pool(texts, vectors).ravel()))

    return F.arrow_udf(pool, "array<float>")(text)


@dataclass
class Network:
    """One hidden layer of tanh units over standardised inputs, and a logit with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    heat: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x)[:, 0] / self.heat, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> Network:
    """Train with Adam on four fifths of the rows and fit the temperature on the others.

    Without rows, the network gives every text 0.5.
    """
    random = np.random.default_rng(7)
    width = x.shape[1]
    weights = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
    net = Network(x.mean(0) if len(x) else np.zeros(width), x.std(0) + 1e-3 if len(x) else np.ones(width), weights)
    order = random.permutation(len(x))
    fit, rest = order[len(x) // 5 :], order[: len(x) // 5]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        random.shuffle(fit)
        for rows in np.array_split(fit, max(1, len(fit) // 128)) if len(fit) else []:
            z = (x[rows] - net.mean) / net.scale
            hidden = np.tanh(z @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[rows, None]) / len(rows)
            back = error @ weights[2].T * (1 - hidden**2)
            slopes = [z.T @ back + decay * weights[0], back.sum(0), hidden.T @ error + decay * weights[2], error.sum(0)]
            step += 1
            for w, g, m in zip(weights, slopes, moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= rate * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    logit = net.logits(x[rest])
    net.heat = label_tools.temperature(np.hstack([np.zeros_like(logit), logit]), y[rest].astype(int))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality; null and empty texts score like a text without words."""
        vectors, network = self.vectors, self.network

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(network.probability(_pool(texts, vectors).astype(float)))

        return F.arrow_udf(score, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Word vectors from all documents; the network from at most max_rows labelled ones outside the hold-out.

    docs has doc_id and text, labels has doc_id and quality (0 or 1).
    """
    vectors = word_vectors(docs)
    sample = label_tools.training_texts(docs, labels, "quality", max_rows)
    rows = sample.select(pooled(F.col("text"), vectors).alias("x"), "label").orderBy("label", F.xxhash64("x")).toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), 2 * DIMENSIONS)
    return QualityModel(vectors, fit_network(x, rows["label"].to_numpy(float)))
