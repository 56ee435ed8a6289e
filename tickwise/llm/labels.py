"""Labelled rows for the classifiers: a repeatable hold-out and a bounded training sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in FOLDS, by the CRC-32 of its id as text.

    A null id counts as empty text, which is held out.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most max_rows labelled documents that are not held out.

    The sample is the same in every run: the rows with the smallest hash of their id. Several labels of
    one document count as the largest, several texts of one id as the smallest. max_rows ids are at most 16 bytes each, so that side is broadcast.
    """
    wanted = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes softmax(logits / temperature) most likely to give the labels.

    logits has a row for each example and a column for each class; labels are column numbers.
    """
    if not len(labels):
        return 1.0

    def loss(log_t: float) -> float:
        z = logits / np.exp(log_t)
        z = z - z.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(labels)), labels]))

    grid = np.linspace(np.log(0.05), np.log(20.0), 121)
    return float(np.exp(min(grid, key=loss)))
