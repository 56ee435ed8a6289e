"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Runs of one to three characters are hashed into a table of fixed size. Their inverse document frequencies
come from all training documents; the class weights are learned from a bounded sample by the
follow-the-regularised-leader rule, whose absolute penalty leaves most weights at exactly zero, and a
temperature fitted on unseen rows calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickwise.llm import labels as label_tools

GRAM_BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
PART_CHARS = 1 << 16
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def _gram_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """n-gram buckets of consecutive texts in lower case, as (row of each n-gram, bucket, first row).

    A part has at most PART_CHARS characters; a longer text comes in several. n-grams do not run from one
    text or part into the next.
    """
    pieces, first, size = [], 0, 0

    def grams() -> tuple[np.ndarray, np.ndarray, int]:
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.uint64)
        row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rows, buckets = [], []
        for n in ORDERS:
            hashed = np.full(max(len(codes) - n + 1, 0), n, np.uint64)
            for k in range(n):
                hashed = (hashed + codes[k : len(codes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            within = row[: len(hashed)] == row[n - 1 :]
            rows.append(row[: len(hashed)][within])
            buckets.append((hashed[within] >> np.uint64(64 - 14)).astype(np.int64))
        return np.concatenate(rows), np.concatenate(buckets), first

    for i, text in enumerate(texts):
        text = (text.as_py() or "").lower()
        for start in range(0, max(len(text), 1), PART_CHARS):
            piece = text[start : start + PART_CHARS]
            if pieces and (start or size + len(piece) > PART_CHARS or len(pieces) == 64):
                yield grams()
                pieces, size = [], 0
            if not pieces:
                first = i
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield grams()


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log((1 + texts) / (1 + texts with the n-gram)) for each bucket, over every row of docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(GRAM_BUCKETS + 1, np.int64)
        for batch in batches:
            texts = batch.column(0)
            totals[-1] += len(texts)
            open_row, seen = -1, np.zeros(GRAM_BUCKETS, bool)  # of a text that may go on in the next part
            for row, bucket, first in _gram_parts(texts):
                here = np.zeros((int(row.max(initial=0)) + 1, GRAM_BUCKETS), bool)
                here[row, bucket] = True
                if first == open_row:
                    here[0] &= ~seen
                    seen |= here[0]
                totals[:-1] += here.sum(0)
                if first != open_row or len(here) > 1:
                    open_row, seen = first + len(here) - 1, here[-1].copy()
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(totals[used], pa.int64())], ["bucket", "texts"])

    tables = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, texts bigint")
    rows = tables.groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    totals = np.zeros(GRAM_BUCKETS + 1)
    totals[rows["bucket"].to_numpy(int)] = rows["texts"]
    return np.log((1 + totals[-1]) / (1 + totals[:-1]))


def fit_ftrl(
    x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int,
    epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
) -> np.ndarray:
    """Weights of GRAM_BUCKETS by classes, by follow-the-regularised-leader with an elastic-net penalty.

    x has (buckets, values) for each row. A weight whose gathered gradient stays within l1 is exactly zero.
    """
    z, n = np.zeros((2, GRAM_BUCKETS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.arange(len(x))
    for epoch in range(epochs):
        np.random.default_rng(epoch).shuffle(order)
        for i in order:
            at, value = x[i]
            w = solved(z[at], n[at])
            logit = value @ w
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[y[i]] -= 1
            slope = value[:, None] * p
            step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope * slope
    return solved(z, n)


@dataclass
class LanguageModel:
    """Class weights already multiplied by the inverse document frequencies, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    heat: float = 1.0

    def predict(self, text: Column) -> Column:
        """The likeliest language and its probability, as struct<language, score>.

        Texts that are null or have no letter get UNKNOWN and score 0, as do all texts if no language
        was learned.
        """
        languages, weights, heat = self.languages, self.weights.astype(np.float32), self.heat

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                logits, grams = np.zeros((len(texts), max(len(languages), 1))), np.zeros(len(texts))
                for row, bucket, first in _gram_parts(texts):
                    rows = int(row.max(initial=0)) + 1
                    grams[first : first + rows] += np.bincount(row, minlength=rows)
                    for k in range(len(languages)):
                        logits[first : first + rows, k] += np.bincount(row, weights[bucket, k], rows)
                logits /= np.maximum(grams, 1)[:, None] * heat
                share = np.exp(logits - logits.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                known = np.array([bool(languages) and bool(_LETTER.search(t.as_py() or "")) for t in texts], bool)
                best = share.argmax(axis=1)
                yield pa.StructArray.from_arrays(
                    [
                        pa.array([languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)], pa.string()),
                        pa.array(np.where(known, share.max(axis=1), 0.0)),
                    ],
                    ["language", "score"],
                )

        return F.arrow_udf(predict, "struct<language: string, score: double>")(text)


def _gram_shares(text: Column) -> Column:
    """Distinct n-gram buckets of each text and their shares of all its n-grams."""

    def shares(texts: pa.Array) -> pa.Array:
        found: dict[int, np.ndarray] = {}
        for row, bucket, first in _gram_parts(texts):
            for r in np.unique(row).tolist():
                add = np.bincount(bucket[row == r], minlength=GRAM_BUCKETS)
                found[first + r] = found[first + r] + add if first + r in found else add
        out = []
        for i in range(len(texts)):
            count = found.get(i, np.zeros(1))
            at = np.flatnonzero(count)
            out.append({"at": at.astype(np.int32), "share": (count[at] / max(count.sum(), 1)).astype(np.float32)})
        return pa.array(out, pa.struct([("at", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))

    return F.arrow_udf(shares, "struct<at: array<int>, share: array<float>>")(text)


def _sample_ids(ids: DataFrame, max_rows: int) -> DataFrame:
    """(doc_id, lang, place) of at most max_rows rows of ids, as evenly over the languages as their rows allow.

    Of each language the ids with the smallest hash are taken; place counts them from 1.
    """
    counts = ids.groupBy("lang").agg(F.count("*").alias("n")).checkpoint()
    left, level = max_rows, 0
    sizes = sorted(r["n"] for r in counts.collect())
    for k, n in enumerate(sizes):
        level = max(left // (len(sizes) - k), 1)
        left -= min(n, level)
    # Few more than needed are ranked, so that no task sorts all ids of a frequent language.
    likely = F.xxhash64("doc_id") / 2.0**64 + 0.5 <= (1.5 * level + 50) / F.col("n")
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = ids.join(F.broadcast(counts), "lang").where(likely).withColumn("place", place).where(F.col("place") <= level)
    return ranked.orderBy("place", F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "lang", "place")


def fit_languages(docs: DataFrame, max_rows: int = 4_000, scale: float = 100.0) -> LanguageModel:
    """Learn from the documents outside the hold-out that name their language.

    docs has doc_id, text and lang. All such rows count for the document frequencies; the weights come from
    at most max_rows of them, drawn from each language (of repeated ids, the smallest language and text), so that
    rare languages are learned too. Every fifth row of a language only sets the temperature. scale only brings the
    small n-gram shares to a size that suits the learning rate.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~label_tools.held_out(F.col("doc_id")))
    idf = inverse_frequencies(known)
    ids = known.groupBy("doc_id").agg(F.min("lang").alias("lang")).checkpoint()
    ids = _sample_ids(ids, max_rows)
    sample = known.join(F.broadcast(ids), ["doc_id", "lang"]).groupBy("doc_id", "lang", "place").agg(F.min("text").alias("text"))
    rows = sample.orderBy(F.col("place") % 5 != 0, F.xxhash64("doc_id"), "doc_id").select("lang", "place", _gram_shares(F.col("text")).alias("x")).toPandas()
    languages = sorted(set(rows["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((GRAM_BUCKETS, 1)))
    y = np.array([languages.index(x) for x in rows["lang"]])
    x = [(np.asarray(r["at"], int), np.asarray(r["share"]) * idf[np.asarray(r["at"], int)] * scale) for r in rows["x"]]
    cut = int((rows["place"] % 5 == 0).sum())
    weights = fit_ftrl(x[cut:], y[cut:], len(languages))
    logits = np.array([value @ weights[at] for at, value in x[:cut]]).reshape(cut, len(languages))
    return LanguageModel(languages, weights * idf[:, None] * scale, label_tools.temperature(logits, y[:cut]))
