"""Toxicity scores from a factorization machine over hashed terms.

Single words often decide nothing: an insult is harmless in a quotation, and a group is mentioned in news.
A factorization machine gives every term a weight and a short vector; the inner product of two terms'
vectors is the extra weight of their meeting in one text. Terms are words and word beginnings in lower case.
Beginnings find the inflected forms and compounds of an insult, and count again where a text repeats them.
Terms are kept as 62-bit hashes, so no word list is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import labels as label_tools
from tickwise.llm.text_batches import byte_parts, token_hashes, word_kinds

TERMS = 4096
FACTORS = 8
SCREEN_BITS = 22
STEM_BYTES = 6
#: A word beginning is one term where a text has it, another where it has it twice, and a third at four times.
REPEATS = (1, 2, 4)
#: Texts added to each label's counts, so that rare terms bring little.
SMOOTHING = 10
#: Among some hundred thousand terms, chance alone puts hardly one this many deviations away.
CERTAIN = 5
#: Part of a term's log-odds that its weight starts with; terms of one text overlap, so their sum would be too sure.
START = 0.3


def term_finder(known: np.ndarray | None = None) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the sorted distinct terms of each, as array<long>; empty for null.

    The two lowest bits of a term tell words (0) from word beginnings seen once or more, twice or more and so on.
    With known, a sorted array of terms, only those count and come as their positions in it. A small table
    of hash bits sets most other words aside before they are sorted.
    """
    kinds = word_kinds()
    screen = None
    if known is not None:
        screen = np.zeros(1 << SCREEN_BITS, bool)
        screen[known.view(np.uint64) >> np.uint64(64 - SCREEN_BITS)] = True

    def counted(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((terms, rows))
        rows, terms, counts = rows[order], terms[order], counts[order]
        first = np.ones(len(rows), bool)
        first[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
        at = np.flatnonzero(first)
        return rows[at], terms[at], np.add.reduceat(counts, at) if len(at) else counts

    def terms_of(texts: pa.Array) -> pa.Array:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for part, starts, rows in byte_parts(pc.utf8_lower(texts)):
            for kind, stem in enumerate((None, STEM_BYTES)):
                hashes, piece = token_hashes(part, starts, kinds, stem)
                row = rows[piece]
                if screen is not None:
                    likely = screen[hashes >> np.uint64(64 - SCREEN_BITS)]
                    hashes, row = hashes[likely], row[likely]
                found.append(counted(row, hashes & ~np.uint64(3) | np.uint64(kind), np.ones(len(row), np.int64)))
        row, term, count = counted(*map(np.concatenate, zip(*found)))  # a long text comes in several parts
        again = [(term & np.uint64(3) == 1) & (count >= least) for least in REPEATS[1:]]
        row = np.concatenate([row, *(row[a] for a in again)])
        values = np.concatenate([term, *(term[a] + np.uint64(k) for k, a in enumerate(again, 1))]).view(np.int64)
        if known is not None:
            at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
            hit = known[at] == values if len(known) else np.zeros(len(at), bool)
            row, values = row[hit], at[hit]
        order = np.lexsort((values, row))
        ends = np.cumsum(np.r_[0, np.bincount(row, minlength=len(texts))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order], pa.int64()))

    return terms_of


def hashed_terms(text: Column, known: np.ndarray | None = None) -> Column:
    """The terms of each text as term_finder gives them."""
    terms_of = term_finder(known)

    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield terms_of(texts)

    return F.arrow_udf(terms, "array<bigint>")(text)


@dataclass
class FactorizationMachine:
    """Logit of a set of terms: bias, a weight for each term and an inner product for each pair."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """flat: term positions of all texts in a row; ends: where each text's begin, and the end."""
        def totals(values: np.ndarray) -> np.ndarray:
            sums = np.vstack([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
            return sums[ends[1:]] - sums[ends[:-1]]

        v = self.factors[flat]
        return self.bias + totals(self.weights[flat, None])[:, 0] + 0.5 * (totals(v) ** 2 - totals(v * v)).sum(1)


def fit_machine(
    terms: np.ndarray, odds: np.ndarray, sets: list[np.ndarray], y: np.ndarray, epochs: int = 25, rate: float = 0.05,
    decay: float = 2e-4,
) -> FactorizationMachine:
    """Train with AdaGrad. sets has the positions in terms that each text holds, y its label.

    Weights start as a share of odds, the log-odds of label 1 that each term brings. Without texts of both
    labels, every text gets the share of label 1 (0 without texts).
    """
    random = np.random.default_rng(11)
    share = float(y.mean()) if len(y) else 0.0
    bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    model = FactorizationMachine(terms, bias, START * odds, random.normal(0, 0.01, (len(terms), FACTORS)))
    if not 0 < share < 1:
        return model
    g_bias, g_w, g_v = 1e-6, np.full(len(terms), 1e-6), np.full(model.factors.shape, 1e-6)
    order = np.arange(len(sets))
    for _ in range(epochs):
        random.shuffle(order)
        for i in order:
            x = sets[i]
            v = model.factors[x]
            total = v.sum(0)
            logit = model.bias + model.weights[x].sum() + 0.5 * (total @ total - (v * v).sum())
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[i]
            if abs(error) < 0.01:
                continue
            g_bias += error * error
            model.bias -= rate * error / np.sqrt(g_bias)
            slope = error + decay * model.weights[x]
            g_w[x] += slope * slope
            model.weights[x] -= rate * slope / np.sqrt(g_w[x])
            slope = error * (total - v) + decay * v
            g_v[x] += slope * slope
            model.factors[x] -= 0.5 * rate * slope / np.sqrt(g_v[x])
    return model


def score(text: Column, model: FactorizationMachine) -> Column:
    """Probability that a text is toxic. Null and empty texts have no terms and get the bias alone."""

    terms_of = term_finder(model.terms)

    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = terms_of(texts)
            logits = model.logits(sets.flatten().to_numpy(zero_copy_only=False), sets.offsets.to_numpy())
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return F.arrow_udf(probability, "double")(text)


def telling_terms(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The terms associated with the label, sorted, and the log-odds of label 1 that each brings.

    texts has text and label. A term counts as associated if its share of label 1 lies CERTAIN deviations or more
    from the share in all texts; of more than TERMS such terms, the clearest are taken. Terms are counted on the
    executors; only the chosen ones come back.
    """
    total, toxic = texts.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return np.zeros(0, np.int64), np.zeros(0)
    share = toxic / total
    n, p = F.col("n"), F.col("p")
    odds = F.log((p + SMOOTHING * share) / (toxic + SMOOTHING)) - F.log(
        (n - p + SMOOTHING * (1 - share)) / (total - toxic + SMOOTHING)
    )
    chosen = (
        texts.select(F.explode(hashed_terms(F.col("text"))).alias("term"), "label")
        .groupBy("term").agg(F.count("label").alias("n"), F.sum("label").alias("p"))
        .select("term", odds.alias("odds"), (F.abs(p - n * share) / F.sqrt(n * share * (1 - share))).alias("strength"))
        .where(F.col("strength") >= CERTAIN)
        .orderBy(F.desc("strength"), "term").limit(TERMS).toPandas().sort_values("term")
    )
    return chosen["term"].to_numpy(np.int64), chosen["odds"].to_numpy(float)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> FactorizationMachine:
    """Train on at most max_rows labelled documents outside the hold-out.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1). The sample is checkpointed, as it is read twice.
    """
    sample = label_tools.training_texts(docs, labels, "toxic", max_rows).checkpoint()
    terms, odds = telling_terms(sample)
    found = sample.select(hashed_terms(F.col("text"), terms).alias("terms"), "label", F.xxhash64("text").alias("place"))
    rows = found.orderBy("label", "place").toPandas()  # the same order in every run
    sets = [np.asarray(positions, np.int64) for positions in rows["terms"]]
    return fit_machine(terms, odds, sets, rows["label"].to_numpy(float))
