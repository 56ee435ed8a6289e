"""Quality rules for texts, above all against texts that repeat themselves.

The words of a text are symbols of a suffix array. Neighbours in it share the longest common prefixes, so each
place where a passage begins that occurs elsewhere in the text is known with the passage's full length. The
union of these passages is the repeated part of the text. Texts are sorted many at a time: as every text has
symbols of its own, no passage reaches from one into another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 1 << 20
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


@dataclass(frozen=True)
class Rules:
    """Limits of a text that is kept.

    window is the number of words from which on a repeated passage counts. min_words and max_repeated_percent (of
    all words) are the plain limits; the last two judge the repeated passages by their share of all words' bytes and by
    the words of the longest.
    """

    window: int = 5
    min_words: int = 10
    max_repeated_percent: int = 20
    max_repeated_bytes: float = 0.2
    max_repeat: int = 100


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of all suffixes in order, and for k = 0, 1, ... the ranks of all suffixes by their first 2**k symbols.

    Ranks are equal where these symbols are; a last rank of -1 stands for the end. Each turn sorts only the
    suffixes that the turns before left tied.
    """
    size = len(symbols)
    _, place, count = np.unique(symbols, return_inverse=True, return_counts=True)
    ranks = np.full(size + 1, -1, np.int32)
    ranks[:size] = (np.cumsum(count) - count)[place]
    levels, tied, width = [ranks], np.flatnonzero(count[place] > 1), 1
    while len(tied):
        key = ranks[tied].astype(np.int64) * (size + 1) + ranks[np.minimum(tied + width, size)] + 1
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = ranks[tied]
        new_key, new_rank = np.r_[True, key[1:] != key[:-1]], np.r_[True, old[1:] != old[:-1]]
        at = np.arange(len(tied))
        ranks = ranks.copy()
        ranks[tied] = old + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_rank, at, 0))
        levels.append(ranks)
        starts = np.flatnonzero(new_key)
        sizes = np.diff(np.r_[starts, len(tied)])
        tied, width = tied[np.repeat(sizes > 1, sizes)], 2 * width
    order = np.empty(size, np.int64)
    order[ranks[:size]] = np.arange(size)
    return order, levels


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position the length of the longest run of symbols from it that also begins elsewhere."""
    order, levels = suffix_array(symbols)
    shared = np.zeros(len(symbols) + 1, np.int64)  # with the suffix before, in order
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[near - 1], order[near]
    for k in reversed(range(len(levels) - 1)):
        same = levels[k][a] == levels[k][b]
        a, b = a + (same << k), b + (same << k)
    shared[near] = b - order[near]
    lengths = np.zeros(len(symbols), np.int64)
    lengths[order] = np.maximum(shared[:-1], shared[1:])
    return lengths


def _spans(covered: np.ndarray) -> np.ndarray:
    """Begin and end of each run of true values."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8))).reshape(-1, 2)


def measure_group(texts: list[bytes], window: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For each text its COUNTS (without word_chars), its repeated spans of words, and their share of its bytes."""
    words = [text.split() for text in texts]
    ends = np.cumsum([len(w) for w in words])
    ids: dict[bytes, int] = {}
    symbols = np.fromiter((ids.setdefault(w, len(ids)) for some in words for w in some), np.int64, ends[-1])
    sizes = np.fromiter((len(w) for some in words for w in some), np.int64, ends[-1])
    lengths = repeat_lengths(symbols * len(texts) + np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends])))
    counted = np.where(lengths >= window, lengths, 0)
    place = np.arange(len(symbols))
    covered = np.maximum.accumulate(np.where(counted > 0, place + counted, 0)) > place if len(place) else np.zeros(0, bool)
    table, spans, shares = np.zeros((len(texts), len(COUNTS)), np.int64), [], np.zeros(len(texts))
    for row, (text, begin, end) in enumerate(zip(texts, np.r_[0, ends[:-1]].tolist(), ends.tolist())):
        here = covered[begin:end]
        lines = [line for line in text.split(b"\n") if line.strip()]
        symbol_count = len(text) - len(text.translate(None, SYMBOLS))
        longest = int(counted[begin:end].max(initial=0))
        table[row] = end - begin, 0, symbol_count, len(lines) - len(set(lines)), here.sum(), longest
        spans.append(_spans(here))
        shares[row] = sizes[begin:end][here].sum() / max(sizes[begin:end].sum(), 1)
    return table, spans, shares


def measure(text: Column, window: int = 5) -> Column:
    """Measures of a text as a struct; all are 0 for null and empty texts.

    n_words: runs of characters other than ASCII white space. word_chars: characters in them. n_symbols: how many
    of them are in SYMBOLS. n_dup_lines: lines with a word that equal an earlier line. repeats: [begin, end) of the
    passages, in words, that consist of windows of so many words found twice or more; n_repeat_words: the words in
    them; repeated_share: their share of all words' bytes; longest_repeat: words of the longest repeated passage.
    """

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            tables, spans, shares, group, size = [], [], [], [], 0
            for row, text in enumerate(texts.cast(pa.large_binary())):
                text = text.as_py() or b""
                chars[row] -= len(text) - len(text.translate(None, BLANKS))
                group.append(text)
                size += len(text)
                if size >= GROUP_BYTES or row == len(texts) - 1:
                    for found, parts in zip((tables, spans, shares), measure_group(group, window)):
                        found.extend(parts)
                    group, size = [], 0
            table = np.array(tables, np.int64).reshape(len(texts), len(COUNTS))
            table[:, 1] = chars
            flat = np.concatenate([np.zeros((0, 2), np.int64), *spans])
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["begin", "end"])
            ends = pa.array(np.cumsum([0, *map(len, spans)]), pa.int32())
            columns = [pa.array(column) for column in table.T]
            yield pa.StructArray.from_arrays(
                [*columns, pa.array(np.array(shares, float)), pa.ListArray.from_arrays(ends, pairs)],
                [*COUNTS, "repeated_share", "repeats"],
            )

    counts = ", ".join(f"{name}: bigint" for name in COUNTS)
    kind = f"struct<{counts}, repeated_share: double, repeats: array<struct<begin: bigint, end: bigint>>>"
    return F.arrow_udf(measured, kind)(text)


def judge(docs: DataFrame, rules: Rules = Rules(), column: str = "measures") -> DataFrame:
    """docs, which have a text, with the struct of their measures in the named column (which replaces one of that name).

    Its further fields are base_failed (too few words, or too large a share of them in repeated passages) and kept
    (not base_failed, and the repeated passages within their limits).
    """
    found = docs.withColumn(column, measure(F.col("text"), rules.window))
    m = F.col(column)
    base_failed = (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeated_percent * m["n_words"])
    fair = (m["repeated_share"] <= rules.max_repeated_bytes) & (m["longest_repeat"] <= rules.max_repeat)
    return found.withColumn(column, m.withField("base_failed", base_failed).withField("kept", ~base_failed & fair))
