"""Repetition rules, phrase mining and hard negatives against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwise.llm import collocations, hard_negatives, repetition


def _longest_elsewhere(symbols: list[int]) -> list[int]:
    def shared(i: int, j: int) -> int:
        k = 0
        while max(i, j) + k < len(symbols) and symbols[i + k] == symbols[j + k]:
            k += 1
        return k

    return [max((shared(i, j) for j in range(len(symbols)) if j != i), default=0) for i in range(len(symbols))]


def test_repeats_match_comparing_all_positions():
    source = random.Random(3)
    for kinds in (1, 2, 3, 9) * 25:
        symbols = [source.randrange(kinds) for _ in range(source.randrange(40))]
        assert repetition.repeat_lengths(np.array(symbols, np.int64)).tolist() == _longest_elsewhere(symbols)


def _plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h i j", "a b c d e a b c d e f g h i j k l m",
    "spam " * 3000, "x\x0by\x0cz\r\nx\x1cy é ü\n\nx\x0by\x0cz\r\n# * <b> 100%", " ".join(map(str, range(30000))),
    "first line here\nsecond line here\nfirst line here\n" * 2,
]


def test_rules_measure_texts_as_plain_python_does(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS + TEXTS[:4])], "doc_id long, text string, measures string")
    rows = repetition.judge(docs).select("text", "measures.*").collect()
    assert len(rows) == len(TEXTS) + 4
    for row in rows:
        found = [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]
        assert tuple(found) == _plain_measures(row["text"])
        assert not (row["kept"] and row["base_failed"])
        assert sum(r["end"] - r["begin"] for r in row["repeats"]) == row["n_repeat_words"]
    assert repetition.judge(docs.limit(0)).count() == 0


def test_long_repeats_fail_even_where_they_are_a_small_share(spark):
    passage = " ".join(f"w{i}" for i in range(150))
    prose = " ".join(f"p{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, f"{passage} {prose} {passage}"), (2, prose)], "doc_id long, text string")
    kept = {r["doc_id"]: (r["m"]["kept"], r["m"]["longest_repeat"]) for r in repetition.judge(docs, column="m").collect()}
    assert kept == {1: (False, 150), 2: (True, 0)}


def _plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * count[p[i : i + k]]
        }
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), a, count[p[:k]], count[p[k:]], score))
        out += [(lang, i, p.decode(), a, l, r, totals[lang], s) for i, (_, _, p, a, l, r, s) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sampled", [1, 4, 10_000])
def test_collocations_are_exact_whatever_the_sample_proposes(spark, sampled):
    """With the largest divisor the sample is empty, so that every phrase has to come in by the border."""
    source = random.Random(8)
    words = ["New", "york", "city", "hall", "the", "a", "é", "𝔘", "\x1codd"]
    texts = [" ".join(source.choices(words, [3, 3, 3, 2, 9, 9, 2, 1, 1], k=60)) + source.choice([".", ",\tNEW york\x0bcity hall"]) for _ in range(60)]
    rows = [(i, t, source.choice(["en", "en", None, "fr"])) for i, t in enumerate([*texts, *texts[:9], None, "", " .\n"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("phrase", F.lit("own"))
    found = collocations.collocations(docs, least=12, top=25, sampled=sampled)
    assert sorted(map(tuple, found.collect())) == _plain_collocations([(r[2], r[1]) for r in rows], 12, 25)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counted_phrases_are_summed_and_take_few_bytes_to_shuffle():
    """Nearly every task has each frequent phrase, so what a phrase takes is stored once a task."""
    phrases = [b"", *(b"words that keep %d" % i for i in range(5000))]
    tables = [
        pa.table({"bucket": pa.array([i % 2 for i in range(5001)], pa.int32()), "lang": [lang] * 5001, "phrase": pa.array(phrases, pa.binary()), "n": range(5001)})
        for lang in ("en", "d\ne", "en")
    ]
    packed = collocations._packed_phrases(tables)
    found = [r for row in packed.to_pylist() for r in collocations._unpacked_phrases(*row.values()).to_pylist()]
    expected = {(i % 2, lang, phrase): i * times for lang, times in (("en", 2), ("d\ne", 1)) for i, phrase in enumerate(phrases)}
    assert len(found) == len(expected) and {(r["bucket"], r["lang"], r["phrase"]): r["n"] for r in found} == expected
    assert packed.num_rows == 2 and packed.nbytes < 8 * len(expected)


@pytest.mark.parametrize("largest,width", [(1, 0), (5, 3), (256, 64), (10**6, 200), (2**30, 7)])
def test_products_by_residues_are_exact(largest, width):
    source = np.random.default_rng(2)
    a, b = (source.integers(-largest, largest + 1, (n, width)) for n in (7, 11))
    expected = [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]
    assert hard_negatives.exact_products(a, b).tolist() == expected


def test_hard_negatives_match_sorting_all_scores(spark):
    source = np.random.default_rng(4)
    rows = [(i, source.integers(-4, 9, 5).tolist(), int(source.integers(3)), "own") for i in range(150)]
    rows += [(200, None, 1, ""), (201, [1, 2, 3, 4, 5], None, ""), (None, [1, 2, 3, 4, 5], 1, ""), (202, [7], 2, ""), (203, [], 2, ""), rows[10]]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int, rank string").repartition(5)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    known = [r[:3] for r in rows if None not in r[:3]]
    expected = []
    for at, (anchor, vector, label) in enumerate(known):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for k, (i, v, l) in enumerate(known) if k != at)
        for level, positive, _ in [s for s in scored if s[2] == label][:3]:
            fit = [(-s, i) for s, i, l in scored if l != label and 30 * -level <= 100 * -s <= 90 * -level][:4]
            expected += [(anchor, positive, rank, i, -level, s) for rank, (s, i) in enumerate(fit, 1)]
    assert expected and sorted(map(tuple, mined.collect())) == sorted(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
