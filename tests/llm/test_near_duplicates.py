"""Components, fingerprints and groups of near-duplicates against brute force."""

import random

import numpy as np
import xxhash

from tickwise.llm import simhash_dedup as dedup
from tickwise.llm.components import connected_components


def roots_by_hand(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_random_graphs(spark):
    source = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 80)]
    edges += [(source.randrange(2000, 2200), source.randrange(2000, 2200)) for _ in range(90)]
    edges = [(a, b) for a, b in edges if a != b]
    found = connected_components(spark.createDataFrame([*edges, (5, 5), (None, 7)], "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == roots_by_hand(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def fingerprint_by_hand(text, words=4):
    parts = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + words]) for i in range(max(len(parts) - words + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_matrix_counts_bits_exactly():
    source = random.Random(5)
    values = [source.getrandbits(64) for _ in range(70)]
    values += [v ^ sum(1 << b for b in source.sample(range(64), n)) for v in values for n in (1, 4, 5)]
    for radius in (1, 3, 4, 7):
        near = dedup.near_matrix(np.array(values, np.uint64), radius)
        expected = [[(a ^ b).bit_count() <= radius for b in values] for a in values]
        assert (near == np.array(expected)).all()


def groups_by_hand(rows):
    prints = {fingerprint_by_hand(t) for _, t in rows}
    edges = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4]
    root = roots_by_hand(edges)
    least = {}
    for doc_id, text in rows:
        r = root[fingerprint_by_hand(text)]
        least[r] = min(x for x in (least.get(r), doc_id) if x is not None)
    return sorted((d, fingerprint_by_hand(t), least[root[fingerprint_by_hand(t)]]) for d, t in rows)


def varied_rows():
    source = random.Random(9)
    base = [[source.choice("abcdefghij") * source.randrange(1, 4) + str(source.randrange(50)) for _ in range(120)] for _ in range(6)]
    texts = [None, "", " \n\t", "one two", "ONE  two", "é É", "one two"]
    for words in base:
        for _ in range(25):
            changed = list(words)
            changed[source.randrange(len(words))] = "new"
            texts.append(" ".join(changed))
        texts += [" ".join(words)] * 5
    return [(1000 - i, t) for i, t in enumerate(texts)] + [(1000, None), (500, "one two")]


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = varied_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    for block in (dedup.BLOCK, 8):  # small blocks split every group into chunks
        monkeypatch.setattr(dedup, "BLOCK", block)
        found = dedup.near_duplicates(docs).collect()
        assert sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found) == groups_by_hand(rows)


def test_one_of_each_group_stays(spark):
    rows = varied_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    kept = dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in groups_by_hand(rows)})
    assert dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    source = random.Random(12)
    texts = [" ".join(str(source.randrange(10**6)) for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[4]), (9, texts[5])]
    kept = dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "x", 1, "y"), (2, "a b c d e", "x", 2, "y")], "doc_id long, text string, _id string, key int, text_key string")
    assert [tuple(r) for r in dedup.keep_one_of_each(docs).collect()] == [(1, "a b c d e", "x", 1, "y")]
