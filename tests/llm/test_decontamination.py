"""Benchmark passages in documents against a direct search for every window."""

import random
import re

from tickwise.llm import decontamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(docs, items):
    out = []
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            span = min(10, len(wanted))
            if not span or item_id is None:
                continue
            windows = {tuple(wanted[i : i + span]) for i in range(len(wanted) - span + 1)}
            for i in range(len(have) - span + 1):
                if tuple(have[i : i + span]) in windows:
                    hit |= set(range(i, i + span))
                    found.add(str(item_id))
        out.append((doc_id, len(have), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_hits_equal_direct_search(spark):
    source = random.Random(2)
    make = lambda n: " ".join(source.choice(["ab", "Cd", "e", "É", "é", "x9", "lo"]) + str(source.randrange(9)) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([40, 25, 10, 11, 9, 7, 5, 4, 2, 1, 30])] + [(90, None), (91, "..."), (None, make(12)), (0, make(15))]
    items.append((92, items[0][1]))
    docs = [(0, None), (1, ""), (2, "?!"), (None, items[0][1]), (3, make(3))]
    for i in range(60):
        passage = words(source.choice(items)[1])
        start = source.randrange(max(len(passage) - 5, 1))
        cut = " -- ".join(passage[start : start + source.randrange(8, 14)]).upper().replace("É", "é")
        docs.append((10 + i % 50, f"{make(source.randrange(30))} {cut} {make(source.randrange(30))}"))
    docs += [docs[-1], docs[-1], (7, make(4000))]
    docs_df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, words int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs_df, items_df).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found), key=str) == by_hand(docs, items)
    clean = decontamination.drop_contaminated(docs_df, items_df)
    assert clean.columns == docs_df.columns
    assert sorted((r["doc_id"] for r in clean.collect()), key=str) == sorted((d for d, _, n, _ in by_hand(docs, items) if not n), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in decontamination.contamination(docs, items).collect()] == [(3, 0, [])]
    assert decontamination.contamination(docs.limit(0), items).count() == 0


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(1, "one two three", "x", 1), (2, "four", "x", 2)], "doc_id long, text string, _id string, _key int")
    items = spark.createDataFrame([("i", "two three")], "item_id string, text string")
    assert [tuple(r) for r in decontamination.drop_contaminated(docs, items).collect()] == [(2, "four", "x", 2)]
