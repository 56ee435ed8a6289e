"""Repeated and similar lines: one stays, all else is kept."""

import random

import pytest

from tickwise.llm import line_dedup


def prose(source, count):
    return [source.choice("bcdfghklmnprst") + source.choice("aeiou") + str(source.randrange(1000)) for _ in range(count)]


def test_one_line_of_each_group_stays(spark):
    source = random.Random(4)
    lines, docs, kept = [prose(source, 40) for _ in range(30)], [], {}
    for i in range(90):
        words = list(lines[i % 30])
        if i >= 60:
            words[source.randrange(40)] = "changed"
        own = " ".join(prose(source, 12))
        docs.append((i, "\n".join([own, " ".join(words), "", "short"])))
        kept[i] = "\n".join([own, *([" ".join(words)] if i < 30 else []), "", *(["short"] if i == 0 else [])])
    docs += [(200, None), (201, ""), (202, "\n"), (203, "short"), (204, "字" * 3000), (205, "字" * 3000), (-1, "z" * 50_000)]
    kept |= {200: None, 201: "", 202: "\n", 203: "", 204: "字" * 3000, 205: "", -1: "z" * 50_000}
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line_id string")
    found = line_dedup.drop_repeated_lines(df)
    assert found.columns == df.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == kept


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b\nc"), (1, "a b\nc"), (1, "c\nd"), (None, "d")], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect()), key=str)
    assert len(found) == 4 and [t for _, t in found].count("a b\nc") in (0, 2)
    assert {line for _, t in found for line in t.split("\n")} - {""} == {"a b", "c", "d"}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_that_differ_late_in_a_long_word_stay(spark):
    """The addresses and the long clauses are made up for the test."""
    clause = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    texts = ["The report is at https://www.a.org/x", "The report is at https://www.b.org/y", f"一 二 三 {clause}", f"一 二 三 {clause[:12]}{clause[:11:-1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == texts


def _shingles(line):
    return {line[i : i + line_dedup.WIDTH] for i in range(max(len(line) - line_dedup.WIDTH, 0) + 1)}


@pytest.mark.parametrize("reach, chunk", [(7, 512), (2, 512), (2, 40)])
def test_nearly_every_similar_pair_is_connected(spark, monkeypatch, reach, chunk):
    """Groups of similar lines that all share a phrase, and short lines with one more letter or word."""
    monkeypatch.setattr(line_dedup, "REACH", reach)
    monkeypatch.setattr(line_dedup, "CHUNK", chunk)
    source, texts = random.Random(8), []
    phrase = prose(source, 14)
    for _ in range(60):
        own, short = phrase + prose(source, 24), " ".join(prose(source, 9))
        for _ in range(4):
            words = list(own)
            words[source.randrange(14, 38)] = prose(source, 1)[0]
            texts.append(" ".join(words))
        texts += [short, short + "s", short + " A"]
    source.shuffle(texts)
    lines = line_dedup.distinct_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = {r["line_id"]: _shingles(r["line"]) for r in lines.collect()}
    similar = {(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and len(x & y) >= 0.8 * len(x | y)}
    edges = {tuple(r) for r in line_dedup.similar_lines(lines, 0.8).collect()}
    assert edges <= similar
    roots = {i: i for i in sets}
    for a, b in edges:
        a, b = roots[a], roots[b]
        roots.update({k: a for k, v in roots.items() if v == b})
    connected = sum(roots[a] == roots[b] for a, b in similar)
    assert len(similar) > 250 and connected >= 0.97 * len(similar)


def test_lines_of_a_large_band_are_all_linked_to_their_like(spark, monkeypatch):
    """Many lines share a long phrase; a few pairs among them are similar, with others between them in any order."""
    monkeypatch.setattr(line_dedup, "REACH", 1)
    monkeypatch.setattr(line_dedup, "CHUNK", 4)
    source, texts = random.Random(5), []
    phrase = " ".join(prose(source, 30))
    for _ in range(80):
        own = prose(source, 20)
        texts += [" ".join([phrase, *own]), " ".join([phrase, *own[:-3], *prose(source, 3)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = line_dedup.distinct_lines(docs)
    sets = {r["line_id"]: _shingles(r["line"]) for r in lines.collect()}
    similar = {(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and len(x & y) >= 0.8 * len(x | y)}
    assert len(similar) >= 70 and {tuple(r) for r in line_dedup.similar_lines(lines, 0.8).collect()} == similar


def test_rows_of_bands_hold_numbers_only(spark):
    """Similar lines meet in dozens of bands, so whatever a row of a band holds is stored dozens of times a line."""
    source = random.Random(6)
    line = prose(source, 40)
    texts = [" ".join([*line[:i], "changed", *line[i + 1 :]]) for i in range(0, 36, 6)]
    members = line_dedup._members(line_dedup.distinct_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert members.count() > 10 * len(texts)
    assert {kind for _, kind in members.dtypes} <= {"bigint", "int"}


def test_a_line_has_no_more_bands_than_hashes_in_its_signature(spark):
    """Every band of every line is a row to shuffle."""
    line = prose(random.Random(7), 60)
    docs = spark.createDataFrame([(i, " ".join([*line, str(i)])) for i in range(5)], "doc_id long, text string")
    counts = [r["count"] for r in line_dedup._members(line_dedup.distinct_lines(docs)).groupBy("line_id").count().collect()]
    assert len(counts) == 5 and max(counts) < line_dedup.SIGNATURE


def test_columns_of_any_name_survive(spark):
    names = ["_id", "_key", "key", "gone", "lines", "row", "place", "at", "hash"]
    docs = spark.createDataFrame([(1, "a\nb", *names), (2, "b", *names)], ["doc_id", "text", *names])
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [(1, "a\nb", *names), (2, "", *names)]
