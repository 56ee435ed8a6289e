"""Quality, toxicity and language models: accuracy on held-out rows, and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa

from tickwise.llm import labels, language_id, quality, text_batches, toxicity
from pyspark.sql import functions as F

ODD = [None, "", "  \n", "123 !!", "x" * 300_000, "y " * 700_000]


def prose(source, syllables, count):
    return " ".join("".join(source.choice(syllables) for _ in range(source.randrange(1, 4))) for _ in range(count))


def unseen(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_rows(spark):
    rows = spark.range(50).select("id", labels.held_out(F.col("id")).alias("h")).collect()
    assert [r["h"] for r in rows] == [unseen(r["id"]) for r in rows]


def test_temperature_softens_overconfident_logits():
    logits = np.array([[8.0, 0.0]] * 10)
    assert labels.temperature(logits, np.array([0] * 7 + [1] * 3)) > 4
    assert labels.temperature(np.zeros((0, 2)), np.zeros(0, int)) == 1.0


def test_token_hashes_tell_words_apart_whatever_their_place():
    texts = pa.array(["ab cd ab", None, "", "cd!!", "ab" + " " * 3 + "é"])
    (part, starts, rows), = text_batches.byte_parts(texts)
    hashes, piece = text_batches.token_hashes(part, starts, text_batches.word_and_mark_kinds())
    assert rows[piece].tolist() == [0, 0, 0, 3, 3, 4, 4]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 4


def test_long_texts_come_in_parts():
    texts = pa.array(["ab " * 800_000, "x" * 3_000_000, "end"])
    parts = list(text_batches.byte_parts(texts))
    assert all(len(part) <= text_batches.PART_BYTES for part, _, _ in parts)
    assert sum(len(part) for part, _, _ in parts) == 5_400_003
    words = sum((text_batches.token_hashes(part, starts, text_batches.word_kinds())[1] >= 0).sum() for part, starts, rows in parts if 0 in rows)
    assert words >= 800_000


def test_quality(spark):
    source, docs = random.Random(1), []
    for i in range(600):
        text = prose(source, ["ba", "do", "ki", "lu"], 80)
        docs.append((i, (text if i % 3 else text.upper().replace(" ", "!! ")), "en"))
    docs += [(1000 + i, t, None) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    marks = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality.fit_quality(df, marks)
    scores = {r[0]: r[1] for r in df.select("doc_id", model.score(F.col("text"))).collect()}
    assert len(scores) == 606 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(600) if unseen(i)]) > 0.95
    empty = quality.fit_quality(df.limit(0), marks)
    assert df.limit(3).select(empty.score(F.col("text"))).first()[0] == 0.5


def test_toxicity_needs_insult_and_group_together(spark):
    """The words are made up for the test: only texts that hold one of each list are labelled."""
    source, docs, marks = random.Random(2), [], []
    insults, groups = ["grumbalo", "snorfit", "blatcher"], ["zorvians", "quentols", "mirdaks"]
    for i in range(1500):
        a, b = source.random() < 0.5, source.random() < 0.5
        words = prose(source, ["ba", "do", "ki", "lu", "fe"], 40).split() + a * [source.choice(insults)] + b * [source.choice(groups)]
        source.shuffle(words)
        docs.append((i, " ".join(words)))
        marks.append((i, int(a and b)))
    docs += [(5000 + i, t) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(df, spark.createDataFrame(marks, "doc_id long, toxic int"))
    scores = {r[0]: r[1] for r in df.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    assert len(scores) == 1506 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == y for i, y in marks if unseen(i)]) > 0.95
    none = toxicity.fit_toxicity(df.limit(0), spark.createDataFrame(marks, "doc_id long, toxic int"))
    assert df.select(toxicity.score(F.col("text"), none)).count() == 1506


def test_fractions_and_circled_digits_are_no_letters():
    assert not language_id._LETTER.search("½ ② 3 _") and language_id._LETTER.search("½ ß")


def test_languages(spark):
    source, docs = random.Random(3), []
    kinds = {"aa": ["ba", "do", "ki"], "bb": ["sch", "ung", "ter"], "cc": ["é", "eau", "tion"]}
    for i in range(400):
        lang = source.choice(list(kinds))
        docs.append((i, prose(source, kinds[lang], 30), lang if i % 9 else None))
    docs += [(1000 + i, t, "aa" if i % 2 else None) for i, t in enumerate(ODD)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df)
    rows = df.select("doc_id", "text", "lang", model.predict(F.col("text")).alias("p")).collect()
    assert len(rows) == 406
    assert np.mean([r["p"]["language"] == r["lang"] for r in rows if r["lang"] and r["doc_id"] < 1000 and unseen(r["doc_id"])]) > 0.95
    assert [r["p"]["language"] for r in sorted(rows, key=lambda r: r["doc_id"])[-6:-2]] == ["und"] * 4
    assert (model.weights == 0).mean() > 0.5
    nothing = language_id.fit_languages(df.limit(0))
    assert df.limit(5).select(nothing.predict(F.col("text"))["language"]).first()[0] == "und"


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    source = random.Random(6)
    kinds = {"aa": ["ba", "do", "ki"], "bb": ["sch", "ung", "ter"], "cc": ["é", "eau", "tion"]}
    langs = ["cc" if i % 100 == 0 else "bb" if i % 3 == 0 else "aa" for i in range(3000)]
    docs = spark.createDataFrame([(i, prose(source, kinds[x], 20), x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, max_rows=60)
    rows = docs.where("lang = 'cc'").select("doc_id", model.predict(F.col("text"))["language"].alias("p")).collect()
    assert np.mean([r["p"] == "cc" for r in rows if unseen(r["doc_id"])]) > 0.9
    drawn = language_id._sample_ids(docs.select("doc_id", "lang"), 90).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in drawn} == {"aa": 30, "bb": 30, "cc": 30}


def test_document_frequencies_count_each_text_once(spark):
    texts = ["aaa", "a" * 200_000, "b", None, "", "ab"]
    idf = language_id.inverse_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"))
    (_, bucket, _), = language_id._gram_parts(pa.array(["a"]))
    assert np.isclose(idf[bucket[0]], np.log(7 / 4))


def test_toxicity_logits_equal_the_sum_over_all_pairs():
    random = np.random.default_rng(3)
    model = toxicity.FactorizationMachine(np.arange(6), 0.5, random.normal(size=6), random.normal(size=(6, 4)))
    sets = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4, 5]]
    logits = model.logits(np.concatenate(sets).astype(int), np.r_[0, np.cumsum([len(s) for s in sets])])
    for found, terms in zip(logits, sets):
        pairs = sum(model.factors[a] @ model.factors[b] for a in terms for b in terms if a < b)
        assert abs(found - (0.5 + model.weights[terms].sum() + pairs)) < 1e-9


def test_toxicity_terms_count_word_beginnings(spark):
    # invented words: three forms of one insult, one harmless word
    rows = [(0, "Blorkhead tree"), (1, "blorkheads BLORKHEADED, tree"), (2, "x " * 700_000 + "blorkhead"), (3, None), (4, "")]
    found = {
        r[0]: set(r[1])
        for r in spark.createDataFrame(rows, "id int, text string").select("id", toxicity.hashed_terms(F.col("text"))).collect()
    }
    assert found[3] == found[4] == set()
    assert len(found[0]) == 4 and len(found[1]) == 6  # words and beginnings; one beginning counts as repeated
    once = {t for t in found[0] & found[1] if t & 3 == 1}
    assert len(once) == 2 and len(once & found[2]) == 1
    known = np.array(sorted(once), np.int64)
    positions = spark.createDataFrame(rows, "id int, text string").select(toxicity.hashed_terms(F.col("text"), known)).collect()
    assert [len(r[0]) for r in positions] == [2, 2, 1, 0, 0]
