"""Byte-pair encoding against the tiktoken library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tickwise.llm import bpe, jobs


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as file:
        return bpe.parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    source = random.Random(1)
    kinds = [(32, 127), (0x80, 0x250), (0x370, 0x3000), (0x1F300, 0x1F600), (9, 14), (97, 100), (28, 33)]
    return ["".join(chr(source.randrange(*source.choice(kinds))) for _ in range(source.randrange(80))) for _ in range(count)]


def test_codec_equals_the_library(ranks, library):
    codec = bpe.BytePairCodec(ranks)
    texts = [*random_texts(1500), "", " ", "a" * 5000 + "ab" * 3000, "don't  we'll\n\n  x", "<|endoftext|>", "ééé́ \x1c\x85"]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), "<i4").tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_memo_stays_bounded(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 7)
    codec = bpe.BytePairCodec(ranks)
    text = " ".join(random_texts(40))
    assert np.frombuffer(codec.encode(text), "<i4").tolist() == library.encode_ordinary(text)
    assert max(len(codec.packed), len(codec.compatible), len(codec.halves)) <= 8


def test_column_functions(spark, library):
    texts = [None, "", "Hello wörld", "Hello wörld", "x " * 20_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    tokenizer = jobs.default_tokenizer(spark)
    rows = bpe.tokenize(docs, tokenizer).withColumn("back", tokenizer.decode(F.col("token_ids"))).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["back"]) for r in rows] == [(t or "").encode() for t in texts]
    assert bpe.tokenize(docs.limit(0), tokenizer).count() == 0
    both = docs.orderBy("doc_id").select(tokenizer.round_trip(F.col("text")).alias("both")).select("both.*").collect()
    assert [(r["ids"], r["decoded"]) for r in both] == [(r["token_ids"], r["back"]) for r in rows]


def test_packed_ids(spark, library):
    texts = [None, "", "Hello wörld", *random_texts(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    tokenizer = jobs.default_tokenizer(spark)
    packed = docs.select("doc_id", tokenizer.encode(F.col("text"), packed=True).alias("ids"))
    rows = packed.withColumn("back", tokenizer.decode(F.col("ids"))).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["back"]) for r in rows] == [(t or "").encode() for t in texts]
