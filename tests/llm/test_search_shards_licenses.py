"""Vector search against brute force, shard tables, and license notices."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import license_scan, sharding, vector_search


def best_by_hand(rows, k):
    out = []
    for at, (query_id, q) in enumerate(rows):
        if query_id % 20 == 0:
            width = max(len(v) for _, v in rows)
            pad = lambda v: np.pad(np.array(v, np.int64), (0, width - len(v)))
            scored = sorted((-int(pad(q) @ pad(v)), i) for n, (i, v) in enumerate(rows) if n != at)[:k]
            out += [(query_id, r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 60, 10**8])
def test_top_products_equal_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    source = random.Random(spread)
    rows = [(i, [source.randrange(-spread, spread + 1) for _ in range(16 if i % 7 else 12)]) for i in range(300)]
    rows += [rows[40], rows[40], (40, [1] * 16), (60, [0] * 16), rows[3]]
    df = spark.createDataFrame([*rows, (None, [1]), (900, None)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(df.where("vec_id % 20 = 0"), df, 20)
    assert sorted(tuple(r) for r in found.collect()) == best_by_hand(rows, 20)


def test_rows_stored_twice_count_twice(spark):
    source = random.Random(5)
    rows = [(i, [source.randrange(-9, 10) for _ in range(8)]) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(2, "vec_id").checkpoint()
    twice = once.union(once)
    found = vector_search.top_inner_products(twice.where("vec_id % 20 = 0"), twice, 6)
    assert sorted(tuple(r) for r in found.collect()) == best_by_hand(rows + rows, 6)


def test_few_rows_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.51]), (1, [1.0, 0.0]), (20, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [inf, 0.0]), (5, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    assert [r[0] for r in df.orderBy("vec_id").select("vector").where("vector is not null").collect()] == [[32, -33], [64, 0], [-64, 0]]
    found = vector_search.top_inner_products(df.where("vec_id % 20 = 0"), df)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2048), (0, 2, 5, -2048)]
    assert vector_search.top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_shard_table_is_even_and_stable():
    names = [f"s{i}" for i in range(40)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    assert np.ptp(np.bincount(before)) <= 1
    assert (before[before != 39] != after[before != 39]).mean() < 0.05
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_every_row_gets_one_shard(spark, tmp_path):
    docs = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("old").alias("shard"))
    placed = sharding.assign_shards(docs, sharding.placement_key(F.col("doc_id"), F.col("text")), ["a", "b", "c", "d"])
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert set(counts) == {"a", "b", "c", "d"} and sum(counts.values()) == 20_000 and max(counts.values()) < 5_400
    sharding.write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 4


def test_license_notices(spark):
    texts = [
        "Some prose.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 2.", "He lost his driving license in the rain.",
        None, "", "word " * 3000 + "Released under the MIT License. " + "word " * 3000, "This work is licensed under the GNU General Public License, version 3.",
        "Released under the permissive MIT License.",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    found = {r["doc_id"]: r for r in license_scan.find_licenses(docs).collect()}
    assert {i: r["license"] for i, r in found.items()} == {
        0: "MIT", 1: "Apache-2.0", 2: "CC-BY-NC-4.0", 3: "GPL-2.0", 7: "MIT", 8: "GPL-3.0", 9: "MIT",
    }
    assert found[0]["line"] == 1 and found[9]["added"] == ["permissive"]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_wrapped_notices(mark):
    matcher = license_scan.LicenseMatcher(license_scan.TEMPLATES)
    for name, notice in WRAPPED.items():
        text = "\n".join(mark + line for line in ["A tool for trees.", "", *notice.split("\n"), "", "More on trees."])
        assert [n.license for n in matcher.notices(text, 0.85)] == [name]
    text = "\n".join(mark + line for notice in WRAPPED.values() for line in [*notice.split("\n"), ""])
    assert [n.license for n in matcher.notices(text, 0.85)] == list(WRAPPED)


def test_every_notice_of_a_block_is_found():
    matcher = license_scan.LicenseMatcher(license_scan.TEMPLATES)

    def names(text):
        return [n.license for n in matcher.notices(text, 0.85)]

    assert names("Licensed under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert names("Released under the MIT License. Licensed under CC BY 4.0.") == ["MIT", "CC-BY-4.0"]
    assert names("Released under the MIT License. " * 500) == ["MIT"] * 500
    assert names("A license is needed to drive. The MIT has a copyright office.") == []


def test_repeated_rows_and_null_ids_keep_their_notices(spark):
    docs = spark.createDataFrame([(None, "\nLicensed under CC BY 4.0."), (1, "Licensed under CC BY 4.0."), (1, "Licensed under CC BY 4.0.")], "doc_id long, text string")
    found = license_scan.find_licenses(docs).select("doc_id", "line", "license").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, "CC-BY-4.0"), (1, 0, "CC-BY-4.0"), (None, 1, "CC-BY-4.0")]
