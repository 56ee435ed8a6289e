"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint bit is the majority of that bit over the hashes of all word shingles. Two fingerprints that
differ in at most `radius` bits agree in at least `shared` of `radius + shared` bit ranges, so only
fingerprints that agree in such ranges are compared. The comparison is bit-sliced: a block of fingerprints
is stored as 64 bit planes, and the distances to many fingerprints are counted at once with bitwise
carries, until all of a row are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.joins import packed, sized, text_key

HASH_SEED = 42
BLOCK = 1024


def fingerprint_of(text: str, words: int) -> int:
    """Majority bits over the 64-bit hashes of the text's word shingles, as a signed integer; 0 without words."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """Fingerprint of each text as a long. Case of A to Z and white space don't count; null counts as empty."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", words) for t in texts], pa.int64())

    return F.arrow_udf(fingerprints, "bigint")(text)


def near_matrix(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Which of the fingerprints (unsigned 64-bit) are within radius bits of each other, as a square of booleans."""
    size = len(fingerprints)
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.pad(bits, ((0, -size % 64), (0, 0))), axis=0, bitorder="little").T.copy().view(np.uint64)
    flips = np.where(bits, ~np.uint64(0), np.uint64(0))
    near = np.zeros((size, size), bool)
    rows = np.arange(size)
    # The counters start so high that the last one overflows at radius + 1 differences.
    width = radius.bit_length()
    start = (1 << width) - radius - 1
    counters = [np.full((size, planes.shape[1]), ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(width)]
    # A row's own bit and the padding count as far, or no row could ever be closed.
    far = np.packbits(np.pad(np.eye(size, dtype=bool), ((0, 0), (0, -size % 64)), constant_values=True), axis=1, bitorder="little").view(np.uint64)
    for bit in range(64):
        carry = planes[bit] ^ flips[rows, bit, None]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        far |= carry
        if bit % 8 == 7:
            open_rows = (far != ~np.uint64(0)).any(axis=1)
            if not open_rows.all():
                rows, far, counters = rows[open_rows], far[open_rows], [c[open_rows] for c in counters]
    near[rows] = np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little")[:, :size]
    np.fill_diagonal(near, True)
    return near


def forest(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    labels = np.arange(len(near))
    while True:
        least = np.where(near, labels, len(near)).min(axis=1, initial=len(near))
        least = np.minimum(labels, least)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _links(radius: int):
    """Edges that connect the close fingerprints of each block of rows sorted by key, at most one a row."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(values: np.ndarray) -> pa.RecordBatch:
            values = np.unique(values)
            root = values[forest(near_matrix(values.view(np.uint64), radius))]
            apart = root != values
            return pa.record_batch([pa.array(values[apart]), pa.array(root[apart])], ["a", "b"])

        keys, values = np.zeros((2, 0), np.int64)
        for batch in batches:
            keys = np.r_[keys, batch["key"].to_numpy(zero_copy_only=False)]
            values = np.r_[values, batch["fingerprint"].to_numpy(zero_copy_only=False)]
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            while len(cuts) and len(keys) > BLOCK:  # whole keys, about a block of them at a time
                at = max(int(np.searchsorted(cuts, BLOCK, side="right")) - 1, 0)
                yield edges(values[: cuts[at]])
                keys, values, cuts = keys[cuts[at] :], values[cuts[at] :], cuts[at + 1 :] - cuts[at]
        if len(values):
            yield edges(values)

    return link


def close_fingerprints(fingerprints: DataFrame, radius: int = 4, shared: int = 2) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within radius bits of each other, directly or over others.

    fingerprints has distinct longs in the column fingerprint. A larger `shared` makes more and smaller groups
    to compare: 2 suits up to some hundred million fingerprints, 3 more. Groups beyond half a block are split
    into chunks and every two chunks are compared in a task of their own.
    """
    parts = np.array_split(np.arange(64), radius + shared)
    keys = []
    for number, chosen in enumerate(combinations(parts, shared)):
        mask = int(sum(1 << int(b) for part in chosen for b in part))
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    met = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / (BLOCK * 0.4)).cast("int")
    pairs = (
        keyed.join(met, "key")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fingerprint")
    )
    return pairs.repartition("key").sortWithinPartitions("key").mapInArrow(_links(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint, root, component_id) for every row of docs, which has doc_id and text.

    root is the smallest fingerprint that links connect with the row's own, and tells components apart.
    component_id is the smallest doc_id among their documents; null ids count only if a component has no
    other, and components that share an id may share it. Null, empty and blank texts have fingerprint 0.
    """
    marked = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), simhash(F.col("text"), words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(close_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "root").select("fingerprint", "root", "component_id").checkpoint()
    return marked.join(sized(named), "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each component, the one of smallest id (then text key) stays.

    A row that repeats id and text of the kept one goes as well. Columns are those of docs.
    """
    groups = near_duplicates(docs, words, radius)
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*").checkpoint()
    marked = packed(docs).withColumns({"id": F.col("row.doc_id"), "key": text_key(F.col("row.text"))})
    found = marked.join(sized(kept), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_semi")
    return found.dropDuplicates(["id", "key"]).select("row.*")
