"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a true match.

All scores are exact integer inner products. They come from a residue number system: the components are taken
modulo several small primes, these matrices are multiplied in single precision, which is fast and exact for such
small numbers, and the Chinese remainder theorem gives back the signed score. Anchors meet the table in blocks
twice: first for the positives, then for the negatives within the window that each positive's score sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
ANCHOR_BLOCK = 512
TERMS = 64  # so many products of residues below 512 add up to less than 2**24, exact in single precision
PRIMES = [p for p in range(1023, 500, -2) if all(p % q for q in range(3, 32, 2))]


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime // 2) to prime // 2."""
    return (values + prime // 2) % prime - prime // 2


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T for long matrices of as many columns; products must stay below 2**63."""
    most = [np.abs(m).max(axis=0, initial=0).tolist() for m in (left, right)]
    bound = sum(a * b for a, b in zip(*most))
    if bound >= 1 << 63:
        raise OverflowError("inner products may exceed 63 bits")
    value, weight = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if weight > 2 * bound:
            break
        a, b = (_balanced(m, prime).astype(np.float32) for m in (left, right))
        rest = np.zeros(value.shape, np.int32)
        for at in range(0, a.shape[1], TERMS):
            rest = (rest + (a[:, at : at + TERMS] @ b[:, at : at + TERMS].T).astype(np.int32)) % prime
        # The digit of this prime makes the value right modulo all primes so far; balanced digits give its sign.
        digit = _balanced((rest - value % prime) % prime * pow(weight, -1, prime), prime)
        value += digit * np.uint64(weight).astype(np.int64)
        weight *= prime
    return value


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """The rows packed into tables of at most so many rows, each serialised in one value of the named column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema) as writer:
                for batch in held:
                    writer.write_batch(batch)
            return pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])

        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == size:
                    yield block()
                    held = []
        if held:
            yield block()

    return rows.mapInArrow(pack, f"{name} binary")


def _opened(block: pa.Scalar) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The columns of a block in order of vec_id, and its vectors as a matrix; missing components are 0."""
    table = pa.ipc.open_stream(block.as_buffer()).read_all().sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return {name: table[name].to_numpy() for name in table.column_names if name != "vector"}, matrix


def _against(anchors: DataFrame, rows: DataFrame, choose, schema: str) -> DataFrame:
    """choose(anchors, their places, table, scores) for every block of anchors and of rows, as rows of the schema."""
    names = [column.split()[0] for column in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch["anchors"], batch["rows"]):
                (asked, left), (held, right) = _opened(asked), _opened(held)
                width = max(left.shape[1], right.shape[1])
                left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
                found = list(choose(asked, held, exact_products(left, right)))
                if found:
                    yield pa.record_batch([np.concatenate(column).astype(np.int64) for column in zip(*found)], names)

    pairs = _blocks(rows, BLOCK, "rows").checkpoint().crossJoin(_blocks(anchors, ANCHOR_BLOCK, "anchors").checkpoint())
    return pairs.mapInArrow(search, schema)


def _first(found: DataFrame, by: list[str], score: str, vec_id: str, row: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), vec_id, row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    rows has vec_id, vector (array<long>, see vector_search.quantised) and label. A row's score is its inner product
    with the anchor; the highest come first, ties by vec_id. An anchor's positives are its first other rows of the same
    label. Its negatives for one of them are the first rows of another label that score between the window's two
    percentages of the positive's score, ends included; a positive below 0 has none. Rows with a null in vec_id,
    vector or label take no part. Rows that repeat a vec_id are rows of their own.
    """
    known = rows.select("vec_id", "vector", "label").where("vec_id is not null and vector is not null and label is not null")
    known = known.withColumn("row", F.monotonically_increasing_id()).withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))).checkpoint()
    table, anchors = known.drop("is_anchor"), known.where("is_anchor").drop("is_anchor")
    low, high = window

    def matches(asked: dict, held: dict, scores: np.ndarray) -> Iterator[tuple]:
        for at, (row, label) in enumerate(zip(asked["row"], asked["label"])):
            same = np.flatnonzero((held["label"] == label) & (held["row"] != row))
            best = same[np.argsort(-scores[at, same], kind="stable")[:positives]]
            yield np.full(len(best), row), held["row"][best], held["vec_id"][best], scores[at, best]

    found = _against(anchors, table, matches, "row bigint, positive_row bigint, positive_id bigint, positive_score bigint")
    best = _first(found, ["row"], "positive_score", "positive_id", "positive_row", positives)
    listed = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("matches"))
    listed = listed.select("row", F.col("matches.rank").alias("places"), F.col("matches.positive_score").alias("levels"))

    def in_window(asked: dict, held: dict, scores: np.ndarray) -> Iterator[tuple]:
        for at, (row, label) in enumerate(zip(asked["row"], asked["label"])):
            other = np.flatnonzero(held["label"] != label)
            other = other[np.argsort(-scores[at, other], kind="stable")]
            falling = -scores[at, other]
            for place, level in zip(asked["places"][at].tolist(), asked["levels"][at].tolist()):
                begin = np.searchsorted(falling, -(high * level // 100), side="left")
                end = np.searchsorted(falling, low * -level // 100, side="right")
                best = other[begin : min(end, begin + negatives)]
                yield np.full(len(best), row), np.full(len(best), place), held["row"][best], held["vec_id"][best], scores[at, best]

    best = best.select("row", F.col("rank").alias("place"), "positive_id", "positive_score").checkpoint()
    found = _against(
        anchors.join(listed, "row"), table, in_window,
        "row bigint, place bigint, negative_row bigint, negative_id bigint, negative_score bigint",
    )
    chosen = _first(found, ["row", "place"], "negative_score", "negative_id", "negative_row", negatives)
    named = chosen.join(best, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
