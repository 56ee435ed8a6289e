"""Exact top-k inner products between integer vectors, with score bounds that spare most of the work.

Vectors are packed into blocks; every block of queries meets every block of vectors in a task of its own. Each
dimension is a query term whose postings are the block's components in it, and its score bound is the most that
it can add to any score in the block. For each query the terms of largest bound, the essential ones, are
traversed for all vectors. A vector that cannot reach the query's k-th best score so far, even if all other
terms gave their bounds, is dropped; the others are probed term by term while they stay competitive. The best
of all blocks are merged last. Bounds are exact, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
QUERY_BLOCK = 1024
SHIFTS = 8


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component as array<long>; null if the vector or a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(wide, lambda x: F.floor(x * scale).cast("bigint")))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of (vec_id, vector) packed in blocks of at most size: <name>_ids, <name>_width and <name>_data."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            width = max(map(len, vectors))
            data = np.zeros((len(vectors), width), "<i8")
            for row, vector in zip(data, vectors):
                row[: len(vector)] = vector
            columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([width], pa.int32()), pa.array([data.tobytes()], pa.binary())]
            return pa.record_batch(columns, [f"{name}_ids", f"{name}_width", f"{name}_data"])

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"]):
                ids.append(vec_id)
                vectors.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == size:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return rows.mapInArrow(pack, f"{name}_ids array<bigint>, {name}_width int, {name}_data binary")


def best_of_block(query: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores that hold the k highest scores of a query in a block, all ties of the last included.

    columns has the block's components by dimension; low and high are its least and greatest components.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-bounds, kind="stable")
    rest = np.r_[np.cumsum(bounds[order][::-1])[::-1], 0]  # most that the terms from here on can add
    size = columns.shape[1]
    seed = query @ columns[:, : min(size, 8 * k)]
    floor = np.partition(seed, -k)[-k] if len(seed) >= k else np.iinfo(np.int64).min
    # What the terms after the essential ones add can't reach the score to beat by itself.
    essential = min(int(np.searchsorted(-rest, -float(floor), side="right")), len(order))
    terms = order[:essential]
    scores = query[terms] @ columns[terms]
    rows = np.flatnonzero(scores + rest[essential] >= floor)
    scores = scores[rows]
    for at in range(essential, len(order), SHIFTS):
        terms = order[at : at + SHIFTS]
        scores = scores + query[terms] @ columns[np.ix_(terms, rows)]
        keep = scores + rest[min(at + SHIFTS, len(order))] >= floor
        rows, scores = rows[keep], scores[keep]
    if len(rows) > k:
        keep = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[keep], scores[keep]
    return rows, scores


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k highest inner products with other rows of vectors.

    Both tables have vec_id and vector (array<long>, see quantised); rows with a null take no part, and missing
    components count as 0. queries are rows of vectors, and a query isn't its own result. Ties go to the smaller
    vec_id. Fewer other rows than k give them all. A query row that is repeated has its result once for each.
    Scores must fit into 63 bits.
    """
    whole = lambda df: df.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    left = _blocks(whole(queries), QUERY_BLOCK, "query").withColumn("block", F.monotonically_increasing_id()).checkpoint()
    right = _blocks(whole(vectors), BLOCK, "vector").checkpoint()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                width = max(pair["query_width"], pair["vector_width"])
                sides = []
                for name in ("query", "vector"):
                    data = np.frombuffer(pair[f"{name}_data"], "<i8").reshape(-1, pair[f"{name}_width"])
                    sides.append(np.pad(data, ((0, 0), (0, width - data.shape[1]))))
                asked, held = sides
                exact = float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)) * max(width, 1) < 2**52
                kind = np.float64 if exact else np.int64  # doubles hold such sums exactly and multiply faster
                asked, columns = asked.astype(kind), np.ascontiguousarray(held.T, kind)
                low, high = columns.min(axis=1), columns.max(axis=1)
                ids = np.array(pair["vector_ids"])
                for row, query in enumerate(asked):
                    found, scores = best_of_block(query, columns, low, high, k + 1)  # one may be the query itself
                    order = np.lexsort((ids[found], -scores))[: k + 1]
                    count = len(order)
                    yield pa.record_batch(
                        [
                            pa.array(np.full(count, pair["block"])), pa.array(np.full(count, row), pa.int32()),
                            pa.array(np.full(count, pair["query_ids"][row])), pa.array(np.full(count, int(asked[row] @ asked[row]))),
                            pa.array(ids[found[order]]), pa.array(scores[order].astype(np.int64)),
                        ],
                        ["block", "row", "query_id", "own", "vec_id", "score"],
                    )

    found = right.crossJoin(left).mapInArrow(search, "block bigint, row int, query_id bigint, own bigint, vec_id bigint, score bigint")
    query = Window.partitionBy("block", "row")
    order = query.orderBy(F.desc("score"), "vec_id")
    itself = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    ranked = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    ranked = ranked.withColumn("self_place", F.min(F.when(itself, F.col("place"))).over(query))
    ranked = ranked.where(F.col("self_place").isNull() | (F.col("place") != F.col("self_place")))
    rank = F.when(F.col("place") > F.col("self_place"), F.col("place") - 1).otherwise(F.col("place"))
    return ranked.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
