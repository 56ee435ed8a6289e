"""Even, stable assignment of rows to shards by a lookup table filled from permutations.

Every shard has its own order of preference over the slots of a table of prime size. The shards take turns,
each claiming the free slot that it prefers most, until the table is full. All shards then own the same number
of slots, give or take one, and when a shard is added or removed few rows change their place. A row's slot is
its hash modulo the table size, so placing it is one lookup in a small broadcast table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot the number of its shard in the list. slots is a prime above the number of shards.

    The result depends on the set of names, not on their order, but for the numbering.
    """
    if not shards or len(set(shards)) != len(shards) or slots < len(shards):
        raise ValueError("shards need distinct names, at least one and at most as many as slots")
    owner = np.full(slots, -1)
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "little") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "little") % (slots - 1) + 1 for d in digests]
    free = slots
    while free:
        for shard in turns[:free]:
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def placement_key(id_col: Column, text: Column) -> Column:
    """Hash that places a row: of its id, or of its text where the id is null, so that null ids spread too."""
    return F.when(id_col.isNull(), F.xxhash64(F.lit("text"), text)).otherwise(F.xxhash64(id_col))


def assign_shards(rows: DataFrame, key: Column, shards: list[str], shard_col: str = "shard", slots: int = SLOTS) -> DataFrame:
    """Add the name of each row's shard as shard_col, which replaces a column of that name.

    key is a long. Rows of one key share a shard. The broadcast table has a row for each slot.
    """
    owner = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        pa.table({"_slot": np.arange(slots), "_shard": np.array(shards, object)[owner]})
    )
    placed = rows.drop(shard_col).withColumn("_slot", F.pmod(key, F.lit(slots)))
    return placed.join(F.broadcast(table), "_slot").drop("_slot").withColumnRenamed("_shard", shard_col)


def write_shards(placed: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write each shard into a folder of its own below path; a shard with much data is written by several tasks."""
    placed.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)
