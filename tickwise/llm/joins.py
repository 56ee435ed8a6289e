"""Joins that broadcast a side only after it was measured, and that no column name of the caller can disturb."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
ROW_VALUES = 4


def sized(side: DataFrame, values: Column | None = None) -> DataFrame:
    """The side of a join, to be broadcast if it has at most BROADCAST_ROWS rows; else Spark shuffles both sides.

    For sides of about ROW_VALUES short columns that are already stored, as it is measured first. values is how many
    values a row holds in arrays; they count as further rows, ROW_VALUES for one.
    """
    if values is None:
        size = side.limit(BROADCAST_ROWS + 1).count()
    else:
        size = side.agg(F.coalesce(F.sum(1 + values / ROW_VALUES), F.lit(0.0))).first()[0]
    return F.broadcast(side) if size <= BROADCAST_ROWS else side


def packed(rows: DataFrame) -> DataFrame:
    """The rows as one struct column named row, so that other columns may have any name."""
    return rows.select(F.struct("*").alias("row"))


def text_key(text: Column) -> Column:
    """A 64-bit stand-in for a text, which tells apart documents that share an id."""
    return F.xxhash64(text, F.length(text))
