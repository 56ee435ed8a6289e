"""Incremental bar curation: arriving bar batches merged into the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import new_job_dir
from tickwise.sources import read_table
from tickwise.streaming.bar_store import BarStore


def bars_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the bar table to a fresh bar store as batches by arrival day, in
    order, and return the merged (curated) table."""
    store = BarStore(spark, new_job_dir(spark, "bar_store"))
    store.apply_batches(read_table(spark, base_dir, "daily_bars"))
    return store.curated()
