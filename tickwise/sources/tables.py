"""Named Parquet tables stored side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: operators that touch a
    few columns read only those from storage.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
