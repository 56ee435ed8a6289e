"""Append-only change tables keyed by a set of columns.

Each micro-batch appends its changed rows with a ``batch_id`` column; the
current table keeps, per key, the row of the greatest batch id. A batch that
is replayed after a failure appends the same rows again, which the read-side
reduction absorbs, so writes never need to delete anything.

``compact`` writes the current table as a snapshot below ``_snapshots`` (a
folder Spark's file listing skips when reading the change rows). Readers then
combine the newest snapshot with the change rows of later batches only; each
batch's files hold a single ``batch_id``, so that filter skips older files by
their Parquet statistics and reads stay proportional to recent changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_snapshots"


def append_batch(changes: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's changed rows to the change table at ``root``."""
    changes.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint")).write.mode("append").parquet(root)


def latest_rows(changes: DataFrame, keys: list[str], order: str = BATCH_COLUMN, keep_order: bool = False) -> DataFrame:
    """Per key, the change with the greatest ``order`` value (map-side combined)."""
    values = [c for c in changes.columns if c not in keys and c != order]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in values])).alias("v")
    kept = [order] if keep_order else []
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in kept + values])


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int, DataFrame] | None:
    try:
        marks = spark.read.parquet(f"{root}/{SNAPSHOTS}").select("upto").distinct()
    except AnalysisException as exc:
        if (exc.getCondition() or "").split(".")[0] in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    upto = marks.agg(F.max("upto").alias("u")).first()["u"]
    if upto is None:
        return None
    snapshot = spark.read.parquet(f"{root}/{SNAPSHOTS}").where(F.col("upto") == F.lit(upto)).drop("upto")
    return upto, snapshot


def current_changes(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot (if any) plus the change rows of later batches."""
    changes = spark.read.parquet(root)
    found = _latest_snapshot(spark, root)
    if found is None:
        return changes
    upto, snapshot = found
    return snapshot.unionByName(changes.where(F.col(BATCH_COLUMN) > F.lit(upto)))


def read_current(spark: SparkSession, root: str, keys: list[str], schema_columns: list[str]) -> DataFrame:
    """The current table: the latest change per key, in ``schema_columns`` order."""
    return latest_rows(current_changes(spark, root), keys).select(*schema_columns)


def compact(spark: SparkSession, root: str, keys: list[str], upto: int | None = None) -> int | None:
    """Snapshot the current table of the change table at ``root`` up to batch
    ``upto`` (default: the latest batch present); returns the last batch id it
    covers, or None when there are no changes. A snapshot only adds files, so
    repeating it is safe. While a query is still appending, pass the query's
    last completed batch id so a batch being written is not cut in half."""
    changes = current_changes(spark, root)
    if upto is None:
        upto = changes.agg(F.max(BATCH_COLUMN).alias("u")).first()["u"]
    if upto is None:
        return None
    current = latest_rows(changes.where(F.col(BATCH_COLUMN) <= F.lit(upto)), keys, keep_order=True)
    current.withColumn("upto", F.lit(int(upto)).cast("bigint")).write.mode("append").partitionBy("upto").parquet(
        f"{root}/{SNAPSHOTS}"
    )
    return int(upto)
