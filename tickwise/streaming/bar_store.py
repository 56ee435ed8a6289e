"""The curated bar store: arriving bar batches merged by (date, ticker).

Batches are cleaned like ``operators.bars.curated_bars`` (strict dates,
trimmed upper-case tickers, NaN prices as null), reduced to the latest
delivery per key and arrival day and appended to a log partitioned by bar
month. The curated table is the latest delivery per key over the log. Because
"latest ``received_at`` wins" is order-independent and idempotent, batches can
be re-applied, split differently or applied after a restart without changing
the result; progress markers let a run resume after the last applied batch.

Every upsert tags its log rows with a generation, one more than the largest in
the log. ``compact`` writes the curated table as a snapshot, also
partitioned by month; readers combine the newest snapshot with the log rows of
later generations, which Parquet statistics let them find without reading the
older log files. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.bars import CURATED_COLUMNS, clean_bars, latest_version

BATCH_DAY = "batch_day"
MONTH = "month"
GENERATION = "generation"
UPTO = "upto"
_MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _day_start(day, offset_days: int):
    """Midnight starting ``day`` plus ``offset_days``, as a zone-less timestamp literal."""
    start = day + datetime.timedelta(days=offset_days)
    return F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")


def _is_missing(exc: AnalysisException) -> bool:
    return (exc.getCondition() or "").split(".")[0] in _MISSING


class BarStore:
    """A merge-on-read curated bar table at ``path`` (a shared folder)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/log"
        self.snapshot_path = f"{self.path}/snapshots"
        self.progress_path = f"{self.path}/_progress"

    def upsert(self, bars: DataFrame) -> None:
        """Merge raw bars into the store: newer deliveries replace older ones.

        Each arrival day is reduced by itself and keeps its deliveries in the log.
        """
        log = self._read(self.log_path)
        newest = None if log is None else log.agg(F.max(GENERATION).alias("g")).first()["g"]
        latest = (
            latest_version(clean_bars(bars).withColumn(BATCH_DAY, F.to_date("received_at")), BATCH_DAY)
            .withColumn(MONTH, F.trunc("date", "month"))
            .withColumn(GENERATION, F.lit((newest or 0) + 1).cast("bigint"))
        )
        latest.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(self.log_path)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if _is_missing(exc):
                return None
            raise

    def _log(self) -> DataFrame | None:
        """Rows of the newest snapshot and of the log generations after it."""
        log = self._read(self.log_path)
        snapshots = self._read(self.snapshot_path)
        log = None if log is None else log.drop(BATCH_DAY)
        if snapshots is None:
            return log
        upto = snapshots.agg(F.max(UPTO).alias("u")).first()["u"]
        newest = snapshots.where(F.col(UPTO) == F.lit(upto)).drop(UPTO)
        later = log.where(F.col(GENERATION) > F.lit(upto))
        return newest.unionByName(later)

    def compact(self) -> int | None:
        """Snapshot the curated table (partitioned by month) covering every log
        generation written so far; returns that generation, or None when the
        store is empty. Run it between upserts."""
        log = self._log()
        if log is None:
            return None
        upto = log.agg(F.max(GENERATION).alias("g")).first()["g"]
        current = latest_version(log.where(F.col(GENERATION) <= F.lit(upto)).select(*CURATED_COLUMNS))
        snapshot = current.withColumn(MONTH, F.trunc("date", "month")).withColumn(
            GENERATION, F.lit(upto).cast("bigint")
        ).withColumn(UPTO, F.lit(upto).cast("bigint"))
        snapshot.hint("rebalance", MONTH).write.mode("append").partitionBy(UPTO, MONTH).parquet(self.snapshot_path)
        return int(upto)

    def curated(self, dates: DataFrame | None = None) -> DataFrame:
        """The curated bars, optionally only those dated in ``dates`` (one
        ``date`` column). The months those dates fall in (a calendar-bounded
        list) become a partition filter, so only their files are read."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame(
                [], "date date, ticker string, open double, high double, low double, close double, "
                "volume bigint, received_at timestamp_ntz"
            )
        if dates is not None:
            wanted = dates.select("date").distinct()
            months = [r[MONTH] for r in wanted.select(F.trunc("date", "month").alias(MONTH)).distinct().collect()]
            log = log.where(F.col(MONTH).isin(months)).join(wanted, "date", "left_semi")
        return latest_version(log.select(*CURATED_COLUMNS)).select(*CURATED_COLUMNS)

    def last_applied_batch(self):
        """The last batch day recorded as applied, or None."""
        try:
            marks = self.spark.read.json(self.progress_path)
        except AnalysisException as exc:
            if _is_missing(exc):
                return None
            raise
        return marks.agg(F.max(F.to_date(BATCH_DAY)).alias("d")).first()["d"]

    def record_progress(self, batch_day) -> None:
        self.spark.createDataFrame([(str(batch_day),)], f"{BATCH_DAY} string").coalesce(1).write.mode(
            "append"
        ).json(self.progress_path)

    def apply_batches(self, bars: DataFrame, until: datetime.date | None = None) -> int:
        """Apply ``bars`` as batches by calendar day of ``received_at``, resuming
        after the last recorded day and stopping after ``until`` if given.

        All pending days are reduced and written in one job, each as a batch of its
        own. Progress is recorded afterwards; a run that stops before that applies
        the same days again, which changes nothing. Returns the number of days.
        """
        done = self.last_applied_batch()
        pending = bars.where(F.col("received_at").isNotNull())
        # Bounds on the raw arrival time reach the Parquet scan as pushed filters.
        if done is not None:
            pending = pending.where(F.col("received_at") >= _day_start(done, 1))
        if until is not None:
            pending = pending.where(F.col("received_at") < _day_start(until, 1))
        day = F.to_date("received_at")
        days = pending.agg(F.count_distinct(day).alias("n"), F.max(day).alias("last")).first()
        if days["n"]:
            self.upsert(pending)
            self.record_progress(days["last"])
        return days["n"]
