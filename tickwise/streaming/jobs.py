"""Structured Streaming jobs over arriving trade prints and bars.

Each ``start_*`` function takes a streaming DataFrame (any source: files,
Kafka, ...) and the folders for its output and checkpoint, and returns the
running ``StreamingQuery``. Progress and state live in the checkpoint, so a
stopped query resumes where it left off; outputs are merge-on-read change
tables that tolerate replayed micro-batches. The matching ``read_*`` function
returns the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.columns import (
    instant_wall_clock,
    mean_cents_rounded,
    return_cents,
    strict_date,
    wall_clock_instant,
)
from tickwise.streaming.bar_store import BarStore
from tickwise.streaming.changelog import append_batch, read_current

TRADE_BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "trade_count"]
WINDOW_COLUMNS = ["ticker", "window_start", "window_end", "print_count", "volume"]


def _start(stream: DataFrame, mode: str, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def trade_bar_updates(prints: DataFrame) -> DataFrame:
    """Streaming daily bars from prints: repeated deliveries of a trade_id are
    dropped by streaming deduplication (state keyed by trade_id, kept without
    a lateness limit), then bars aggregate per ticker and date with no print
    dropped for lateness. Open and close follow (trade_ts, trade_id), so the
    bars do not depend on arrival order or batch boundaries."""
    seq = F.struct("trade_ts", "trade_id")
    kept = prints.dropDuplicates(["trade_id"]).where(F.col("price").isNotNull() & (F.col("size") > 0))
    return kept.groupBy(F.to_date("trade_ts").alias("date"), "ticker").agg(
        F.min_by("price", seq).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", seq).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def start_trade_bars(
    prints: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain daily trade bars at ``output`` as prints arrive."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, output, batch_id)

    return _start(trade_bar_updates(prints), "update", sink, checkpoint, available_now, "trade_bars")


def read_trade_bars(spark: SparkSession, output: str) -> DataFrame:
    """The current trade bars: the latest update of each (date, ticker)."""
    return read_current(spark, output, ["date", "ticker"], TRADE_BAR_COLUMNS)


def start_average_returns(
    bars: DataFrame, store_path: str, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the average daily return per date current as bars and restatements
    arrive.

    Each micro-batch is merged into the curated bar store (latest delivery per
    date and ticker wins), then only the dates it touched are recomputed from
    the store and appended to the averages table at ``output``.
    """
    store = BarStore(bars.sparkSession, store_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.upsert(batch)
            dates = batch.select(strict_date("date").alias("date")).where(F.col("date").isNotNull()).distinct()
            curated = store.curated(dates)
            averages = (
                curated.select("date", return_cents().alias("cents"))
                .groupBy("date")
                .agg(mean_cents_rounded(F.sum("cents"), F.count("cents")).alias("avg_daily_return"))
            )
            append_batch(averages, output, batch_id)
        finally:
            batch.unpersist()

    return _start(bars, "append", sink, checkpoint, available_now, "average_returns")


def read_average_returns(spark: SparkSession, output: str) -> DataFrame:
    """The current average daily return per date."""
    return read_current(spark, output, ["date"], ["date", "avg_daily_return"])


def volume_window_counts(prints: DataFrame, window: str = "5 minutes", allowed_lateness: str = "10 minutes",
                         watermark_delay: str = "16 minutes") -> DataFrame:
    """Streaming traded volume per ticker and clock-aligned window of trade
    time, counting a print only if it arrives (``received_at``) at most
    ``allowed_lateness`` after its window ends.

    The lateness rule is a filter on each print, so the result does not depend
    on batch timing. The watermark on trade time, ``watermark_delay`` behind
    the latest trade time seen, lets Spark emit each window once and drop its
    state when no qualifying print can still arrive. Prints arrive in
    ``received_at`` order, so when a qualifying print arrives no earlier print
    traded later than its window end plus the allowed lateness; a delay of the
    window length plus the allowed lateness (and a minute to spare) therefore
    keeps the watermark behind every qualifying print's trade time.
    """
    timed = prints.withColumn("event_time", wall_clock_instant("trade_ts"))
    deduped = timed.withWatermark("event_time", watermark_delay).dropDuplicatesWithinWatermark(["trade_id"])
    windowed = deduped.where(F.col("size") > 0).withColumn("w", F.window("event_time", window))
    deadline = instant_wall_clock(F.col("w.end")) + F.expr(f"INTERVAL {allowed_lateness}")
    counted = windowed.where(F.col("received_at") <= deadline)
    return counted.groupBy("ticker", "w").agg(
        F.count(F.lit(1)).alias("print_count"), F.sum("size").alias("volume")
    ).select(
        "ticker",
        instant_wall_clock(F.col("w.start")).alias("window_start"),
        instant_wall_clock(F.col("w.end")).alias("window_end"),
        "print_count",
        "volume",
    )


def start_volume_windows(
    prints: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Emit five-minute volume windows to ``output`` once each is final."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, output, batch_id)

    return _start(volume_window_counts(prints), "append", sink, checkpoint, available_now, "volume_windows")


def read_volume_windows(spark: SparkSession, output: str) -> DataFrame:
    """The emitted windows (each key once; replays absorbed)."""
    return read_current(spark, output, ["ticker", "window_start"], WINDOW_COLUMNS)
