"""Streaming jobs and the bar store: results equal the batch operators, and
stopping and restarting from the checkpoint loses and double-counts nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators import analytics, trades
from tickwise.operators.bars import curated_bars
from tickwise.sources import read_table
from tickwise.streaming import jobs
from tickwise.streaming.bar_store import BarStore


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _stage(df, key, landing, keys=None):
    """Write ``df`` to ``landing`` one file per value of ``key``, ascending."""
    keyed = df.withColumn("_k", key)
    values = keys or [r["_k"] for r in keyed.select("_k").distinct().orderBy("_k").collect()]
    for v in values:
        keyed.where(F.col("_k") == v).drop("_k").coalesce(1).write.mode("append").parquet(landing)
    return values


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _run(query):
    query.awaitTermination()


def _sorted(df):
    return sorted(df.collect())


def test_trade_bars_survive_restart(spark, small):
    root = tempfile.mkdtemp(prefix="trade-bars-")
    prints = read_table(spark, small, "trade_prints")
    key = F.date_trunc("week", "received_at")
    weeks = [r["k"] for r in prints.select(key.alias("k")).distinct().orderBy("k").collect()]
    half = len(weeks) // 2
    _stage(prints, key, f"{root}/landing", weeks[:half])
    _run(jobs.start_trade_bars(_stream(spark, f"{root}/landing", prints.schema), f"{root}/out", f"{root}/ck", True))
    _stage(prints, key, f"{root}/landing", weeks[half:])
    _run(jobs.start_trade_bars(_stream(spark, f"{root}/landing", prints.schema), f"{root}/out", f"{root}/ck", True))
    _run(jobs.start_trade_bars(_stream(spark, f"{root}/landing", prints.schema), f"{root}/out", f"{root}/ck", True))
    expected = _sorted(trades.bars_from_trades(prints))
    assert _sorted(jobs.read_trade_bars(spark, f"{root}/out")) == expected


def test_replayed_changes_are_absorbed(spark, small):
    from tickwise.streaming.changelog import append_batch

    root = tempfile.mkdtemp(prefix="changelog-")
    bars = trades.bars_from_trades(read_table(spark, small, "trade_prints"))
    append_batch(bars, f"{root}/out", 0)
    append_batch(bars, f"{root}/out", 0)
    assert _sorted(jobs.read_trade_bars(spark, f"{root}/out")) == _sorted(bars)


def test_average_returns_follow_restatements_across_restart(spark, small):
    root = tempfile.mkdtemp(prefix="avg-returns-")
    bars = read_table(spark, small, "daily_bars")
    key = F.year("received_at")
    years = [r["k"] for r in bars.select(key.alias("k")).distinct().orderBy("k").collect()]
    half = len(years) // 2

    def run():
        stream = _stream(spark, f"{root}/landing", bars.schema)
        _run(jobs.start_average_returns(stream, f"{root}/store", f"{root}/out", f"{root}/ck", True))

    _stage(bars, key, f"{root}/landing", years[:half])
    run()
    _stage(bars, key, f"{root}/landing", years[half:])
    run()
    expected = analytics.average_daily_return(
        curated_bars(bars).select(F.date_format("date", "yyyy-MM-dd").alias("date"), "open", "close")
    ).where("date IS NOT NULL")
    assert _sorted(jobs.read_average_returns(spark, f"{root}/out")) == _sorted(expected)


def test_bar_store_resumes_and_ignores_repeated_batches(spark, small):
    bars = read_table(spark, small, "daily_bars")
    store = BarStore(spark, tempfile.mkdtemp(prefix="store-"))
    days = [r[0] for r in bars.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    stop = days[len(days) // 2]
    assert store.apply_batches(bars, until=stop) == len(days) // 2 + 1
    assert store.last_applied_batch() == stop
    early = bars.where(F.to_date("received_at") <= F.lit(stop))
    assert _sorted(store.curated()) == _sorted(curated_bars(early))
    assert store.apply_batches(bars) == len(days) - len(days) // 2 - 1
    assert store.apply_batches(bars) == 0
    log = spark.read.parquet(store.log_path)
    assert log.select("batch_day").distinct().count() == len(days)
    expected = _sorted(curated_bars(bars))
    assert _sorted(store.curated()) == expected
    store.upsert(bars.where(F.year("received_at") == 2020))
    assert _sorted(store.curated()) == expected


def test_volume_windows_emit_final_windows(spark, small):
    root = tempfile.mkdtemp(prefix="windows-")
    prints = read_table(spark, small, "trade_prints")
    key = F.date_trunc("week", "received_at")
    weeks = _stage(prints, key, f"{root}/landing")
    assert weeks
    # A made-up zero-size print a day after the last trade closes every window.
    marker = prints.agg(
        F.lit(-1).cast("bigint").alias("trade_id"), F.lit("").alias("ticker"),
        (F.max("trade_ts") + F.expr("INTERVAL 1 DAY")).alias("trade_ts"), F.lit(None).cast("double").alias("price"),
        F.lit(0).cast("bigint").alias("size"), F.lit(None).cast("string").alias("venue"),
        F.array().cast("array<string>").alias("conditions"),
        (F.max("received_at") + F.expr("INTERVAL 1 DAY")).alias("received_at"))
    marker.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    _run(jobs.start_volume_windows(_stream(spark, f"{root}/landing", prints.schema), f"{root}/out", f"{root}/ck", True))
    distinct = prints.dropDuplicates(["trade_id"]).where("size > 0")
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("trade_ts").cast("timestamp")) / 300) * 300)
    brute = (
        distinct.withColumn("ws", F.to_timestamp_ntz(F.date_format(start, "yyyy-MM-dd HH:mm:ss")))
        .where(F.col("received_at") <= F.col("ws") + F.expr("INTERVAL 15 MINUTES"))
        .groupBy("ticker", "ws")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("v"))
    )
    got = {(r["ticker"], r["window_start"]): (r["print_count"], r["volume"])
           for r in jobs.read_volume_windows(spark, f"{root}/out").collect()}
    want = {(r["ticker"], r["ws"]): (r["n"], r["v"]) for r in brute.collect()}
    assert got == want


def test_compaction_keeps_the_current_table(spark, small):
    from tickwise.streaming.changelog import append_batch, compact

    root = tempfile.mkdtemp(prefix="compact-") + "/out"
    bars = trades.bars_from_trades(read_table(spark, small, "trade_prints"))
    older = bars.withColumn("close", F.col("close") + 1)
    append_batch(older, root, 0)
    assert compact(spark, root, ["date", "ticker"]) == 0
    append_batch(bars.where("ticker < 'M'"), root, 1)
    expected = _sorted(older.where("ticker >= 'M'").unionByName(bars.where("ticker < 'M'")))
    assert _sorted(jobs.read_trade_bars(spark, root)) == expected
    assert compact(spark, root, ["date", "ticker"]) == 1
    append_batch(bars.where("ticker < 'M'"), root, 1)
    assert _sorted(jobs.read_trade_bars(spark, root)) == expected


def test_bar_store_reads_upserts_whatever_the_clock_says(spark, small, monkeypatch):
    bars = read_table(spark, small, "daily_bars")
    store = BarStore(spark, tempfile.mkdtemp(prefix="store-clock-"))
    store.upsert(bars.where(F.year("received_at") < 2020))
    store.compact()
    monkeypatch.setattr("time.time_ns", lambda: 0)
    store.upsert(bars.where(F.year("received_at") >= 2020))
    assert _sorted(store.curated()) == _sorted(curated_bars(bars))


def test_a_large_month_is_written_by_several_tasks(spark):
    """One month of made-up bars of many tickers, with small target files."""
    rows = spark.range(60_000).select(
        F.lit("2024-03-05").alias("date"), *[(F.rand(i) * 100).alias(c) for i, c in enumerate(["open", "high", "low", "close"])],
        F.col("id").alias("volume"), F.concat(F.lit("T"), F.col("id")).alias("ticker"),
        F.lit("2024-03-05 18:00:00").cast("timestamp_ntz").alias("received_at"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        store = BarStore(spark, tempfile.mkdtemp(prefix="store-month-"))
        store.upsert(rows)
    finally:
        spark.conf.set(size, before)
    assert len(spark.read.parquet(store.log_path).inputFiles()) > 1
    assert store.curated().count() == 60_000


def test_bar_store_compaction_keeps_curated_table(spark, small):
    bars = read_table(spark, small, "daily_bars")
    store = BarStore(spark, tempfile.mkdtemp(prefix="store-compact-"))
    store.upsert(bars.where(F.year("received_at") < 2020))
    assert store.compact() is not None
    store.upsert(bars.where(F.year("received_at") >= 2020))
    expected = _sorted(curated_bars(bars))
    assert _sorted(store.curated()) == expected
    store.compact()
    store.upsert(bars.where(F.year("received_at") == 2019))
    assert _sorted(store.curated()) == expected
    some = curated_bars(bars).select("date").distinct().limit(30)
    assert _sorted(store.curated(some)) == _sorted(curated_bars(bars).join(some, "date", "left_semi"))
