"""Prices of zero in the reports that divide by prices, timestamps in bar files, and a chosen output path."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tickwise.operators import summaries, trades
from tickwise.plans import whole_jobs
from tickwise.sources import load_bars_csv

DAY = datetime.date(2024, 1, 2)


def prints(spark, prices):
    """Made-up prints of one ticker, ten minutes apart."""
    start = datetime.datetime(2024, 1, 2, 10)
    rows = [(i, "ABC", start + datetime.timedelta(minutes=10 * i), p, 5, "V", []) for i, p in enumerate(prices)]
    return spark.createDataFrame(
        rows, "trade_id long, ticker string, trade_ts timestamp_ntz, price double, size long, venue string, conditions array<string>"
    ).withColumn("received_at", F.col("trade_ts"))


def test_outliers_with_a_reference_price_of_zero(spark):
    found = trades.trade_price_outliers(prints(spark, [0.0, 0.0, 0.0, 2.0])).collect()
    assert [(r["price"], r["ratio"]) for r in found] == [(2.0, None)]


def test_gap_to_a_vwap_of_zero(spark):
    bars = spark.createDataFrame([(DAY, "ABC", 1.5)], "date date, ticker string, close double")
    vwaps = spark.createDataFrame([(DAY, "ABC", 0.0)], "date date, ticker string, vwap double")
    assert [(r["gap"], r["gap_pct"]) for r in trades.bar_trade_vwap_gap(bars, vwaps).collect()] == [(1.5, None)]


def test_realised_volatility_leaves_out_changes_from_zero(spark):
    (row,) = trades.realised_volatility(prints(spark, [1.0, 0.0, 2.0, 2.0])).collect()
    assert row["bucket_count"] == 4 and row["realised_volatility"] == pytest.approx(0.0)


def test_drawdown_from_a_peak_of_zero(spark):
    rows = [(DAY + datetime.timedelta(days=i), "ABC", c) for i, c in enumerate([0.0, 0.0, 4.0, 3.0])]
    (row,) = summaries.drawdown_by_ticker(spark.createDataFrame(rows, "date date, ticker string, close double")).collect()
    assert row["max_drawdown"] == pytest.approx(-0.25)


def test_bar_files_hold_any_iso_timestamp(spark, tmp_path):
    stamps = ["2024-01-02T18:00:00", "2024-01-02 18:00:00", "2024-01-02T18:00:00.25", "2024-01-02 18:00:00.000001", "2024-01-02T18:00:00.123456"]
    lines = ["date,open,high,low,close,volume,ticker,received_at", *(f"2024-01-02,1,2,1,2,5,ABC,{s}" for s in stamps)]
    (tmp_path / "bars.csv").write_text("\n".join(lines))
    found = load_bars_csv(spark, str(tmp_path / "bars.csv"), view_name=None).bars.collect()
    assert sorted(r["received_at"].microsecond for r in found) == [0, 0, 1, 123456, 250000]


def test_bars_are_written_where_the_caller_says(spark, data_root, tmp_path):
    path = str(tmp_path / "bars")
    first = whole_jobs.bars_to_parquet(spark, f"{data_root}/sf0.001", path).count()
    assert whole_jobs.bars_to_parquet(spark, f"{data_root}/sf0.001", path).count() == first == spark.read.parquet(path).count()
