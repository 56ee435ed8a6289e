"""Jobs over the trade print table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import trade_runs, trades
from tickwise.operators.bars import curated_bars
from tickwise.sources import read_table


def _prints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_prints")


def unique_trade_prints(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per trade_id with its delivery count."""
    return trades.unique_trade_prints(_prints(spark, base_dir))


def bars_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily OHLCV bars built from trade prints."""
    return trades.bars_from_trades(_prints(spark, base_dir))


def daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted average price per ticker and date."""
    return trades.daily_vwap(_prints(spark, base_dir))


def venue_volume_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each ticker's daily shares reported by each venue."""
    return trades.venue_volume_share(_prints(spark, base_dir))


def hourly_trade_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prints, shares and VWAP per ticker and clock hour."""
    return trades.hourly_trade_volume(_prints(spark, base_dir))


def trade_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prints priced far from their ticker's median price that day."""
    return trades.trade_price_outliers(_prints(spark, base_dir))


def late_trade_prints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late arrivals of prints per ticker and date."""
    return trades.late_trade_prints(_prints(spark, base_dir))


def approx_trade_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of trade size per ticker."""
    return trades.approx_trade_size_quantiles(_prints(spark, base_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tickers traded per date."""
    return trades.approx_distinct_tickers_per_day(_prints(spark, base_dir))


def bar_trade_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor bars against trade-built bars over the dates prints cover."""
    prints = _prints(spark, base_dir)
    return trades.bar_trade_reconciliation(
        curated_bars(read_table(spark, base_dir, "daily_bars")),
        trades.bars_from_trades(prints),
        trades.traded_dates(prints),
    )


def bar_trade_vwap_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor close against the trade-built VWAP per ticker and date."""
    return trades.bar_trade_vwap_gap(
        curated_bars(read_table(spark, base_dir, "daily_bars")), trades.daily_vwap(_prints(spark, base_dir))
    )


def realised_volatility_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised volatility of five-minute last-price changes per ticker and date."""
    return trades.realised_volatility(_prints(spark, base_dir))


def trading_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of at least ten prints of a ticker without a pause of more than a minute."""
    return trade_runs.trading_bursts(_prints(spark, base_dir))


def volume_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price bars that each hold the same number of a ticker's shares, about ten a day."""
    return trade_runs.volume_bars(_prints(spark, base_dir))
