"""Jobs over the raw daily bar table: returns, traded value and volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import analytics
from tickwise.sources import read_table


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_bars")


def parse_bar_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bar's date text and its strict calendar-date reading."""
    return analytics.parse_bar_dates(_bars(spark, base_dir))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday change per bar, close minus open, to two places."""
    return analytics.daily_returns(_bars(spark, base_dir))


def average_daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rounded daily return of all bars per date."""
    return analytics.average_daily_return(_bars(spark, base_dir))


def traded_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money traded per bar, volume times close."""
    return analytics.with_traded_value(_bars(spark, base_dir))


def top_traded_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 bars with the largest traded value."""
    return analytics.top_traded_days(_bars(spark, base_dir))


def avg_traded_value_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean traded value per ticker text."""
    return analytics.avg_traded_value_by_ticker(_bars(spark, base_dir))


def total_traded_value_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total traded value per ticker text."""
    return analytics.total_traded_value_by_ticker(_bars(spark, base_dir))


def ticker_traded_value_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 tickers of highest average traded value."""
    return analytics.ticker_traded_value_ranking(_bars(spark, base_dir))


def return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded return deviation and annualised volatility per ticker."""
    return analytics.return_volatility(_bars(spark, base_dir))


def most_volatile_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single most volatile ticker."""
    return analytics.most_volatile_ticker(_bars(spark, base_dir))


def first_bars_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 daily returns in date order."""
    return analytics.first_bars_by_date(_bars(spark, base_dir))
