"""Jobs over the long-term price history: adjusted prices, returns, indexes and bar versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import comovement, momentum, price_history
from tickwise.operators.bars import curated_bars
from tickwise.plans.clean_bars import write_curated_bars
from tickwise.session import new_job_dir
from tickwise.sources import read_table


def _adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    curated = curated_bars(read_table(spark, base_dir, "daily_bars"))
    return price_history.adjusted_bars(curated, read_table(spark, base_dir, "corporate_actions"))


def adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store bars adjusted for dividends and share issues, clustered by month, and return the stored table."""
    path = new_job_dir(spark, "adjusted_bars")
    write_curated_bars(_adjusted(spark, base_dir).drop("close"), path)
    return spark.read.parquet(path)


def bar_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every delivered version of each bar, clustered by month, and return the stored table."""
    path = new_job_dir(spark, "bar_version_history")
    write_curated_bars(price_history.bar_versions(read_table(spark, base_dir, "daily_bars")), path)
    return spark.read.parquet(path)


def total_return_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return of each ticker over its whole history, with and without dividends and share issues."""
    return price_history.total_return_by_ticker(_adjusted(spark, base_dir))


def exchange_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-weighted total return index of each exchange."""
    return price_history.exchange_index(_adjusted(spark, base_dir), read_table(spark, base_dir, "listings"))


def moving_average_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a ticker's 50-bar average price crosses its 200-bar average."""
    return price_history.moving_average_crossings(_adjusted(spark, base_dir))


def sector_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly correlation between the daily returns of every two listed sectors."""
    curated = curated_bars(read_table(spark, base_dir, "daily_bars"))
    return price_history.sector_return_correlation(curated, read_table(spark, base_dir, "listings"))


def most_correlated_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each ticker the five others whose daily returns follow its own most closely."""
    return comovement.most_correlated(curated_bars(read_table(spark, base_dir, "daily_bars")))


def momentum_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store what each month's portfolio could choose from and holds, and return its record by month."""
    path = new_job_dir(spark, "momentum_holdings")
    momentum.monthly_scores(_adjusted(spark, base_dir)).write.parquet(path)
    return momentum.momentum_backtest(spark.read.parquet(path))
