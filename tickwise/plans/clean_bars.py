"""Jobs over curated bars: curation, data-quality reports and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tickwise.operators import forecast, metrics, summaries
from tickwise.session import new_job_dir
from tickwise.sources import read_table, write_parquet


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_bars")


def _curated(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.curated_bars(_raw(spark, base_dir))


def write_curated_bars(curated: DataFrame, path: str) -> None:
    """Store curated bars with few months per file, sorted by date then ticker,
    so date filters prune files and row groups. Spark rebalances the months by
    size: a large one is written by several tasks."""
    months = curated.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    clustered = months.drop("month").sortWithinPartitions("date", "ticker")
    write_parquet(clustered, path)


def curated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the bars, store them in a fresh folder of the shared directory and
    return the stored table."""
    path = new_job_dir(spark, "curated_bars")
    write_curated_bars(_curated(spark, base_dir), path)
    return spark.read.parquet(path)


def invalid_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine failing bars apart from accepted ones; return the quarantine."""
    raw = _raw(spark, base_dir)
    listings = read_table(spark, base_dir, "listings")
    checked = bar_ops.bar_check_reasons(raw, listings)
    root = new_job_dir(spark, "bar_checks")
    write_parquet(checked, f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    write_parquet(stored.where("size(reasons) > 0"), f"{root}/quarantine")
    write_parquet(stored.where("size(reasons) = 0").drop("reasons"), f"{root}/accepted")
    return spark.read.parquet(f"{root}/quarantine")


def duplicate_bar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker-date keys delivered more than once."""
    return bar_ops.duplicate_bar_keys(_raw(spark, base_dir))


def missing_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed tickers lacking a bar on an open day of their exchange."""
    return bar_ops.missing_bars(
        _raw(spark, base_dir),
        read_table(spark, base_dir, "listings"),
        read_table(spark, base_dir, "trading_days"),
    )


def late_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery lateness of bars per date."""
    return bar_ops.late_bars(_raw(spark, base_dir))


def off_calendar_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated bars dated off their exchange calendar or listing period."""
    return bar_ops.off_calendar_bars(
        _curated(spark, base_dir),
        read_table(spark, base_dir, "listings"),
        read_table(spark, base_dir, "trading_days"),
    )


def ticker_return_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per ticker over the clean history."""
    return summaries.ticker_return_summary(_curated(spark, base_dir))


def daily_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market breadth, return and money traded per date."""
    return summaries.daily_market_summary(_curated(spark, base_dir))


def volatility_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers ranked by annualised volatility."""
    return summaries.volatility_ranking(_curated(spark, base_dir))


def top_traded_days_per_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's five bars of largest traded value."""
    return summaries.top_traded_days_per_ticker(_curated(spark, base_dir))


def yearly_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return volatility per ticker and year."""
    return summaries.yearly_volatility(_curated(spark, base_dir))


def rolling_volatility_20d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility of each ticker's last 20 returns, per bar."""
    return summaries.rolling_volatility(_curated(spark, base_dir), 20)


def monthly_average_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average daily return per calendar month."""
    return summaries.monthly_average_return(_curated(spark, base_dir))


def ticker_period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last dates and prices, and extremes, per ticker."""
    return summaries.ticker_period_summary(_curated(spark, base_dir))


def average_return_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average daily return per date and sector."""
    return summaries.average_return_by_sector(_curated(spark, base_dir), read_table(spark, base_dir, "listings"))


def traded_value_by_exchange_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money traded per exchange, currency and month."""
    return summaries.traded_value_by_exchange_month(
        _curated(spark, base_dir), read_table(spark, base_dir, "listings")
    )


def ticker_market_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beta and alpha of each ticker against the market's mean return."""
    return summaries.ticker_market_beta(_curated(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate return percentiles per ticker."""
    return summaries.approx_return_quantiles(_curated(spark, base_dir))


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations between the model's numeric inputs."""
    return summaries.feature_correlation(_raw(spark, base_dir))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error measures of the stand-in forecast close = open over every bar."""
    raw = _raw(spark, base_dir)
    return metrics.regression_metrics(raw, label="close", prediction="open")


def naive_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the 'tomorrow equals today' forecast of each next close."""
    return forecast.naive_forecast_metrics(_curated(spark, base_dir))


def next_day_close_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-close forecasts for the last 250 dates, trained on earlier dates. They
    are stored in a fresh folder of the shared directory, beside a report of
    their error and that of the baseline."""
    found = forecast.next_day_close_forecast(_curated(spark, base_dir))
    root = new_job_dir(spark, "next_day_close_forecast")
    write_parquet(found.report, f"{root}/error_report")
    write_parquet(found.predictions, f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions")


def percent_return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility of percentage daily returns per ticker."""
    return summaries.percent_return_volatility(_curated(spark, base_dir))


def listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each listing's expected open days that carry a bar."""
    return bar_ops.listing_coverage(
        _raw(spark, base_dir),
        read_table(spark, base_dir, "listings"),
        read_table(spark, base_dir, "trading_days"),
    )


def sector_volatility_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sectors ranked by volatility of percentage returns within each year."""
    return summaries.sector_volatility_ranking(_curated(spark, base_dir), read_table(spark, base_dir, "listings"))


def drawdown_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each ticker's close."""
    return summaries.drawdown_by_ticker(_curated(spark, base_dir))
