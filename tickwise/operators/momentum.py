"""Backtest of a portfolio that each month holds the tickers that rose most over the past year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.price_history import ADJUSTED_BARS_CTE

FORMATION_MONTHS = 12


def monthly_scores(adjusted: DataFrame) -> DataFrame:
    """Per month and eligible ticker its score, its return in the month and whether the portfolio holds it.

    A ticker is eligible if it has a price in the month before and in the one a year before that; the score is the first
    over the second. The portfolio holds the fifth with the highest scores. A ticker without a price in the month returns 0.
    """
    prices = adjusted.where("adj_close > 0 AND NOT isnan(adj_close)").groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.max_by("adj_close", "date").alias("price")
    )
    recent = prices.select("ticker", F.add_months("month", 1).alias("month"), F.col("price").alias("recent"))
    old = prices.select("ticker", F.add_months("month", 1 + FORMATION_MONTHS).alias("month"), F.col("price").alias("old"))
    last = prices.agg(F.max("month").alias("last"))
    known = recent.join(old, ["ticker", "month"]).join(prices, ["ticker", "month"], "left").join(F.broadcast(last), F.col("month") <= F.col("last"))
    scores = known.select(
        "month", "ticker", (F.col("recent") / F.col("old")).alias("score"), F.coalesce(F.col("price") / F.col("recent") - 1, F.lit(0.0)).alias("return")
    )
    month = Window.partitionBy("month")
    place = F.row_number().over(month.orderBy(F.desc("score"), "ticker"))
    return scores.withColumn("held", place <= F.ceil(F.count(F.lit(1)).over(month) / 5))


def momentum_backtest(scores: DataFrame) -> DataFrame:
    """Per month the portfolio's size, its turnover, its return beside that of all eligible tickers, and its value."""
    before = scores.where("held").select(F.add_months("month", 1).alias("month"), "ticker", F.lit(1).alias("kept"))
    months = scores.join(before, ["month", "ticker"], "left").groupBy("month").agg(
        F.count_if("held").alias("holding_count"), F.avg(F.when(F.col("held"), F.when(F.col("kept").isNull(), 1.0).otherwise(0.0))).alias("turnover"),
        F.avg(F.when(F.col("held"), F.col("return"))).alias("portfolio_return"), F.avg("return").alias("market_return"),
    )
    # One row per month, so a window over all of them stays small.
    return months.withColumn("portfolio_value", F.product(1 + F.col("portfolio_return")).over(Window.orderBy("month")))


# Reference SQL (DuckDB dialect) over the views daily_bars and corporate_actions.
MOMENTUM_BACKTEST_SQL = f"""
WITH {ADJUSTED_BARS_CTE},
m AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(adj_close, date) AS price
      FROM adjusted WHERE adj_close > 0 GROUP BY ALL),
e AS (SELECT a.ticker, CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month, a.price / b.price AS score, coalesce(c.price / a.price - 1, 0) AS r
      FROM m a JOIN m b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 12 MONTH
      LEFT JOIN m c ON c.ticker = a.ticker AND c.month = a.month + INTERVAL 1 MONTH
      WHERE a.month < (SELECT max(month) FROM m)),
h AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker) <= ceil(count(*) OVER (PARTITION BY month) / 5.0) AS held FROM e),
s AS (SELECT h.month, count(*) FILTER (h.held)::BIGINT AS holding_count, avg((p.ticker IS NULL)::INT) FILTER (h.held) AS turnover,
             avg(h.r) FILTER (h.held) AS portfolio_return, avg(h.r) AS market_return
      FROM h LEFT JOIN h p ON p.ticker = h.ticker AND p.held AND p.month = h.month - INTERVAL 1 MONTH GROUP BY h.month)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY month) AS portfolio_value FROM s
"""
