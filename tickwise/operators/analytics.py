"""The daily-bar analytics: returns, traded value and volatility.

Returns are price differences (close minus open) rounded to cents, not
percentages, so expensive tickers dominate means and volatilities. Rounding
compounds on purpose: per row, after averaging, and after annualising.

Inputs are raw bar tables (date as text, ticker as stored); the operators
parse dates strictly themselves. Means and sums are exact: returns are
aggregated as integer cents and traded values as decimals, so results do not
depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import (
    daily_return,
    mean_cents_rounded,
    return_cents,
    round_half_away,
    strict_date,
    traded_value,
    traded_value_exact,
)

TRADING_DAYS_PER_YEAR = 250


def bar_date(bars: DataFrame) -> F.Column:
    """The bar's calendar date: the column itself when the bars are already
    typed, else the strict reading of the date text."""
    if isinstance(bars.schema["date"].dataType, T.DateType):
        return F.col("date")
    return strict_date("date")


def parse_bar_dates(bars: DataFrame) -> DataFrame:
    """Every bar's date text beside its strict ``yyyy-MM-dd`` reading."""
    return bars.select(
        F.col("date").alias("date_text"),
        F.col("ticker"),
        strict_date("date").alias("date"),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Per bar: parsed date, ticker as stored and the rounded daily return."""
    return bars.select(
        bar_date(bars).alias("date"),
        F.col("ticker"),
        daily_return().alias("daily_return"),
    )


def average_daily_return(bars: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded returns of all bars of each date, to
    2 places; the null date collects texts that fail to parse.

    Aggregates integer cents (partial aggregation before the shuffle), then
    rounds the exact mean once.
    """
    per_row = bars.select(bar_date(bars).alias("date"), return_cents().alias("cents"))
    return per_row.groupBy("date").agg(
        mean_cents_rounded(F.sum("cents"), F.count("cents")).alias("avg_daily_return")
    )


def with_traded_value(bars: DataFrame) -> DataFrame:
    """Every bar with its parsed date and ``traded_value`` = volume x close."""
    return bars.select(
        bar_date(bars).alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "ticker",
        "received_at",
        traded_value().alias("traded_value"),
    )


def top_traded_days(bars: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` bars of largest traded value, ranked from 1.

    Ties go to the earlier parsed date (null last), then ticker text, then
    arrival time. ``orderBy().limit()`` plans as a distributed top-k: each
    partition keeps its best ``n`` before the single merge.
    """
    order = [
        F.col("traded_value").desc(),
        F.col("date").asc_nulls_last(),
        F.col("ticker").asc(),
        F.col("received_at").asc(),
    ]
    top = with_traded_value(bars).where(F.col("traded_value").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "date",
        "ticker",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "traded_value",
    )


def _traded_value_stats(bars: DataFrame) -> DataFrame:
    tv = traded_value_exact()
    return bars.groupBy("ticker").agg(
        F.try_divide(F.sum(tv).cast("double"), F.count(tv)).alias("avg_traded_value"),
        F.sum(tv).cast("double").alias("total_traded_value"),
    )


def avg_traded_value_by_ticker(bars: DataFrame) -> DataFrame:
    """Exact mean of volume x close per ticker text as stored."""
    return _traded_value_stats(bars).select("ticker", "avg_traded_value")


def total_traded_value_by_ticker(bars: DataFrame) -> DataFrame:
    """Exact sum of volume x close per ticker text as stored."""
    return _traded_value_stats(bars).select("ticker", "total_traded_value")


def ticker_traded_value_ranking(bars: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tickers of highest average traded value, ranked from 1, ties by ticker."""
    order = [F.col("avg_traded_value").desc(), F.col("ticker").asc()]
    top = (
        avg_traded_value_by_ticker(bars)
        .where(F.col("avg_traded_value").isNotNull())
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "ticker", "avg_traded_value"
    )


def return_volatility(bars: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker text: sample standard deviation of the rounded returns, to 2
    places, and that rounded value annualised by sqrt(trading_days), rounded again."""
    sd = round_half_away(F.stddev_samp(daily_return()), 2)
    per_ticker = bars.groupBy("ticker").agg(sd.alias("return_stddev"))
    return per_ticker.select(
        "ticker",
        "return_stddev",
        round_half_away(F.col("return_stddev") * F.sqrt(F.lit(float(trading_days))), 2).alias(
            "annualized_volatility"
        ),
    )


def most_volatile_ticker(bars: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """The ticker of largest annualised volatility; ties to the first ticker text."""
    return (
        return_volatility(bars, trading_days)
        .where(F.col("annualized_volatility").isNotNull())
        .orderBy(F.col("annualized_volatility").desc(), F.col("ticker").asc())
        .limit(1)
        .select("ticker", "annualized_volatility")
    )


def first_bars_by_date(bars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` daily returns by date (null first), ticker, then return
    (null first), numbered from 1."""
    order = [
        F.col("date").asc_nulls_first(),
        F.col("ticker").asc(),
        F.col("daily_return").asc_nulls_first(),
    ]
    top = daily_returns(bars).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "date",
        "ticker",
        "daily_return",
    )


# Reference SQL (DuckDB dialect) stating what the operators above return, over
# a view ``daily_bars``. Dates are read strictly; returns are rounded half away
# from zero on the shortest decimal text of the double difference.
_PARSED_BARS_SQL = """
parsed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         date AS date_text, open, high, low, close, volume, ticker, received_at,
         CAST(round(CAST(CAST(close - open AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0
           AS daily_return
  FROM daily_bars
)"""

PARSE_BAR_DATES_SQL = f"""
WITH {_PARSED_BARS_SQL}
SELECT date_text, ticker, date FROM parsed
"""

DAILY_RETURNS_SQL = f"""
WITH {_PARSED_BARS_SQL}
SELECT date, ticker, daily_return FROM parsed
"""

AVERAGE_DAILY_RETURN_SQL = f"""
WITH {_PARSED_BARS_SQL},
sums AS (
  SELECT date, sum(CAST(round(daily_return * 100) AS BIGINT)) AS s, count(daily_return) AS n
  FROM parsed GROUP BY date
)
SELECT date,
       CASE WHEN n > 0 THEN
         CAST(sign(s) * ((abs(s) // n) + CASE WHEN 2 * (abs(s) % n) >= n THEN 1 ELSE 0 END) AS DOUBLE)
           / 100.0 + 0.0
       END AS avg_daily_return
FROM sums
"""

TRADED_VALUE_SQL = f"""
WITH {_PARSED_BARS_SQL}
SELECT date, open, high, low, close, volume, ticker, received_at,
       CAST(volume AS DOUBLE) * close AS traded_value
FROM parsed
"""

TOP_TRADED_DAYS_SQL = f"""
WITH {_PARSED_BARS_SQL},
tv AS (SELECT *, CAST(volume AS DOUBLE) * close AS traded_value FROM parsed
       WHERE volume IS NOT NULL AND close IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY traded_value DESC, date ASC NULLS LAST, ticker, received_at)
            AS INTEGER) AS rank,
       date, ticker, open, high, low, close, volume, traded_value
FROM tv
ORDER BY traded_value DESC, date ASC NULLS LAST, ticker, received_at
LIMIT 20
"""

_EXACT_TRADED_VALUE_SQL = """
tv AS (
  SELECT ticker,
         CAST(volume AS DECIMAL(38, 0)) * CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 10)) AS v
  FROM daily_bars
)"""

AVG_TRADED_VALUE_BY_TICKER_SQL = f"""
WITH {_EXACT_TRADED_VALUE_SQL}
SELECT ticker, CAST(sum(v) / count(v) AS DOUBLE) AS avg_traded_value FROM tv GROUP BY ticker
"""

TOTAL_TRADED_VALUE_BY_TICKER_SQL = f"""
WITH {_EXACT_TRADED_VALUE_SQL}
SELECT ticker, CAST(sum(v) AS DOUBLE) AS total_traded_value FROM tv GROUP BY ticker
"""

TICKER_TRADED_VALUE_RANKING_SQL = f"""
WITH {_EXACT_TRADED_VALUE_SQL},
avgs AS (SELECT ticker, CAST(sum(v) / count(v) AS DOUBLE) AS avg_traded_value
         FROM tv GROUP BY ticker HAVING count(v) > 0)
SELECT CAST(row_number() OVER (ORDER BY avg_traded_value DESC, ticker) AS INTEGER) AS rank,
       ticker, avg_traded_value
FROM avgs ORDER BY avg_traded_value DESC, ticker LIMIT 20
"""

_VOLATILITY_SQL = f"""
{_PARSED_BARS_SQL},
sd AS (
  SELECT ticker,
         CAST(round(CAST(CAST(stddev_samp(daily_return) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
           AS return_stddev
  FROM parsed GROUP BY ticker
),
vol AS (
  SELECT ticker, return_stddev,
         CAST(round(CAST(CAST(return_stddev * sqrt(250.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
           AS annualized_volatility
  FROM sd
)"""

RETURN_VOLATILITY_SQL = f"""
WITH {_VOLATILITY_SQL}
SELECT ticker, return_stddev, annualized_volatility FROM vol
"""

MOST_VOLATILE_TICKER_SQL = f"""
WITH {_VOLATILITY_SQL}
SELECT ticker, annualized_volatility FROM vol
WHERE annualized_volatility IS NOT NULL
ORDER BY annualized_volatility DESC, ticker LIMIT 1
"""

FIRST_BARS_BY_DATE_SQL = f"""
WITH {_PARSED_BARS_SQL}
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST, ticker, daily_return ASC NULLS FIRST)
            AS INTEGER) AS position,
       date, ticker, daily_return
FROM parsed
ORDER BY date ASC NULLS FIRST, ticker, daily_return ASC NULLS FIRST
LIMIT 20
"""
