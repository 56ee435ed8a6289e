"""Reports over curated bars: per-ticker, per-date and per-period summaries.

All inputs are curated bars (one row per date and ticker, latest delivery;
see ``operators.bars.curated_bars``). Because a ticker has at most one bar per
date, windows partitioned by ticker hold at most one row per calendar day,
whatever the size of the bar history across tickers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import (
    daily_return,
    exact_mean,
    mean_cents_rounded,
    return_cents,
    round_half_away,
    traded_value,
    traded_value_exact,
)
from tickwise.operators.analytics import TRADING_DAYS_PER_YEAR
from tickwise.operators.bars import CURATED_BARS_CTE


def _annualise(sd: F.Column, trading_days: int) -> F.Column:
    return sd * F.lit(math.sqrt(trading_days))


def with_returns(curated: DataFrame) -> DataFrame:
    """Curated bars with ``daily_return`` and its exact ``cents``."""
    return curated.withColumn("daily_return", daily_return()).withColumn("cents", return_cents())


def ticker_return_summary(curated: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker: bars, non-null returns, their mean and sample deviation,
    annualised volatility, and mean and total traded value (no extra rounding)."""
    tv = traded_value_exact()
    sd = F.stddev_samp("daily_return")
    return with_returns(curated).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.count("cents").alias("return_count"),
        exact_mean(F.sum("cents"), F.count("cents")).alias("avg_daily_return"),
        sd.alias("return_stddev"),
        _annualise(sd, trading_days).alias("annualized_volatility"),
        F.try_divide(F.sum(tv).cast("double"), F.count(tv)).alias("avg_traded_value"),
        F.sum(tv).cast("double").alias("total_traded_value"),
    )


def daily_market_summary(curated: DataFrame) -> DataFrame:
    """Per date: bars, advancers, decliners, the rounded exact mean return,
    total volume and total traded value."""
    ret = F.col("daily_return")
    return with_returns(curated).groupBy("date").agg(
        F.count(F.lit(1)).alias("ticker_count"),
        F.count(F.when(ret > 0, 1)).alias("advancers"),
        F.count(F.when(ret < 0, 1)).alias("decliners"),
        mean_cents_rounded(F.sum("cents"), F.count("cents")).alias("avg_daily_return"),
        F.sum("volume").alias("total_volume"),
        F.sum(traded_value_exact()).cast("double").alias("total_traded_value"),
    )


def rounded_volatility(curated: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker: deviation of returns rounded to 2 places and its annualised
    value rounded again, as the bar analytics compute them."""
    sd = round_half_away(F.stddev_samp("daily_return"), 2)
    per_ticker = with_returns(curated).groupBy("ticker").agg(sd.alias("return_stddev"))
    return per_ticker.select(
        "ticker",
        "return_stddev",
        round_half_away(_annualise(F.col("return_stddev"), trading_days), 2).alias("annualized_volatility"),
    )


def volatility_ranking(curated: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Tickers with two or more returns ranked by rounded annualised volatility;
    equal values share a rank (1 + number of strictly greater values).

    The ranking window spans the per-ticker summary, one row per ticker.
    """
    vol = rounded_volatility(curated, trading_days).where(F.col("return_stddev").isNotNull())
    return vol.select(
        "ticker",
        "return_stddev",
        "annualized_volatility",
        F.rank().over(Window.orderBy(F.col("annualized_volatility").desc())).alias("rank"),
    )


def top_traded_days_per_ticker(curated: DataFrame, n: int = 5) -> DataFrame:
    """Each ticker's ``n`` bars of largest traded value, ranked 1..n, ties by earlier date.

    A ranking window filtered on the rank lets Spark keep only the best ``n``
    rows per ticker in each partition before the shuffle.
    """
    tv = curated.select("ticker", "date", "close", "volume", traded_value().alias("traded_value")).where(
        F.col("traded_value").isNotNull()
    )
    w = Window.partitionBy("ticker").orderBy(F.col("traded_value").desc(), F.col("date").asc())
    return (
        tv.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("ticker", "rank", "date", "close", "volume", "traded_value")
    )


def yearly_volatility(curated: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker and calendar year: non-null returns, their sample deviation
    and its annualised value, unrounded."""
    sd = F.stddev_samp("daily_return")
    return (
        with_returns(curated)
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count("daily_return").alias("return_count"),
            sd.alias("return_stddev"),
            _annualise(sd, trading_days).alias("annualized_volatility"),
        )
    )


def rolling_volatility(
    curated: DataFrame, window_bars: int = 20, trading_days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Per bar: sample deviation of the ticker's last ``window_bars`` returns
    (the bar and those just before it, date gaps ignored) and its annualised
    value; null while the window is short or holds a null return."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(window_bars - 1), 0)
    full = (F.count(F.lit(1)).over(w) == window_bars) & (F.count("daily_return").over(w) == window_bars)
    sd = F.when(full, F.stddev_samp("daily_return").over(w))
    return (
        with_returns(curated)
        .select("ticker", "date", sd.alias("rolling_stddev"))
        .withColumn("rolling_volatility", _annualise(F.col("rolling_stddev"), trading_days))
    )


def monthly_average_return(curated: DataFrame) -> DataFrame:
    """Per calendar month (its first day): non-null returns and their exact, unrounded mean."""
    return (
        with_returns(curated)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("cents").alias("return_count"),
            exact_mean(F.sum("cents"), F.count("cents")).alias("avg_daily_return"),
        )
    )


def ticker_period_summary(curated: DataFrame) -> DataFrame:
    """Per ticker: first and last bar dates, the first bar's open, the last
    bar's close, and the extreme high and low (NaN counted as missing)."""
    return curated.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("open", "date").alias("first_open"),
        F.max_by("close", "date").alias("last_close"),
        F.max(F.nanvl("high", F.lit(None).cast("double"))).alias("max_high"),
        F.min(F.nanvl("low", F.lit(None).cast("double"))).alias("min_low"),
    )


def _listed(curated: DataFrame, listings: DataFrame, columns: list[str]) -> DataFrame:
    return curated.join(listings.select("ticker", *columns), "ticker", "inner")


def average_return_by_sector(curated: DataFrame, listings: DataFrame) -> DataFrame:
    """Per date and listed sector (null sector its own group): bars and the
    rounded exact mean return. Unlisted tickers are left out."""
    return (
        with_returns(_listed(curated, listings, ["sector"]))
        .groupBy("date", "sector")
        .agg(
            F.count(F.lit(1)).alias("ticker_count"),
            mean_cents_rounded(F.sum("cents"), F.count("cents")).alias("avg_daily_return"),
        )
    )


def traded_value_by_exchange_month(curated: DataFrame, listings: DataFrame) -> DataFrame:
    """Money traded per exchange, listing currency and month, never converted;
    tickers counted distinct. Sums per ticker first, then per group, so the
    distinct count needs no separate pass."""
    per_ticker = (
        _listed(curated, listings, ["exchange", "currency"])
        .groupBy("exchange", "currency", F.trunc("date", "month").alias("month"), "ticker")
        .agg(F.sum(traded_value_exact()).alias("tv"))
    )
    return per_ticker.groupBy("exchange", "currency", "month").agg(
        F.count(F.lit(1)).alias("ticker_count"),
        F.sum("tv").cast("double").alias("total_traded_value"),
    )


def ticker_market_beta(curated: DataFrame) -> DataFrame:
    """Per ticker: dates with a return, and the least-squares slope (beta) and
    intercept (alpha) of its return on the market's mean return of the date.

    Market returns form one row per date, small enough for Spark to
    broadcast; betas come from mergeable moments (covariance and variance).
    """
    returns = with_returns(curated).select("ticker", "date", "daily_return", "cents")
    market = returns.groupBy("date").agg(
        exact_mean(F.sum("cents"), F.count("cents")).alias("market_return")
    )
    pairs = returns.where(F.col("daily_return").isNotNull()).join(market, "date", "inner")
    stats = pairs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("daily_return", "market_return").alias("cov"),
        F.var_pop("market_return").alias("var_m"),
        F.min("market_return").alias("min_m"),
        F.max("market_return").alias("max_m"),
        F.avg("daily_return").alias("mean_r"),
        F.avg("market_return").alias("mean_m"),
    )
    ok = (F.col("n") >= 2) & (F.col("min_m") < F.col("max_m"))
    beta = F.when(ok, F.col("cov") / F.col("var_m"))
    return stats.select(
        "ticker",
        "n",
        beta.alias("beta"),
        F.when(ok, F.col("mean_r") - beta * F.col("mean_m")).alias("alpha"),
    )


def approx_return_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ticker with returns: exact count and approximate 5th, 50th and 95th
    percentiles (rank error at most count / accuracy). The sketches merge
    map-side, so a hot ticker is summarised in parallel."""
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return (
        with_returns(curated)
        .groupBy("ticker")
        .agg(F.count("daily_return").alias("return_count"), q.alias("q"))
        .where(F.col("return_count") > 0)
        .select(
            "ticker",
            "return_count",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


def percent_return_volatility(curated: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker: daily returns as a fraction of the open, (close - open) /
    open, with their count, mean, sample deviation and annualised volatility.

    Unlike price-unit returns these compare across price levels, so an
    expensive ticker does not dominate. Bars with a missing or zero open have
    no return.
    """
    pct = F.try_divide(F.col("close") - F.col("open"), F.when(F.col("open") != 0, F.col("open")))
    sd = F.stddev_samp("return_pct")
    return (
        curated.select("ticker", pct.alias("return_pct"))
        .groupBy("ticker")
        .agg(
            F.count("return_pct").alias("return_count"),
            F.avg("return_pct").alias("avg_return_pct"),
            sd.alias("return_pct_stddev"),
            _annualise(sd, trading_days).alias("annualized_volatility_pct"),
        )
    )


def sector_volatility_ranking(
    curated: DataFrame, listings: DataFrame, trading_days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Per calendar year and listed sector (null sector its own group): tickers,
    percentage returns (close - open) / open pooled over the sector's bars,
    their sample deviation and annualised volatility, and the sector's rank
    within the year (1 = most volatile; equal values share a rank).

    Sums combine map-side per (year, sector); the ranking window holds one row
    per sector of a year.
    """
    pct = F.try_divide(F.col("close") - F.col("open"), F.when(F.col("open") != 0, F.col("open")))
    sd = F.stddev_samp("return_pct")
    per_sector = (
        _listed(curated, listings, ["sector"])
        .select(F.year("date").alias("year"), "sector", "ticker", pct.alias("return_pct"))
        .groupBy("year", "sector")
        .agg(
            F.count_distinct("ticker").alias("ticker_count"),
            F.count("return_pct").alias("return_count"),
            sd.alias("return_pct_stddev"),
            _annualise(sd, trading_days).alias("annualized_volatility_pct"),
        )
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("annualized_volatility_pct").desc_nulls_last()))
    return per_sector.withColumn("rank", rank)


def drawdown_by_ticker(curated: DataFrame) -> DataFrame:
    """Per ticker: the largest fall of the close from a running peak, as a
    fraction (close / peak - 1, at most 0), with the peak's and the trough's
    dates and closes. The peak is the first date the running high close was
    reached; among equal falls the earliest trough wins. While the peak is 0 there
    is no fall.

    Running peaks come from a window per ticker over curated bars (one row per
    ticker and day); the worst fall is then a mergeable ``min`` over structs.
    """
    closes = curated.select("ticker", "date", "close").where(F.col("close").isNotNull())
    running = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("close"), (-F.unix_date("date")).alias("neg_day"), F.col("date"))).over(running)
    with_peak = closes.withColumn("peak", peak).withColumn(
        "drawdown", F.coalesce(F.try_divide(F.col("close"), F.col("peak.close")), F.lit(1.0)) - F.lit(1.0)
    )
    worst = with_peak.groupBy("ticker").agg(
        F.min(
            F.struct(
                F.col("drawdown"),
                F.col("date").alias("trough_date"),
                F.col("close").alias("trough_close"),
                F.col("peak.date").alias("peak_date"),
                F.col("peak.close").alias("peak_close"),
            )
        ).alias("w")
    )
    return worst.select(
        "ticker", "w.peak_date", "w.peak_close", "w.trough_date", "w.trough_close",
        F.col("w.drawdown").alias("max_drawdown"),
    )


FEATURE_COLUMNS = ["open", "high", "low", "close", "volume", "daily_return"]


def feature_correlation(bars: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the model's numeric inputs
    (open, high, low, close, volume, daily_return) over complete bars: 1 on
    the diagonal, exactly symmetric, null where a column is constant.

    One aggregation pass computes each unordered pair once; the 36 rows come
    from unpivoting that single row.
    """
    prices = ["open", "high", "low", "close"]
    complete = bars
    for p in prices:
        complete = complete.where(F.col(p).isNotNull() & ~F.isnan(p))
    complete = complete.where(F.col("volume").isNotNull()).select(
        *[F.col(p) for p in prices],
        F.col("volume").cast("double").alias("volume"),
        daily_return().alias("daily_return"),
    )
    cols = FEATURE_COLUMNS
    aggs = [F.stddev_pop(c).alias(f"sd_{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs += [F.corr(a, b).alias(f"c_{a}__{b}") for a, b in pairs]
    stats = complete.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both_vary = (F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0)
            if i == j:
                value = F.when(both_vary, F.lit(1.0))
            else:
                x, y = (a, b) if i < j else (b, a)
                value = F.when(both_vary, F.col(f"c_{x}__{y}"))
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), value.alias("correlation")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# Reference SQL (DuckDB dialect) over views daily_bars and listings. ``curated``
# is the curated bar table; returns are rounded half away from zero on the
# shortest decimal text of the double difference.

RETURN_SQL = "(CAST(round(CAST(CAST(close - open AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) + 0.0)"
_RETURNS_CTE = f"""{CURATED_BARS_CTE},
r AS (SELECT *, {RETURN_SQL} AS daily_return,
             CAST(round({RETURN_SQL} * 100) AS BIGINT) AS cents,
             CAST(volume AS DECIMAL(38, 0)) * CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 10)) AS tv
      FROM curated)"""
_ROUNDED_MEAN_SQL = (
    "CASE WHEN count(cents) > 0 THEN CAST(sign(sum(cents)) * ((abs(sum(cents)) // count(cents)) + "
    "CASE WHEN 2 * (abs(sum(cents)) % count(cents)) >= count(cents) THEN 1 ELSE 0 END) AS DOUBLE) "
    "/ 100.0 + 0.0 END"
)
_EXACT_MEAN_SQL = "CASE WHEN count(cents) > 0 THEN CAST(sum(cents) AS DOUBLE) / (count(cents) * 100.0) END"

TICKER_RETURN_SUMMARY_SQL = f"""
WITH {_RETURNS_CTE}
SELECT ticker, count(*)::BIGINT AS bar_count, count(cents)::BIGINT AS return_count,
       {_EXACT_MEAN_SQL} AS avg_daily_return,
       stddev_samp(daily_return) AS return_stddev,
       stddev_samp(daily_return) * sqrt(250.0) AS annualized_volatility,
       CAST(sum(tv) / count(tv) AS DOUBLE) AS avg_traded_value,
       CAST(sum(tv) AS DOUBLE) AS total_traded_value
FROM r GROUP BY ticker
"""

DAILY_MARKET_SUMMARY_SQL = f"""
WITH {_RETURNS_CTE}
SELECT date, count(*)::BIGINT AS ticker_count,
       count(*) FILTER (WHERE daily_return > 0)::BIGINT AS advancers,
       count(*) FILTER (WHERE daily_return < 0)::BIGINT AS decliners,
       {_ROUNDED_MEAN_SQL} AS avg_daily_return,
       sum(volume)::BIGINT AS total_volume,
       CAST(sum(tv) AS DOUBLE) AS total_traded_value
FROM r GROUP BY date
"""

VOLATILITY_RANKING_SQL = f"""
WITH {_RETURNS_CTE},
sd AS (SELECT ticker,
              CAST(round(CAST(CAST(stddev_samp(daily_return) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
                AS return_stddev
       FROM r GROUP BY ticker HAVING count(daily_return) >= 2),
vol AS (SELECT ticker, return_stddev,
               CAST(round(CAST(CAST(return_stddev * sqrt(250.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
                 AS annualized_volatility FROM sd)
SELECT ticker, return_stddev, annualized_volatility,
       CAST(rank() OVER (ORDER BY annualized_volatility DESC) AS INTEGER) AS rank
FROM vol
"""

TOP_TRADED_DAYS_PER_TICKER_SQL = f"""
WITH {CURATED_BARS_CTE},
tv AS (SELECT ticker, date, close, volume, CAST(volume AS DOUBLE) * close AS traded_value
       FROM curated WHERE volume IS NOT NULL AND close IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY traded_value DESC, date)
                          AS INTEGER) AS rank FROM tv)
SELECT ticker, rank, date, close, volume, traded_value FROM ranked WHERE rank <= 5
"""

YEARLY_VOLATILITY_SQL = f"""
WITH {_RETURNS_CTE}
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(daily_return)::BIGINT AS return_count,
       stddev_samp(daily_return) AS return_stddev,
       stddev_samp(daily_return) * sqrt(250.0) AS annualized_volatility
FROM r GROUP BY ALL
"""

ROLLING_VOLATILITY_20D_SQL = f"""
WITH {_RETURNS_CTE},
w AS (SELECT ticker, date,
        count(*) OVER win AS n, count(daily_return) OVER win AS nr,
        stddev_samp(daily_return) OVER win AS sd
      FROM r WINDOW win AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date, CASE WHEN n = 20 AND nr = 20 THEN sd END AS rolling_stddev,
       CASE WHEN n = 20 AND nr = 20 THEN sd * sqrt(250.0) END AS rolling_volatility
FROM w
"""

MONTHLY_AVERAGE_RETURN_SQL = f"""
WITH {_RETURNS_CTE}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(cents)::BIGINT AS return_count,
       {_EXACT_MEAN_SQL} AS avg_daily_return
FROM r GROUP BY 1
"""

TICKER_PERIOD_SUMMARY_SQL = f"""
WITH {CURATED_BARS_CTE}
SELECT ticker, min(date) AS first_date, max(date) AS last_date,
       arg_min_null(open, date) AS first_open, arg_max_null(close, date) AS last_close,
       max(high) AS max_high, min(low) AS min_low
FROM curated GROUP BY ticker
"""

AVERAGE_RETURN_BY_SECTOR_SQL = f"""
WITH {_RETURNS_CTE}
SELECT r.date, l.sector, count(*)::BIGINT AS ticker_count, {_ROUNDED_MEAN_SQL} AS avg_daily_return
FROM r JOIN listings l ON l.ticker = r.ticker
GROUP BY r.date, l.sector
"""

TRADED_VALUE_BY_EXCHANGE_MONTH_SQL = f"""
WITH {_RETURNS_CTE}
SELECT l.exchange, l.currency, CAST(date_trunc('month', r.date) AS DATE) AS month,
       count(DISTINCT r.ticker)::BIGINT AS ticker_count, CAST(sum(r.tv) AS DOUBLE) AS total_traded_value
FROM r JOIN listings l ON l.ticker = r.ticker
GROUP BY 1, 2, 3
"""

TICKER_MARKET_BETA_SQL = f"""
WITH {_RETURNS_CTE},
m AS (SELECT date, {_EXACT_MEAN_SQL} AS market_return FROM r GROUP BY date),
p AS (SELECT r.ticker, r.daily_return AS y, m.market_return AS x FROM r JOIN m USING (date)
      WHERE r.daily_return IS NOT NULL),
s AS (SELECT ticker, count(*)::BIGINT AS n, covar_pop(y, x) AS c, var_pop(x) AS v,
             min(x) AS lo, max(x) AS hi, avg(y) AS my, avg(x) AS mx FROM p GROUP BY ticker)
SELECT ticker, n, CASE WHEN n >= 2 AND lo < hi THEN c / v END AS beta,
       CASE WHEN n >= 2 AND lo < hi THEN my - (c / v) * mx END AS alpha
FROM s
"""

_CORR_PAIRS = [
    (a, b) for a in FEATURE_COLUMNS for b in FEATURE_COLUMNS
]
FEATURE_CORRELATION_SQL = (
    """
WITH f AS (
  SELECT open, high, low, close, CAST(volume AS DOUBLE) AS volume, """
    + RETURN_SQL
    + """ AS daily_return
  FROM daily_bars
  WHERE open IS NOT NULL AND CAST(open AS VARCHAR) <> 'nan' AND high IS NOT NULL AND CAST(high AS VARCHAR) <> 'nan'
    AND low IS NOT NULL AND CAST(low AS VARCHAR) <> 'nan' AND close IS NOT NULL AND CAST(close AS VARCHAR) <> 'nan'
    AND volume IS NOT NULL
)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
        + ("1.0" if a == b else f"corr({a}, {b})")
        + " END AS correlation FROM f"
        for a, b in _CORR_PAIRS
    )
)

PERCENT_RETURN_VOLATILITY_SQL = f"""
WITH {CURATED_BARS_CTE},
p AS (SELECT ticker, CASE WHEN open <> 0 THEN (close - open) / open END AS r FROM curated)
SELECT ticker, count(r)::BIGINT AS return_count, avg(r) AS avg_return_pct, stddev_samp(r) AS return_pct_stddev,
       stddev_samp(r) * sqrt(250.0) AS annualized_volatility_pct
FROM p GROUP BY ticker
"""

SECTOR_VOLATILITY_RANKING_SQL = f"""
WITH {CURATED_BARS_CTE},
p AS (SELECT CAST(year(c.date) AS INTEGER) AS year, l.sector, c.ticker,
             CASE WHEN c.open <> 0 THEN (c.close - c.open) / c.open END AS r
      FROM curated c JOIN listings l ON l.ticker = c.ticker),
s AS (SELECT year, sector, count(DISTINCT ticker)::BIGINT AS ticker_count, count(r)::BIGINT AS return_count,
             stddev_samp(r) AS return_pct_stddev, stddev_samp(r) * sqrt(250.0) AS annualized_volatility_pct
      FROM p GROUP BY year, sector)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY annualized_volatility_pct DESC NULLS LAST) AS INTEGER) AS rank
FROM s
"""

DRAWDOWN_BY_TICKER_SQL = f"""
WITH {CURATED_BARS_CTE},
c AS (SELECT ticker, date, close FROM curated WHERE close IS NOT NULL),
r AS (SELECT ticker, date, close,
             max(close) OVER w AS peak_close,
             arg_max(date, struct_pack(c := close, d := -epoch(date))) OVER w AS peak_date
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, close / peak_close - 1.0 AS drawdown,
             row_number() OVER (PARTITION BY ticker ORDER BY close / peak_close - 1.0, date) AS rn FROM r)
SELECT ticker, peak_date, peak_close, date AS trough_date, close AS trough_close, drawdown AS max_drawdown
FROM d WHERE rn = 1
"""
