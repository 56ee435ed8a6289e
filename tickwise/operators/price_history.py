"""Long-term price history: prices adjusted for dividends and share issues, the returns and indexes built on
them, and every delivered version of a bar.

Windows run per ticker, exchange or bar, whose rows are at most one per date or delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import CURATED_BARS_CTE, clean_bars

PRICES = ["open", "high", "low", "close"]


def action_terms(actions: DataFrame) -> DataFrame:
    """Per ticker and ex-date the cash paid per share and the shares that one share turns into.

    Actions whose amount or ratio is missing or not above 0 are ignored.
    """
    cash = F.when(F.col("action_type") == "cash_dividend", F.nanvl("cash_amount", F.lit(None)))
    ratio = F.when(F.col("action_type") == "share_issue", F.nanvl("share_ratio", F.lit(None)))
    known = actions.select("ticker", F.col("ex_date").alias("date"), cash.alias("cash"), ratio.alias("ratio"))
    return known.where("date IS NOT NULL AND (cash > 0 OR ratio > 0)").groupBy("ticker", "date").agg(
        F.coalesce(F.sum("cash"), F.lit(0.0)).alias("cash"),
        F.coalesce(F.product("ratio"), F.lit(1.0)).alias("ratio"),
    )


def adjusted_bars(curated: DataFrame, actions: DataFrame) -> DataFrame:
    """Curated bars with factors for later dividends and share issues, and prices and volume times these factors.

    An ex-date lowers earlier prices by its cash as a share of the last close before it, and by its ratio. It
    counts only if that close exceeds the cash and the ticker has a bar on or after it. A ticker's latest bar
    stays as it is. The plain close is kept beside the adjusted one.
    """
    bars = curated.select("ticker", "date", *PRICES, "volume", F.lit(1).alias("is_bar"))
    events = bars.unionByName(action_terms(actions).withColumn("is_bar", F.lit(0)), allowMissingColumns=True)
    past = Window.partitionBy("ticker").orderBy("date", "is_bar").rowsBetween(Window.unboundedPreceding, -1)
    future = (
        Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("is_bar"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = (F.col("is_bar") == 0) & (F.col("last_close") > F.col("cash")) & (F.col("later_bars") > 0)
    factors = (
        events.withColumn("last_close", F.last("close", ignorenulls=True).over(past))
        .withColumn("later_bars", F.sum("is_bar").over(future))
        .withColumn("step", F.when(counted, (1 - F.col("cash") / F.col("last_close")) / F.col("ratio")).otherwise(1.0))
        .withColumn("share_step", F.when(counted, F.col("ratio")).otherwise(1.0))
        .withColumn("price_factor", F.product("step").over(future))
        .withColumn("volume_factor", F.product("share_step").over(future))
    )
    return factors.where("is_bar = 1").select(
        "date", "ticker", "price_factor", "volume_factor",
        *[(F.col(price) * F.col("price_factor")).alias(f"adj_{price}") for price in PRICES],
        (F.col("volume") * F.col("volume_factor")).alias("adj_volume"), "close",
    )


def total_return_by_ticker(adjusted: DataFrame) -> DataFrame:
    """Per ticker the return from its first to its last positive close, without and with dividends and share issues."""
    bar = F.struct("date", "close", "adj_close")
    ends = adjusted.where("close > 0").groupBy("ticker").agg(F.min(bar).alias("first"), F.max(bar).alias("last"))
    days = F.datediff("last_date", "first_date")
    return ends.select(
        "ticker", F.col("first.date").alias("first_date"), F.col("last.date").alias("last_date"),
        (F.col("last.close") / F.col("first.close") - 1).alias("price_return"),
        (F.col("last.adj_close") / F.col("first.adj_close") - 1).alias("total_return"),
    ).withColumn("annual_return", F.when(days > 0, F.pow(1 + F.col("total_return"), F.try_divide(F.lit(365.25), days)) - 1))


def exchange_index(adjusted: DataFrame, listings: DataFrame) -> DataFrame:
    """Per exchange and date the mean change of its tickers' adjusted closes, chained to an index that starts at 100."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    changes = adjusted.where("adj_close > 0").select(
        "ticker", "date", (F.col("adj_close") / F.lag("adj_close").over(by_date) - 1).alias("change")
    ).where("change IS NOT NULL")
    daily = changes.join(listings.select("ticker", "exchange"), "ticker").groupBy("exchange", "date").agg(
        F.count("change").alias("member_count"), F.avg("change").alias("index_return")
    )
    level = F.product(1 + F.col("index_return")).over(Window.partitionBy("exchange").orderBy("date"))
    return daily.withColumn("index_level", 100 * level)


def moving_average_crossings(adjusted: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Bars at which the mean of a ticker's last adjusted closes crosses the mean over a longer stretch.

    Means within 1e-9 of each other, relatively, are equal and change nothing.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    gap = F.col("short_average") - F.col("long_average")
    side = F.when(F.abs(gap) > 1e-9 * F.abs("long_average"), F.signum(gap))
    sides = (
        adjusted.where("adj_close IS NOT NULL")
        .select(
            "ticker", "date", F.row_number().over(by_date).alias("n"),
            F.avg("adj_close").over(by_date.rowsBetween(1 - short, 0)).alias("short_average"),
            F.avg("adj_close").over(by_date.rowsBetween(1 - long, 0)).alias("long_average"),
        )
        .where(F.col("n") >= long)
        .withColumn("side", side)
        .withColumn("before", F.last("side", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1)))
    )
    return sides.where("side <> before").select(
        "ticker", "date", F.when(F.col("side") > 0, "up").otherwise("down").alias("direction"),
        "short_average", "long_average",
    )


def bar_versions(bars: DataFrame) -> DataFrame:
    """Every delivered version of each bar, numbered by arrival, with the time from and to which it was current.

    Different rows of one bar that arrive at the same time are one version: the largest of them, kept whole.
    """
    values = F.max(F.struct("close", "open", "high", "low", "volume")).alias("v")
    versions = clean_bars(bars).groupBy("date", "ticker", "received_at").agg(values)
    arrival = Window.partitionBy("date", "ticker").orderBy("received_at")
    return versions.select(
        "date", "ticker", F.row_number().over(arrival).alias("version"), "v.open", "v.high", "v.low", "v.close",
        "v.volume", F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrival).alias("valid_to"),
    )


def sector_return_correlation(curated: DataFrame, listings: DataFrame) -> DataFrame:
    """Per year and pair of sectors the correlation of their mean daily percentage returns over common dates.

    Null if the dates are fewer than two or one sector's returns are all equal. Only one row per sector and date
    takes part in the join.
    """
    returns = curated.where("open <> 0 AND close IS NOT NULL").join(
        listings.where("sector IS NOT NULL").select("ticker", "sector"), "ticker"
    )
    daily = returns.groupBy("date", "sector").agg(F.avg(F.try_divide(F.col("close") - F.col("open"), "open")).alias("r"))
    first = daily.select("date", F.col("sector").alias("sector_a"), F.col("r").alias("a"))
    second = daily.select("date", F.col("sector").alias("sector_b"), F.col("r").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return first.join(second, "date").where("sector_a < sector_b").groupBy(
        F.year("date").alias("year"), "sector_a", "sector_b"
    ).agg(F.count(F.lit(1)).alias("day_count"), F.when(varied, F.corr("a", "b")).alias("correlation"))


# Reference SQL (DuckDB dialect) over views daily_bars, corporate_actions and listings.
ADJUSTED_BARS_CTE = f"""
{CURATED_BARS_CTE},
terms AS (
  SELECT ticker, ex_date,
         coalesce(sum(cash_amount) FILTER (action_type = 'cash_dividend' AND cash_amount > 0), 0) AS d,
         coalesce(product(share_ratio) FILTER (action_type = 'share_issue' AND share_ratio > 0), 1) AS r
  FROM corporate_actions GROUP BY ticker, ex_date
),
priced AS (
  SELECT t.*, (SELECT arg_max(c.close, c.date) FROM curated c
               WHERE c.ticker = t.ticker AND c.date < t.ex_date AND c.close IS NOT NULL) AS p
  FROM terms t WHERE t.ex_date <= (SELECT max(c.date) FROM curated c WHERE c.ticker = t.ticker)
),
factors AS (
  SELECT c.ticker, c.date, coalesce(product((1 - a.d / a.p) / a.r), 1) AS price_factor,
         coalesce(product(a.r), 1) AS volume_factor
  FROM curated c LEFT JOIN priced a ON a.ticker = c.ticker AND a.ex_date > c.date AND a.p > a.d
  GROUP BY c.ticker, c.date
),
adjusted AS (
  SELECT date, ticker, price_factor, volume_factor, open * price_factor AS adj_open, high * price_factor AS adj_high,
         low * price_factor AS adj_low, close * price_factor AS adj_close, volume * volume_factor AS adj_volume, close
  FROM curated JOIN factors USING (ticker, date)
)"""

ADJUSTED_BARS_SQL = f"WITH {ADJUSTED_BARS_CTE} SELECT * EXCLUDE (close) FROM adjusted"

TOTAL_RETURN_BY_TICKER_SQL = f"""
WITH {ADJUSTED_BARS_CTE},
e AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date,
             arg_max(close, date) / arg_min(close, date) - 1 AS price_return,
             arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS total_return
      FROM adjusted WHERE close > 0 GROUP BY ticker)
SELECT *, CASE WHEN last_date > first_date
               THEN pow(1 + total_return, 365.25 / (last_date - first_date)) - 1 END AS annual_return FROM e
"""

EXCHANGE_INDEX_SQL = f"""
WITH {ADJUSTED_BARS_CTE},
c AS (SELECT ticker, date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS change
      FROM adjusted WHERE adj_close > 0),
d AS (SELECT exchange, date, count(*)::BIGINT AS member_count, avg(change) AS index_return
      FROM c JOIN listings USING (ticker) WHERE change IS NOT NULL GROUP BY exchange, date)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY exchange ORDER BY date) AS index_level FROM d
"""

MOVING_AVERAGE_CROSSINGS_SQL = f"""
WITH {ADJUSTED_BARS_CTE},
m AS (SELECT ticker, date, row_number() OVER w AS n,
             avg(adj_close) OVER (w ROWS 49 PRECEDING) AS short_average,
             avg(adj_close) OVER (w ROWS 199 PRECEDING) AS long_average
      FROM adjusted WHERE adj_close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)),
s AS (SELECT *, short_average > long_average AS above FROM m
      WHERE n >= 200 AND abs(short_average - long_average) > 1e-9 * abs(long_average)),
b AS (SELECT *, lag(above) OVER (PARTITION BY ticker ORDER BY date) AS before FROM s)
SELECT ticker, date, CASE WHEN above THEN 'up' ELSE 'down' END AS direction, short_average, long_average
FROM b WHERE above <> before
"""

BAR_VERSIONS_SQL = f"""
WITH {CURATED_BARS_CTE},
v AS (SELECT * FROM cleaned WHERE date IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY date, ticker, received_at
        ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 volume DESC NULLS LAST) = 1)
SELECT date, ticker, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY date, ticker ORDER BY received_at)
"""

SECTOR_RETURN_CORRELATION_SQL = f"""
WITH {CURATED_BARS_CTE},
s AS (SELECT date, sector, avg((close - open) / open) AS r FROM curated JOIN listings USING (ticker)
      WHERE sector IS NOT NULL AND open <> 0 AND close IS NOT NULL GROUP BY date, sector)
SELECT CAST(year(a.date) AS INTEGER) AS year, a.sector AS sector_a, b.sector AS sector_b, count(*)::BIGINT AS day_count,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM s a JOIN s b ON a.date = b.date AND a.sector < b.sector GROUP BY ALL
"""
