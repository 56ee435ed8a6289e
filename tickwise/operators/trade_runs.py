"""Prints of a ticker taken in order: bursts of trading, and bars that each hold the same number of shares.

Both first work hour by hour, so that a heavily traded ticker is spread over many tasks, and then join up the few
rows that each hour leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.trades import distinct_prints

BARS_PER_DAY = 10
TASK_PRINTS = 200_000


def _traded(prints: DataFrame) -> DataFrame:
    """Distinct prints with a price and shares, with the hour they fall in.

    Copies of a print share its hour, so all further work on an hour happens where its prints are dealt. More prints
    are dealt to more tasks.
    """
    hours = prints.withColumn("hour", F.date_trunc("hour", "trade_ts")).where("price IS NOT NULL AND NOT isnan(price) AND size > 0")
    dealt = hours.select("trade_id", "ticker", "trade_ts", "price", "size", "hour").repartition(prints.count() // TASK_PRINTS + 1, "ticker", "hour")
    return distinct_prints(dealt, dealt.columns)


def _runs(rows: DataFrame, by: list[str], order: list[str], start: str, end: str, pause_seconds: int) -> DataFrame:
    """The rows with the number of their run within the columns `by`, and whether they begin and end it.

    A new run begins after a longer pause.
    """
    ordered = Window.partitionBy(*by).orderBy(*order)
    pause = F.expr(f"INTERVAL {pause_seconds} SECONDS")
    begins = F.coalesce(F.lag(end).over(ordered) + pause < F.col(start), F.lit(True))
    ends = F.coalesce(F.col(end) + pause < F.lead(start).over(ordered), F.lit(True))
    return rows.withColumns({"begins": begins, "ends": ends}).withColumn("run", F.sum(F.col("begins").cast("int")).over(ordered))


def trading_bursts(prints: DataFrame, pause_seconds: int = 60, least: int = 10) -> DataFrame:
    """Runs of at least so many prints of a ticker without a longer pause between two of them.

    price_change compares the last print with the first; it is null if the first costs nothing. Only runs near the
    beginning or end of an hour can go on in another; the rest are complete within theirs.
    """
    first, last = F.max(F.when(F.col("begins"), F.col("first"))).alias("first"), F.max(F.when(F.col("ends"), F.col("last"))).alias("last")
    whole = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("print_count").alias("print_count"),
             F.sum("volume").alias("volume"), first, last]
    single = _runs(_traded(prints), ["ticker", "hour"], ["trade_ts", "trade_id"], "trade_ts", "trade_ts", pause_seconds).select(
        "ticker", "hour", "run", "begins", "ends", F.col("trade_ts").alias("start_ts"), F.col("trade_ts").alias("end_ts"),
        F.lit(1).alias("print_count"), F.col("size").alias("volume"), F.col("price").alias("first"), F.col("price").alias("last"),
    )
    pause = F.expr(f"INTERVAL {pause_seconds} SECONDS")
    near = (F.col("start_ts") <= F.col("hour") + pause) | (F.col("end_ts") + pause >= F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    parts = single.groupBy("ticker", "hour", "run").agg(*whole).where(near | (F.col("print_count") >= least)).drop("hour", "run")
    bursts = _runs(parts, ["ticker"], ["start_ts"], "start_ts", "end_ts", pause_seconds).groupBy("ticker", "run").agg(*whole)
    bursts = bursts.withColumn("price_change", F.try_divide("last", "first") - 1).where(F.col("print_count") >= least)
    return bursts.drop("run", "first", "last")


def volume_bars(prints: DataFrame, bars_per_day: int = BARS_PER_DAY) -> DataFrame:
    """Price bars of a ticker that all hold the same number of shares, but for the last.

    The number is such that a trading date has bars_per_day of them on average. A print's shares may fall into several
    bars; each bar counts its own part.
    """
    traded = _traded(prints)
    hours = traded.groupBy("ticker", "hour").agg(F.sum("size").alias("shares"))
    ticker = Window.partitionBy("ticker")
    dates = F.size(F.collect_set(F.to_date("hour")).over(ticker))
    before = F.sum("shares").over(ticker.orderBy("hour")) - F.col("shares")
    hours = hours.select("ticker", "hour", before.alias("before"), F.sum("shares").over(ticker).alias("total"), dates.alias("dates"))
    hours = hours.selectExpr("ticker", "hour", "before", f"(total + {bars_per_day} * dates - 1) div ({bars_per_day} * dates) AS bar_size")
    within = F.sum("size").over(Window.partitionBy("ticker", "hour").orderBy("trade_ts", "trade_id"))
    placed = traded.withColumn("until", within).join(hours, ["ticker", "hour"]).select(
        "ticker", "trade_ts", "trade_id", "price", "bar_size",
        (F.col("before") + F.col("until") - F.col("size")).alias("begin"), (F.col("before") + F.col("until")).alias("end"),
    )
    parts = placed.withColumn("bar", F.explode(F.expr("sequence(begin div bar_size, (end - 1) div bar_size)")))
    shares = F.least("end", (F.col("bar") + 1) * F.col("bar_size")) - F.greatest("begin", F.col("bar") * F.col("bar_size"))
    place = F.struct("trade_ts", "trade_id")
    bars = parts.withColumn("shares", shares).groupBy("ticker", (F.col("bar") + 1).alias("bar")).agg(
        F.min("trade_ts").alias("start_ts"), F.max("trade_ts").alias("end_ts"), F.min_by("price", place).alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", place).alias("close"),
        F.sum("shares").alias("volume"), F.sum(F.col("price") * F.col("shares")).alias("paid"),
    )
    return bars.withColumn("vwap", F.col("paid") / F.col("volume")).drop("paid")


# Reference SQL (DuckDB dialect) over the view trade_prints.
_TRADED_SQL = """
p AS (SELECT DISTINCT trade_id, ticker, trade_ts, price, size FROM trade_prints
      WHERE price IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan' AND size > 0)"""

TRADING_BURSTS_SQL = f"""
WITH {_TRADED_SQL},
g AS (SELECT *, coalesce(trade_ts - lag(trade_ts) OVER w > INTERVAL 60 SECONDS, true)::INT AS begins
      FROM p WINDOW w AS (PARTITION BY ticker ORDER BY trade_ts, trade_id)),
r AS (SELECT *, sum(begins) OVER (PARTITION BY ticker ORDER BY trade_ts, trade_id) AS run FROM g)
SELECT ticker, min(trade_ts) AS start_ts, max(trade_ts) AS end_ts, count(*)::BIGINT AS print_count, sum(size)::BIGINT AS volume,
       arg_max(price, (trade_ts, trade_id)) / nullif(arg_min(price, (trade_ts, trade_id)), 0) - 1 AS price_change
FROM r GROUP BY ticker, run HAVING count(*) >= 10
"""

VOLUME_BARS_SQL = f"""
WITH {_TRADED_SQL},
t AS (SELECT ticker, CAST(ceil(sum(size) / (10.0 * count(DISTINCT CAST(trade_ts AS DATE)))) AS BIGINT) AS n FROM p GROUP BY ticker),
c AS (SELECT p.*, n, sum(size) OVER (PARTITION BY ticker ORDER BY trade_ts, trade_id)::BIGINT AS e FROM p JOIN t USING (ticker)),
b AS (SELECT *, unnest(range((e - size) // n, (e - 1) // n + 1)) AS k FROM c),
s AS (SELECT *, least(e, (k + 1) * n) - greatest(e - size, k * n) AS shares FROM b)
SELECT ticker, k + 1 AS bar, min(trade_ts) AS start_ts, max(trade_ts) AS end_ts, arg_min(price, (trade_ts, trade_id)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (trade_ts, trade_id)) AS close, sum(shares)::BIGINT AS volume,
       sum(price * shares) / sum(shares) AS vwap
FROM s GROUP BY ticker, k
"""
