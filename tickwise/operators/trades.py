"""Operators over venue trade prints.

Prints can be delivered more than once; copies share a ``trade_id`` and are
exact repeats. Operators that need one row per trade first reduce the columns
they use to distinct rows: a hash aggregation keyed on those columns (which
include ``trade_id``), combined map-side and shuffled on a near-uniform key, so
a heavily traded ticker does not concentrate in one task. Per ticker and day
aggregates then combine map-side again before their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import floor_wall_clock
from tickwise.operators.bars import CURATED_BARS_CTE

HOUR_MICROS = 3_600_000_000

PRINT_COLUMNS = ["trade_id", "ticker", "trade_ts", "price", "size", "venue", "conditions", "received_at"]


def distinct_prints(prints: DataFrame, columns: list[str]) -> DataFrame:
    """One row per trade over ``columns`` (which must include ``trade_id``)."""
    if "trade_id" not in columns:
        raise ValueError("columns must include trade_id")
    return prints.select(*columns).distinct()


def unique_trade_prints(prints: DataFrame) -> DataFrame:
    """One row per ``trade_id`` with its columns as delivered and
    ``delivery_count``, the number of copies received."""
    return prints.groupBy(*PRINT_COLUMNS).agg(F.count(F.lit(1)).alias("delivery_count"))


def _priced(prints: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["trade_id", "ticker", "trade_ts", "price", "size"] + (extra or [])
    return distinct_prints(prints, cols).where(F.col("price").isNotNull() & (F.col("size") > 0))


def bars_from_trades(prints: DataFrame) -> DataFrame:
    """Daily open/high/low/close/volume bars per ticker from distinct prints
    with a price and a positive size.

    Open and close are the first and last prices by (trade_ts, trade_id), so
    the result does not depend on arrival order.
    """
    seq = F.struct("trade_ts", "trade_id")
    return (
        _priced(prints)
        .groupBy(F.to_date("trade_ts").alias("date"), "ticker")
        .agg(
            F.min_by("price", seq).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", seq).alias("close"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def daily_vwap(prints: DataFrame) -> DataFrame:
    """Shares traded and volume-weighted average price per ticker and date."""
    return (
        _priced(prints)
        .groupBy(F.to_date("trade_ts").alias("date"), "ticker")
        .agg(F.sum("size").alias("volume"), F.sum(F.col("price") * F.col("size")).alias("notional"))
        .select("date", "ticker", "volume", (F.col("notional") / F.col("volume")).alias("vwap"))
    )


def venue_volume_share(prints: DataFrame) -> DataFrame:
    """Per ticker, date and venue (null venue its own group): shares traded and
    their share of the ticker's shares that date.

    The share's denominator is a window over at most one row per venue of the
    already aggregated ticker-day.
    """
    per_venue = (
        distinct_prints(prints, ["trade_id", "ticker", "trade_ts", "venue", "size"])
        .where(F.col("size") > 0)
        .groupBy(F.to_date("trade_ts").alias("date"), "ticker", "venue")
        .agg(F.sum("size").alias("volume"))
    )
    day = Window.partitionBy("date", "ticker")
    return per_venue.select(
        "date", "ticker", "venue", "volume", (F.col("volume") / F.sum("volume").over(day)).alias("share")
    )


def hourly_trade_volume(prints: DataFrame) -> DataFrame:
    """Per ticker and clock hour: prints, shares and volume-weighted price."""
    return (
        _priced(prints)
        .groupBy("ticker", floor_wall_clock("trade_ts", HOUR_MICROS).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("print_count"),
            F.sum("size").alias("volume"),
            F.sum(F.col("price") * F.col("size")).alias("notional"),
        )
        .select("ticker", "hour_start", "print_count", "volume", (F.col("notional") / F.col("volume")).alias("vwap"))
    )


def trade_price_outliers(prints: DataFrame, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Prints priced above ``high`` times or below ``low`` times the lower
    median price of their ticker and date.

    The median is an exact, mergeable aggregate over each group's distinct
    prices. Joining it back on (ticker, date) leaves a heavily traded group to
    adaptive execution, which splits a skewed join partition across tasks.
    """
    # Filters the join would infer are stated up front, so both uses of the
    # distinct prints share one plan and Spark reuses its shuffle.
    priced = (
        prints.select("trade_id", "ticker", "trade_ts", "price", F.to_date("trade_ts").alias("date"))
        .where(F.col("price").isNotNull() & F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .distinct()
    )
    reference = priced.groupBy("ticker", "date").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("reference_price")
    )
    ratio = F.try_divide(F.col("price"), F.col("reference_price"))  # null for a reference of 0
    return (
        priced.join(reference, ["ticker", "date"], "inner")
        .select("trade_id", "ticker", "trade_ts", "price", "reference_price", ratio.alias("ratio"))
        .where((F.col("price") > F.col("reference_price") * high) | (F.col("price") < F.col("reference_price") * low))
    )


def late_trade_prints(prints: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per ticker and trade date: prints, prints received more than
    ``late_after_seconds`` after execution, and the largest delay in whole seconds."""
    delay = F.expr("timestampdiff(MICROSECOND, trade_ts, received_at)")
    return (
        distinct_prints(prints, ["trade_id", "ticker", "trade_ts", "received_at"])
        .select(F.to_date("trade_ts").alias("date"), "ticker", delay.alias("delay_us"))
        .groupBy("date", "ticker")
        .agg(
            F.count(F.lit(1)).alias("print_count"),
            F.count(F.when(F.col("delay_us") > late_after_seconds * 1_000_000, 1)).alias("late_count"),
            F.max("delay_us").alias("max_delay_us"),
        )
        .select(
            "date",
            "ticker",
            "print_count",
            "late_count",
            F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def approx_trade_size_quantiles(prints: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ticker: exact count of distinct prints with a positive size and the
    approximate median and 99th percentile of size (rank error at most
    count / accuracy). Quantile sketches merge map-side, so the skewed ticker
    is summarised in parallel."""
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return (
        distinct_prints(prints, ["trade_id", "ticker", "size"])
        .where(F.col("size") > 0)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("print_count"), q.alias("q"))
        .select("ticker", "print_count", F.col("q")[0].alias("p50_size"), F.col("q")[1].alias("p99_size"))
    )


def approx_distinct_tickers_per_day(prints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trade date: exact print rows and a HyperLogLog++ estimate of the
    distinct tickers (relative standard deviation ``rsd``)."""
    return prints.groupBy(F.to_date("trade_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("print_rows"),
        F.approx_count_distinct("ticker", rsd).alias("tickers"),
    )


def traded_dates(prints: DataFrame) -> DataFrame:
    """Dates with at least one print that can make a bar (a price and a
    positive size). Repeated deliveries do not change the set, so no
    deduplication shuffle is needed: a map-side combined distinct suffices."""
    return (
        prints.where(F.col("price").isNotNull() & (F.col("size") > 0))
        .select(F.to_date("trade_ts").alias("date"))
        .distinct()
    )


def bar_trade_reconciliation(
    curated: DataFrame, trade_bars: DataFrame, covered: DataFrame | None = None
) -> DataFrame:
    """Vendor bars against trade-built bars on the dates prints cover: which
    side is missing and the close and volume gaps.

    Both sides hold one row per (date, ticker); the vendor side is first cut
    to the covered dates (``traded_dates`` of the prints, or the trade bars'
    dates) with a semi join on that small set.
    """
    if covered is None:
        covered = trade_bars.select("date").distinct()
    vendor = curated.join(covered, "date", "left_semi").select(
        "date", "ticker", F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"),
        F.lit(True).alias("has_bar"),
    )
    traded = trade_bars.select(
        "date", "ticker", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume"),
        F.lit(True).alias("has_trades"),
    )
    both = vendor.join(traded, ["date", "ticker"], "full_outer")
    status = (
        F.when(F.col("has_bar") & F.col("has_trades"), F.lit("both"))
        .when(F.col("has_bar"), F.lit("bar_only"))
        .otherwise(F.lit("trades_only"))
    )
    return both.select(
        "date",
        "ticker",
        status.alias("status"),
        "bar_close",
        "trade_close",
        (F.col("bar_close") - F.col("trade_close")).alias("close_diff"),
        "bar_volume",
        "trade_volume",
    )


def bar_trade_vwap_gap(curated: DataFrame, vwaps: DataFrame) -> DataFrame:
    """Vendor closing price against the trade-built VWAP of the same ticker and
    date, where both exist: the gap in price units and as a fraction of the
    VWAP (null for a VWAP of 0). Large gaps point at stale or misdated vendor bars."""
    both = curated.select("date", "ticker", "close").join(
        vwaps.select("date", "ticker", "vwap"), ["date", "ticker"], "inner"
    )
    gap = F.col("close") - F.col("vwap")
    return both.select("date", "ticker", "close", "vwap", gap.alias("gap"), F.try_divide(gap, F.col("vwap")).alias("gap_pct"))


def realised_volatility(prints: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Per ticker and trade date: realised volatility, the square root of the
    summed squared log changes between the last prices of consecutive
    non-empty ``bucket_minutes`` buckets of that day. Changes from or to a price
    of 0 have no logarithm and are left out.

    Last prices follow (trade_ts, trade_id) over distinct prints with a price
    and a positive size. The change window runs per ticker and day over at
    most one row per bucket (288 for five minutes), so it stays small however
    heavily a ticker trades.
    """
    step = bucket_minutes * 60_000_000
    last = (
        _priced(prints)
        .groupBy("ticker", F.to_date("trade_ts").alias("date"), floor_wall_clock("trade_ts", step).alias("bucket"))
        .agg(F.max_by("price", F.struct("trade_ts", "trade_id")).alias("last_price"))
    )
    day = Window.partitionBy("ticker", "date").orderBy("bucket")
    change = F.ln(F.try_divide(F.col("last_price"), F.lag("last_price").over(day)))
    return (
        last.withColumn("r", change)
        .groupBy("date", "ticker")
        .agg(
            F.count(F.lit(1)).alias("bucket_count"),
            F.count("r").alias("return_count"),
            F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realised_volatility"),
        )
    )


# Reference SQL (DuckDB dialect) over the view trade_prints (and daily_bars for
# the reconciliation).
_DISTINCT_PRICED_SQL = """
priced AS (
  SELECT DISTINCT trade_id, ticker, trade_ts, price, size FROM trade_prints
  WHERE price IS NOT NULL AND size > 0
)"""

UNIQUE_TRADE_PRINTS_SQL = """
SELECT trade_id, any_value(ticker) AS ticker, any_value(trade_ts) AS trade_ts, any_value(price) AS price,
       any_value(size) AS size, any_value(venue) AS venue, any_value(conditions) AS conditions,
       any_value(received_at) AS received_at, count(*)::BIGINT AS delivery_count
FROM trade_prints GROUP BY trade_id
"""

BARS_FROM_TRADES_SQL = f"""
WITH {_DISTINCT_PRICED_SQL}
SELECT CAST(trade_ts AS DATE) AS date, ticker,
       arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts, trade_id)) AS close, sum(size)::BIGINT AS volume,
       count(*)::BIGINT AS trade_count
FROM priced GROUP BY 1, 2
"""

DAILY_VWAP_SQL = f"""
WITH {_DISTINCT_PRICED_SQL}
SELECT CAST(trade_ts AS DATE) AS date, ticker, sum(size)::BIGINT AS volume,
       sum(price * size) / sum(size) AS vwap
FROM priced GROUP BY 1, 2
"""

VENUE_VOLUME_SHARE_SQL = """
WITH p AS (SELECT DISTINCT trade_id, ticker, trade_ts, venue, size FROM trade_prints WHERE size > 0),
v AS (SELECT CAST(trade_ts AS DATE) AS date, ticker, venue, sum(size)::BIGINT AS volume FROM p GROUP BY 1, 2, 3)
SELECT date, ticker, venue, volume, volume / sum(volume) OVER (PARTITION BY date, ticker) AS share FROM v
"""

HOURLY_TRADE_VOLUME_SQL = f"""
WITH {_DISTINCT_PRICED_SQL}
SELECT ticker, date_trunc('hour', trade_ts) AS hour_start, count(*)::BIGINT AS print_count,
       sum(size)::BIGINT AS volume, sum(price * size) / sum(size) AS vwap
FROM priced GROUP BY 1, 2
"""

TRADE_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT DISTINCT trade_id, ticker, trade_ts, price, CAST(trade_ts AS DATE) AS date
           FROM trade_prints WHERE price IS NOT NULL),
r AS (SELECT ticker, date, quantile_disc(price, 0.5) AS reference_price FROM p GROUP BY 1, 2)
SELECT p.trade_id, p.ticker, p.trade_ts, p.price, r.reference_price, p.price / r.reference_price AS ratio
FROM p JOIN r USING (ticker, date)
WHERE p.price > 2 * r.reference_price OR p.price < 0.5 * r.reference_price
"""

LATE_TRADE_PRINTS_SQL = """
WITH p AS (SELECT DISTINCT trade_id, ticker, trade_ts, received_at FROM trade_prints),
d AS (SELECT CAST(trade_ts AS DATE) AS date, ticker,
             epoch_us(received_at) - epoch_us(trade_ts) AS delay_us FROM p)
SELECT date, ticker, count(*)::BIGINT AS print_count,
       count(*) FILTER (WHERE delay_us > 60000000)::BIGINT AS late_count,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

BAR_TRADE_RECONCILIATION_SQL = f"""
WITH {_DISTINCT_PRICED_SQL},
tb AS (SELECT CAST(trade_ts AS DATE) AS date, ticker, arg_max(price, (trade_ts, trade_id)) AS close,
              sum(size)::BIGINT AS volume FROM priced GROUP BY 1, 2),
{CURATED_BARS_CTE.strip()},
vb AS (SELECT date, ticker, close, volume FROM curated WHERE date IN (SELECT date FROM tb))
SELECT coalesce(vb.date, tb.date) AS date, coalesce(vb.ticker, tb.ticker) AS ticker,
       CASE WHEN vb.ticker IS NOT NULL AND tb.ticker IS NOT NULL THEN 'both'
            WHEN vb.ticker IS NOT NULL THEN 'bar_only' ELSE 'trades_only' END AS status,
       vb.close AS bar_close, tb.close AS trade_close, vb.close - tb.close AS close_diff,
       vb.volume AS bar_volume, tb.volume AS trade_volume
FROM vb FULL OUTER JOIN tb ON vb.date = tb.date AND vb.ticker = tb.ticker
"""

BAR_TRADE_VWAP_GAP_SQL = f"""
WITH {_DISTINCT_PRICED_SQL},
v AS (SELECT CAST(trade_ts AS DATE) AS date, ticker, sum(price * size) / sum(size) AS vwap FROM priced GROUP BY 1, 2),
{CURATED_BARS_CTE.strip()}
SELECT c.date, c.ticker, c.close, v.vwap, c.close - v.vwap AS gap, (c.close - v.vwap) / v.vwap AS gap_pct
FROM curated c JOIN v ON v.date = c.date AND v.ticker = c.ticker
"""

REALISED_VOLATILITY_FROM_TRADES_SQL = f"""
WITH {_DISTINCT_PRICED_SQL},
b AS (SELECT ticker, CAST(trade_ts AS DATE) AS date, time_bucket(INTERVAL 5 MINUTE, trade_ts) AS bucket,
             arg_max(price, (trade_ts, trade_id)) AS last_price
      FROM priced GROUP BY 1, 2, 3),
r AS (SELECT *, ln(last_price / lag(last_price) OVER (PARTITION BY ticker, date ORDER BY bucket)) AS r FROM b)
SELECT date, ticker, count(*)::BIGINT AS bucket_count, count(r)::BIGINT AS return_count,
       sqrt(sum(r * r)) AS realised_volatility
FROM r GROUP BY date, ticker
"""
