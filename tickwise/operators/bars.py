"""Curation and data-quality operators for raw daily bars.

Vendor bars arrive with malformed date texts, lower-case or padded tickers,
NaN prices, exact repeats and restatements (a second, later delivery of the
same ticker and date). ``curated_bars`` keeps the latest delivery per key; the
other operators report what curation hides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import clean_ticker, nan_to_null, strict_date

CURATED_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "received_at"]


def clean_bars(bars: DataFrame) -> DataFrame:
    """Bars with a strictly parsed date (others dropped), the ticker trimmed and
    upper-cased and NaN prices turned into null. Repeats are kept."""
    return bars.select(
        strict_date("date").alias("date"),
        clean_ticker("ticker").alias("ticker"),
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        nan_to_null("close").alias("close"),
        F.col("volume"),
        F.col("received_at"),
    ).where(F.col("date").isNotNull())


def latest_version(cleaned: DataFrame, *by: str) -> DataFrame:
    """One row per (date, ticker), and per value of the columns ``by`` if given:
    the delivery with the latest ``received_at``.

    ``max`` over a struct led by ``received_at`` is an ordinary aggregate, so
    Spark combines map-side before the shuffle and a hot ticker never gathers
    its rows in one task. Among deliveries sharing the latest arrival time the
    largest remaining values win, which keeps the choice deterministic.
    """
    latest = F.max(F.struct("received_at", "close", "open", "high", "low", "volume")).alias("v")
    return cleaned.groupBy("date", "ticker", *by).agg(latest).select(
        "date",
        "ticker",
        "v.open",
        "v.high",
        "v.low",
        "v.close",
        "v.volume",
        "v.received_at",
        *by,
    )


def curated_bars(bars: DataFrame) -> DataFrame:
    """The clean bar table: latest delivered version of each ticker-date bar.

    Idempotent (curating curated bars changes nothing) and insensitive to
    older versions of a bar being added.
    """
    return latest_version(clean_bars(bars))


def bar_check_reasons(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Every raw bar with ``reasons``: the names of the checks it fails, in the
    order bad_date, null_price, bad_range, bad_volume, unknown_ticker."""
    listed = listings.select(F.col("ticker").alias("_listed_ticker")).distinct()
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    missing_range = h.isNull() | lo.isNull() | F.isnan(h) | F.isnan(lo)
    outside = (o.isNotNull() & ((o < lo) | (o > h))) | (c.isNotNull() & ((c < lo) | (c > h)))
    bad_range = missing_range | (h < lo) | outside
    with_listing = bars.join(
        listed, clean_ticker(bars["ticker"]) == listed["_listed_ticker"], "left"
    )
    reasons = F.array_compact(
        F.array(
            F.when(strict_date("date").isNull(), F.lit("bad_date")),
            F.when(o.isNull() | c.isNull(), F.lit("null_price")),
            F.when(bad_range, F.lit("bad_range")),
            F.when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit("bad_volume")),
            F.when(F.col("_listed_ticker").isNull(), F.lit("unknown_ticker")),
        )
    )
    return with_listing.select(
        "date", "open", "high", "low", "close", "volume", "ticker", "received_at",
        reasons.alias("reasons"),
    )


def invalid_bars(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw bars failing at least one check, with the failed check names."""
    return bar_check_reasons(bars, listings).where(F.size("reasons") > 0)


def accepted_bars(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw bars passing every check."""
    return bar_check_reasons(bars, listings).where(F.size("reasons") == 0).drop("reasons")


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Ticker-date keys delivered more than once: rows, distinct versions and
    the first and last arrival times.

    Two aggregations, each combined map-side: identical rows collapse first
    (NaN equals NaN, null equals null in grouping), then versions are counted
    per key.
    """
    cleaned = bars.select(
        strict_date("date").alias("date"),
        clean_ticker("ticker").alias("ticker"),
        "open", "high", "low", "close", "volume", "received_at",
    ).where(F.col("date").isNotNull())
    versions = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("date", "ticker").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.where(F.col("row_count") > 1)


def present_bar_keys(bars: DataFrame) -> DataFrame:
    """Distinct (ticker, date) keys of bars with a parseable date, tickers cleaned."""
    return (
        bars.select(clean_ticker("ticker").alias("ticker"), strict_date("date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def expected_listing_days(present: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Per listing, every open day of its exchange within its listing period
    and within the first and last date of ``present``: (ticker, date, exchange).

    The calendar is a fixed-size table (exchanges x calendar days), so it is
    broadcast: each listings partition builds its expected ticker-days locally,
    and the low-cardinality exchange key never becomes a shuffle key.
    """
    first_day = present.select(F.min("date")).scalar()
    last_day = present.select(F.max("date")).scalar()
    open_days = (
        trading_days.where(F.col("is_open"))
        .where((F.col("trade_date") >= first_day) & (F.col("trade_date") <= last_day))
        .select(F.col("exchange").alias("cal_exchange"), F.col("trade_date"))
        .distinct()
    )
    return listings.select("ticker", "exchange", "listed_on", "delisted_on").join(
        F.broadcast(open_days),
        (F.col("exchange") == F.col("cal_exchange"))
        & (F.col("trade_date") >= F.col("listed_on"))
        & (F.col("delisted_on").isNull() | (F.col("trade_date") <= F.col("delisted_on"))),
        "inner",
    ).select("ticker", F.col("trade_date").alias("date"), "exchange")


def missing_bars(bars: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Listed tickers without a bar on an open day of their exchange, within
    their listing period and the overall bar span: the expected grid
    anti-joined with the bars present on (ticker, date)."""
    present = present_bar_keys(bars)
    expected = expected_listing_days(present, listings, trading_days)
    return expected.join(present, ["ticker", "date"], "left_anti")


def listing_coverage(bars: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Per listing with expected days: open days of its exchange within its
    listing period and the bar span, how many carry a bar, and the share."""
    present = present_bar_keys(bars).withColumn("has_bar", F.lit(1))
    expected = expected_listing_days(present, listings, trading_days)
    counted = expected.join(present, ["ticker", "date"], "left").groupBy("ticker", "exchange").agg(
        F.count(F.lit(1)).alias("expected_days"), F.count("has_bar").alias("bar_days")
    )
    return counted.withColumn("coverage", F.col("bar_days") / F.col("expected_days"))


def late_bars(bars: DataFrame) -> DataFrame:
    """Per parsed date: bars, bars delivered a calendar day or more after their
    date, and the largest lag in days."""
    lagged = bars.select(strict_date("date").alias("date"), "received_at").where(
        F.col("date").isNotNull()
    )
    lag = F.datediff(F.to_date("received_at"), F.col("date"))
    return lagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.count(F.when(lag >= 1, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def off_calendar_bars(curated: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Curated bars of listed tickers dated before listing, after delisting or
    on a day their exchange was closed; the first rule broken is the reason."""
    calendar = (
        trading_days.select(
            F.col("exchange").alias("cal_exchange"),
            F.col("trade_date").alias("cal_date"),
            "is_open",
        )
        .groupBy("cal_exchange", "cal_date")
        .agg(F.bool_and("is_open").alias("is_open"))
    )
    listed = curated.select("ticker", "date").join(
        listings.select("ticker", "exchange", "listed_on", "delisted_on"), "ticker", "inner"
    )
    joined = listed.join(
        F.broadcast(calendar),
        (F.col("exchange") == F.col("cal_exchange")) & (F.col("date") == F.col("cal_date")),
        "left",
    )
    reason = (
        F.when(F.col("date") < F.col("listed_on"), F.lit("before_listing"))
        .when(
            F.col("delisted_on").isNotNull() & (F.col("date") > F.col("delisted_on")),
            F.lit("after_delisting"),
        )
        .when(F.col("is_open") == F.lit(False), F.lit("exchange_closed"))
    )
    return joined.select("ticker", "date", "exchange", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Reference SQL (DuckDB dialect) over views daily_bars, listings and trading_days.
STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
CLEAN_TICKER_SQL = "upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'))"

CURATED_BARS_CTE = f"""
cleaned AS (
  SELECT {STRICT_DATE_SQL} AS date, {CLEAN_TICKER_SQL} AS ticker,
         CASE WHEN CAST(open AS VARCHAR) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) = 'nan' THEN NULL ELSE close END AS close,
         volume, received_at
  FROM daily_bars
),
curated AS (
  SELECT date, ticker, open, high, low, close, volume, received_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, ticker
      ORDER BY received_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM cleaned WHERE date IS NOT NULL)
  WHERE rn = 1
)"""

CURATED_BARS_SQL = f"""
WITH {CURATED_BARS_CTE}
SELECT date, ticker, open, high, low, close, volume, received_at FROM curated
"""

INVALID_BARS_SQL = f"""
WITH listed AS (SELECT DISTINCT ticker AS lt FROM listings),
parsed AS (SELECT *, {STRICT_DATE_SQL} AS parsed_date, {CLEAN_TICKER_SQL} AS clean_ticker
           FROM daily_bars),
checked AS (
  SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.ticker, b.received_at,
    list_filter([
      CASE WHEN b.parsed_date IS NULL THEN 'bad_date' END,
      CASE WHEN b.open IS NULL OR b.close IS NULL THEN 'null_price' END,
      CASE WHEN b.high IS NULL OR b.low IS NULL OR CAST(b.high AS VARCHAR) = 'nan' OR CAST(b.low AS VARCHAR) = 'nan' OR b.high < b.low
             OR (b.open IS NOT NULL AND (b.open < b.low OR b.open > b.high))
             OR (b.close IS NOT NULL AND (b.close < b.low OR b.close > b.high))
           THEN 'bad_range' END,
      CASE WHEN b.volume IS NULL OR b.volume < 0 THEN 'bad_volume' END,
      CASE WHEN l.lt IS NULL THEN 'unknown_ticker' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM parsed b
  LEFT JOIN listed l ON b.clean_ticker = l.lt
)
SELECT * FROM checked WHERE len(reasons) > 0
"""

DUPLICATE_BAR_KEYS_SQL = f"""
WITH cleaned AS (
  SELECT {STRICT_DATE_SQL} AS date, {CLEAN_TICKER_SQL} AS ticker,
         open, high, low, close, volume, received_at
  FROM daily_bars
),
versions AS (
  SELECT date, ticker, open, high, low, close, volume, received_at, count(*) AS n
  FROM cleaned WHERE date IS NOT NULL
  GROUP BY ALL
)
SELECT date, ticker, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS version_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM versions GROUP BY date, ticker HAVING sum(n) > 1
"""

MISSING_BARS_SQL = f"""
WITH present AS (
  SELECT DISTINCT {CLEAN_TICKER_SQL} AS ticker, {STRICT_DATE_SQL} AS date FROM daily_bars
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM present WHERE date IS NOT NULL),
expected AS (
  SELECT DISTINCT l.ticker, t.trade_date AS date, l.exchange
  FROM listings l JOIN trading_days t ON t.exchange = l.exchange AND t.is_open
  CROSS JOIN span
  WHERE t.trade_date >= l.listed_on AND (l.delisted_on IS NULL OR t.trade_date <= l.delisted_on)
    AND t.trade_date BETWEEN span.lo AND span.hi
)
SELECT e.ticker, e.date, e.exchange FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.ticker = e.ticker AND p.date = e.date)
"""

LATE_BARS_SQL = f"""
WITH parsed AS (SELECT {STRICT_DATE_SQL} AS date, received_at FROM daily_bars),
lagged AS (SELECT date, date_diff('day', date, CAST(received_at AS DATE)) AS lag FROM parsed
           WHERE date IS NOT NULL)
SELECT date, count(*)::BIGINT AS bar_rows, count(*) FILTER (WHERE lag >= 1)::BIGINT AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY date
"""

OFF_CALENDAR_BARS_SQL = f"""
WITH {CURATED_BARS_CTE},
cal AS (SELECT exchange, trade_date, bool_and(is_open) AS is_open FROM trading_days GROUP BY ALL),
flagged AS (
  SELECT c.ticker, c.date, l.exchange,
    CASE WHEN c.date < l.listed_on THEN 'before_listing'
         WHEN l.delisted_on IS NOT NULL AND c.date > l.delisted_on THEN 'after_delisting'
         WHEN cal.is_open = false THEN 'exchange_closed' END AS reason
  FROM curated c JOIN listings l ON l.ticker = c.ticker
  LEFT JOIN cal ON cal.exchange = l.exchange AND cal.trade_date = c.date
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

LISTING_COVERAGE_SQL = f"""
WITH present AS (
  SELECT DISTINCT {CLEAN_TICKER_SQL} AS ticker, {STRICT_DATE_SQL} AS date FROM daily_bars
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM present WHERE date IS NOT NULL),
expected AS (
  SELECT DISTINCT l.ticker, t.trade_date AS date, l.exchange
  FROM listings l JOIN trading_days t ON t.exchange = l.exchange AND t.is_open
  CROSS JOIN span
  WHERE t.trade_date >= l.listed_on AND (l.delisted_on IS NULL OR t.trade_date <= l.delisted_on)
    AND t.trade_date BETWEEN span.lo AND span.hi
)
SELECT e.ticker, e.exchange, count(*)::BIGINT AS expected_days, count(p.ticker)::BIGINT AS bar_days,
       count(p.ticker) / count(*) AS coverage
FROM expected e LEFT JOIN present p ON p.ticker = e.ticker AND p.date = e.date
GROUP BY e.ticker, e.exchange
"""
