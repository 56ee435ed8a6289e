"""Curation, data-quality and summary jobs against their reference SQL."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_frame
from tickwise.operators import bars as bar_ops
from tickwise.operators import metrics, summaries
from tickwise.plans import clean_bars as jobs
from tickwise.sources import read_table
from tickwise.sources.bars import BAR_SCHEMA

CASES = [
    (jobs.curated_bars, bar_ops.CURATED_BARS_SQL),
    (jobs.invalid_bars, bar_ops.INVALID_BARS_SQL),
    (jobs.duplicate_bar_keys, bar_ops.DUPLICATE_BAR_KEYS_SQL),
    (jobs.missing_bars, bar_ops.MISSING_BARS_SQL),
    (jobs.late_bars, bar_ops.LATE_BARS_SQL),
    (jobs.off_calendar_bars, bar_ops.OFF_CALENDAR_BARS_SQL),
    (jobs.ticker_return_summary, summaries.TICKER_RETURN_SUMMARY_SQL),
    (jobs.daily_market_summary, summaries.DAILY_MARKET_SUMMARY_SQL),
    (jobs.volatility_ranking, summaries.VOLATILITY_RANKING_SQL),
    (jobs.top_traded_days_per_ticker, summaries.TOP_TRADED_DAYS_PER_TICKER_SQL),
    (jobs.yearly_volatility, summaries.YEARLY_VOLATILITY_SQL),
    (jobs.rolling_volatility_20d, summaries.ROLLING_VOLATILITY_20D_SQL),
    (jobs.monthly_average_return, summaries.MONTHLY_AVERAGE_RETURN_SQL),
    (jobs.ticker_period_summary, summaries.TICKER_PERIOD_SUMMARY_SQL),
    (jobs.average_return_by_sector, summaries.AVERAGE_RETURN_BY_SECTOR_SQL),
    (jobs.traded_value_by_exchange_month, summaries.TRADED_VALUE_BY_EXCHANGE_MONTH_SQL),
    (jobs.ticker_market_beta, summaries.TICKER_MARKET_BETA_SQL),
    (jobs.feature_correlation, summaries.FEATURE_CORRELATION_SQL),
    (jobs.regression_metrics, metrics.REGRESSION_METRICS_SQL),
    (jobs.percent_return_volatility, summaries.PERCENT_RETURN_VOLATILITY_SQL),
    (jobs.listing_coverage, bar_ops.LISTING_COVERAGE_SQL),
    (jobs.sector_volatility_ranking, summaries.SECTOR_VOLATILITY_RANKING_SQL),
    (jobs.drawdown_by_ticker, summaries.DRAWDOWN_BY_TICKER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    actual = job(spark, base).toPandas()
    expected = duckdb_frame(base, sql)
    assert_same_rows(actual, expected, rel=1e-7, abs_=1e-9)


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_curation_is_idempotent_and_ignores_older_versions(spark, odd):
    raw = read_table(spark, odd, "daily_bars")
    once = bar_ops.curated_bars(raw)
    as_raw = once.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "open", "high", "low",
                         "close", "volume", "ticker", "received_at")
    twice = bar_ops.curated_bars(as_raw)
    assert sorted(once.collect()) == sorted(twice.collect())
    older = as_raw.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 400 DAYS")) \
        .withColumn("close", F.col("close") + 1)
    assert sorted(bar_ops.curated_bars(as_raw.unionByName(older)).collect()) == sorted(once.collect())


def test_latest_delivery_wins(spark):
    # Made-up deliveries of one bar: a repeat, a restatement and a misdated row.
    t0 = datetime.datetime(2024, 1, 2, 18)
    rows = [
        ("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10, "abc ", t0),
        ("2024-01-02", 1.0, 2.0, 0.5, 1.7, 11, "ABC", t0 + datetime.timedelta(days=2)),
        ("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10, "abc ", t0),
        ("2024/01/02", 1.0, 2.0, 0.5, 9.9, 10, "ABC", t0 + datetime.timedelta(days=9)),
    ]
    out = bar_ops.curated_bars(_bars(spark, rows)).collect()
    assert len(out) == 1 and out[0]["ticker"] == "ABC" and out[0]["close"] == 1.7
    dup = bar_ops.duplicate_bar_keys(_bars(spark, rows)).collect()
    assert [(r["row_count"], r["version_count"]) for r in dup] == [(3, 2)]


def test_invalid_reasons_in_order(spark):
    # Made-up bars, each failing a known set of checks.
    listings = spark.createDataFrame([("ABC",)], "ticker string")
    t0 = datetime.datetime(2024, 1, 2, 18)
    rows = [
        ("2024-01-02", 1.0, 2.0, 0.5, 1.5, 0, "abc", t0),
        ("bad", None, float("nan"), 0.5, 1.5, -1, "zzz", t0),
        ("2024-01-02", 3.0, 2.0, 0.5, 1.5, 5, "ABC", t0),
    ]
    out = {r["date"] + str(r["open"]): r["reasons"]
           for r in bar_ops.invalid_bars(_bars(spark, rows), listings).collect()}
    assert out == {
        "badNone": ["bad_date", "null_price", "bad_range", "bad_volume", "unknown_ticker"],
        "2024-01-023.0": ["bad_range"],
    }


def test_metric_law(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    r = metrics.regression_metrics(df).first()
    assert r["mse"] == pytest.approx(4 / 3) and r["rmse"] == pytest.approx(1.1547005)
    assert r["r2"] == pytest.approx(-1) and r["mae"] == pytest.approx(2 / 3)
    assert r["explained_variance"] == pytest.approx(10 / 3)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert metrics.regression_metrics(const).first()["r2"] is None
    empty = df.where("label > 10")
    assert all(v is None for v in metrics.regression_metrics(empty).first())


def test_approx_quantiles_within_rank_error(spark, sf001):
    curated = bar_ops.curated_bars(read_table(spark, sf001, "daily_bars"))
    approx = {r["ticker"]: r for r in summaries.approx_return_quantiles(curated).collect()}
    returns = summaries.with_returns(curated).where("daily_return IS NOT NULL").toPandas()
    for ticker, grp in returns.groupby("ticker"):
        values = sorted(grp["daily_return"])
        n = len(values)
        row = approx[ticker]
        assert row["return_count"] == n
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_drawdown_peak_is_first_date_of_running_high(spark):
    # Made-up closes with a repeated high and a missing close.
    t = datetime.datetime(2024, 2, 1)
    closes = [10.0, 12.0, 9.0, 12.0, 6.0, 13.0, None]
    rows = [(f"2024-01-0{i + 1}", 1.0, 20.0, 0.5, c, 1, "AAA", t) for i, c in enumerate(closes)]
    out = summaries.drawdown_by_ticker(bar_ops.curated_bars(_bars(spark, rows))).first()
    assert out["peak_date"] == datetime.date(2024, 1, 2) and out["peak_close"] == 12.0
    assert out["trough_date"] == datetime.date(2024, 1, 5) and out["trough_close"] == 6.0
    assert out["max_drawdown"] == pytest.approx(-0.5)


def test_period_summary_keeps_missing_first_open(spark):
    # Made-up bars with a missing first open, a missing close and a NaN high.
    t = datetime.datetime(2024, 2, 1)
    rows = [("2024-01-02", None, 2.0, 1.0, 1.5, 1, "AAA", t), ("2024-01-03", 1.2, 2.5, 1.0, None, 1, "AAA", t),
            ("2024-01-04", 1.3, float("nan"), 0.9, 1.6, 1, "AAA", t)]
    out = summaries.ticker_period_summary(bar_ops.curated_bars(_bars(spark, rows))).first()
    assert out["first_open"] is None and out["last_close"] == 1.6
    assert out["max_high"] == 2.5 and out["min_low"] == 0.9


def test_coverage_agrees_with_missing_bars(spark, odd):
    coverage = {r["ticker"]: r for r in jobs.listing_coverage(spark, odd).collect()}
    missing = {r["ticker"]: r["n"] for r in jobs.missing_bars(spark, odd).groupBy("ticker").count()
               .withColumnRenamed("count", "n").collect()}
    assert coverage
    for ticker, row in coverage.items():
        assert row["expected_days"] - row["bar_days"] == missing.get(ticker, 0)
        assert row["coverage"] == pytest.approx(row["bar_days"] / row["expected_days"])


def test_quarantine_and_accepted_split_every_bar(spark, odd):
    raw = read_table(spark, odd, "daily_bars")
    listings = read_table(spark, odd, "listings")
    bad = bar_ops.invalid_bars(raw, listings).count()
    good = bar_ops.accepted_bars(raw, listings).count()
    assert bad + good == raw.count() and bad > 0
