"""Trade print jobs against their reference SQL, plus the approximate reports
against exact answers computed here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_frame
from tickwise.operators import trades
from tickwise.plans import trade_reports as jobs
from tickwise.sources import read_table

CASES = [
    (jobs.unique_trade_prints, trades.UNIQUE_TRADE_PRINTS_SQL),
    (jobs.bars_from_trades, trades.BARS_FROM_TRADES_SQL),
    (jobs.daily_vwap, trades.DAILY_VWAP_SQL),
    (jobs.venue_volume_share, trades.VENUE_VOLUME_SHARE_SQL),
    (jobs.hourly_trade_volume, trades.HOURLY_TRADE_VOLUME_SQL),
    (jobs.trade_price_outliers, trades.TRADE_PRICE_OUTLIERS_SQL),
    (jobs.late_trade_prints, trades.LATE_TRADE_PRINTS_SQL),
    (jobs.bar_trade_reconciliation, trades.BAR_TRADE_RECONCILIATION_SQL),
    (jobs.bar_trade_vwap_gap, trades.BAR_TRADE_VWAP_GAP_SQL),
    (jobs.realised_volatility_from_trades, trades.REALISED_VOLATILITY_FROM_TRADES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    actual = job(spark, base).toPandas()
    expected = duckdb_frame(base, sql)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9)


def test_bars_do_not_depend_on_arrival_order(spark, odd):
    prints = read_table(spark, odd, "trade_prints")
    a = trades.bars_from_trades(prints).collect()
    b = trades.bars_from_trades(prints.orderBy(F.rand(7)).repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_open_close_tie_break_by_trade_id(spark):
    # Made-up prints: equal timestamps, a repeated delivery, no price, zero size.
    ts = datetime.datetime(2025, 1, 2, 10)
    rows = [
        (2, "AAA", ts, 10.0, 100, "V1", [], ts),
        (1, "AAA", ts, 11.0, 100, "V1", [], ts),
        (1, "AAA", ts, 11.0, 100, "V1", [], ts),
        (3, "AAA", ts, None, 100, None, [], ts),
        (4, "AAA", ts, 50.0, 0, "V2", [], ts),
    ]
    schema = ("trade_id bigint, ticker string, trade_ts timestamp_ntz, price double, size bigint, "
              "venue string, conditions array<string>, received_at timestamp_ntz")
    bar = trades.bars_from_trades(spark.createDataFrame(rows, schema)).first()
    assert (bar["open"], bar["close"], bar["volume"], bar["trade_count"]) == (11.0, 10.0, 200, 2)
    share = trades.venue_volume_share(spark.createDataFrame(rows, schema)).collect()
    got = {r["venue"]: r["share"] for r in share}
    assert got == {"V1": pytest.approx(2 / 3), None: pytest.approx(1 / 3)}


def test_approximate_reports_are_close(spark, sf001):
    prints = read_table(spark, sf001, "trade_prints")
    approx = {r["date"]: r for r in trades.approx_distinct_tickers_per_day(prints).collect()}
    exact = prints.groupBy(F.to_date("trade_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("ticker").alias("d")).collect()
    for r in exact:
        assert approx[r["date"]]["print_rows"] == r["n"]
        assert abs(approx[r["date"]]["tickers"] - r["d"]) <= 0.05 * r["d"]
    sizes = trades.distinct_prints(prints, ["trade_id", "ticker", "size"]).where("size > 0").toPandas()
    q = {r["ticker"]: r for r in trades.approx_trade_size_quantiles(prints).collect()}
    for ticker, grp in sizes.groupby("ticker"):
        values = sorted(grp["size"])
        n = len(values)
        assert q[ticker]["print_count"] == n
        for frac, name in ((0.5, "p50_size"), (0.99, "p99_size")):
            ranks = [i + 1 for i, v in enumerate(values) if v == q[ticker][name]]
            assert ranks and min(abs(k - frac * n) for k in ranks) <= 0.01 * n + 1


def test_reconciliation_status_matches_sides(spark, odd):
    rows = jobs.bar_trade_reconciliation(spark, odd).collect()
    assert rows
    for r in rows:
        if r["status"] == "trades_only":
            assert r["bar_volume"] is None and r["trade_volume"] is not None
        elif r["status"] == "bar_only":
            assert r["trade_volume"] is None and r["trade_close"] is None
        else:
            assert r["status"] == "both" and r["trade_volume"] is not None
