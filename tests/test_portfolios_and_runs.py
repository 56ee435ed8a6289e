"""Correlated tickers, the momentum portfolio, trading bursts and volume bars, against their reference SQL and by hand."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from conftest import assert_same_rows, duckdb_frame
from tickwise.operators import comovement, momentum, trade_runs
from tickwise.plans import price_history, trade_reports

CASES = [
    (price_history.most_correlated_tickers, comovement.MOST_CORRELATED_SQL),
    (price_history.momentum_backtest, momentum.MOMENTUM_BACKTEST_SQL),
    (trade_reports.trading_bursts, trade_runs.TRADING_BURSTS_SQL),
    (trade_reports.volume_bars, trade_runs.VOLUME_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    base_dir = request.getfixturevalue(tables)
    expected = duckdb_frame(base_dir, sql)
    assert len(expected) or tables == "odd"
    assert_same_rows(job(spark, base_dir).select(*expected.columns).toPandas(), expected, abs_=1e-8)


def test_blocks_of_tickers_give_the_same_peers(spark):
    source = np.random.default_rng(3)
    start, changes = datetime.date(2024, 1, 1), source.normal(0, 0.01, (30, 40)) + source.normal(0, 0.01, 40)
    rows = [
        (f"T{t:02}", start + datetime.timedelta(days=d), 1.0, 1.0 + float(changes[t, d])) for t in range(30) for d in range(40) if (t + d) % 9
    ] + [("FLAT", start + datetime.timedelta(days=d), 2.0, 2.0) for d in range(40)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, close double")
    whole, split = (comovement.most_correlated(bars, 5, 20, size).toPandas() for size in (256, 4))
    assert len(whole) == 150 and "FLAT" not in set(whole["peer"])
    assert_same_rows(split, whole)
    assert comovement.most_correlated(bars.limit(0)).count() == 0


def test_bursts_and_bars_by_hand(spark):
    at = lambda seconds: datetime.datetime(2024, 1, 1, 23, 59) + datetime.timedelta(seconds=seconds)
    rows = [(i, "A", at(60 * i), 10.0 + i, 3) for i in range(10)] + [(20, "A", at(601), 50.0, 5), (3, "A", at(180), 13.0, 3)]
    prints = spark.createDataFrame(rows, "trade_id long, ticker string, trade_ts timestamp_ntz, price double, size long")
    assert [tuple(r) for r in trade_runs.trading_bursts(prints).collect()] == [("A", at(0), at(540), 10, 30, pytest.approx(0.9))]
    bars = trade_runs.volume_bars(prints, bars_per_day=2).orderBy("bar").collect()  # 35 shares on two dates: 9 a bar
    assert [(r["bar"], r["open"], r["close"], r["volume"]) for r in bars] == [(1, 10, 12, 9), (2, 13, 15, 9), (3, 16, 18, 9), (4, 19, 50, 8)]
    assert bars[3]["vwap"] == pytest.approx((3 * 19 + 5 * 50) / 8)


def test_more_prints_are_dealt_to_more_tasks(spark, monkeypatch):
    """A burst over the turn of an hour counts once, with each hour in a task of its own or not."""
    monkeypatch.setattr(trade_runs, "TASK_PRINTS", 10, raising=False)
    start = datetime.datetime(2024, 1, 2, 9, 55)
    rows = [(2 * i + (t == "B"), t, start + datetime.timedelta(seconds=50 * i), 10.0 + i, 5) for i in range(40) for t in "AB"]
    prints = spark.createDataFrame(rows, "trade_id long, ticker string, trade_ts timestamp_ntz, price double, size long")
    assert trade_runs._traded(prints).rdd.getNumPartitions() == 9
    found = sorted(map(tuple, trade_runs.trading_bursts(prints).collect()))
    assert found == [(t, start, start + datetime.timedelta(seconds=1950), 40, 200, pytest.approx(3.9)) for t in "AB"]
