"""Bar analytics against their reference SQL, on a regular and an irregular table set,
plus hand-checked values on a few made-up bars."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_frame
from tickwise.operators import analytics
from tickwise.plans import bar_analytics as jobs
from tickwise.sources.bars import BAR_SCHEMA

CASES = [
    (jobs.parse_bar_dates, analytics.PARSE_BAR_DATES_SQL),
    (jobs.daily_returns, analytics.DAILY_RETURNS_SQL),
    (jobs.average_daily_return, analytics.AVERAGE_DAILY_RETURN_SQL),
    (jobs.traded_value, analytics.TRADED_VALUE_SQL),
    (jobs.top_traded_days, analytics.TOP_TRADED_DAYS_SQL),
    (jobs.avg_traded_value_by_ticker, analytics.AVG_TRADED_VALUE_BY_TICKER_SQL),
    (jobs.total_traded_value_by_ticker, analytics.TOTAL_TRADED_VALUE_BY_TICKER_SQL),
    (jobs.ticker_traded_value_ranking, analytics.TICKER_TRADED_VALUE_RANKING_SQL),
    (jobs.return_volatility, analytics.RETURN_VOLATILITY_SQL),
    (jobs.most_volatile_ticker, analytics.MOST_VOLATILE_TICKER_SQL),
    (jobs.first_bars_by_date, analytics.FIRST_BARS_BY_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    actual = job(spark, base).toPandas()
    expected = duckdb_frame(base, sql)
    assert_same_rows(actual, expected)


def _bars(spark, rows):
    return spark.createDataFrame(
        [
            (d, o, h, lo, c, v, t, datetime.datetime(2024, 1, 5))
            for d, o, h, lo, c, v, t in rows
        ],
        BAR_SCHEMA,
    )


# Made-up bars for the test: rounding ties of both signs, a null close,
# a one-bar ticker and unequal date counts.
HAND_BARS = [
    ("2024-01-02", 10.00, 11.50, 9.50, 11.00, 100, "AAA"),
    ("2024-01-03", 11.00, 11.25, 9.75, 10.00, 200, "AAA"),
    ("2024-01-04", 10.00, 12.50, 10.00, 12.25, 300, "AAA"),
    ("2024-01-02", 50.00, 50.50, 48.50, 48.75, 10, "BBB"),
    ("2024-01-03", 48.75, 53.00, 48.00, 52.75, 20, "BBB"),
    ("2024-01-04", 52.75, 53.00, 51.00, None, 30, "BBB"),
    ("2024-01-04", 5.00, 5.10, 4.90, 5.00, 1000, "CCC"),
]


def test_hand_checked_averages(spark):
    out = {
        r["date"].isoformat(): r["avg_daily_return"]
        for r in analytics.average_daily_return(_bars(spark, HAND_BARS)).collect()
    }
    assert out == {"2024-01-02": -0.13, "2024-01-03": 1.5, "2024-01-04": 1.13}


def test_hand_checked_volatility_compounds_rounding(spark):
    vol = {
        r["ticker"]: (r["return_stddev"], r["annualized_volatility"])
        for r in analytics.return_volatility(_bars(spark, HAND_BARS)).collect()
    }
    assert vol == {"AAA": (1.64, 25.93), "BBB": (3.71, 58.66), "CCC": (None, None)}
    top = analytics.most_volatile_ticker(_bars(spark, HAND_BARS)).collect()
    assert [(r["ticker"], r["annualized_volatility"]) for r in top] == [("BBB", 58.66)]


def test_hand_checked_traded_value(spark):
    bars = _bars(spark, HAND_BARS)
    avg = {r["ticker"]: r["avg_traded_value"] for r in analytics.avg_traded_value_by_ticker(bars).collect()}
    assert avg["AAA"] == pytest.approx(6775.0 / 3)
    assert avg["BBB"] == 771.25 and avg["CCC"] == 5000.0
    ranking = [r["ticker"] for r in analytics.ticker_traded_value_ranking(bars).collect()]
    assert ranking == ["CCC", "AAA", "BBB"]


def test_rounding_edges(spark):
    # Made-up prices whose differences sit on rounding midpoints.
    rows = [
        ("2024-01-02", 0.01, 2.0, 0.0, 1.015, 1, "X"),
        ("2024-01-02", 1.0, 2.0, 0.0, 2.005, 1, "Y"),
        ("2024-01-02", 0.001, 1.0, 0.0, 0.0, 1, "Z"),
        ("2024-01-02", 11.005, 12.0, 0.0, 10.0, 1, "W"),
    ]
    out = {
        r["ticker"]: r["daily_return"]
        for r in analytics.daily_returns(_bars(spark, rows)).collect()
    }
    assert out == {"X": 1.01, "Y": 1.01, "Z": 0.0, "W": -1.01}
    zero = analytics.daily_returns(_bars(spark, rows)).where(F.col("ticker") == "Z")
    assert str(zero.first()["daily_return"]) == "0.0"


def test_strict_dates(spark):
    texts = ["2024-01-02", "junk", "2024-02-30", "2024-1-2", "2024-01-02 10:00:00", " 2024-01-02",
             "", "2019/03/04", "04.03.2019", "+12024-01-02", "2024-02-29"]
    rows = [(t, 1.0, 1.0, 1.0, 1.0, 1, "A") for t in texts]
    got = {r["date_text"]: r["date"] for r in analytics.parse_bar_dates(_bars(spark, rows)).collect()}
    assert got["2024-01-02"] == datetime.date(2024, 1, 2)
    assert got["2024-02-29"] == datetime.date(2024, 2, 29)
    assert all(v is None for k, v in got.items() if k not in ("2024-01-02", "2024-02-29"))


def test_all_null_returns_give_null_average(spark):
    rows = [("2024-01-02", None, 1.0, 1.0, 1.0, 1, "A"), ("2024-01-02", 1.0, 1.0, 1.0, None, 1, "B")]
    out = analytics.average_daily_return(_bars(spark, rows)).collect()
    assert len(out) == 1 and out[0]["avg_daily_return"] is None


def test_same_result_after_repartitioning(spark, sf001):
    from tickwise.sources import read_table

    bars = read_table(spark, sf001, "daily_bars")
    a = analytics.average_daily_return(bars).toPandas().sort_values("date", na_position="first")
    b = analytics.average_daily_return(bars.repartition(13)).toPandas().sort_values("date", na_position="first")
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
