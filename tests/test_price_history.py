"""Adjusted prices and what is built on them, against their reference SQL and by hand."""

from __future__ import annotations

import datetime

import pytest

from conftest import assert_same_rows, duckdb_frame
from tickwise.operators import price_history as ops
from tickwise.plans import price_history as jobs

CASES = [
    (jobs.adjusted_bars, ops.ADJUSTED_BARS_SQL),
    (jobs.bar_version_history, ops.BAR_VERSIONS_SQL),
    (jobs.total_return_by_ticker, ops.TOTAL_RETURN_BY_TICKER_SQL),
    (jobs.exchange_index, ops.EXCHANGE_INDEX_SQL),
    (jobs.moving_average_crossings, ops.MOVING_AVERAGE_CROSSINGS_SQL),
    (jobs.sector_return_correlation, ops.SECTOR_RETURN_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    base_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base_dir).toPandas(), duckdb_frame(base_dir, sql))


def test_adjustment_by_hand(spark):
    day = lambda n: datetime.date(2024, 1, n)
    bars = spark.createDataFrame(
        [(day(2), "A", 10.0, 100), (day(3), "A", None, 100), (day(4), "A", 4.5, 200)], "date date, ticker string, close double, volume bigint"
    ).selectExpr("*", "close AS open", "close AS high", "close AS low")
    actions = spark.createDataFrame(
        [
            ("A", "cash_dividend", day(4), 1.0, None), ("A", "share_issue", day(4), None, 2.0),
            ("A", "cash_dividend", day(2), 1.0, None), ("A", "cash_dividend", day(5), 1.0, None),
            ("A", "cash_dividend", day(3), 11.0, None), ("A", "share_issue", day(3), None, float("nan")),
            ("B", "share_issue", day(3), None, 3.0),
        ],
        "ticker string, action_type string, ex_date date, cash_amount double, share_ratio double",
    )
    rows = ops.adjusted_bars(bars, actions).orderBy("date").collect()
    assert [r["price_factor"] for r in rows] == pytest.approx([0.45, 0.45, 1.0])
    assert [r["adj_close"] for r in rows] == [pytest.approx(4.5), None, 4.5]
    assert [r["adj_volume"] for r in rows] == [200.0, 200.0, 200.0]
