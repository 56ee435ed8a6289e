"""Bar file loading and writing, the analytics job, and the next-day forecast."""

from __future__ import annotations

import datetime
import glob
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators import analytics, forecast
from tickwise.operators.bars import curated_bars
from tickwise.plans import clean_bars, whole_jobs
from tickwise.sources import load_bars_csv, read_table, register_view, write_csv, write_parquet
from tickwise.sources.bars import BAR_SCHEMA


def _with_nulls(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_csv_round_trip_keeps_rows(spark, odd):
    raw = read_table(spark, odd, "daily_bars")
    path = tempfile.mkdtemp(prefix="bars-csv-") + "/bars"
    write_csv(raw, path, header=True)
    loaded = load_bars_csv(spark, path, view_name=None)
    back = loaded.bars.collect()
    expected = raw.select(
        F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("date", "yyyy-MM-dd")).alias("date"),
        *[c for c in raw.columns if c != "date"],
    ).collect()
    assert sorted(map(_with_nulls, back), key=str) == sorted(map(_with_nulls, expected), key=str)
    unparsed = loaded.unparsed_date_count().first()["unparsed_dates"]
    assert unparsed == sum(1 for r in expected if r["date"] is None)
    assert any(r["ticker"] != r["ticker"].strip() for r in back if r["ticker"])


def test_second_write_replaces_first(spark):
    path = tempfile.mkdtemp(prefix="overwrite-") + "/out"
    write_parquet(spark.range(5), path)
    write_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    write_csv(spark.range(4), path + "_csv")
    write_csv(spark.range(2), path + "_csv")
    lines = [ln for f in glob.glob(path + "_csv/part-*") for ln in open(f).read().splitlines()]
    assert sorted(lines) == ["0", "1"]


def test_blank_view_names_register_nothing(spark):
    df = spark.range(1)
    assert register_view(df, "") is False
    assert register_view(df, "   ") is False
    assert register_view(df, None) is False
    assert register_view(df, "bar_view_check") is True
    assert spark.sql("SELECT count(*) AS n FROM bar_view_check").first()["n"] == 1


def test_analysis_job_writes_sorted_results(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="analysis-")
    bar_file = scratch + "/bars"
    write_csv(read_table(spark, sf001, "daily_bars"), bar_file, header=True)
    out = whole_jobs.stock_data_analysis(spark, bar_file, scratch + "/out", view_name="analysis_bars")
    expected = analytics.average_daily_return(read_table(spark, sf001, "daily_bars"))
    assert sorted(out.average_returns.collect(), key=str) == sorted(expected.collect(), key=str)
    dates = [r["date"] for r in spark.read.parquet(out.parquet_path).collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    csv_lines = [ln for f in sorted(glob.glob(out.csv_path + "/part-*")) for ln in open(f).read().splitlines()]
    assert len(csv_lines) == len(dates) and not csv_lines[0].startswith("date")
    assert spark.read.parquet(out.report_dir + "/top_traded_days").count() == 20
    assert spark.read.parquet(out.report_dir + "/most_volatile_ticker").count() == 1
    assert spark.sql("SELECT count(*) AS n FROM analysis_bars").first()["n"] > 0


def test_forecast_uses_only_earlier_labels_and_keeps_up_with_baseline(spark, sf001):
    curated = curated_bars(read_table(spark, sf001, "daily_bars"))
    result = forecast.next_day_close_forecast(curated)
    preds = result.predictions.toPandas()
    last_dates = sorted({r["date"] for r in curated.select("date").distinct().collect()})[-250:]
    assert set(preds["next_date"]) <= set(last_dates)
    assert preds["prediction"].notna().all()
    report = result.report.first()
    assert report["model_rmse"] <= 1.02 * report["naive_rmse"]
    naive = forecast.naive_forecast_metrics(curated).first()
    assert naive["rmse"] == pytest.approx(math.sqrt(naive["mse"]))


def test_forecast_learns_momentum_and_keeps_zero_closes(spark):
    # Made-up prices: each change repeats most of the last one; one ticker closes at 0 near the end.
    source, rows = random.Random(3), []
    for ticker in "ABCD":
        close, change = 100.0, 0.0
        for n in range(240):
            change = 0.8 * change + source.gauss(0, 0.01)
            before, close = close, close * (1 + change)
            rows.append((datetime.date(2023, 1, 1) + datetime.timedelta(n), ticker, before, close))
    rows += [(datetime.date(2023, 1, 1) + datetime.timedelta(n), "ZERO", 1.0, 0.0) for n in (236, 237, 238)]
    bars = spark.createDataFrame(rows, "date date, ticker string, open double, close double")
    bars = bars.withColumn("high", F.greatest("open", "close")).withColumn("low", F.least("open", "close"))
    result = forecast.next_day_close_forecast(bars, test_dates=60)
    report = result.report.first()
    assert result.shrink > 0
    assert report["test_rows"] == 4 * 60 + 2
    assert report["model_rmse"] < 0.85 * report["naive_rmse"]
    assert [r["prediction"] for r in result.predictions.where("ticker = 'ZERO'").collect()] == [0.0, 0.0]


def test_forecast_job_stores_its_error_report(spark, sf001):
    forecasts = clean_bars.next_day_close_forecast(spark, sf001)
    folder = os.path.dirname(os.path.dirname(forecasts.inputFiles()[0]))
    report = spark.read.parquet(f"{folder}/error_report").first()
    assert report["test_rows"] == forecasts.count() > 0
    assert report["naive_rmse"] > 0


def test_naive_metrics_by_hand(spark):
    # Made-up closes of two tickers with a date gap.
    t = datetime.datetime(2024, 1, 9)
    rows = [("2024-01-02", 1.0, 1.0, 1.0, 10.0, 1, "A", t), ("2024-01-03", 1.0, 1.0, 1.0, 12.0, 1, "A", t),
            ("2024-01-05", 1.0, 1.0, 1.0, 11.0, 1, "A", t), ("2024-01-02", 1.0, 1.0, 1.0, 5.0, 1, "B", t)]
    cur = curated_bars(spark.createDataFrame(rows, BAR_SCHEMA))
    r = forecast.naive_forecast_metrics(cur).first()
    assert r["pair_count"] == 2 and r["mse"] == pytest.approx(2.5) and r["mae"] == pytest.approx(1.5)


def test_inferred_and_cached_loads(spark, sf001):
    from tickwise.sources import load_bars

    path = tempfile.mkdtemp(prefix="bars-infer-") + "/bars"
    write_csv(read_table(spark, sf001, "daily_bars").where("date = '2020-01-02'"), path, header=True)
    inferred = load_bars(spark, path, schema=None, view_name=" ", cache=True)
    types = dict(inferred.dtypes)
    assert types["open"] == "double" and types["volume"] in ("int", "bigint") and types["ticker"] == "string"
    assert inferred.is_cached
    parquet = load_bars(spark, f"{sf001}/daily_bars.parquet", fmt="parquet", schema=None, view_name="raw_bars_view")
    assert parquet.count() == spark.sql("SELECT count(*) AS n FROM raw_bars_view").first()["n"]
    inferred.unpersist()
