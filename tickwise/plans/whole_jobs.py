"""The two whole jobs: bar-file analytics and the price model.

``stock_data_analysis`` loads a bar file, computes the average daily return
per date, saves it as Parquet and as header-less CSV, and writes the
traded-value and volatility reports beside it. ``price_model_job`` encodes
dates, builds formula features, fits least squares on a 70 percent split,
searches six penalised models by 3-fold cross-validation, refits the winner on
all rows and measures its in-sample error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import row_hash
from tickwise.operators import analytics, features, metrics, regression
from tickwise.plans.price_models import FORMULA_COLUMNS, FORMULA_NUMBERS
from tickwise.session import new_job_dir
from tickwise.sources import LoadedBars, load_bars_csv, parse_bars, read_table, write_csv, write_parquet


@dataclass
class AnalysisOutputs:
    """Where the analytics job left its results."""

    average_returns: DataFrame
    parquet_path: str
    csv_path: str
    report_dir: str


def stock_data_analysis(spark: SparkSession, bar_file: str, out_dir: str, view_name: str = "bars") -> AnalysisOutputs:
    """Run the analytics job on the CSV bar file ``bar_file`` into ``out_dir``.

    The typed bars are registered as the SQL view ``view_name`` and cached for
    the several reports that reread them. The average returns are written in
    ascending date order to ``<out_dir>/average_return.parquet`` and, without
    header, to ``<out_dir>/average_returns.csv``, replacing earlier output.
    The reports go to ``<out_dir>/reports/<name>``: the 20 bars of largest
    traded value, tickers by average traded value, volatility per ticker and
    the most volatile ticker.
    """
    loaded = load_bars_csv(spark, bar_file, view_name=view_name)
    bars = loaded.bars.cache()
    try:
        averages = analytics.average_daily_return(bars).orderBy("date")
        parquet_path = f"{out_dir}/average_return.parquet"
        csv_path = f"{out_dir}/average_returns.csv"
        write_parquet(averages, parquet_path)
        stored = spark.read.parquet(parquet_path)
        write_csv(stored.orderBy("date"), csv_path, header=False)
        report_dir = f"{out_dir}/reports"
        reports = {
            "top_traded_days": analytics.top_traded_days(bars),
            "ticker_traded_value_ranking": analytics.ticker_traded_value_ranking(bars),
            "return_volatility": analytics.return_volatility(bars),
            "most_volatile_ticker": analytics.most_volatile_ticker(bars),
        }
        for name, report in reports.items():
            write_parquet(report, f"{report_dir}/{name}")
    finally:
        bars.unpersist()
    return AnalysisOutputs(stored, parquet_path, csv_path, report_dir)


def bars_file_load(spark: SparkSession, bar_file: str) -> LoadedBars:
    """Read a CSV bar file with its header line and the declared bar schema."""
    return load_bars_csv(spark, bar_file, view_name=None)


def bars_to_parquet(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the bar table, dates parsed, as Parquet to ``path``, replacing earlier
    output, and read it back. Without a path it goes to a fresh folder of the
    shared directory."""
    path = path or new_job_dir(spark, "bars_parquet")
    write_parquet(parse_bars(read_table(spark, base_dir, "daily_bars")), path)
    return spark.read.parquet(path)


@dataclass
class PriceModelOutputs:
    """Results of the price-model job."""

    summary: DataFrame
    formula_preview: DataFrame
    split_fit: regression.EffectsFit
    cross_validation: regression.CrossValidation


def model_job_rows(bars: DataFrame) -> DataFrame:
    """Rows of the price-model job: parseable date and complete, non-NaN
    prices; the date index is fitted on these rows' date texts."""
    rows = features.complete_price_rows(bars).where(F.col("date").isNotNull())
    indexer = features.date_indexer("date_text", "date_index").fit(rows)
    return indexer.transform(rows)


def price_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> PriceModelOutputs:
    """Run the regression job on the bar table in ``base_dir``.

    Steps: fit the date index; build ``close ~ .`` formula features and keep
    a 20-row preview; fit plain least squares on the 70 percent hash split;
    search the six penalised candidates by 3-fold cross-validation; refit the
    winner on all rows and measure MSE, RMSE, R squared, MAE and explained
    variance on every row. The penalty applies to the standardised problem as it is.
    """
    out_dir = out_dir or new_job_dir(spark, "price_model_job")
    rows = model_job_rows(read_table(spark, base_dir, "daily_bars")).cache()
    try:
        design = rows.where(F.col("volume").isNotNull()).select(*FORMULA_COLUMNS, "date")
        formula = regression.formula_features().fit(design.drop("date"))
        prepared = formula.transform(design)
        preview_path = f"{out_dir}/formula_preview"
        write_parquet(prepared.select("date_text", "ticker", "close", "label", vector_to_array("features").alias("features")).limit(20), preview_path)
        train = design.where(F.pmod(row_hash("ticker", "date"), F.lit(10)) < 7)
        split_fit = regression.fit_with_effects(train, FORMULA_NUMBERS, ["date_text", "ticker"])
        cv = regression.cross_validate(spark, rows, in_label_units=False)
        scored = cv.score(rows)
        errors = metrics.regression_metrics(scored, label="close", prediction="prediction")
        summary = errors.select(
            F.lit(cv.best_elastic_net_param).alias("elastic_net_param"),
            F.lit(cv.best_reg_param).alias("reg_param"),
            "mse",
            "rmse",
            "r2",
            "mae",
            "explained_variance",
        )
        summary_path = f"{out_dir}/summary"
        write_parquet(summary, summary_path)
    finally:
        rows.unpersist()
    return PriceModelOutputs(
        spark.read.parquet(summary_path),
        spark.read.parquet(preview_path),
        split_fit,
        cv,
    )


def price_model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price-model job's one-row summary: winning parameters and errors."""
    return price_model_job(spark, base_dir).summary


# Reference SQL (DuckDB dialect): the bar table as written by ``bars_to_parquet``.
BARS_TO_PARQUET_SQL = """
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       open, high, low, close, volume, ticker, received_at
FROM daily_bars
"""
