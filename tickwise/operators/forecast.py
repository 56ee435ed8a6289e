"""Next-day close forecasting over curated bars.

The price models predict a bar's close from inputs that contain it; these
operators forecast the next bar's close from what is known at the current bar.
``naive_forecast_metrics`` measures the 'tomorrow equals today' baseline;
``next_day_close_forecast`` learns a shrunken linear model of the next
relative change on earlier label dates and keeps it only as far as it beats
the baseline on a validation period that precedes the test period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import elastic_net
from tickwise.operators.bars import CURATED_BARS_CTE
from tickwise.operators.metrics import pairs_metrics

SIGNAL_COLUMNS = ["ret_1", "ret_5", "momentum_20", "intraday", "day_range"]
SHRINK_FACTORS = [0.0, 0.25, 0.5, 0.75, 1.0]


def with_next_bar(curated: DataFrame) -> DataFrame:
    """Curated bars with the date and close of the same ticker's next bar (gaps ignored)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return curated.withColumn("next_date", F.lead("date").over(w)).withColumn("next_close", F.lead("close").over(w))


def naive_forecast_metrics(curated: DataFrame) -> DataFrame:
    """Errors of predicting each ticker's next close by today's close."""
    pairs = (
        with_next_bar(curated)
        .where(F.col("close").isNotNull() & F.col("next_close").isNotNull())
        .select(F.col("next_close").alias("y"), F.col("close").alias("p"))
    )
    return pairs_metrics(pairs)


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a, b) - F.lit(1.0)


def with_signals(curated: DataFrame) -> DataFrame:
    """Bars with next-bar label columns and signals known at the bar: 1- and
    5-bar relative changes of close, the 20-bar mean 1-bar change, the
    intraday change and the day's range relative to close (missing as 0)."""
    w = Window.partitionBy("ticker").orderBy("date")
    recent = w.rowsBetween(-19, 0)
    bars = with_next_bar(curated)
    bars = bars.withColumn("ret_1", _ratio(F.col("close"), F.lag("close", 1).over(w)))
    bars = bars.withColumn("ret_5", _ratio(F.col("close"), F.lag("close", 5).over(w)))
    bars = bars.withColumn("momentum_20", F.avg("ret_1").over(recent))
    bars = bars.withColumn("intraday", F.try_divide(F.col("close") - F.col("open"), F.col("close")))
    bars = bars.withColumn("day_range", F.try_divide(F.col("high") - F.col("low"), F.col("close")))
    bars = bars.withColumn("target", _ratio(F.col("next_close"), F.col("close")))
    return bars.fillna(0.0, subset=SIGNAL_COLUMNS)


def _nth_last_date(curated: DataFrame, n: int) -> Column:
    """The n-th most recent distinct bar date, as a scalar subquery (a
    distributed top-n over distinct dates)."""
    latest = curated.select("date").distinct().orderBy(F.col("date").desc()).limit(n)
    return latest.select(F.min("date")).scalar()


@dataclass
class Forecast:
    """Test-period forecasts and their error beside the baseline's."""

    predictions: DataFrame
    report: DataFrame
    shrink: float


def next_day_close_forecast(curated: DataFrame, test_dates: int = 250, ridge: float = 0.01) -> Forecast:
    """Forecast the next close of every test bar: bars whose next bar falls in
    the last ``test_dates`` distinct dates.

    A ridge model of the next relative change is fitted on bars whose next
    date precedes the validation period (the ``test_dates`` dates before the
    test period) and shrunk towards the baseline by the factor that scores
    best there; the chosen factor is then refit on every bar whose next date
    precedes the test period. Each fit is one aggregation pass. Bars that close
    at 0 have no relative change to learn from; their forecast is 0.
    """
    signals = with_signals(curated).where(F.col("close").isNotNull() & F.col("next_close").isNotNull())
    fitted = signals.cache()
    try:
        shrink, coefficients = _choose_model(fitted, curated, test_dates, ridge)
    finally:
        fitted.unpersist()
    test_start = _nth_last_date(curated, test_dates)
    change = F.lit(0.0) if coefficients is None else coefficients.predict(SIGNAL_COLUMNS) * F.lit(shrink)
    test = signals.where(F.col("next_date") >= test_start)
    predictions = test.select(
        "ticker", "date", "next_date", "next_close", (F.col("close") * (1 + change)).alias("prediction")
    )
    report = test.select(
        F.col("next_close"), F.col("close"), (F.col("close") * (1 + change)).alias("prediction")
    ).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("next_close") - F.col("prediction"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("next_close") - F.col("close"), 2))).alias("naive_rmse"),
    )
    return Forecast(predictions, report, shrink)


def _choose_model(signals: DataFrame, curated: DataFrame, test_dates: int, ridge: float):
    """The shrink factor chosen on the validation period and the ridge fit on
    every bar labelled before the test period (None when there is no model)."""
    test_start = _nth_last_date(curated, test_dates)
    valid_start = _nth_last_date(curated, 2 * test_dates)
    labelled = signals.where(F.col("target").isNotNull())
    early = labelled.where(F.col("next_date") < valid_start)
    valid = signals.where((F.col("next_date") >= valid_start) & (F.col("next_date") < test_start))
    shrink = 0.0
    early_moments = elastic_net.collect_moments(early, SIGNAL_COLUMNS, "target")
    if early_moments.n > len(SIGNAL_COLUMNS) + 1:
        change = elastic_net.solve(early_moments, ridge, 0.0, in_label_units=False).predict(SIGNAL_COLUMNS)
        errs = valid.agg(
            *[
                F.avg(F.pow(F.col("next_close") - F.col("close") * (1 + change * s), 2)).alias(f"s{i}")
                for i, s in enumerate(SHRINK_FACTORS)
            ]
        ).first()
        scored = [(errs[f"s{i}"], s) for i, s in enumerate(SHRINK_FACTORS) if errs[f"s{i}"] is not None]
        if scored:
            shrink = min(scored)[1]
    if shrink == 0:
        return 0.0, None
    train_moments = elastic_net.collect_moments(labelled.where(F.col("next_date") < test_start), SIGNAL_COLUMNS, "target")
    if train_moments.n <= len(SIGNAL_COLUMNS) + 1:
        return 0.0, None
    return shrink, elastic_net.solve(train_moments, ridge, 0.0, in_label_units=False)


# Reference SQL (DuckDB dialect) for the baseline's errors over curated bars.
NAIVE_FORECAST_METRICS_SQL = f"""
WITH {CURATED_BARS_CTE},
n AS (SELECT close AS p, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS y FROM curated),
pairs AS (SELECT y, p FROM n WHERE y IS NOT NULL AND p IS NOT NULL),
s AS (SELECT count(*)::BIGINT AS c, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae, var_pop(y) AS vy,
             min(y) AS lo, max(y) AS hi, avg(y) AS my FROM pairs)
SELECT s.c AS pair_count, s.mse, sqrt(s.mse) AS rmse, CASE WHEN s.lo < s.hi THEN 1 - s.mse / s.vy END AS r2,
       s.mae, (SELECT avg((p - s.my) * (p - s.my)) FROM pairs) AS explained_variance
FROM s
"""
