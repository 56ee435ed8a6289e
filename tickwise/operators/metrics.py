"""Regression error measures of a scored table, as one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: mse, rmse, r2, mae and explained_variance of ``prediction``
    against ``label`` over rows where both are present.

    ``r2`` is 1 - mse / population variance of the label, null for a constant
    label. ``explained_variance`` is the mean squared distance of predictions
    from the mean label, in squared label units (not a 0-1 score). All values
    are null without rows. Every statistic is a mergeable aggregate, so the
    table is read once and combined map-side.
    """
    pairs = scored.select(F.col(label).alias("y"), F.col(prediction).alias("p")).where(
        F.col("y").isNotNull() & F.col("p").isNotNull()
    )
    return pairs_metrics(pairs).select("mse", "rmse", "r2", "mae", "explained_variance")


def pairs_metrics(pairs: DataFrame) -> DataFrame:
    """Metrics of a table of (y, p) pairs, with ``pair_count``."""
    err = F.col("y") - F.col("p")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop("y").alias("var_y"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.var_pop("p").alias("var_p"),
        F.avg("p").alias("mean_p"),
        F.avg("y").alias("mean_y"),
    )
    gap = F.col("mean_p") - F.col("mean_y")
    return stats.select(
        "pair_count",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("min_y") < F.col("max_y"), F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"),
        "mae",
        (F.col("var_p") + gap * gap).alias("explained_variance"),
    )


# Reference SQL (DuckDB dialect): the bar table scored by the stand-in forecast
# close = open.
REGRESSION_METRICS_SQL = """
WITH pairs AS (SELECT close AS y, open AS p FROM daily_bars WHERE open IS NOT NULL AND close IS NOT NULL),
s AS (SELECT avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae, var_pop(y) AS vy,
             min(y) AS lo, max(y) AS hi, avg(y) AS my FROM pairs)
SELECT s.mse, sqrt(s.mse) AS rmse, CASE WHEN s.lo < s.hi THEN 1 - s.mse / s.vy END AS r2, s.mae,
       (SELECT avg((p - s.my) * (p - s.my)) FROM pairs) AS explained_variance
FROM s
"""
