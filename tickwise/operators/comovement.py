"""Which tickers move together: correlations of daily returns between all tickers.

The returns of some hundred tickers form a matrix by ticker and date, and the products of two such matrices hold the
sums that all correlations between their tickers need. Every two blocks are a group of their own, so the work spreads
over as many tasks as there are pairs of blocks, and only the best peers of each ticker leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import CURATED_BARS_CTE

BLOCK_TICKERS = 256


def percent_returns(curated: DataFrame) -> DataFrame:
    """(ticker, date, change) of the bars with an open other than 0 and a close."""
    return curated.where("open <> 0 AND close IS NOT NULL").select("ticker", "date", ((F.col("close") - F.col("open")) / F.col("open")).alias("change"))


def _matrix(rows: pa.Table, first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, less the ticker's mean, and which of them are known."""
    days, changes = (rows[name].combine_chunks() for name in ("days", "changes"))
    owner = np.repeat(np.arange(len(rows)), days.value_lengths().to_numpy())
    values, at = changes.flatten().to_numpy(), days.flatten().to_numpy() - first
    means = np.bincount(owner, values, len(rows)) / np.maximum(np.bincount(owner, minlength=len(rows)), 1)
    known, matrix = np.zeros((2, len(rows), width))
    known[owner, at] = 1
    matrix[owner, at] = values - means[owner]
    return matrix, known


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of every row of x with every row of y over their common days, and the number of these.

    Rows that don't vary there have no correlation (NaN).
    """
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = (x * x) @ in_y.T, in_x @ (y * y).T
    spread_x, spread_y = n * square_x - sum_x**2, n * square_y - sum_y**2
    varied = (spread_x > 1e-12 * n * square_x) & (spread_y > 1e-12 * n * square_y)
    spread = np.sqrt(np.where(varied, spread_x * spread_y, 1))
    return np.where(varied, (n * (x @ y.T) - sum_x * sum_y) / spread, np.nan), n


def most_correlated(curated: DataFrame, count: int = 5, least_common: int = 250, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For each ticker the other tickers whose daily returns correlate most with its own: ticker, rank, peer,
    correlation, common_days. Pairs with fewer common dates are left out."""
    returns = percent_returns(curated)
    series = returns.groupBy("ticker").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change")).alias("r"))
    series = series.select("ticker", F.col("r.day").alias("days"), F.col("r.change").alias("changes")).where(F.size("days") >= least_common).checkpoint()
    tickers = series.count()
    blocks = -(-tickers // block_tickers)
    other = F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0))))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(max(blocks, 1))).cast("int")).withColumn("other", other)
    dealt = dealt.select("ticker", "days", "changes", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def best(left: pa.Table, right: pa.Table, found: np.ndarray, common: np.ndarray) -> pa.Table:
        names, peers = (np.array(t["ticker"].to_pylist(), object) for t in (left, right))
        found = np.where((common >= least_common) & (names[:, None] != peers), found, np.nan)
        order = np.argsort(-found, axis=1, kind="stable")[:, :count]  # tables are in order of ticker; NaN comes last
        rows, at = np.repeat(np.arange(len(names)), order.shape[1]), order.ravel()
        kept = ~np.isnan(found[rows, at])
        rows, at = rows[kept], at[kept]
        columns = [pa.array(names[rows], pa.string()), pa.array(peers[at], pa.string()), found[rows, at], common[rows, at].astype(np.int64)]
        return pa.table(columns, ["ticker", "peer", "correlation", "common_days"])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ticker")
        days = rows["days"].combine_chunks().flatten().to_numpy()
        first, width = int(days.min()), int(np.ptp(days)) + 1
        block = rows["block"].to_numpy()
        sides = [rows.filter(pa.array(block == b)) for b in np.unique(block)]
        (x, in_x), (y, in_y) = (_matrix(side, first, width) for side in (sides[0], sides[-1]))
        same_block = rows["a"][0] == rows["b"][0]
        if len(sides) == 1 and not same_block:  # the other block is empty
            return best(sides[0].slice(0, 0), sides[0], np.zeros((0, len(x))), np.zeros((0, len(x))))
        found, common = correlations(x, in_x, y, in_y)
        tables = [best(sides[0], sides[-1], found, common)]
        if not same_block:
            tables.append(best(sides[-1], sides[0], found.T, common.T))
        return pa.concat_tables(tables)

    near = dealt.groupBy("a", "b").applyInArrow(compare, "ticker string, peer string, correlation double, common_days bigint")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("ticker", "rank", "peer", "correlation", "common_days")


# Reference SQL (DuckDB dialect) over the view daily_bars.
MOST_CORRELATED_SQL = f"""
WITH {CURATED_BARS_CTE},
r AS (SELECT ticker, date, (close - open) / open AS x FROM curated WHERE open <> 0 AND close IS NOT NULL),
c AS (SELECT a.ticker, b.ticker AS peer, corr(a.x, b.x) AS correlation, count(*)::BIGINT AS common_days
      FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker
      GROUP BY ALL HAVING count(*) >= 250 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, correlation, common_days
FROM c QUALIFY rank <= 5
"""
