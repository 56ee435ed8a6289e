"""tickwise: daily market-data analytics on Apache Spark.

The package turns raw vendor price bars and venue trade prints into analytics
tables: daily returns, traded-value rankings, volatility, data-quality reports,
trade-derived bars, linear price models and streaming aggregates. Every operator
is a function from DataFrames to DataFrames (or fitted Spark ML models), so
Catalyst plans, prunes and distributes the work.

Sub-packages:

* ``functions`` - column expressions shared by the operators (strict date
  parsing, half-away-from-zero rounding, exact cent arithmetic, row hashes).
* ``sources`` - readers and writers for bar files and tables.
* ``operators`` - the analytics, data-quality, trade, feature, model and
  metric operators.
* ``plans`` - end-to-end jobs that read named tables from a folder and return
  result DataFrames.
* ``streaming`` - Structured Streaming jobs and the incremental bar store.
"""

__version__ = "0.1.0"
