"""End-to-end jobs: each reads named tables from a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the Parquet
tables ``daily_bars``, ``trade_prints``, ``listings`` and ``trading_days``.
"""
