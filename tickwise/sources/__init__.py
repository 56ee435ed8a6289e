"""Readers and writers: named tables in a folder, bar files in any Spark format."""

from tickwise.sources.bars import (
    BAR_SCHEMA,
    LoadedBars,
    load_bars,
    load_bars_csv,
    parse_bars,
    register_view,
    write_csv,
    write_parquet,
)
from tickwise.sources.tables import read_table

__all__ = [
    "BAR_SCHEMA",
    "LoadedBars",
    "load_bars",
    "load_bars_csv",
    "parse_bars",
    "read_table",
    "register_view",
    "write_csv",
    "write_parquet",
]
