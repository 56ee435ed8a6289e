"""Column expressions shared by the operators."""

from tickwise.functions.columns import (
    clean_ticker,
    daily_return,
    exact_mean,
    mean_cents_rounded,
    nan_to_null,
    return_cents,
    round_half_away,
    row_hash,
    strict_date,
    traded_value,
    traded_value_exact,
)

__all__ = [
    "clean_ticker",
    "daily_return",
    "exact_mean",
    "mean_cents_rounded",
    "nan_to_null",
    "return_cents",
    "round_half_away",
    "row_hash",
    "strict_date",
    "traded_value",
    "traded_value_exact",
]
