"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Exact traded values: volume as a 19-digit integer times the price read as
# its shortest decimal form; Spark sizes the product as decimal(38, 6).
_VOLUME_DECIMAL = "decimal(19,0)"
_PRICE_DECIMAL = "decimal(30,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """Read text as a ``yyyy-MM-dd`` date, null for anything else.

    Only four-digit year, two-digit month and two-digit day joined by hyphens
    and forming a real calendar date are accepted; other layouts, surrounding
    space, time suffixes and impossible days give null instead of failing.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def clean_ticker(ticker: str | Column) -> Column:
    """Ticker symbol trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(_col(ticker), r"^\s+|\s+$", ""))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` reads a double through its shortest decimal text, so
    1.005 rounds to 1.01. Adding 0.0 turns a negative zero into zero.
    """
    return F.round(_col(c), scale) + F.lit(0.0)


def daily_return(close: str | Column = "close", open_: str | Column = "open") -> Column:
    """Intraday price change, close minus open, rounded to 2 places; null if a price is null."""
    return round_half_away(_col(close) - _col(open_), 2)


def return_cents(close: str | Column = "close", open_: str | Column = "open") -> Column:
    """The rounded daily return as an exact whole number of cents (bigint)."""
    return F.round(daily_return(close, open_) * 100).cast("bigint")


def mean_cents_rounded(sum_cents: str | Column, count: str | Column) -> Column:
    """Exact mean of integer cents rounded half away from zero to whole cents,
    returned in price units; null when the count is zero.

    Integer arithmetic only, so the result does not depend on summation order
    or partitioning: with a = |sum| and n the count, the quotient a div n is
    bumped by one when twice the remainder reaches n.
    """
    s = _col(sum_cents).cast("bigint")
    n = _col(count).cast("bigint")
    a = F.abs(s)
    remainder = F.pmod(a, n)
    quotient = ((a - remainder) / n).cast("bigint")
    rounded = quotient + F.when(remainder * 2 >= n, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(s < 0, -rounded).otherwise(rounded)
    return F.when(n > 0, signed.cast("double") / F.lit(100.0) + F.lit(0.0))


def exact_mean(sum_cents: str | Column, count: str | Column) -> Column:
    """Unrounded mean of integer cents in price units, with a single rounding
    step (one correctly rounded division); null when the count is zero."""
    n = _col(count)
    return F.when(n > 0, _col(sum_cents).cast("double") / (n.cast("double") * F.lit(100.0)))


def traded_value(volume: str | Column = "volume", close: str | Column = "close") -> Column:
    """Money traded in a bar, volume times close, as a double; null if either is null."""
    return _col(volume).cast("double") * _col(close)


def traded_value_exact(volume: str | Column = "volume", close: str | Column = "close") -> Column:
    """Volume times close as an exact decimal, for sums and means that must
    not depend on summation order. Aggregate it, then cast to double."""
    return _col(volume).cast(_VOLUME_DECIMAL) * _col(close).cast(_PRICE_DECIMAL)


def row_hash(ticker: str | Column, date: str | Column) -> Column:
    """Repeatable row bucket: the first 8 hex digits of MD5 over
    ``ticker|yyyy-MM-dd`` read as a non-negative integer.

    It depends only on the row's key, never on partitioning or run, so splits
    and folds built on it repeat exactly.
    """
    key = F.concat(_col(ticker), F.lit("|"), F.date_format(_col(date), "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def wall_clock_instant(ts_ntz: str | Column) -> Column:
    """A zone-less wall-clock timestamp as the TIMESTAMP instant of the same
    wall-clock reading in UTC, independent of the session time zone. Event-time
    watermarks need TIMESTAMP columns; this keeps clock-aligned windows exact
    across daylight-saving changes."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(ts_ntz))
    return F.timestamp_micros(micros)


def instant_wall_clock(ts: str | Column) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall-clock reading, zone-less."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_NTZ_EPOCH))


def floor_wall_clock(ts_ntz: str | Column, step_micros: int) -> Column:
    """A zone-less timestamp floored to a whole multiple of ``step_micros``
    since midnight 1970-01-01 (for example an hour), by integer arithmetic, so
    the result is zone-less and independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(ts_ntz))
    floored = micros - F.pmod(micros, F.lit(step_micros))
    return F.timestamp_add("MICROSECOND", floored, F.expr(_NTZ_EPOCH))
