"""Column expressions against exact Python computations."""

from __future__ import annotations

import datetime
import hashlib
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.functions import exact_mean, mean_cents_rounded, row_hash, strict_date
from tickwise.functions.columns import floor_wall_clock, instant_wall_clock, wall_clock_instant


def _rounded_mean(cents: list[int]) -> float:
    mean = Fraction(sum(cents), len(cents))
    whole = Decimal(mean.numerator) / Decimal(mean.denominator)
    return float(whole.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=7), min_size=1, max_size=6))
def test_rounded_mean_of_cents_is_exact(spark, groups):
    rows = [(g, c) for g, values in enumerate(groups) for c in values]
    df = spark.createDataFrame(rows, "g int, cents bigint")
    got = {
        r["g"]: (r["rounded"], r["mean"])
        for r in df.groupBy("g")
        .agg(
            mean_cents_rounded(F.sum("cents"), F.count("cents")).alias("rounded"),
            exact_mean(F.sum("cents"), F.count("cents")).alias("mean"),
        )
        .collect()
    }
    for g, values in enumerate(groups):
        assert got[g][0] == _rounded_mean(values)
        assert got[g][1] == float(Fraction(sum(values), len(values) * 100))


def test_half_cent_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -1), (2, -2), (3, -1), (3, 0)], "g int, cents bigint")
    got = {r["g"]: r["v"] for r in df.groupBy("g").agg(
        mean_cents_rounded(F.sum("cents"), F.count("cents")).alias("v")).collect()}
    assert got == {1: 0.02, 2: -0.02, 3: -0.01}


def test_row_hash_is_md5_prefix(spark):
    rows = [("AAA", datetime.date(2024, 1, 2)), ("ZZ Z", datetime.date(1999, 12, 31))]
    got = spark.createDataFrame(rows, "ticker string, date date").select(
        "ticker", row_hash("ticker", "date").alias("h")).collect()
    for r, (ticker, day) in zip(got, rows):
        digest = hashlib.md5(f"{ticker}|{day.isoformat()}".encode()).hexdigest()
        assert r["h"] == int(digest[:8], 16)


def test_strict_date_only_accepts_iso_calendar_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-1-01", "20240101", " 2024-01-01", "2024-01-01T00:00"]
    got = [r["d"] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(strict_date("t").alias("d")).collect()]
    assert got == [datetime.date(2024, 2, 29)] + [None] * 6


def test_wall_clock_helpers_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ts = datetime.datetime(2024, 3, 10, 2, 37, 15, 123456)
        row = spark.createDataFrame([(ts,)], "ts timestamp_ntz").select(
            instant_wall_clock(wall_clock_instant("ts")).alias("back"),
            floor_wall_clock("ts", 3_600_000_000).alias("hour"),
            floor_wall_clock("ts", 300_000_000).alias("five"),
        ).first()
        assert row["back"] == ts
        assert row["hour"] == datetime.datetime(2024, 3, 10, 2, 0)
        assert row["five"] == datetime.datetime(2024, 3, 10, 2, 35)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
