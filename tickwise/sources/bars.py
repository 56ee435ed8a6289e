"""Loading and saving daily price bars.

The bar file is a table with columns date, open, high, low, close, volume,
ticker and received_at. Loading declares the schema instead of inferring it,
so there is no extra pass over the input, and values that do not parse become
null rather than failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import nan_to_null, strict_date

# The bar file as delivered: the date stays text until it is parsed strictly.
BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# Text layout of timestamps in written bar files: ISO with microseconds. Any ISO
# form is read, with a T or a space and with or without a fraction.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV options that keep text exactly as stored (no trimming).
_CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}


def parse_bars(raw: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """Raw bars with the date text replaced by its strict ``yyyy-MM-dd`` reading.

    With ``nan_as_null`` the prices lose their NaN markers, as the jobs expect.
    """
    cols = []
    for name in BAR_COLUMNS:
        if name == "date":
            cols.append(strict_date("date").alias("date"))
        elif nan_as_null and name in PRICE_COLUMNS:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def register_view(df: DataFrame, view_name: str | None) -> bool:
    """Expose ``df`` to SQL under ``view_name``, replacing a view of that name.

    A missing or blank name registers nothing. Returns whether a view was made.
    """
    if view_name is None or not view_name.strip():
        return False
    df.createOrReplaceTempView(view_name)
    return True


def load_bars(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    view_name: str | None = "bars",
    header: bool = True,
    schema: T.StructType | None = BAR_SCHEMA,
    cache: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a bar table in any Spark format, optionally as a SQL view and cached.

    With a schema nothing is inferred; without one, types are inferred from
    the data (an extra pass over the input).
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=str(header).lower(), **_CSV_TEXT_OPTIONS)
        reader = reader.option("mode", "PERMISSIVE")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    register_view(df, view_name)
    if cache:
        df = df.cache()
    return df


@dataclass
class LoadedBars:
    """Bars read from a CSV bar file, typed as the jobs expect them."""

    bars: DataFrame

    def unparsed_date_count(self) -> DataFrame:
        """One row, ``unparsed_dates``: rows whose date text failed the strict reading."""
        return self.bars.agg(
            F.count(F.when(F.col("date").isNull(), 1)).alias("unparsed_dates")
        )


def load_bars_csv(
    spark: SparkSession, path: str, view_name: str | None = "bars"
) -> LoadedBars:
    """Read a CSV bar file with a header line and a declared schema.

    Dates are read strictly as ``yyyy-MM-dd`` (else null), NaN prices become
    null, ticker text is kept exactly as stored and malformed numbers become
    null instead of failing the load.
    """
    raw = load_bars(spark, path, fmt="csv", view_name=None, header=True)
    bars = parse_bars(raw, nan_as_null=True)
    register_view(bars, view_name)
    return LoadedBars(bars)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing what was there.

    Without a header by default; text is written exactly, nulls as empty fields.
    """
    (
        df.write.mode("overwrite")
        .options(header=str(header).lower(), timestampNTZFormat=TIMESTAMP_TEXT_FORMAT, **_CSV_TEXT_OPTIONS)
        .csv(path)
    )
