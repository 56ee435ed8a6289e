"""Passages of benchmark items inside training documents, found by winnowing.

A window is SPAN consecutive words of an item, or the whole item if it is shorter. Winnowing represents each
window by the smallest hash of the word k-grams in it: neighbouring windows mostly share that k-gram, so few
fingerprints remain, yet two texts that share a whole window always share its fingerprint. Documents whose
fingerprints meet those of the benchmark are extended to whole windows and compared word by word.

Everything is built-in DataFrame functions; no text leaves the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.joins import packed, sized, text_key

SPAN = 10
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A to Z in lower case; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.filter(F.split(lower, SEPARATORS), lambda w: w != ""), F.array().cast("array<string>"))


def _runs(array: Column, width: int, combine: Callable[..., Column]) -> Column:
    """combine(...) of every width neighbours of the array; the array itself for a width of 1."""
    if width == 1:
        return array
    return F.transform(_positions(array, width), lambda i: combine(*[F.get(array, i + k) for k in range(width)]))


def _positions(array: Column, width: int) -> Column:
    """Starts of all runs of the width, from 0; none if the array is shorter."""
    last = F.size(array) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def with_fingerprints(df: DataFrame, spans: list[int]) -> DataFrame:
    """Add for each span an array f<span> with the fingerprint of every window of so many of the words.

    df has an array column words.
    """
    df = df.withColumn("g1", F.transform("words", lambda w: F.xxhash64(w)))
    for width in sorted({min(GRAM, span) for span in spans} - {1}):
        df = df.withColumn(f"g{width}", _runs(F.col("g1"), width, F.xxhash64))
    for span in spans:
        width = min(GRAM, span)
        df = df.withColumn(f"f{span}", _runs(F.col(f"g{width}"), span - width + 1, F.least))
    return df


def _windows(df: DataFrame, spans: list[int], *keep: str) -> DataFrame:
    """A row for each window: the kept columns, span, start, fingerprint and its words joined by spaces."""
    def listed(span: int) -> Column:
        return F.transform(f"f{span}", lambda f, i: F.struct(F.lit(span).alias("span"), i.alias("start"), f.alias("fingerprint")))

    parts = [listed(span) for span in spans]
    rows = df.select(*keep, "words", F.concat(*parts).alias("windows"))
    # With inline instead of inline_outer Spark filters empty arrays first, and computes them twice for that.
    return rows.select(*keep, "words", F.inline_outer("windows")).where("start is not null").select(
        *keep, "span", "start", "fingerprint", F.array_join(F.slice("words", F.col("start") + 1, F.col("span")), " ").alias("window")
    )


def benchmark_windows(items: DataFrame) -> DataFrame:
    """The distinct (item_id, span, fingerprint, window) of all items, which have item_id and text."""
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    spans = list(range(1, SPAN + 1))
    windows = _windows(with_fingerprints(listed, spans), spans, "item_id", "words")
    return windows.where(F.col("span") == F.least(F.size("words"), F.lit(SPAN))).select("item_id", "span", "fingerprint", "window").distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of docs its words, those in windows of items, and the items: doc_id, text_key, n_words,
    n_hit, item_ids (sorted as strings).

    docs has doc_id and text, items has item_id and text. Null texts have no words; items without words or id
    match nothing. Rows that repeat id and text have the same result, once for each.
    """
    wanted = benchmark_windows(items.where("item_id is not null")).checkpoint()
    spans = [r[0] for r in wanted.select("span").distinct().collect()]  # at most SPAN numbers
    listed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("words"))
    marked = with_fingerprints(listed, spans).select(
        "doc_id", "text_key", F.size("words").alias("n_words"),
        F.posexplode_outer(F.array_distinct(F.concat(F.array().cast("array<bigint>"), *[F.col(f"f{s}") for s in spans]))).alias("at", "fingerprint"),
    )
    met = sized(wanted.select("fingerprint", F.lit(True).alias("met")).distinct())
    rows = (
        marked.join(met, "fingerprint", "left")
        .groupBy("doc_id", "text_key", "n_words")
        .agg(F.coalesce(F.max("met"), F.lit(False)).alias("met"), F.count_if(F.coalesce("at", F.lit(0)) == 0).cast("int").alias("copies"))
        .checkpoint()
    )
    candidates = sized(rows.where("met").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
    again = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").join(
        candidates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_semi"
    )
    again = with_fingerprints(again.select("doc_id", "text_key", words(F.col("text")).alias("words")), spans)
    found = _windows(again, spans, "doc_id", "text_key").join(sized(wanted), ["span", "fingerprint", "window"]) if spans else None
    if found is None:
        hits = rows.select("doc_id", "text_key", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("item_ids")).limit(0)
    else:
        hits = (
            found.select("doc_id", "text_key", "item_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("span") - 1)).alias("word"))
            .groupBy("doc_id", "text_key")
            .agg(F.count_distinct("word").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
        )
    hits = hits.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = rows.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "text_key", F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with the columns of docs."""
    hit = contamination(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct().checkpoint()
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("row.text")) == F.col("_key"))
    return packed(docs).join(sized(hit), same, "left_anti").select("row.*")
