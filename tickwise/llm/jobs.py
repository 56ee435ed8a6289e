"""Jobs over the stored tables: each takes the session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    bpe, collocations, decontamination, labels, language_id, license_scan, line_dedup, quality, repetition, sharding,
    simhash_dedup, toxicity, vector_search,
)
from tickwise.sources import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = [f"shard-{i:03d}" for i in range(128)]
KEEP_QUALITY = 0.3


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The tokenizer whose rank file is in the folder, by default the one that TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its packed token ids and of the bytes decoded from them."""
    tokenizer = default_tokenizer(spark)
    docs = read_table(spark, base_dir, "documents")
    ids = F.col("tokens.ids")
    return docs.select("doc_id", tokenizer.round_trip(F.col("text"), packed=True).alias("tokens")).select(
        "doc_id", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the training shard that each belongs to."""
    docs = read_table(spark, base_dir, "documents")
    return sharding.assign_shards(docs, sharding.placement_key(F.col("doc_id"), F.col("text")), SHARDS)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the probability of good quality, by a model fitted on labelled documents of the other folds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def line_deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, a line kept elsewhere."""
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and a digest of the items they come from."""
    found = decontamination.contamination(
        read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the likeliest language, by a model fitted on documents of the other folds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.fit_languages(docs).predict(F.col("text"))
    scored = docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest id in its group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices in all documents, with the words in which they differ from the known wording."""
    return license_scan.find_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth vector the 20 other vectors with the highest inner product."""
    table = read_table(spark, base_dir, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(table.where("vec_id % 20 = 0"), table, 20)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the probability of being toxic, by a model fitted on labelled documents of the other folds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the measures of its length and repetition, and whether it keeps within the rules for them."""
    judged = repetition.judge(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"measures.{field}" for field in fields])


def firmest_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each language the 2,000 phrases of two to four words that hold together most firmly."""
    return collocations.collocations(read_table(spark, base_dir, "documents").select("doc_id", "text", "lang"))
