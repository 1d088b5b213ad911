"""Queries that run each text operator on a full corpus table with its production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    quality,
    quotations,
    simhash,
    toxicity,
)
from tillworks.llm.columns import fold
from tillworks.llm.sharding import assign_shards
from tillworks.llm.url_filter import Rule, filter_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 24
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` from the corpus directory. The table may be a single file or a directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    benchmark = read_corpus(spark, corpus_dir, "benchmark")
    return decontamination.find_contamination(
        read_corpus(spark, corpus_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, it) -> total + it.end - it.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum ID in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_corpus(spark, corpus_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's base counts, distances from its language's baseline, and quality filter verdict."""
    return quality.evaluate_quality(read_corpus(spark, corpus_dir))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the documents."""
    return language_model.score_documents(
        read_corpus(spark, corpus_dir), learn=fold(10) != 0, tune=fold(10) == 1
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return tokenized(read_corpus(spark, corpus_dir), tokenizer_dir).drop("token_ids")


def tokenized(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``token_ids`` with their count and digests. ``tokenizer_dir`` defaults to the local $TOKENIZER_DIR."""
    base_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    return bpe.encode(
        documents.select("doc_id", "text"), f"{base_dir}/{TOKENIZER_FILE}", decoded=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def shard_assignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards and include a checksum of its text."""
    documents = read_corpus(spark, corpus_dir).selectExpr(
        "doc_id", "text", "crc32(nvl(text, '')) AS text_crc32"
    )
    return assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def reply_ordered_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format conversations as training text, in reply order and with quotes removed."""
    return quotations.build_conversations(
        read_corpus(spark, corpus_dir, "conversations")
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the license notices in each document and the most restrictive terms among them."""
    return licenses.scan_licenses(read_corpus(spark, corpus_dir))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a third of the labels from training."""
    documents = read_corpus(spark, corpus_dir)
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, corpus_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        fold(3).eqNullSafe(1).alias("held_out"),
        "score",
        predicted,
        "passages",
    )


def toxicity_model(documents: DataFrame, corpus_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus's labeled documents, holding out one third for evaluation."""
    labels = read_corpus(documents.sparkSession, corpus_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(fold(3) != 1))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL, without canonicalizing it."""
    verdicts = filter_urls(
        read_corpus(spark, corpus_dir, "pages"), URL_RULES, canonical=False
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
