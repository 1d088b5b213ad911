"""Corpus pipeline: filter out toxic, low-quality, duplicate and contaminated documents, then tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. The four
filter stages preserve all input columns, regardless of their names. Every stage processes texts without
truncation, treats null text as an empty string, and returns an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import decontamination, quality, queries, simhash, toxicity
from tillworks.session import get_shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Empty texts, duplicates and null IDs may remain."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are empty, short, repetitive or atypical of their language. Duplicates and null IDs may remain."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the lowest ID, nulls last. All empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle=4, max_distance=4)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the corpus benchmark. Empty texts, duplicates and null IDs may remain."""
    return decontamination.drop_contaminated(
        docs, queries.read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row, with its token IDs and digests of the IDs and the decoded text."""
    return queries.tokenized(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<name>``, which must not already exist, and
    read back as the next stage's input. ``output_dir`` defaults to a new directory under the shared
    working directory.
    """
    output_root = output_dir or f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs
