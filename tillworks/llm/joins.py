"""Joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import document_key
from tillworks.operators.filters import prefilter_by_keys, split_by_keys
from tillworks.session import materialize, task_count

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 200


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key``, salting hot keys. Scans ``df`` twice.

    Rows with a hot key are distributed across tasks by a hash of their ``spread_by`` column, and the
    matching lookup row is replicated for each salt value.
    """
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * task_count(df.sparkSession))
    )
    key_counts_df = df.groupBy(key).count().filter(F.col("count") > ROWS_PER_SALT)
    hot_keys_df = F.broadcast(
        key_counts_df.orderBy(F.desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, num_salts.alias("_salts"))
    )
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), nvl(_salts, 1))")
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.expr("explode(sequence(0L, nvl(_salts, 1) - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )


def adaptive_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a typically small lookup table: broadcast it if it fits, otherwise use ``salted_left_join``."""
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_left_join(df, lookup_df, key, spread_by)


def anti_join_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` is not in the ``key`` column of ``excluded_df``.

    Small key sets are broadcast. For large ones, a bitmap prefilter limits the shuffle to possible matches.
    """
    keys_df = materialize(excluded_df.select("key").distinct())
    if _fits_broadcast(keys_df):
        return documents_df.join(
            F.broadcast(keys_df),
            document_key(documents_df) == keys_df["key"],
            "left_anti",
        )
    candidates_df, unmatched_df = split_by_keys(
        _with_document_key(documents_df), keys_df, ["key"]
    )
    return unmatched_df.union(candidates_df.join(keys_df, "key", "left_anti")).select(
        "row.*"
    )


def select_distinct_documents(documents_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one document per ``key`` in the materialized table ``wanted``, prefiltering to minimize the shuffle."""
    candidates_df = prefilter_by_keys(
        _with_document_key(documents_df), wanted, ["key"]
    ).dropDuplicates(["key"])
    return candidates_df.join(wanted, "key", "left_semi").select("row.*")


def _with_document_key(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        document_key(documents_df).alias("key"), F.struct("*").alias("row")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    (estimated_bytes,) = df.select(
        F.sum(F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES)
    ).first()
    return (estimated_bytes or 0) < BROADCAST_BYTES
