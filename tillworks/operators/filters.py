"""Filters that reduce shuffles and redundant computation on large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the key bitmap in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 21
# Packing several words into each row greatly reduces the broadcast memory of a dense bitmap.
WORDS_PER_BLOCK = 16


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus possible false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is always safe to
    broadcast. A subsequent exact join shuffles only the rows that pass the filter.
    """
    return _probe_bitmap(df, wanted, key, "left_semi")


def split_by_keys(
    df: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``prefilter_by_keys`` and the rest. Rows with equal keys stay together."""
    return prefilter_by_keys(df, wanted, key), _probe_bitmap(
        df, wanted, key, "left_anti"
    )


def anti_join_keys(df: DataFrame, excluded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform an exact anti join against a key set too large to broadcast. Join key types must match on both sides.

    Only rows that match a bitmap of the excluded keys are shuffled; the rest bypass the sort-merge join.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    block = f"pmod(shiftright({key_hash}, 32), {FILTER_WORDS // WORDS_PER_BLOCK})"
    slot = f"int(pmod(shiftright({key_hash}, 6), {WORDS_PER_BLOCK}))"
    bitmask = f"shiftleft(1L, int({key_hash} & 63))"
    word_aggs = ", ".join(
        f"bit_or(IF(_slot = {i}, _bit, 0))" for i in range(WORDS_PER_BLOCK)
    )
    bit_positions = excluded.selectExpr(
        f"{block} AS _block", f"{slot} AS _slot", f"{bitmask} AS _bit"
    )
    bitmap = F.broadcast(
        bit_positions.groupBy("_block").agg(F.expr(f"array({word_aggs}) AS _words"))
    )
    is_set = F.expr(f"{block} = _block AND _words[{slot}] & {bitmask} != 0")
    # Force a sort-merge join: Spark estimates size from compressed files and would broadcast millions of keys.
    false_positives = df.join(bitmap, is_set, "left_semi").join(
        excluded.select(*key).hint("merge"), list(key), "left_anti"
    )
    return df.join(bitmap, is_set, "left_anti").unionByName(false_positives)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. Suited to wide rows with few duplicates: only candidate duplicates are shuffled in full."""
    candidates, unique = split_by_keys(
        df, df.groupBy(*key).count().filter("count > 1"), key
    )
    return unique.union(candidates.dropDuplicates([*key]))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns after they are computed, preventing predicate pushdown.

    Spark pushes a plain filter below projections by inlining their expressions once per reference, which
    multiplies the work for chained CASE WHEN expressions. The ``explode`` here acts as a pushdown barrier.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def _probe_bitmap(
    df: DataFrame, wanted: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {FILTER_WORDS})"
    bitmask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = wanted.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _word AND {bitmask} & _bits != 0"),
        how,
    )
