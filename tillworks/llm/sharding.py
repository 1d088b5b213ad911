"""Range-partition documents into ordered shards of roughly equal byte size using histogram sort.

Each pass computes exact byte counts between candidate boundaries on a projection of keys and sizes.
If no candidate is close enough to a shard's target boundary, the key range containing that target is
refined by one more prefix byte. No sampling is used. Full rows are shuffled once, after the boundaries are final.

Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.session import materialize, task_count

ID_BYTES = 8
MAX_PARTS = 2**14


class _KeyRange(NamedTuple):
    """The minimum key, maximum key, byte size and row count between two candidate boundaries."""

    first: bytes
    last: bytes
    size: int
    rows: int


def assign_shards(
    df: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Add each row's ``size`` (text bytes plus 8), zero-based ``shard`` and zero-based ``slot`` within the shard.

    Shards and slots are ordered by ``key``, a string or binary column; null keys are treated as empty.
    The default key is a hash of the text, which randomizes the order and keeps duplicates adjacent. Ties are
    broken by a hash of the ID and text, and equal keys are split across shards only when needed for balance.

    Each shard boundary is within ``tolerance`` times the mean shard size of its target, or else at the nearest
    row boundary. Null text counts as zero bytes. Rows with the same key, ID and text get consecutive slots in
    one shard. Shards may be empty if there are few rows. Existing columns with the same names are replaced.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("There must be a shard, and the tolerance can't be negative.")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ID_BYTES
    keyed = df.select(
        _sort_key(key).alias("key"), size.alias("size"), *_alias_by_position(df)
    )
    # Sort each shard in several partitions to keep full parallelism even when there are few shards.
    n_partitions = min(task_count(df.sparkSession), MAX_PARTS)
    ranges, boundaries = _refine_key_ranges(
        materialize(keyed.select("key", "size")), n_shards, n_partitions, tolerance
    )
    min_keys, shard_ids, slot_offsets = zip(
        *_merge_ranges(ranges, boundaries, n_partitions)
    )

    bucketed = keyed.withColumn("part", _bisect_right(min_keys[1:], F.col("key")))
    row_number = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    new_cols = {
        "size": F.col("size"),
        "shard": F.get(typed_literal(shard_ids, "array<int>"), "part"),
        "slot": F.get(typed_literal(slot_offsets, "array<bigint>"), "part")
        + row_number
        - 1,
    }
    input_cols = (
        F.col(f"c{i}").alias(name)
        for i, name in enumerate(df.columns)
        if name.lower() not in new_cols
    )
    return bucketed.repartitionById(len(min_keys), "part").select(
        *input_cols, *(col.alias(name) for name, col in new_cols.items())
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int, key: Column | None = None
) -> None:
    """Write a new Parquet dataset partitioned as ``shard=<n>``. Each file holds a contiguous range of slots."""
    assign_shards(df, n_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _alias_by_position(df: DataFrame) -> list[Column]:
    """Alias columns by position to avoid name collisions. Unlike a struct, this preserves column pruning."""
    escaped_names = (name.replace("`", "``") for name in df.columns)
    return [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(escaped_names)]


def _sort_key(key: Column | None) -> Column:
    def hash_columns(*names: str) -> Column:
        return F.unhex(F.lpad(F.hex(F.xxhash64(*names)), 16, "0"))

    prefix = (
        hash_columns("text")
        if key is None
        else F.coalesce(key.cast("binary"), F.lit(b""))
    )
    # The zero-byte separator makes a key sort before longer keys that start with it.
    return F.concat(prefix, F.lit(b"\0"), hash_columns("doc_id", "text"))


def _refine_key_ranges(
    key_sizes: DataFrame, n_shards: int, n_partitions: int, tolerance: float
) -> tuple[list[_KeyRange], list[int]]:
    """Return the refined key ranges in order and the starting range index of every shard after the first."""
    ranges = _histogram(key_sizes, [b""]) or [_KeyRange(b"", b"", ID_BYTES, 0)]
    while True:
        byte_offsets = list(accumulate((r.size for r in ranges), initial=0))
        boundaries, to_refine = [], {
            i for i, r in enumerate(ranges) if r.size * n_partitions > byte_offsets[-1]
        }
        for target in (
            byte_offsets[-1] * shard / n_shards for shard in range(1, n_shards)
        ):
            range_index = bisect_right(byte_offsets, target) - 1
            deviation, boundary = min(
                (abs(byte_offsets[i] - target), i)
                for i in (range_index, range_index + 1)
            )
            boundaries.append(boundary)
            if deviation > tolerance * byte_offsets[-1] / n_shards:
                to_refine.add(range_index)
        to_refine = {ranges[i] for i in to_refine if ranges[i].first != ranges[i].last}
        if not to_refine:
            return ranges, boundaries
        refined = _histogram(
            key_sizes, [commonprefix([r.first, r.last]) for r in to_refine]
        )
        ranges = sorted({*ranges} - to_refine | {*refined})


def _histogram(key_sizes: DataFrame, prefixes: Iterable[bytes]) -> list[_KeyRange]:
    """Bucket the keys matching each prefix by their next byte, producing at most 257 ranges per prefix."""
    probes = []
    for length, group in groupby(sorted(prefixes, key=len), len):
        in_list = ", ".join(f"X'{prefix.hex()}'" for prefix in group)
        probes.append(
            F.expr(
                f"IF(substring(key, 1, {length}) IN ({in_list}), substring(key, 1, {length + 1}), NULL)"
            )
        )
    matched = key_sizes.withColumn("probe", F.coalesce(*probes)).filter(
        "probe IS NOT NULL"
    )
    stats = matched.groupBy("probe").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(
        _KeyRange(bytes(first), bytes(last), size, rows)
        for _, first, last, size, rows in stats.collect()
    )


def _merge_ranges(
    ranges: Sequence[_KeyRange], boundaries: Sequence[int], n_partitions: int
) -> list[tuple[bytes, int, int]]:
    """Merge ranges into about ``n_partitions`` partitions without crossing shard boundaries.

    Returns each partition's first key, shard and first slot.
    """
    byte_offsets = list(accumulate((r.size for r in ranges), initial=0))
    row_offsets = list(accumulate((r.rows for r in ranges), initial=0))
    partitions, shard_starts = {}, [0, *boundaries]
    for i, r in enumerate(ranges):
        shard = bisect_right(boundaries, i)
        slot = row_offsets[i] - row_offsets[shard_starts[shard]]
        partitions.setdefault(
            (shard, byte_offsets[i] * n_partitions // byte_offsets[-1]),
            (r.first, shard, slot),
        )
    return list(partitions.values())


def _bisect_right(bounds: Sequence[bytes], key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key`` using binary search."""
    hex_bounds = typed_literal(
        [bound.hex().upper() for bound in bounds], "array<string>"
    )
    hex_key = F.hex(key)
    steps = typed_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(hex_bounds, index + step - 1) <= hex_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
