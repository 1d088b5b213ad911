import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tillworks.llm.sharding import assign_shards, write_shards


def validate_and_sort_shards(sharded_df, num_shards, tolerance=0.001):
    """Assert that slots are contiguous and shards are balanced, then return the rows sorted by shard and slot."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    groups = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert [row.slot for row in rows] == [
        slot for group in groups for slot in range(len(group))
    ]
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    end_offsets = accumulate(sum(row.size for row in group) for group in groups)
    assert all(
        abs(end - n * target_size) <= max(tolerance * target_size, max_row_size / 2)
        for n, end in enumerate(end_offsets, 1)
    )
    return rows


def test_splits_hot_key_across_shards_with_single_shuffle(spark):
    rng = random.Random(4)
    rows = [
        (n, "é" * rng.randrange(90) + str(n) if n % 3 else "a copy " * 12)
        for n in range(6000)
    ]
    docs = table(spark, rows)
    sharded_df = assign_shards(docs, 24)
    duplicate_positions = [
        position
        for position, row in enumerate(validate_and_sort_shards(sharded_df, 24))
        if row.doc_id % 3 == 0
    ]
    assert duplicate_positions == list(
        range(duplicate_positions[0], duplicate_positions[0] + 2000)
    )
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(table(spark, rows[::-1], partitions=7), 24)
    )
    assert (
        get_query_plan(assign_shards(docs, 24)).count("Exchange")
        == get_query_plan(docs).count("Exchange") + 1
    )


def test_shards_are_ordered_by_key_with_long_common_prefix(spark):
    rows = [
        (n, "text", f"https://example.org/a/long/path/{n % 700}" if n else None)
        for n in range(2000)
    ]
    sharded_df = assign_shards(
        table(spark, rows, "doc_id text url"), 5, F.col("url"), tolerance=0
    )
    assert [
        row.url or "" for row in validate_and_sort_shards(sharded_df, 5, 0)
    ] == sorted(url or "" for _, _, url in rows)


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows()))
    sharded_df = assign_shards(docs, 24)
    validate_and_sort_shards(sharded_df, 24)
    assert to_multiset(sharded_df.drop("size", "shard", "slot")) == to_multiset(
        docs.drop("size", "shard", "slot")
    )
    assert assign_shards(table(spark, []), 24).collect() == []


def test_output_is_partitioned_by_shard(spark, tmp_path):
    docs = table(spark, [(n, f"text {n}") for n in range(300)])
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert (
        len(validate_and_sort_shards(spark.read.parquet(str(tmp_path / "shards")), 3))
        == 300
    )
