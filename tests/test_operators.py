"""Test the distributed operators against an in-memory sort, on skewed data with one value in a third of the rows."""

from bisect import bisect_left
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tillworks.operators import filters
from tillworks.operators.ranking import top_n, with_ranks, with_ntiles
from tillworks.operators.slices import ROWS_PER_SLICE, with_slices
from tillworks.operators.versions import latest_per_key, max_rows_per_key, with_previous


def make_skewed_data(spark, num_rows):
    rng = Random(num_rows)
    numbers = [
        rng.choice([7, rng.randrange(20), rng.randrange(10**6)])
        for _ in range(num_rows)
    ]
    rows = [(f"k{n}", number, rng.randrange(3)) for n, number in enumerate(numbers)]
    return rows, spark.createDataFrame(rows, "key string, a long, b int")


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_rank_is_one_plus_count_of_smaller_values(spark, count):
    rows, df = make_skewed_data(spark, count)
    ranked_df = with_ranks(
        df, {"down": -F.col("a"), "turn": F.struct("b", "key")}, "key"
    )
    descending_keys = sorted(-a for _, a, _ in rows)
    composite_keys = sorted((b, key) for key, _, b in rows)
    expected = [
        (
            key,
            bisect_left(descending_keys, -a) + 1,
            bisect_left(composite_keys, (b, key)) + 1,
        )
        for key, a, b in rows
    ]
    assert values(ranked_df, "key", "down", "turn") == sorted(expected)


@pytest.mark.parametrize("count", [0, 1, 4, 5, 7, 3003])
def test_with_ntiles_matches_builtin_ntile(spark, count):
    _, df = make_skewed_data(spark, count)
    expected_df = df.selectExpr(
        "key",
        *(f"ntile(5) OVER (ORDER BY {column}, key) AS by_{column}" for column in "ab"),
    )
    actual_df = with_ntiles(df, {"by_a": "a", "by_b": "b"}, "key", 5)
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_slices_are_ordered_and_balanced_and_isolate_hot_key(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 500, id) AS value")
    slices_df = (
        with_slices(df, ["value"])
        .groupBy("value_slice")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    slice_stats = sorted(slices_df.collect())
    assert all(
        previous[2] < current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )
    [(slice_id, min_value, max_value, _)] = [
        row for row in slice_stats if row[3] > 3000
    ]
    assert (slice_id % 2, min_value, max_value) == (1, 500, 500)


@pytest.mark.parametrize(
    "most_per_key", [1, ROWS_PER_SLICE + 1], ids=["plain", "sliced"]
)
def test_with_previous_returns_lagged_value_per_key(spark, most_per_key):
    rows, df = make_skewed_data(spark, 3000)
    last_seen, expected = {}, []
    for key, a, b in sorted(rows):
        expected.append((key, last_seen.get(a)))
        last_seen[a] = b
    assert (
        values(with_previous(df, ["a"], "key", "b", most_per_key), "key", "previous")
        == expected
    )


def test_with_previous_distributes_hot_key_across_partitions(spark):
    df = spark.range(4 * ROWS_PER_SLICE).selectExpr(
        "0 AS key", "id", "md5(string(id)) AS value"
    )
    lagged_df = with_previous(df, ["key"], "id", "value", max_rows_per_key(df, ["key"]))
    partition_counts = values(
        lagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("previous").alias("rows")
        ),
        "rows",
    )
    assert sum(partition_counts) == 4 * ROWS_PER_SLICE - 1
    assert max(partition_counts) < sum(partition_counts) / 2


def test_latest_per_key_keeps_entire_latest_row_including_nulls(spark):
    versions = [("a", 1, "old"), ("a", 2, None), (None, 1, "x")]
    df = spark.createDataFrame(versions, "key string, turn int, value string")
    assert values(latest_per_key(df, ["key"], ["turn"]), "key", "value") == [
        (None, "x"),
        ("a", None),
    ]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_ids = values(
        filters.prefilter_by_keys(
            spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
        ),
        "id",
    )
    assert set(filtered_ids) >= set(range(0, 100_000, 100)) and len(filtered_ids) < 1020


def test_saturated_prefilter_passes_all_rows(spark, monkeypatch):
    monkeypatch.setattr(filters, "FILTER_WORDS", 2)
    assert (
        filters.prefilter_by_keys(spark.range(9000), spark.range(5000), ["id"]).count()
        == 9000
    )


def test_top_n_returns_top_rows_with_positions(spark):
    assert values(top_n(spark.range(50), 2, F.desc("id")), "position", "id") == [
        (1, 49),
        (2, 48),
    ]


def test_split_by_keys_preserves_all_rows_and_yields_disjoint_keys(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 100, 0) AS key")
    matched, unmatched = (
        split_df.collect()
        for split_df in filters.split_by_keys(df, df.filter("id < 10"), ["key"])
    )
    assert sorted(row.id for row in matched + unmatched) == list(range(3000))
    assert {None, *range(1, 10)} <= {row.key for row in matched}
    assert not {row.key for row in matched} & {row.key for row in unmatched}
