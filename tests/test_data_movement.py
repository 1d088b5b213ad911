"""Tests that jobs avoid unnecessary shuffles, even with automatic broadcast joins disabled."""

from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tests.support import (
    batch,
    make_source_df,
    line,
    get_query_plan,
    measure_shuffle_bytes,
    values,
)
from tillworks.defaults import AS_OF
from tillworks.models.customers import customer_activity
from tillworks.models.sales import aggregate_daily_channel_sales
from tillworks.models.staging import stg_orders
from tillworks.operators import filters
from tillworks.operators.merge import net_actions
from tillworks.plans.order_batches import load_order_batches
from tillworks.plans.upkeep import run_maintenance
from tillworks.quality.checks import run_checks, unique
from tillworks.session import scratch_copy, setting

LINES, NOTE_BYTES = 500, 2000
TOTAL_NOTE_BYTES = LINES * NOTE_BYTES


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def large_changes(monkeypatch):
    monkeypatch.setattr("tillworks.warehouse.SMALL_CHANGES_BYTES", 0)


@pytest.fixture(params=["small", "large"])
def any_changes(request):
    if request.param == "large":
        request.getfixturevalue("large_changes")


def make_wide_lines():
    """Build order lines with random hex notes that resist shuffle compression."""
    rng = Random(1)
    return [
        line(f"L{n}", notes=rng.randbytes(NOTE_BYTES // 2).hex()) for n in range(LINES)
    ]


def load(warehouse, batch_id, *lines):
    return load_order_batches(
        warehouse,
        make_source_df(warehouse.spark, "order_batches", batch(batch_id, *lines)),
    )


def get_order_notes(*lines):
    return sorted({row["order_id"]: row.get("notes") for row in lines}.items())


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse_of, any_changes
):
    warehouse = warehouse_of(raw_orders=make_wide_lines())
    changed = [line("L1", notes="corrected"), line("N")]
    load(warehouse, 1, *changed)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: values(warehouse.stored("raw_orders"), "order_id", "notes")
    )
    assert actual == get_order_notes(*make_wide_lines(), *changed)
    assert shuffle_bytes < TOTAL_NOTE_BYTES / 10


def test_anti_join_keys_is_exact_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(filters, "FILTER_WORDS", filters.WORDS_PER_BLOCK)
    df = spark.range(4000).selectExpr(
        "id", "nullif(id % 1500, 7) AS a", "string(nullif(id % 3, 0)) AS b"
    )
    excluded_df = df.filter("id < 900")
    expected = values(df.join(excluded_df, ["a", "b"], "left_anti"), *df.columns)
    assert (
        values(filters.anti_join_keys(df, excluded_df, ["a", "b"]), *df.columns)
        == expected
    )


def test_scratch_copy_is_deleted_on_context_exit(spark):
    with scratch_copy(spark.range(3)) as df:
        assert values(df, "id") == [0, 1, 2]
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_incremental_load_does_not_shuffle_previously_loaded_rows(
    spark, warehouse_of, any_changes
):
    warehouse = warehouse_of(raw_orders=[line("L1"), line("S")])
    batches = [
        make_wide_lines(),
        [line("L1", notes="second"), line("L2", notes="second")],
        [line("L2", 9, notes="third")],
    ]
    load(warehouse, 1, *batches[0])

    def load_and_read():
        for batch_id in (2, 3):
            load(warehouse, batch_id, *batches[batch_id - 1])
        return values(warehouse.stored("raw_orders"), "order_id", "notes")

    actual, shuffle_bytes = measure_shuffle_bytes(spark, load_and_read)
    assert actual == get_order_notes(line("S"), *batches[0], *batches[1], *batches[2])
    assert shuffle_bytes < TOTAL_NOTE_BYTES / 5


def test_maintenance_shuffles_once_and_scales_tasks_with_row_count(
    spark, warehouse_of, large_changes, monkeypatch
):
    monkeypatch.setattr("tillworks.warehouse.ROWS_PER_WRITER", LINES // 20)
    warehouse = warehouse_of(raw_orders=make_wide_lines())
    corrected = line("L1", notes="corrected")
    load(warehouse, 1, line("L1", notes="mistaken"))
    load(warehouse, 2, corrected)
    _, shuffle_bytes = measure_shuffle_bytes(spark, lambda: run_maintenance(warehouse))
    orders_df = warehouse.stored("raw_orders")
    assert values(orders_df, "order_id", "notes") == get_order_notes(
        *make_wide_lines(), corrected
    )
    assert 0.5 * TOTAL_NOTE_BYTES < shuffle_bytes < 1.5 * TOTAL_NOTE_BYTES
    assert sum("sale_day=" in path for path in orders_df.inputFiles()) == 20


def test_customer_totals_and_order_intervals_use_one_shuffle(spark):
    ages = {
        "regular": (400, 365, 5, 5, -1),
        "twice": (9, 2),
        "once": (366, 3),
        "gone": (366,),
    }
    lines = [
        line(f"{customer}{n}", age, customer_id=customer)
        for customer in ages
        for n, age in enumerate(ages[customer])
    ]
    activity_df = customer_activity(
        stg_orders(make_source_df(spark, "raw_orders", lines)), AS_OF
    )
    assert get_query_plan(activity_df).count("Exchange") == 1
    frequency_columns = (
        "active_days",
        "avg_days_between_orders",
        "stddev_days_between_orders",
    )
    assert values(
        activity_df,
        "customer_id",
        "order_count",
        "prev_order_count",
        *frequency_columns,
    ) == [
        ("once", 1, 1, 1, None, None),
        ("regular", 4, 1, 3, 183, Decimal("250.32")),
        ("twice", 2, 0, 2, 7, None),
    ]


def test_daily_sales_do_not_shuffle_per_customer_sums(spark, warehouse_of):
    rng, num_customers = Random(1), 5000
    prices = [rng.randrange(1, 10**12) for _ in range(2 * num_customers)]
    lines = [
        line(f"L{n}", customer_id=f"C{n % num_customers}", selling_price=price)
        for n, price in enumerate(prices)
    ]
    daily_df = aggregate_daily_channel_sales(
        stg_orders(warehouse_of(raw_orders=lines).stored("raw_orders")),
        all_columns=True,
    )
    (row,), shuffle_bytes = measure_shuffle_bytes(spark, daily_df.collect)
    assert (row.total_orders, row.unique_customers, row.total_revenue) == (
        len(lines),
        num_customers,
        sum(prices),
    )
    assert shuffle_bytes < 20 * num_customers


@pytest.mark.parametrize(
    "key",
    [
        ["sha2(string(id), 512)"],
        ["string(id DIV 500)", "date_from_unix_date(int(id % 500))"],
        ["id - 10000"],
    ],
    ids=["long text", "days", "numbers"],
)
def test_uniqueness_check_does_not_shuffle_unique_keys(spark, key):
    df = spark.range(20_000).selectExpr(
        *(f"{expr} AS key{n}" for n, expr in enumerate(key))
    )
    check = unique("table", *df.columns)
    results_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_checks(spark, [check], lambda _: df, AS_OF)
    )
    assert values(results_df, "checked_rows", "failures") == [(20_000, 0)]
    assert shuffle_bytes < measure_shuffle_bytes(spark, df.distinct().count)[1] / 3


def test_fingerprint_collisions_are_not_reported_as_duplicates(spark):
    # The code points of "!" and "a" differ by 64.
    keys = [("k!", "k!", 0.0), ("ka", "ka", -0.0), ("", "ka", 1.0)]
    df = spark.createDataFrame(keys, "a string, b string, c double")
    results_df = run_checks(
        spark, [unique("table", column) for column in df.columns], lambda _: df, AS_OF
    )
    assert values(results_df, "subject", "bad_rows", "failures") == [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 1, 1),
    ]


def test_net_actions_compares_only_keys_in_multiple_merges(spark, warehouse_of):
    warehouse = warehouse_of(raw_orders=[line(order_id) for order_id in "ABC"])
    first = load(
        warehouse, 1, *make_wide_lines(), line("A", qty_sold=2), line("B", qty_sold=2)
    )
    second = load(warehouse, 2, line("L1"), line("A"), line("C"))
    new_key_actions = {row["order_id"]: "inserted" for row in make_wide_lines()}
    for merges, existing_key_actions in (
        ([first], {"A": "updated", "B": "updated"}),
        ([first, second], {"A": "skipped", "B": "updated", "C": "skipped"}),
    ):
        actions, shuffle_bytes = measure_shuffle_bytes(
            spark, net_actions(merges).collect
        )
        assert sorted(actions) == sorted(
            (new_key_actions | existing_key_actions).items()
        )
        assert shuffle_bytes < TOTAL_NOTE_BYTES / 10


def test_table_with_actions_does_not_shuffle_untouched_rows(
    spark, warehouse_of, any_changes
):
    warehouse = warehouse_of(raw_orders=make_wide_lines())
    changed = [line("L1", notes="corrected"), line("N")]
    # The second load is a replay, which publishes nothing.
    for actions in (
        {"L1": "updated", "N": "inserted"},
        {"L1": "skipped", "N": "skipped"},
    ):
        merged_df = load(warehouse, 1, *changed).table_with_actions()
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, merged_df.select("order_id", "notes", "action").collect
        )
        assert sorted(actual) == [
            (*row, actions.get(row[0], "untouched"))
            for row in get_order_notes(*make_wide_lines(), *changed)
        ]
        assert shuffle_bytes < TOTAL_NOTE_BYTES / 10
