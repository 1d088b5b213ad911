"""Test table publishing, merges and maintenance."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    Stop,
    batch,
    days_ago,
    executed_scans,
    make_source_df,
    append_source_file,
    line,
    page,
    inject_publish_failure,
    values,
)
from tillworks.defaults import AS_OF, POLL_START
from tillworks.models.inventory import latest_snapshot
from tillworks.operators import versions
from tillworks.operators.merge import merge
from tillworks.plans.build import build_models
from tillworks.plans.order_batches import (
    batch_counts,
    batch_deliveries,
    load_order_batches,
)
from tillworks.plans.sync import sync_entities
from tillworks.plans.upkeep import run_maintenance
from tillworks.schemas import RAW_ORDERS, TableSpec
from tillworks.session import get_shared_dir
from tillworks.warehouse import (
    NULL_DAY_PARTITION,
    ChecksumMismatchError,
    Table,
    Warehouse,
)

NUMBERS = TableSpec("numbers")


def load(warehouse, rows):
    return load_order_batches(
        warehouse, make_source_df(warehouse.spark, "order_batches", rows)
    )


def quantities(warehouse):
    return dict(values(warehouse.stored("raw_orders"), "order_id", "qty_sold"))


def test_failed_write_leaves_table_intact(spark, warehouse_of):
    warehouse = warehouse_of()
    Table(warehouse, NUMBERS).replace(spark.range(3))
    with pytest.raises(PySparkException):
        Table(warehouse, NUMBERS).replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk lost'), id) AS id")
        )
    assert values(Table(warehouse, NUMBERS).read(), "id") == [0, 1, 2]


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, warehouse_of):
    warehouse = warehouse_of()
    snapshot_df = Table(warehouse, NUMBERS).replace(spark.range(1))
    stale_writer = Table(warehouse, NUMBERS)
    first_writer = Table(warehouse, NUMBERS)
    first_writer.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(3))
    assert (
        snapshot_df.count(),
        Table(warehouse, NUMBERS).read().count(),
        len(first_writer.superseded()),
    ) == (1, 2, 2)


def test_exactly_one_concurrent_writer_publishes(warehouse_of):
    warehouse = warehouse_of()
    for version_number in range(1, 12):
        writers = [Table(warehouse, NUMBERS) for _ in range(6)]
        with ThreadPoolExecutor(len(writers)) as pool:
            futures = [
                pool.submit(writer.annotate, writer=n)
                for n, writer in enumerate(writers)
            ]
        version = Table(warehouse, NUMBERS).version
        assert [
            {"writer": n} for n, future in enumerate(futures) if not future.exception()
        ] == [version.notes]
        assert version.number == version_number


def test_table_missing_from_source_starts_empty(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert load(warehouse, batch(1, line("A"))).counts == {
        "inserted": 1,
        "updated": 0,
        "skipped": 0,
    }
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "mistyped"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_merge_inserts_updates_and_skips(warehouse_of):
    warehouse = warehouse_of(
        raw_orders=[line(order_id, ingested_at=NOON) for order_id in "ABCD"]
    )
    merge_result = load(
        warehouse,
        batch(1, line("A"), line("B", notes=""), line("C", cost_price=None), line("N")),
    )
    actions = dict(values(merge_result.table_with_actions(), "order_id", "action"))
    assert actions == {
        "A": "skipped",
        "B": "updated",
        "C": "updated",
        "D": "untouched",
        "N": "inserted",
    }
    assert values(merge_result.table.read(), "ingested_at") == [NOON] * 4 + [
        NOON.replace(minute=1)
    ]


def test_merge_casts_incoming_values_to_table_schema(spark, warehouse_of):
    warehouse = warehouse_of(raw_orders=[line("A", qty_sold="0.1")])
    batches_df = make_source_df(
        spark, "order_batches", batch(1, line("A"), line("B"))
    ).withColumn("qty_sold", F.lit(0.1000001))
    assert load_order_batches(warehouse, batches_df).counts == {
        "inserted": 1,
        "updated": 0,
        "skipped": 1,
    }
    assert quantities(warehouse) == dict.fromkeys("AB", Decimal("0.1"))


def test_replayed_late_and_empty_batches_publish_nothing(warehouse_of):
    warehouse = warehouse_of(raw_orders=[line("A")])
    latest_batch = batch(5, line("A"), line("B", qty_sold=5))
    version = load(warehouse, latest_batch).table.version
    for rows in (
        latest_batch,
        batch(4, line("A", qty_sold=4), line("B", qty_sold=4)),
        [],
    ):
        merge_result = load(warehouse, rows)
        assert merge_result.counts == {
            "inserted": 0,
            "updated": 0,
            "skipped": len(rows),
        }
        assert merge_result.table.version == version
    assert quantities(warehouse) == {"A": 1, "B": 5}


def test_merge_replayed_with_same_label_returns_original_counts(spark, warehouse_of):
    warehouse = warehouse_of()
    deliveries_df = batch_deliveries(
        make_source_df(spark, "order_batches", batch(1, line("A")))
    )
    first_result, replay_result = (
        merge(warehouse.table(RAW_ORDERS), deliveries_df, "batch 1") for _ in range(2)
    )
    assert (
        replay_result.counts == first_result.counts
        and replay_result.table.version.number == 1
    )


def test_merge_can_be_retried_after_crash_before_publish(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        raw_orders=[line("A")], order_batches=batch(1, line("A", qty_sold=2))
    )
    inject_publish_failure(monkeypatch, "raw_orders")
    with pytest.raises(Stop):
        load_order_batches(warehouse)
    assert quantities(warehouse) == {"A": 1}
    assert load_order_batches(warehouse).counts["updated"] == 1


def test_source_batches_are_reloaded_only_when_rows_are_added(warehouse_of):
    rows = batch(1, line("A"), line("B"))
    warehouse = warehouse_of(order_batches=rows[:1])
    assert [sum(load_order_batches(warehouse).counts.values()) for _ in range(2)] == [
        1,
        0,
    ]
    append_source_file(warehouse.source_dir, "order_batches", rows)
    assert load_order_batches(warehouse).counts == {
        "inserted": 1,
        "updated": 0,
        "skipped": 1,
    }


def test_random_merges_with_maintenance_match_reference_dict(warehouse_of):
    rng, expected = Random(2), {f"K{n}": (1, days_ago(n % 5)) for n in range(10)}
    warehouse = warehouse_of(raw_orders=[line(f"K{n}", n % 5) for n in range(10)])
    source_files = {
        path: path.read_bytes() for path in Path(warehouse.source_dir).rglob("part-*")
    }
    for batch_id, all_days in enumerate([None, False, None, True, None, None, False]):
        order_dates = [None, *(line("", age)["order_date"] for age in range(8))]
        keys = [f"K{rng.randrange(14)}" for _ in range(4)]
        rows = [
            line(key, qty_sold=rng.randrange(2), order_date=rng.choice(order_dates))
            for key in keys
        ]
        expected |= {
            row["order_id"]: (
                row["qty_sold"],
                row["order_date"] and row["order_date"].date(),
            )
            for row in rows
        }
        load(warehouse, batch(batch_id, *rows))
        if all_days is not None:
            run_maintenance(warehouse, all_days)
        actual = values(
            warehouse.stored("raw_orders"), "order_id", "qty_sold", "sale_day"
        )
        assert actual == [(key, *expected[key]) for key in sorted(expected)]
    assert not warehouse.table(RAW_ORDERS).version.changes
    assert source_files == {
        path: path.read_bytes() for path in Path(warehouse.source_dir).rglob("part-*")
    }


def test_date_filters_and_merges_prune_partitions(spark, warehouse_of):
    stock = [
        {"snapshot_date": days_ago(age), "product_code": "P1", "qty_on_hand": age}
        for age in range(5)
    ]
    inventory_page = page(
        1, "inventory", {"code": "P1", "inventories": [{"onHand": 9}]}
    )
    lines = [line(f"L{age}", age) for age in range(0, 400, 40)]
    warehouse = warehouse_of(
        raw_orders=lines, raw_inventory=stock, feed_pages=[inventory_page]
    )
    assert len(run_maintenance(warehouse, all_days=True).days["raw_orders"]) == 10

    def count_scanned_files(action, partition_prefix="sale_day="):
        with executed_scans(spark) as scans:
            action()
        assert not [scan for scan in scans if "source/raw_orders" in scan.location]
        return sum(scan.files for scan in scans if partition_prefix in scan.location)

    assert (
        count_scanned_files(
            lambda: build_models(warehouse, AS_OF, select=["product_performance"])
        )
        == 3
    )
    assert count_scanned_files(lambda: load(warehouse, batch(1, line("L200", 1)))) == 1
    assert (
        count_scanned_files(
            lambda: build_models(warehouse, AS_OF, select=["product_performance"])
        )
        == 3
    )
    assert values(warehouse.stored("product_performance"), "total_orders") == [4]
    assert warehouse.stored("raw_orders").count() == 10
    assert (
        count_scanned_files(
            latest_snapshot(warehouse.stored("raw_inventory")).collect, "snapshot_date="
        )
        == 1
    )
    assert (
        count_scanned_files(
            lambda: sync_entities(warehouse, POLL_START, ["inventory"]),
            "snapshot_date=",
        )
        == 1
    )


def test_maintenance_rewrites_only_changed_partitions_and_deletes_only_own_files(
    spark, warehouse_of
):
    previous_warehouse = warehouse_of(
        raw_orders=[line(order_id, age) for age, order_id in enumerate("ABCD")]
    )
    Table(previous_warehouse, NUMBERS).replace(spark.range(1))
    warehouse = Warehouse(spark, previous_warehouse.source_dir, previous_warehouse.root)
    for count in (2, 3):
        Table(warehouse, NUMBERS).replace(spark.range(count))
    load(
        warehouse,
        batch(5, line("A", qty_sold=2), line("B", order_date=None), line("C", 2)),
    )
    result = run_maintenance(warehouse)
    assert result.days == {"raw_orders": [str(AS_OF), NULL_DAY_PARTITION]}
    assert [Path(path).exists() for path in (*result.removed, *result.left)] == [
        False,
        False,
        True,
    ]
    assert warehouse.stored("numbers").count() == 3

    # C's partition wasn't rewritten, but its newer delivery is still tracked, so the older batch is skipped.
    version = load(warehouse, batch(4, line("C", 2, qty_sold=7))).table.version
    assert quantities(warehouse) == {"A": 2, "B": 1, "C": 1, "D": 1}
    assert (
        not run_maintenance(warehouse).days
        and warehouse.table(RAW_ORDERS).version == version
    )


def test_maintenance_crash_or_checksum_mismatch_leaves_table_intact(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of(raw_orders=[line("A"), line("B")])
    load(warehouse, batch(1, line("A", qty_sold=2)))
    with monkeypatch.context() as patch, pytest.raises(ChecksumMismatchError):
        original_stage = Table.stage
        patch.setattr(
            Table,
            "stage",
            lambda table, df, *args: original_stage(
                table, df.filter("order_id != 'B'"), *args
            ),
        )
        run_maintenance(warehouse)
    inject_publish_failure(monkeypatch, "raw_orders")
    with pytest.raises(Stop):
        run_maintenance(warehouse)
    assert quantities(warehouse) == {"A": 2, "B": 1}
    assert run_maintenance(warehouse).days and quantities(warehouse) == {"A": 2, "B": 1}


@pytest.mark.parametrize("rows_per_task", [1000, 2], ids=["plain", "hot key"])
def test_batch_counts_apply_rows_sequentially(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(versions, "ROWS_PER_SLICE", rows_per_task)
    correction_batch = batch(1, line("N"), line("N", qty_sold=2), line("A"))
    revert_batch = batch(2, line("A", qty_sold=2), line("A"), line("A"))
    batches_df = make_source_df(
        spark, "order_batches", revert_batch + correction_batch * 2
    )
    counts_df = batch_counts(
        make_source_df(spark, "raw_orders", [line("A")]), batches_df
    )
    assert values(counts_df, *counts_df.columns) == [(1, 3, 1, 1, 1), (2, 3, 0, 2, 1)]
