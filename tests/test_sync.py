"""Test incremental syncs and polling, covering watermarks, failures and restarts."""

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    Stop,
    assert_matches_arrow,
    batch,
    invoice,
    item,
    append_source_file,
    line,
    page,
    order_slip,
    inject_publish_failure,
    values,
)
from tillworks.defaults import POLL_START
from tillworks.plans.order_batches import load_order_batches
from tillworks.plans.poll import run_poll
from tillworks.plans.sync import SyncFailed, load_all_documents, sync_entities
from tillworks.schemas import TableSpec
from tillworks.sources.pages import UNREADABLE_PAGES
from tillworks.sources.sync_log import SYNC_STATE, build_state_from_history
from tillworks.warehouse import KeyedTable, Table

NEXT_POLL = POLL_START + timedelta(minutes=15)
BEFORE_WATERMARK = (NOON - timedelta(seconds=1)).isoformat()
SYNCED_AT_NOON = {
    "sync_id": 1,
    "source_system": "shop",
    "entity_name": "invoices",
    "started_at": NOON,
    "status": "SUCCESS",
    "sync_window_to": NOON,
}


def marks(warehouse):
    return dict(
        values(Table(warehouse, SYNC_STATE).read(), "entity_name", "last_synced_at")
    )


def order_ids(warehouse):
    return values(warehouse.stored("raw_orders"), "order_id")


def test_sync_loads_changes_since_watermark_and_logs_attempt(warehouse_of):
    invoices = [
        invoice("ON"),
        invoice("OLD", modifiedDate=BEFORE_WATERMARK),
        invoice("UNDATED", modifiedDate=None),
    ]
    pages = [
        page(1, "invoices", *invoices, invoice("AWAY", branchId=2)),
        page(2, "invoices", body="cut off"),
    ]
    warehouse = warehouse_of(feed_pages=pages, sync_history=[SYNCED_AT_NOON])
    sync_entities(warehouse, POLL_START, ["invoices"], branches=[1])
    assert order_ids(warehouse) == ["ON_001", "UNDATED_001"]
    assert marks(warehouse) == {"invoices": POLL_START}
    assert values(KeyedTable(warehouse, UNREADABLE_PAGES).read(), "body") == ["cut off"]
    attempt_df = warehouse.stored("sync_history").filter("sync_id != 1")
    columns = (
        "status",
        "sync_window_from",
        "sync_window_to",
        "rows_fetched",
        "rows_upserted",
    )
    assert values(attempt_df, *columns) == [("SUCCESS", NOON, POLL_START, 2, 2)]


def test_late_arriving_page_does_not_overwrite_newer_version(warehouse_of):
    warehouse = warehouse_of(
        feed_pages=[page(2, "invoices", invoice("A", item(quantity=2)))]
    )
    sync_entities(warehouse, POLL_START, ["invoices"])
    append_source_file(
        warehouse.source_dir,
        "feed_pages",
        [page(1, "invoices", invoice("A", modifiedDate=None))] * 2,
    )
    counts_df = sync_entities(warehouse, NEXT_POLL, ["invoices"]).counts
    assert values(
        counts_df, "rows_fetched", "undated_records", "rows_upserted", "rows_skipped"
    ) == [(1, 1, 0, 1)]
    assert values(warehouse.stored("raw_orders"), "qty_sold") == [2]


def test_late_arriving_page_uses_watermark_of_first_sync_that_missed_it(warehouse_of):
    warehouse = warehouse_of(sync_history=[SYNCED_AT_NOON])
    for poll_start in (POLL_START, NEXT_POLL):
        sync_entities(warehouse, poll_start, ["invoices"])
    between_polls = POLL_START + timedelta(minutes=5)
    first_late_page = page(
        1, "invoices", invoice("LATE"), invoice("OLD", modifiedDate=BEFORE_WATERMARK)
    )
    second_late_page = page(
        2,
        "invoices",
        invoice("NEW", modifiedDate=between_polls.isoformat()),
        invoice("SEEN"),
        fetched_at=between_polls,
    )
    append_source_file(
        warehouse.source_dir, "feed_pages", [first_late_page, second_late_page]
    )
    sync_entities(warehouse, NEXT_POLL + timedelta(minutes=15), ["invoices"])
    assert order_ids(warehouse) == ["LATE_001", "NEW_001"]


def test_only_full_refresh_reprocesses_consumed_pages(warehouse_of):
    inventory_page = page(2, "inventory", {"code": "P", "inventories": [{"onHand": 1}]})
    pages = [page(1, "invoices", invoice("A", modifiedDate=None)), inventory_page]
    warehouse = warehouse_of(
        feed_pages=pages, order_batches=batch(1, line("A_001", qty_sold=9))
    )
    sync_entities(warehouse, POLL_START, ["invoices", "inventory"])
    load_order_batches(warehouse)
    append_source_file(warehouse.source_dir, "feed_pages", pages)
    summary_df = run_poll(warehouse, NEXT_POLL, ["invoices", "inventory"]).summary
    assert values(summary_df, "rows_fetched", "marts_rebuilt") == [(0, False)] * 2
    assert values(warehouse.stored("raw_orders"), "qty_sold") == [9]

    sync_entities(
        warehouse, NEXT_POLL + timedelta(minutes=15), ["invoices"], full_refresh=True
    )
    load_order_batches(warehouse)
    assert values(warehouse.stored("raw_orders"), "qty_sold") == [1]


def test_failed_entity_keeps_watermark_and_does_not_block_others(
    warehouse_of, monkeypatch
):
    pages = [page(1, "invoices", invoice("A")), page(2, "orders", order_slip("S"))]
    warehouse = warehouse_of(feed_pages=pages, sync_history=[SYNCED_AT_NOON])
    inject_publish_failure(monkeypatch, "raw_orders", error=OSError)
    assert sync_entities(warehouse, POLL_START, ["invoices", "orders"]).errors == {
        "invoices": "OSError: raw_orders"
    }
    assert order_ids(warehouse) == ["S_001"]
    assert marks(warehouse) == {"invoices": NOON, "orders": POLL_START}
    failed, succeeded = (
        warehouse.stored("sync_history")
        .filter("synced_here")
        .sort("entity_name")
        .collect()
    )
    assert POLL_START < failed.started_at < failed.finished_at < succeeded.finished_at
    assert succeeded.finished_at - succeeded.started_at == timedelta(
        milliseconds=succeeded.duration_ms
    )
    assert_matches_arrow(
        Table(warehouse, SYNC_STATE).read(),
        build_state_from_history(warehouse.stored("sync_history")).toArrow(),
    )

    sync_entities(warehouse, NEXT_POLL, ["invoices"])
    assert order_ids(warehouse) == ["A_001", "S_001"]
    assert_matches_arrow(
        Table(warehouse, SYNC_STATE).read(),
        build_state_from_history(warehouse.stored("sync_history")).toArrow(),
    )


@pytest.mark.parametrize(
    ("table", "after"),
    [("raw_orders", 0), ("consumed_pages", 0), ("sync_history", 1), ("sync_state", 1)],
)
def test_crashed_sync_restarts_from_previous_watermark(
    warehouse_of, monkeypatch, table, after
):
    warehouse = warehouse_of(
        feed_pages=[page(1, "invoices", invoice("A"))], sync_history=[SYNCED_AT_NOON]
    )
    inject_publish_failure(monkeypatch, table, after)
    with pytest.raises(Stop):
        sync_entities(warehouse, POLL_START, ["invoices"])
    assert marks(warehouse) == {"invoices": NOON}
    sync_entities(warehouse, POLL_START, ["invoices"])
    assert order_ids(warehouse) == ["A_001"]
    assert marks(warehouse) == {"invoices": POLL_START}
    assert values(warehouse.stored("sync_history"), "status") == ["SUCCESS", "SUCCESS"]


def test_full_refresh_resets_only_existing_watermarks(warehouse_of):
    modified_in_january = {"modifiedDate": "2026-01-01T00:00:00"}
    pages = [
        page(1, "invoices", invoice("A", **modified_in_january)),
        page(2, "orders", order_slip("S", **modified_in_january)),
    ]
    warehouse = warehouse_of(feed_pages=pages, sync_history=[SYNCED_AT_NOON])
    sync_entities(warehouse, POLL_START, ["invoices", "orders"], full_refresh=True)
    assert order_ids(warehouse) == ["A_001"]


def test_poll_rejects_unknown_entities(warehouse_of):
    with pytest.raises(ValueError, match="refunds"):
        run_poll(warehouse_of(), POLL_START, ["invoices", "refunds"])


def test_poll_fails_if_most_entities_fail(warehouse_of, monkeypatch):
    warehouse = warehouse_of(feed_pages=[page(1, "products", {"code": "P"})])
    inject_publish_failure(monkeypatch, "raw_products", error=OSError)
    with pytest.raises(SyncFailed, match="products"):
        run_poll(warehouse, POLL_START, ["products"])
    assert values(warehouse.stored("sync_history"), "status") == ["FAILED"]


def test_poll_rebuilds_marts_once_per_change_even_after_crash(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of()

    def poll_rebuilds_marts(offset_minutes):
        return (
            run_poll(
                warehouse, POLL_START + timedelta(minutes=offset_minutes), ["invoices"]
            )
            .summary.first()
            .marts_rebuilt
        )

    assert not poll_rebuilds_marts(0)
    append_source_file(
        warehouse.source_dir, "feed_pages", [page(1, "invoices", invoice("A"))]
    )
    inject_publish_failure(monkeypatch, "sales_daily")
    with pytest.raises(Stop):
        poll_rebuilds_marts(15)
    assert poll_rebuilds_marts(30) and not poll_rebuilds_marts(45)
    assert values(warehouse.stored("sales_daily"), "total_orders") == [1]
    assert not Table(warehouse, TableSpec("demand_forecast")).is_published


def test_initial_load_does_not_overwrite_synced_table(warehouse_of):
    warehouse = warehouse_of(feed_pages=[page(1, "invoices", invoice("A"))])
    assert (
        load_all_documents(warehouse).count()
        == load_all_documents(warehouse).count()
        == 1
    )
    sync_entities(warehouse, POLL_START, ["invoices"])
    with pytest.raises(FileExistsError):
        load_all_documents(warehouse)
