"""Test that streams match batch results regardless of micro-batch boundaries, input order, replays and restarts."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import make_edge_case_tables
from tests.support import (
    NOON,
    Stop,
    assert_matches_arrow,
    batch,
    days_ago,
    invoice,
    append_source_file,
    line,
    page,
    run_reference_sql,
    inject_publish_failure,
    values,
)
from tillworks.plans.sync import quarantined_pages, sync_entities
from tillworks.reports.monitoring import hourly_attempts
from tillworks.streaming import feeds, orders, queries
from tillworks.streaming.runner import Pace
from tillworks.warehouse import KeyedTable, Table

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    ("query", "start", "source", "stopped_at"),
    [
        (
            queries.stream_order_upsert,
            orders.start_order_upsert,
            "order_batches",
            "raw_orders",
        ),
        (
            queries.stream_sales_daily,
            orders.start_sales_daily,
            "order_batches",
            "sales_daily",
        ),
        (
            queries.stream_sales_tumbling,
            orders.start_live_sales,
            "order_batches",
            "live_sales",
        ),
        (
            queries.stream_order_sync,
            feeds.start_order_sync,
            "feed_pages",
            "raw_orders_stream_audit",
        ),
        (
            queries.stream_stock_levels,
            feeds.start_stock_levels,
            "feed_pages",
            "branch_stock",
        ),
        (
            queries.stream_sync_hourly,
            feeds.start_sync_monitor,
            "sync_history",
            "hourly_syncs",
        ),
    ],
)
def test_out_of_order_batches_match_reference_sql_after_restart(
    spark, warehouse_of, monkeypatch, query, start, source, stopped_at
):
    tables = make_edge_case_tables()
    rows = Random(4).sample(tables[source], len(tables[source]))
    warehouse = warehouse_of(**tables | {source: rows[0::3]})
    append_source_file(warehouse.source_dir, source, rows[1::3])
    inject_publish_failure(monkeypatch, stopped_at, after=1, error=OSError)
    with pytest.raises(StreamingQueryException):
        start(warehouse, ONE_FILE_PER_BATCH).awaitTermination()
    append_source_file(warehouse.source_dir, source, rows[2::3])
    assert_matches_arrow(
        query(spark, warehouse.source_dir, warehouse.root),
        run_reference_sql(warehouse.source_dir, query.__name__),
    )


def test_sales_daily_applies_date_corrections_and_ignores_duplicates(warehouse_of):
    warehouse = warehouse_of(
        raw_orders=[line("A", age=2, qty_sold=4), line("B", age=1), line("C")]
    )

    def stream_into_mart(rows):
        append_source_file(warehouse.source_dir, "order_batches", rows)
        orders.start_sales_daily(warehouse).awaitTermination()
        return Table(warehouse, orders.SALES_DAILY)

    assert stream_into_mart([]).read().count() == 3
    corrected_mart = stream_into_mart(batch(1, line("B")))
    assert values(
        corrected_mart.read(), "date", "total_orders", "revenue_growth_pct"
    ) == [
        (days_ago(2), 1, None),
        (days_ago(0), 2, -50),
    ]
    assert stream_into_mart(batch(2, line("B"))).version == corrected_mart.version


def test_batch_replayed_after_window_upsert_is_not_double_counted(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of(order_batches=batch(1, line("A", age=400), line("B")))
    append_source_file(warehouse.source_dir, "order_batches", batch(2, line("A")))
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped before the batch was marked as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        orders.start_live_sales(warehouse, ONE_FILE_PER_BATCH).awaitTermination()
    orders.start_live_sales(warehouse).awaitTermination()
    assert values(orders.live_sales(warehouse), "total_orders", "total_revenue") == [
        (2, 200)
    ]


def test_order_sync_writes_one_audit_row_per_batch_despite_replay(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of(
        feed_pages=[page(1, "invoices", invoice("A")), page(2, "orders", body=None)]
    )
    append_source_file(
        warehouse.source_dir,
        "feed_pages",
        [page(3, "invoices", invoice("A"), invoice("B"))],
    )
    audit_spec = feeds.get_audit_spec(feeds.RAW_ORDERS)
    inject_publish_failure(monkeypatch, audit_spec.name, error=OSError)
    with pytest.raises(StreamingQueryException):
        feeds.start_order_sync(warehouse).awaitTermination()
    append_source_file(
        warehouse.source_dir, "feed_pages", [page(4, "invoices", invoice("B"))]
    )
    feeds.start_order_sync(warehouse).awaitTermination()
    columns = (
        "batch_id",
        "pages",
        "unreadable_pages",
        "records",
        "inserted",
        "skipped",
    )
    assert values(KeyedTable(warehouse, audit_spec).read(), *columns) == [
        (0, 3, 1, 3, 2, 0),
        (1, 1, 0, 1, 0, 1),
    ]
    assert values(quarantined_pages(warehouse), "page_id") == [2]


def test_replay_detection_is_per_stream_for_shared_table(warehouse_of):
    warehouse = warehouse_of(
        order_batches=batch(1, line("B")),
        feed_pages=[page(1, "invoices", invoice("A"))],
    )
    for start in (orders.start_order_upsert, feeds.start_order_sync):
        start(warehouse).awaitTermination()
    assert values(warehouse.stored("raw_orders"), "order_id") == ["A_001", "B"]


def test_sync_monitor_includes_attempts_logged_by_warehouse(spark, warehouse_of):
    warehouse = warehouse_of(feed_pages=[page(1, "products", {"code": "P"})])
    assert queries.stream_sync_hourly(
        spark, warehouse.source_dir, warehouse.root
    ).isEmpty()
    sync_entities(warehouse, NOON, ["products"])
    hourly_df = queries.stream_sync_hourly(spark, warehouse.source_dir, warehouse.root)
    assert values(
        hourly_df, "hour_start", "attempts", "succeeded", "rows_upserted"
    ) == [(NOON, 1, 1, 1)]


@pytest.mark.parametrize("stopped_at", ["sync_history", "sync_state"])
def test_sync_monitor_matches_history_after_crash_and_retry(
    spark, warehouse_of, monkeypatch, stopped_at
):
    source_attempt = {
        "sync_id": 1,
        "source_system": "shop",
        "entity_name": "products",
        "started_at": NOON,
        "status": "FAILED",
    }
    warehouse = warehouse_of(
        feed_pages=[page(1, "products", {"code": "P"})], sync_history=[source_attempt]
    )

    def get_verified_attempt_counts():
        hourly_df = queries.stream_sync_hourly(
            spark, warehouse.source_dir, warehouse.root
        )
        assert_matches_arrow(
            hourly_df, hourly_attempts(warehouse.stored("sync_history")).toArrow()
        )
        return values(hourly_df, "attempts")

    inject_publish_failure(monkeypatch, stopped_at, after=1)
    with pytest.raises(Stop):
        sync_entities(warehouse, NOON, ["products"])
    assert get_verified_attempt_counts() == [2]
    sync_entities(warehouse, NOON, ["products"])
    assert get_verified_attempt_counts() == [2]


def test_order_and_stock_streams_run_concurrently(warehouse_of):
    warehouse = warehouse_of()
    for n in range(3):
        malformed_pages = [
            page(10 * n, "invoices", body="cut off"),
            page(10 * n + 1, "inventory", body="cut off"),
        ]
        append_source_file(warehouse.source_dir, "feed_pages", malformed_pages)
    for stream in [
        start(warehouse, ONE_FILE_PER_BATCH)
        for start in (feeds.start_order_sync, feeds.start_stock_levels)
    ]:
        stream.awaitTermination()
    assert values(quarantined_pages(warehouse), "page_id") == [0, 1, 10, 11, 20, 21]


def test_running_stream_processes_new_files(warehouse_of):
    warehouse = warehouse_of()
    stream = orders.start_order_upsert(warehouse, Pace(every="200 milliseconds"))
    try:
        stream.processAllAvailable()
        append_source_file(warehouse.source_dir, "order_batches", batch(1, line("A")))
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert values(warehouse.stored("raw_orders"), "order_id") == ["A"]
