"""Streaming jobs over the landed feed pages and the sync log.

The page streams use their target table as state, with delivery metadata stored on every row. They need
no watermark: late pages are never dropped, and an older page never overwrites a newer one.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.models.inventory import QTY_AVAILABLE
from tillworks.operators.merge import ACTIONS, merge, with_delivery_order
from tillworks.plans.sync import LOGGED_ATTEMPTS_SCHEMA, quarantine_pages
from tillworks.reports.monitoring import combine_hourly_attempts, hourly_attempts
from tillworks.schemas import (
    FEED_PAGES,
    LOAD_COLUMNS,
    RAW_ORDERS,
    SYNC_HISTORY,
    SYNC_LOG,
    TableSpec,
)
from tillworks.session import concurrently, materialize, setting
from tillworks.sources.feeds import INVOICES, SLIPS, STOCK, Feed
from tillworks.streaming.runner import MicroBatch, Pace, start_stream
from tillworks.warehouse import KeyedTable, Warehouse

BRANCH_STOCK = TableSpec(
    "branch_stock",
    {
        "product_code": "string",
        "branch_id": "bigint",
        "qty_on_hand": "decimal(10,2)",
        "qty_reserved": "decimal(10,2)",
        "warehouse_loc": "string",
        **LOAD_COLUMNS,
    },
    key=("product_code", "branch_id"),
)
HOURLY_SYNCS = TableSpec(
    "hourly_syncs",
    {
        "hour_start": "timestamp_ntz",
        "entity_name": "string",
        "attempts": "bigint",
        "succeeded": "bigint",
        "failed": "bigint",
        "rows_upserted": "bigint",
        "max_duration_ms": "int",
    },
    key=("hour_start", "entity_name"),
)
MONITOR_PARTITIONS = 4
AUDIT_COLUMNS = {
    "query_id": "string",
    **dict.fromkeys(
        ("batch_id", "pages", "unreadable_pages", "records", *ACTIONS), "bigint"
    ),
}


def get_audit_spec(target: TableSpec) -> TableSpec:
    """Return the spec of the audit table, which has one row of counts per micro-batch merged into ``target``."""
    return TableSpec(
        f"{target.name}_stream_audit", AUDIT_COLUMNS, key=("query_id", "batch_id")
    )


def start_order_sync(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that merges invoices and order slips into the order table as their pages land."""
    merge_pages = partial(_merge_pages, warehouse, (INVOICES, SLIPS), RAW_ORDERS)
    return start_stream(warehouse, "order_sync", FEED_PAGES, merge_pages, pace)


def start_stock_levels(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that upserts the latest stock per product and branch as stock pages land."""
    merge_pages = partial(_merge_pages, warehouse, (STOCK,), BRANCH_STOCK)
    return start_stream(warehouse, "stock_levels", FEED_PAGES, merge_pages, pace)


def stock_levels(warehouse: Warehouse) -> DataFrame:
    """Return the current stock per product and branch, with the time it was fetched."""
    return (
        KeyedTable(warehouse, BRANCH_STOCK)
        .read()
        .selectExpr(
            *BRANCH_STOCK.key,
            "delivery.at AS seen_at",
            "qty_on_hand",
            "qty_reserved",
            QTY_AVAILABLE,
            "warehouse_loc",
        )
    )


def start_sync_monitor(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that aggregates the landed sync log and this warehouse's completed attempts by hour.

    The state is one row per hour and entity of the landed log, so it needs no watermark and late rows
    are never dropped. Local attempts are not added to the state because a rerun replaces them. Instead,
    each published log version triggers an update of its hours, whose local attempts are then recounted.
    """
    refresh_triggers = (
        warehouse.table(SYNC_LOG)
        .stream_notes(LOGGED_ATTEMPTS_SCHEMA)
        .selectExpr("explode(notes.entities) AS entity_name", "notes.times")
        .selectExpr("entity_name", "explode(times) AS started_at", "0 AS attempts")
    )

    def aggregate_hourly(history: DataFrame) -> DataFrame:
        weighted_attempts = history.withColumn("attempts", F.lit(1)).unionByName(
            refresh_triggers, allowMissingColumns=True
        )
        return hourly_attempts(weighted_attempts, weight="attempts")

    def upsert_hourly_totals(batch: MicroBatch) -> None:
        history_totals = materialize(batch.rows)
        local_totals = hourly_attempts(
            warehouse.table(SYNC_LOG).read().filter("synced_here")
        )
        totals = combine_hourly_attempts(
            history_totals.unionByName(
                local_totals.join(history_totals, list(HOURLY_SYNCS.key), "left_semi")
            )
        )
        KeyedTable(warehouse, HOURLY_SYNCS).upsert(totals)

    # A streaming query captures its config at startup and opens one state store per shuffle partition.
    with setting(warehouse.spark, "spark.sql.shuffle.partitions", MONITOR_PARTITIONS):
        return start_stream(
            warehouse,
            "sync_monitor",
            SYNC_HISTORY,
            upsert_hourly_totals,
            pace,
            aggregate_hourly,
        )


def hourly_syncs(warehouse: Warehouse) -> DataFrame:
    """Return the sync totals for each hour and entity with at least one attempt."""
    return KeyedTable(warehouse, HOURLY_SYNCS).read().filter("attempts > 0")


def _merge_pages(
    warehouse: Warehouse, feeds: Sequence[Feed], target: TableSpec, batch: MicroBatch
) -> None:
    with concurrently(warehouse.spark) as submit:
        parse_futures = [submit(materialize, feed.parse(batch.rows)) for feed in feeds]
        parsed_pages = [future.result() for future in parse_futures]
        submit(quarantine_pages, warehouse, parsed_pages, target.name)
        rows = reduce(
            DataFrame.union,
            (
                feed.to_rows(feed.records(pages))
                for feed, pages in zip(feeds, parsed_pages)
            ),
        )
        deliveries = with_delivery_order(
            rows.dropna(subset=target.key),
            FEED_PAGES.name,
            "fetched_at",
            *feeds[0].position,
        )
        merge_result = merge(warehouse.table(target), deliveries, batch.label)

    record_counts = reduce(
        DataFrame.union,
        (pages.selectExpr("array_size(records) AS records") for pages in parsed_pages),
    )
    audit = record_counts.selectExpr(
        "count(*) AS pages",
        "count_if(records IS NULL) AS unreadable_pages",
        "coalesce(sum(records), 0) AS records",
    )
    batch_metadata = {
        "query_id": batch.query_id,
        "batch_id": batch.batch_id,
        **merge_result.counts,
    }
    KeyedTable(warehouse, get_audit_spec(target)).upsert(
        audit.withColumns(
            {name: F.lit(batch_metadata[name]) for name in batch_metadata}
        )
    )
