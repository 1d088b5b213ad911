"""Named queries over source data awaiting ingestion. Each takes a Spark session and a source directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import POLL_START
from tillworks.operators.versions import latest_versions, with_row_hash
from tillworks.schemas import (
    BATCH_ARRIVAL_ORDER,
    FEED_PAGES,
    ORDER_BATCHES,
    ORDER_FILES,
    RAW_ORDERS,
    SYNC_HISTORY,
)
from tillworks.sources import feeds, pages, sync_log, workbooks
from tillworks.sources.stale_lines import find_stale_lines
from tillworks.sources.tables import read_table


def feed_poll_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each poll's record count with the total reported by the API."""
    return pages.audit_polls(read_table(spark, source_dir, FEED_PAGES))


def invoice_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten every delivered version of each invoice into order lines."""
    return _read_feed_rows(spark, source_dir, feeds.INVOICES)


def order_slip_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten every delivered version of each order slip into order lines."""
    return _read_feed_rows(spark, source_dir, feeds.SLIPS)


def product_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every delivered version of each product to a catalogue row."""
    return _read_feed_rows(spark, source_dir, feeds.PRODUCTS)


def customer_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every delivered version of each customer to a customer row."""
    return _read_feed_rows(spark, source_dir, feeds.CUSTOMERS)


def inventory_flatten(
    spark: SparkSession, source_dir: str, branches: tuple[int, ...] = ()
) -> DataFrame:
    """Return stock per product and branch for every poll, optionally filtered to ``branches``."""
    return _read_feed_rows(spark, source_dir, feeds.STOCK, branches)


def stale_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stored lines that were cancelled or deleted upstream, with the revenue they still contribute."""
    return find_stale_lines(
        read_table(spark, source_dir, RAW_ORDERS),
        read_table(spark, source_dir, FEED_PAGES),
    )


def order_file_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the matched columns and missing required columns of each workbook's order sheet."""
    return workbooks.build_header_report(
        workbooks.select_order_sheets(read_table(spark, source_dir, ORDER_FILES))
    )


def order_file_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each workbook header's mapping status, to explain rejected files and ignored columns."""
    return workbooks.audit_headers(
        workbooks.select_order_sheets(read_table(spark, source_dir, ORDER_FILES))
    )


def order_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a content hash for every stored order line."""
    return with_row_hash(
        read_table(spark, source_dir, RAW_ORDERS), RAW_ORDERS.content
    ).select("order_id", "row_hash")


def dedupe_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate order batches to each line's latest version, with delivery and distinct version counts."""
    batches = read_table(spark, source_dir, ORDER_BATCHES)
    return latest_versions(batches, RAW_ORDERS.key, BATCH_ARRIVAL_ORDER).drop(
        "received_at"
    )


def sync_window(
    spark: SparkSession, source_dir: str, started_at: datetime = POLL_START
) -> DataFrame:
    """Compute the next poll's sync windows for both an incremental run and a full refresh."""
    history, feed_pages = (
        read_table(spark, source_dir, spec) for spec in (SYNC_HISTORY, FEED_PAGES)
    )
    accounts = history.select("source_system").union(feed_pages.select("source_system"))
    return sync_log.compute_sync_windows(
        sync_log.build_state_from_history(history),
        accounts,
        feeds.FEEDS.values(),
        started_at,
    )


def _read_feed_rows(
    spark: SparkSession,
    source_dir: str,
    feed: feeds.Feed,
    branches: tuple[int, ...] = (),
) -> DataFrame:
    return feed.rows(read_table(spark, source_dir, FEED_PAGES), branches).drop(
        "fetched_at", "account"
    )
