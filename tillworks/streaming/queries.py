"""Named streaming queries that process all available input and then return their target table.

Each takes a Spark session, a source directory and an optional warehouse ``output_dir``, whose checkpoint
it resumes from. Without ``output_dir``, it creates a new warehouse in the shared working directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.schemas import LINE_COLUMNS
from tillworks.streaming import feeds, orders
from tillworks.warehouse import Warehouse


def stream_order_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all landed invoice and slip pages and return the order table."""
    warehouse = _run_to_completion(
        feeds.start_order_sync, Warehouse(spark, source_dir, output_dir)
    )
    return warehouse.stored("raw_orders").select(*LINE_COLUMNS)


def stream_order_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all landed order batches and return the order table."""
    warehouse = _run_to_completion(
        orders.start_order_upsert, Warehouse(spark, source_dir, output_dir)
    )
    return warehouse.stored("raw_orders").select(*LINE_COLUMNS)


def stream_sales_daily(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all landed order batches and return the daily sales mart."""
    return orders.refresh_sales_daily(
        _run_to_completion(
            orders.start_sales_daily, Warehouse(spark, source_dir, output_dir)
        )
    )


def stream_sales_tumbling(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales from the landed order batches per 15-minute tumbling window and channel."""
    return orders.live_sales(
        _run_to_completion(
            orders.start_live_sales, Warehouse(spark, source_dir, output_dir)
        )
    )


def stream_stock_levels(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest stock per product and branch."""
    return feeds.stock_levels(
        _run_to_completion(
            feeds.start_stock_levels, Warehouse(spark, source_dir, output_dir)
        )
    )


def stream_sync_hourly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count sync attempts, failures and upserted rows per hour and entity."""
    return feeds.hourly_syncs(
        _run_to_completion(
            feeds.start_sync_monitor, Warehouse(spark, source_dir, output_dir)
        )
    )


def _run_to_completion(
    start_query: Callable[[Warehouse], StreamingQuery], warehouse: Warehouse
) -> Warehouse:
    start_query(warehouse).awaitTermination()
    return warehouse
