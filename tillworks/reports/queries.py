"""Named reports that run directly on a source directory. Each computes only the part of its mart that it needs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF, MONITOR_TIME
from tillworks.models.customers import customer_totals
from tillworks.models.demand import product_days
from tillworks.models.inventory import stock_cover
from tillworks.models.products import product_sales
from tillworks.models.queries import inventory_health, stg_orders, stg_products
from tillworks.models.sales import aggregate_daily_channel_sales
from tillworks.models.segments import RFM_MEASURES, with_scores, with_segments
from tillworks.reports import customers, monitoring, products, sales, stock
from tillworks.schemas import FEED_PAGES, RAW_INVENTORY, SYNC_HISTORY
from tillworks.session import materialize
from tillworks.sources.tables import read_table


def report_latest_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and order count for the latest day with sales."""
    return sales.latest_day(_load_daily_sales(spark, source_dir))


def report_revenue_trend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily revenue for the last 30 days."""
    return sales.revenue_trend(_load_daily_sales(spark, source_dir), as_of)


def report_channel_split(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return revenue for the last 30 days, split into retail and non-retail channels."""
    return sales.channel_split(_load_daily_sales(spark, source_dir), as_of)


def report_top_days(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 days by revenue in the last 90 days."""
    return sales.top_days(_load_daily_sales(spark, source_dir), as_of)


def report_b2b_totals(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return B2B revenue and order count for the last 30 days."""
    return sales.b2b_totals(_load_daily_sales(spark, source_dir), as_of)


def report_b2b_trend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily B2C and B2B revenue for the last 90 days."""
    return sales.b2b_trend(_load_daily_sales(spark, source_dir), as_of)


def report_top_b2b(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 B2B customers by revenue over the last 90 days."""
    return sales.top_b2b(stg_orders(spark, source_dir), as_of)


def report_top_products(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 products by revenue and by quantity over the last 90 days."""
    return products.top_products(_load_product_sales(spark, source_dir, as_of))


def report_category_revenue(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return revenue by top-level category for the last 90 days."""
    return products.category_revenue(_load_product_sales(spark, source_dir, as_of))


def report_top_brands(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 brands by revenue over the last 90 days."""
    return products.top_brands(_load_product_sales(spark, source_dir, as_of))


def report_slow_movers(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 slow-moving products of the last 90 days by days since last sale."""
    return products.slow_movers(_load_product_sales(spark, source_dir, as_of))


def report_vip_totals(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the VIP count, VIP revenue over the last year, and the at-risk customer count."""
    return customers.vip_totals(_load_customer_segments(spark, source_dir, as_of))


def report_segments(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customers per segment."""
    return customers.segments(_load_customer_segments(spark, source_dir, as_of))


def report_top_vip(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 VIP customers by revenue over the last year."""
    return customers.top_vip(_load_customer_segments(spark, source_dir, as_of))


def report_stock_counts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count products that are out of stock, low on stock, due for reorder, and slow-moving or dead stock."""
    return stock.stock_counts(_load_stock_cover(spark, source_dir, as_of))


def report_stock_status(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count products per stock status."""
    return stock.stock_status(_load_stock_cover(spark, source_dir, as_of))


def report_reorder(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 20 products that most urgently need reordering."""
    return stock.reorder(inventory_health(spark, source_dir, as_of))


def report_dead_stock(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 dead-stock products (no sales for over 180 days) by quantity on hand."""
    return stock.dead_stock(inventory_health(spark, source_dir, as_of))


def mon_last_syncs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 10 most recent sync attempts."""
    return monitoring.last_syncs(read_table(spark, source_dir, SYNC_HISTORY))


def mon_upserted_last_hour(
    spark: SparkSession, source_dir: str, now: datetime = MONITOR_TIME
) -> DataFrame:
    """Return the number of rows upserted per entity in the last hour."""
    return monitoring.upserted_last_hour(
        read_table(spark, source_dir, SYNC_HISTORY), now
    )


def mon_lagging_feeds(
    spark: SparkSession, source_dir: str, now: datetime = MONITOR_TIME
) -> DataFrame:
    """Return the shop accounts and entities whose watermark is missing or more than 30 minutes old."""
    history, pages = (
        read_table(spark, source_dir, spec) for spec in (SYNC_HISTORY, FEED_PAGES)
    )
    return monitoring.lagging_feeds(history, pages, now)


def sync_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return totals for each past poll, with its failure threshold and mart rebuild flags."""
    return monitoring.poll_summaries(read_table(spark, source_dir, SYNC_HISTORY))


def _load_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregate_daily_channel_sales(stg_orders(spark, source_dir))


def _load_product_sales(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    return product_sales(
        product_days(stg_orders(spark, source_dir)),
        stg_products(spark, source_dir),
        as_of,
    )


def _load_customer_segments(
    spark: SparkSession, source_dir: str, as_of: date
) -> DataFrame:
    totals = customer_totals(stg_orders(spark, source_dir), as_of)
    measures = totals.select("customer_id", *RFM_MEASURES.values(), "last_order_date")
    return with_segments(with_scores(materialize(measures)))


def _load_stock_cover(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    return stock_cover(
        read_table(spark, source_dir, RAW_INVENTORY),
        product_days(stg_orders(spark, source_dir)),
        as_of,
    )
