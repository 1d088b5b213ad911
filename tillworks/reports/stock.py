"""Stock reports built from the inventory health mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.inventory import DEAD, RESTOCK, RUNNING_OUT, SLOW, SOLD_OUT
from tillworks.operators.ranking import top_n

LISTING_COLUMNS = ("product_code", "position", "product_name")


def stock_counts(health: DataFrame) -> DataFrame:
    """Return one row of out-of-stock, low-stock, reorder and slow/dead product counts, plus slow/dead quantity."""
    status = F.col("stock_status")
    is_slow_or_dead = status.isin(SLOW, DEAD)
    return health.agg(
        F.count_if(status == SOLD_OUT).alias("out_of_stock"),
        F.count_if(status.isin(RUNNING_OUT, RESTOCK)).alias("low_stock"),
        F.count_if("need_reorder").alias("to_reorder"),
        F.count_if(is_slow_or_dead).alias("slow_or_dead"),
        F.coalesce(F.sum(F.when(is_slow_or_dead, F.col("qty_on_hand"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias("slow_or_dead_qty"),
    )


def stock_status(health: DataFrame) -> DataFrame:
    """Count products per stock status, omitting statuses with no products."""
    return health.groupBy("stock_status").agg(F.count("*").alias("products"))


def reorder(health: DataFrame, count: int = 20) -> DataFrame:
    """Return the products that most urgently need reordering. Those out of stock for a month or more rank first."""
    most_urgent = top_n(
        health.filter("need_reorder"),
        count,
        F.asc_nulls_first("days_of_stock"),
        "product_code",
    )
    return most_urgent.select(
        *LISTING_COLUMNS,
        "qty_on_hand",
        "days_of_stock",
        "avg_daily_sales_30d",
        "stock_status"
    )


def dead_stock(health: DataFrame, count: int = 20) -> DataFrame:
    """Return the top dead-stock products by quantity on hand."""
    top_ranked = top_n(
        health.filter(F.col("stock_status") == DEAD),
        count,
        F.desc("qty_on_hand"),
        "product_code",
    )
    return top_ranked.select(
        *LISTING_COLUMNS,
        "category_l1",
        "qty_on_hand",
        "days_since_last_sale",
        "last_sale_date"
    )
