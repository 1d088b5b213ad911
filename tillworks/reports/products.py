"""Product reports for the last 90 days, built from the product mart. Its rank columns are not required."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.models.products import SLOW, STALLED
from tillworks.models.staging import NO_BRAND
from tillworks.operators.ranking import top_n

# Fallback category for products missing from the catalogue.
UNLISTED_CATEGORY = "Khác"


def top_products(performance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue and by quantity. Tied products share a rank and are all included.

    The rank filter lets each task prune to its local top N before the shuffle.
    """
    unpivoted = performance.selectExpr(
        "*",
        "stack(2, 'revenue', total_revenue, 'quantity', CAST(total_qty_sold AS decimal(38,4))) AS (measure, total)",
    )
    rank = F.rank().over(Window.partitionBy("measure").orderBy(F.desc("total")))
    top_ranked = unpivoted.withColumn("product_rank", rank).filter(
        F.col("product_rank") <= count
    )
    return top_ranked.selectExpr(
        "measure",
        "product_code",
        "bigint(product_rank) AS product_rank",
        "product_name",
        "total_revenue",
        "total_qty_sold",
    )


def category_revenue(performance: DataFrame) -> DataFrame:
    """Aggregate revenue by top-level category."""
    category = F.coalesce("category_l1", F.lit(UNLISTED_CATEGORY)).alias("category")
    return performance.groupBy(category).agg(
        F.sum("total_revenue").alias("total_revenue")
    )


def top_brands(performance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top brands by revenue."""
    brand = F.coalesce("brand", F.lit(NO_BRAND)).alias("brand")
    brand_revenue = performance.groupBy(brand).agg(
        F.sum("total_revenue").alias("total_revenue")
    )
    return top_n(brand_revenue, count, F.desc("total_revenue"), "brand").select(
        "brand", "position", "total_revenue"
    )


def slow_movers(performance: DataFrame, count: int = 20) -> DataFrame:
    """Return the slow-moving products with the most days since their last sale."""
    slow_products = performance.filter(F.col("sales_velocity").isin(SLOW, STALLED))
    return top_n(
        slow_products,
        count,
        F.desc("days_since_last_sale"),
        F.asc_nulls_last("product_code"),
    ).select(
        "position",
        "product_code",
        "product_name",
        "category_l1",
        "sales_velocity",
        "total_qty_sold",
        "days_since_last_sale",
        "total_revenue",
    )
