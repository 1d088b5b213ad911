"""Product sales metrics: recent volume, revenue, profit, ranks and sales velocity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match
from tillworks.functions.numbers import rounded_ratio
from tillworks.models.staging import filter_recent
from tillworks.operators.ranking import with_ranks
from tillworks.session import materialize

PERFORMANCE_DAYS = 90

# Dashboard labels for sales velocity.
STALLED = "CHẬM BÁN"
FAST = "BÁN CHẠY"
STEADY = "BÌNH THƯỜNG"
SLOW = "CHẬM"
VELOCITY_CLASSES = (STALLED, FAST, STEADY, SLOW)
VELOCITY_RULES = (
    ("days_since_last_sale > 60", STALLED),
    ("avg_daily_qty >= 1", FAST),
    ("avg_daily_qty >= 0.3", STEADY),
)

CATALOGUE_COLUMNS = (
    "product_code",
    "product_name",
    "category_l1",
    "category_l2",
    "brand",
)
RANKED_TOTALS = {
    "revenue_rank": "total_revenue",
    "qty_rank": "total_qty_sold",
    "profit_rank": "total_gross_profit",
}


def product_sales(days: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the last 90 days of ``product_days`` by product and join the catalogue. Null codes form one row."""
    totals = (
        filter_recent(days, as_of, PERFORMANCE_DAYS, "ds")
        .groupBy("product_code")
        .agg(
            F.expr("sum(order_count) AS total_orders"),
            F.expr("CAST(sum(qty_sold) AS decimal(38,2)) AS total_qty_sold"),
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("sum(gross_profit) AS total_gross_profit"),
            rounded_ratio("sum(margin_sum)", "sum(order_count)").alias(
                "avg_margin_pct"
            ),
            F.expr("min(ds) AS first_sale_date"),
            F.expr("max(ds) AS last_sale_date"),
            F.expr(f"datediff(DATE '{as_of}', max(ds)) AS days_since_last_sale"),
        )
        .withColumn(
            "avg_daily_qty", rounded_ratio("total_qty_sold", str(PERFORMANCE_DAYS))
        )
        .withColumn("sales_velocity", first_match(VELOCITY_RULES, otherwise=SLOW))
    )
    return products.select(*CATALOGUE_COLUMNS).join(totals, "product_code", "right")


def product_performance(days: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Build the product mart: ``product_sales`` ranked by revenue, quantity and profit."""
    sales = materialize(product_sales(days, products, as_of))
    ranked = with_ranks(
        sales,
        {rank: -F.col(total) for rank, total in RANKED_TOTALS.items()},
        "product_code",
    )
    return ranked.selectExpr("* EXCEPT (sales_velocity)", "sales_velocity")


def sales_velocity(days: DataFrame, as_of: date) -> DataFrame:
    """Compute 30- and 90-day average daily sales, the exact ``qty_30d`` and the last sale from ``product_days``."""
    with_age = days.filter("product_code IS NOT NULL").withColumn(
        "age", F.datediff(F.lit(as_of), "ds")
    )
    totals = with_age.groupBy("product_code").agg(
        F.expr("coalesce(sum(qty_sold) FILTER (WHERE age <= 30), 0) AS qty_30d"),
        F.expr("coalesce(sum(qty_sold) FILTER (WHERE age <= 90), 0) AS qty_90d"),
        F.expr("max(ds) AS last_sale_date"),
        F.expr("min(age) AS days_since_last_sale"),
    )
    return totals.selectExpr(
        "product_code",
        "qty_30d",
        "double(qty_30d) / 30 AS avg_daily_sales_30d",
        "double(qty_90d) / 90 AS avg_daily_sales_90d",
        "last_sale_date",
        "days_since_last_sale",
    )
