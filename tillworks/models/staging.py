"""Staging models: fill in defaults and derive monetary columns from raw tables. Text is not normalized."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillworks.functions.numbers import margin_pct
from tillworks.schemas import RAW_ORDERS

# Default labels for null values.
WALK_IN_CUSTOMER_ID = "UNKNOWN"
NO_CATEGORY = "Chưa phân loại"
NO_BRAND = "Không rõ"
DEFAULT_UNIT = "cái"

RETAIL = "retail"
BUSINESS_CHANNELS = ("wholesale", "contractor")

VALID_LINE = "order_date IS NOT NULL AND qty_sold > 0 AND selling_price > 0"
LINE_REVENUE = "qty_sold * selling_price - coalesce(discount_amount, 0.0)"
# The prefix of order_id before its last underscore; null if the prefix is missing or empty.
DOCUMENT_CODE = "nullif(left(order_id, length(order_id) - length(substring_index(order_id, '_', -1)) - 1), '')"


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Return valid order lines with calendar fields, revenue, profit, margin and a surrogate key."""
    # Use the warehouse table's partition column when present, so date filters get partition pruning.
    day_expr = (
        RAW_ORDERS.day if RAW_ORDERS.day in raw_orders.columns else "date(order_date)"
    )
    enriched = (
        raw_orders.filter(VALID_LINE)
        .selectExpr("*", f"{day_expr} AS order_date_day", f"{LINE_REVENUE} AS revenue")
        .selectExpr(
            "*", "revenue - qty_sold * coalesce(cost_price, 0.0) AS gross_profit"
        )
        .withColumn("gross_margin_pct", margin_pct("gross_profit", "revenue"))
    )
    return enriched.selectExpr(
        "order_id",
        "product_code",
        f"coalesce(customer_id, '{WALK_IN_CUSTOMER_ID}') AS customer_id",
        "order_date",
        "order_date_day",
        "year(order_date_day) AS order_year",
        "month(order_date_day) AS order_month",
        "dayofweek(order_date_day) - 1 AS order_dow",
        "product_name",
        "qty_sold",
        "selling_price",
        "cost_price",
        "coalesce(discount_amount, 0.0) AS discount_amount",
        "CAST(revenue AS decimal(38,4)) AS revenue",
        "CAST(gross_profit AS decimal(38,4)) AS gross_profit",
        "coalesce(payment_method, 'unknown') AS payment_method",
        f"coalesce(order_type, '{RETAIL}') AS order_type",
        "coalesce(source_system, 'unknown') AS source_system",
        "staff_id",
        "notes",
        "ingested_at",
        "gross_margin_pct",
        "md5(concat(order_id, '|', product_code)) AS order_line_key",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Return the product catalogue with defaults for missing values and the margin at list price."""
    enriched = raw_products.withColumn(
        "catalog_margin_pct", margin_pct("list_price - cost_price", "list_price")
    )
    return enriched.selectExpr(
        "product_code",
        "product_name",
        f"coalesce(category_l1, '{NO_CATEGORY}') AS category_l1",
        f"coalesce(category_l2, '{NO_CATEGORY}') AS category_l2",
        f"coalesce(brand, '{NO_BRAND}') AS brand",
        f"coalesce(unit, '{DEFAULT_UNIT}') AS unit",
        "cost_price",
        "list_price",
        "catalog_margin_pct",
        "coalesce(is_active, true) AS is_active",
        "supplier_code",
        "ingested_at",
    )


def filter_recent(
    df: DataFrame, as_of: date, lookback_days: int, day_column: str = "order_date_day"
) -> DataFrame:
    """Keep rows from ``lookback_days`` before ``as_of`` onwards. No upper bound, as order slips may be future-dated."""
    return df.filter(f"{day_column} >= DATE '{as_of - timedelta(lookback_days)}'")
