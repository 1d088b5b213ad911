"""Inventory models: the latest snapshot, days of stock cover, and totals across branches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match
from tillworks.functions.numbers import rounded_ratio
from tillworks.models.demand import product_days
from tillworks.models.products import sales_velocity
from tillworks.operators.versions import latest_per_key

NEVER_SOLD_DAYS = 999
REORDER_BELOW_DAYS = 14

# Dashboard labels for stock statuses, most urgent first.
SOLD_OUT = "HẾT HÀNG"
RUNNING_OUT = "SẮP HẾT"
RESTOCK = "CẦN NHẬP"
DEAD = "HÀNG CHẾT"
SLOW = "CHẬM BÁN"
NORMAL = "BÌNH THƯỜNG"
STATUSES = (SOLD_OUT, RUNNING_OUT, RESTOCK, DEAD, SLOW, NORMAL)
STATUS_RULES = (
    ("qty_on_hand = 0", SOLD_OUT),
    ("days_of_stock < 7", RUNNING_OUT),
    (f"days_of_stock < {REORDER_BELOW_DAYS}", RESTOCK),
    ("qty_on_hand > 0 AND days_since_last_sale > 180", DEAD),
    ("qty_on_hand > 0 AND days_since_last_sale > 60", SLOW),
)
QTY_AVAILABLE = (
    "CAST(qty_on_hand - coalesce(qty_reserved, 0.0) AS decimal(38,2)) AS qty_available"
)


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Return the rows for the latest snapshot date. Filtering on a literal date enables partition pruning."""
    (latest_date,) = inventory.selectExpr("string(max(snapshot_date))").first()
    return inventory.filter(F.col("snapshot_date") == F.lit(latest_date).cast("date"))


def with_current_stock(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add each product's ``current_stock_qty`` from the latest snapshot, defaulting to 0 if missing or null."""
    stock = latest_snapshot(inventory).selectExpr(
        "product_code", "qty_on_hand AS current_stock_qty"
    )
    joined = df.join(stock, "product_code", "left")
    return joined.withColumn(
        "current_stock_qty", F.expr("coalesce(current_stock_qty, 0.0)")
    )


def inventory_health(
    inventory: DataFrame, days: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Build the inventory mart: each product in the latest snapshot with its sales velocity from ``product_days``.

    Stock cover can't be estimated without sales in the last 30 days, so ``days_of_stock`` is then null,
    and so is ``need_reorder`` unless the product is sold out.
    """
    catalogue = products.select("product_code", "product_name", "category_l1", "brand")
    return catalogue.join(stock_cover(inventory, days, as_of), "product_code", "right")


def stock_cover(inventory: DataFrame, days: DataFrame, as_of: date) -> DataFrame:
    """Build the inventory mart without its catalogue columns."""
    stock = latest_snapshot(inventory).join(
        sales_velocity(days, as_of), "product_code", "left"
    )
    return (
        stock.withColumn(
            "days_of_stock", rounded_ratio("qty_on_hand", "qty_30d", places=0, times=30)
        )
        .selectExpr(
            "product_code",
            "snapshot_date",
            "qty_on_hand",
            "qty_reserved",
            QTY_AVAILABLE,
            "coalesce(avg_daily_sales_30d, 0) AS avg_daily_sales_30d",
            "coalesce(avg_daily_sales_90d, 0) AS avg_daily_sales_90d",
            "last_sale_date",
            f"coalesce(days_since_last_sale, {NEVER_SOLD_DAYS}) AS days_since_last_sale",
            "bigint(days_of_stock) AS days_of_stock",
        )
        .withColumns(
            {
                "stock_status": first_match(STATUS_RULES, otherwise=NORMAL),
                "need_reorder": F.expr(
                    f"qty_on_hand = 0 OR days_of_stock < {REORDER_BELOW_DAYS}"
                ),
            }
        )
    )


def stockout_losses(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate lost sales for each product that was out of stock on at least one snapshot date.

    The estimate is the expected sales on stockout days at the product's in-stock daily rate, minus
    the actual sales on those days. It is null for a product that was never in stock.
    """
    stock_days = inventory.filter("qty_on_hand IS NOT NULL").selectExpr(
        "product_code", "snapshot_date AS ds", "qty_on_hand > 0 AS stocked"
    )
    sales = product_days(
        lines.filter(
            F.col("order_date_day") >= inventory.agg(F.min("snapshot_date")).scalar()
        )
    )

    def estimate_loss(measure: str, places: int) -> Column:
        in_stock_total, stockout_total = (
            f"coalesce(sum({measure}) FILTER (WHERE {cond}), 0)"
            for cond in ("stocked", "NOT stocked")
        )
        shortfall = f"greatest({in_stock_total} * count_if(NOT stocked) - {stockout_total} * count_if(stocked), 0)"
        return rounded_ratio(shortfall, "count_if(stocked)", places)

    return (
        stock_days.join(sales, ["product_code", "ds"], "left")
        .groupBy("product_code")
        .agg(
            F.expr("count_if(stocked) AS days_in_stock"),
            F.expr("count_if(NOT stocked) AS days_out_of_stock"),
            estimate_loss("qty_sold", places=2).alias("lost_qty"),
            estimate_loss("revenue", places=0).alias("lost_revenue"),
        )
        .filter("days_out_of_stock > 0")
    )


def stock_across_branches(branch_stock: DataFrame) -> DataFrame:
    """Sum stock across branches per product and day, using the latest fetched record for that day."""
    key_cols = ["snapshot_date", "product_code"]
    order_cols = ["fetched_at", "page_id", "record_no"]
    record_totals = branch_stock.groupBy(*key_cols, *order_cols).agg(
        F.expr("count(*) AS branch_entries"),
        F.expr("CAST(sum(qty_on_hand) AS decimal(38,2)) AS qty_on_hand"),
        F.expr("CAST(sum(qty_reserved) AS decimal(38,2)) AS qty_reserved"),
        F.expr("count_if(qty_on_hand <= 0) AS entries_without_stock"),
    )
    return latest_per_key(record_totals, key_cols, order_cols).selectExpr(
        *key_cols,
        "branch_entries",
        "qty_on_hand",
        "qty_reserved",
        QTY_AVAILABLE,
        "entries_without_stock",
    )
