"""Sales aggregations by day and channel, by season and by holiday window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import calendar
from tillworks.functions.numbers import percentage, rounded_ratio
from tillworks.models.staging import DOCUMENT_CODE

# 2^14 HyperLogLog registers give a standard error below 1%, using at most 16 KB per day and channel.
SKETCH_PRECISION = 14
# Hash buckets for the distinct customer count, so no single group collects every ID for a day and channel.
CUSTOMER_BUCKETS = 16


def sales_daily(lines: DataFrame, all_columns: bool = False) -> DataFrame:
    """Build the daily sales mart, with one row per day and channel. Each order line counts as an order."""
    return with_growth(aggregate_daily_channel_sales(lines, all_columns))


def aggregate_daily_channel_sales(
    lines: DataFrame, all_columns: bool = False
) -> DataFrame:
    """Compute the metrics per day and channel that depend only on that day's order lines.

    Spark prunes an unused ``count(DISTINCT)``, but otherwise shuffles every partial sum once per customer.
    Set ``all_columns`` when every column will be read to get the same result with only IDs shuffled per customer.
    """
    day = F.col("order_date_day").alias("date")
    additive_aggs = (
        *volume_totals(),
        F.expr("sum(gross_profit) AS total_gross_profit"),
        F.expr("sum(gross_margin_pct) AS margin_sum"),
    )
    if all_columns:
        bucket = F.expr(f"pmod(xxhash64(customer_id), {CUSTOMER_BUCKETS}) AS part")
        customer_count = F.expr("size(collect_set(customer_id)) AS unique_customers")
        bucket_totals = lines.groupBy(day, "order_type", bucket).agg(
            *additive_aggs, customer_count
        )
        metric_cols = bucket_totals.drop("date", "order_type", "part").columns
        daily = bucket_totals.groupBy("date", "order_type").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
    else:
        daily = lines.groupBy(day, "order_type").agg(
            *additive_aggs, F.expr("count(DISTINCT customer_id) AS unique_customers")
        )
    return daily.select(
        "date",
        "order_type",
        F.year("date").alias("order_year"),
        F.month("date").alias("order_month"),
        "total_orders",
        "unique_customers",
        "total_qty",
        "total_revenue",
        "total_gross_profit",
        rounded_ratio("margin_sum", "total_orders").alias("avg_margin_pct"),
        rounded_ratio("total_revenue", "total_orders", places=0).alias(
            "avg_order_value"
        ),
    )


def with_growth(daily: DataFrame) -> DataFrame:
    """Add revenue growth since the channel's previous sales day. Expects at most one row per day and channel."""
    prev_revenue = F.lag("total_revenue").over(
        Window.partitionBy("order_type").orderBy("date")
    )
    growth = percentage("total_revenue - prev_day_revenue", "prev_day_revenue")
    return daily.withColumn("prev_day_revenue", prev_revenue).withColumn(
        "revenue_growth_pct", growth
    )


def basket_sales(lines: DataFrame) -> DataFrame:
    """Compute basket metrics per day and source. A basket is a sales document, or a single line without one.

    Unlike the daily mart, this distinguishes orders from lines and keeps unpaid order slips separate from invoices.
    """
    daily = lines.groupBy(F.col("order_date_day").alias("date"), "source_system").agg(
        F.expr(f"count(DISTINCT coalesce({DOCUMENT_CODE}, order_id)) AS baskets"),
        F.expr("count(*) AS lines"),
        F.expr("sum(revenue) AS total_revenue"),
    )
    return daily.withColumns(
        {
            "avg_basket_lines": rounded_ratio("lines", "baskets"),
            "avg_basket_value": rounded_ratio("total_revenue", "baskets", places=0),
        }
    )


def season_sales(lines: DataFrame) -> DataFrame:
    """Return daily sales across all channels, with retail calendar attributes."""
    return _daily_totals(lines).select(
        F.col("day").alias("date"),
        calendar.season("day").alias("season"),
        calendar.is_high_season("day").alias("is_high_season"),
        calendar.in_lunar_new_year("day").alias("in_lunar_new_year"),
        "total_orders",
        "total_qty",
        "total_revenue",
    )


def holiday_sales(lines: DataFrame) -> DataFrame:
    """Return sales totals for every holiday window. A day in overlapping windows counts towards each."""
    daily = calendar.holiday_days(lines.sparkSession).join(
        _daily_totals(lines), "day", "left"
    )
    return daily.groupBy(
        "holiday", F.col("holiday_date").alias("ds"), "window_start", "window_end"
    ).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("total_orders", "total_qty", "total_revenue")
        )
    )


def approximate_unique_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers per channel, by day and by month, using HyperLogLog.

    Only a sketch per day and channel is shuffled; monthly estimates merge the daily sketches.
    """
    daily_sketches = lines.groupBy("order_date_day", "order_type").agg(
        F.expr("count(*) AS lines"),
        # Hash the ID first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias(
            "customers"
        ),
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "stack(2, 'day', order_date_day, 'month', trunc(order_date_day, 'month')) AS (grain, period_start)",
    )
    return period_sketches.groupBy("grain", "period_start", "order_type").agg(
        F.expr("sum(lines) AS total_orders"),
        F.expr(
            "least(hll_sketch_estimate(hll_union_agg(customers)), sum(lines)) AS unique_customers"
        ),
    )


def volume_totals() -> list[Column]:
    """Return aggregate expressions for order line count, total quantity and total revenue."""
    return [
        F.expr("count(*) AS total_orders"),
        F.expr("CAST(sum(qty_sold) AS decimal(38,2)) AS total_qty"),
        F.expr("sum(revenue) AS total_revenue"),
    ]


def _daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("order_date_day").alias("day")).agg(*volume_totals())
