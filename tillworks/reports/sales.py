"""Revenue reports built from the daily sales mart, except ``top_b2b``, which reads staged order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import rounded_ratio, round_to_integer
from tillworks.models.customers import BUSINESS, CONSUMER
from tillworks.models.staging import (
    BUSINESS_CHANNELS,
    RETAIL,
    WALK_IN_CUSTOMER_ID,
    filter_recent,
)
from tillworks.operators.ranking import top_n

# Labels for the two slices of the channel chart.
RETAIL_SLICE = "B2C lẻ"
OTHER_SLICE = "B2B sỉ/contractor"


def latest_day(daily: DataFrame) -> DataFrame:
    """Return one row with revenue and order count for the latest day with sales, or nulls if there are no sales."""
    daily_totals = daily.groupBy("date").agg(
        _total("total_revenue"), _total("total_orders")
    )
    return daily_totals.agg(F.max(F.struct("*")).alias("last")).select("last.*")


def revenue_trend(daily: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return daily revenue over the lookback window."""
    return (
        filter_recent(daily, as_of, days, "date")
        .groupBy("date")
        .agg(_total("total_revenue"))
    )


def channel_split(daily: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return retail and non-retail revenue over the lookback window."""
    channel = _channel_label(RETAIL_SLICE, OTHER_SLICE)
    return (
        filter_recent(daily, as_of, days, "date")
        .groupBy(channel)
        .agg(_total("total_revenue"))
    )


def top_days(
    daily: DataFrame, as_of: date, days: int = 90, count: int = 10
) -> DataFrame:
    """Return the top days by revenue in the lookback window."""
    totals = (
        filter_recent(daily, as_of, days, "date")
        .groupBy("date")
        .agg(_total("total_revenue"), _total("total_orders"))
    )
    return top_n(totals, count, F.desc("total_revenue"), "date").select(
        "date", "position", "total_revenue", "total_orders"
    )


def b2b_totals(daily: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return one row with B2B (wholesale and contractor) revenue and order count over the lookback window."""
    b2b_sales = filter_recent(daily, as_of, days, "date").filter(
        F.col("order_type").isin(*BUSINESS_CHANNELS)
    )
    return b2b_sales.agg(_total("total_revenue"), _total("total_orders"))


def b2b_trend(daily: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Return daily B2C and B2B revenue over the lookback window."""
    channel = _channel_label(CONSUMER, BUSINESS)
    return (
        filter_recent(daily, as_of, days, "date")
        .groupBy("date", channel)
        .agg(_total("total_revenue"))
    )


def top_b2b(
    lines: DataFrame, as_of: date, days: int = 90, count: int = 20
) -> DataFrame:
    """Return the top customers by B2B revenue over the lookback window, excluding walk-in customers."""
    is_known_b2b = F.col("order_type").isin(*BUSINESS_CHANNELS) & (
        F.col("customer_id") != WALK_IN_CUSTOMER_ID
    )
    customer_totals = (
        filter_recent(lines, as_of, days)
        .filter(is_known_b2b)
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("CAST(sum(qty_sold) AS decimal(38,2)) AS total_qty"),
            round_to_integer(F.sum("revenue")).alias("total_revenue"),
            rounded_ratio("sum(revenue)", "count(*)", places=0).alias(
                "avg_order_value"
            ),
            F.expr("max(order_date_day) AS last_order_date"),
        )
    )
    top_customers = top_n(
        customer_totals, count, F.desc("total_revenue"), "customer_id"
    )
    return top_customers.select("customer_id", "position", *customer_totals.columns[1:])


def _total(column: str) -> Column:
    return F.expr(f"coalesce(sum({column}), 0) AS {column}")


def _channel_label(retail_label: str, other_label: str) -> Column:
    return (
        F.when(F.col("order_type") == RETAIL, retail_label)
        .otherwise(other_label)
        .alias("channel")
    )
