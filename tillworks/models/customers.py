"""Last-year metrics for each identified customer: volume, value, purchase intervals and preferences."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import margin_pct, percentage, rounded_ratio
from tillworks.models.staging import (
    BUSINESS_CHANNELS,
    WALK_IN_CUSTOMER_ID,
    filter_recent,
)

PERIOD_DAYS = 365
BUSINESS, CONSUMER = "B2B", "B2C"

PREFERENCE_COLUMNS = {
    "favorite_product": "product_code",
    "primary_order_type": "order_type",
    "primary_payment": "payment_method",
}

METRIC_COLUMNS = (
    "customer_id",
    "recency_days",
    "order_count",
    "total_revenue",
    "active_days",
    "total_qty",
    "total_gross_profit",
    "avg_order_value",
    "max_order_value",
    "first_order_date",
    "last_order_date",
    "customer_lifetime_days",
    "avg_days_between_orders",
    "stddev_days_between_orders",
    "gross_margin_pct",
    "prev_order_count",
    "prev_total_revenue",
    "revenue_yoy_pct",
    *PREFERENCE_COLUMNS,
    "customer_segment_b2b_b2c",
)


def customer_metrics(lines: DataFrame, as_of: date) -> DataFrame:
    """Build the customer base table: totals, purchase intervals and preferences.

    Both sides are already partitioned by customer, so the join adds no shuffle, and the preferences
    aren't computed for a query that doesn't select them.
    """
    preferences = customer_preferences(lines, as_of)
    return (
        customer_activity(lines, as_of)
        .join(preferences, "customer_id", "left")
        .select(*METRIC_COLUMNS)
    )


def customer_activity(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute ``customer_totals`` and ``purchase_intervals`` in a single pass over the order lines."""
    return _with_interval_stats(
        _aggregate_by_customer(lines, as_of, _purchase_days(as_of))
    )


def customer_totals(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute volume, value and order dates per customer active in the last year, with a prior-year comparison."""
    return _aggregate_by_customer(lines, as_of)


def purchase_intervals(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute the mean and standard deviation of the days between each customer's purchases in the last year."""
    return _with_interval_stats(
        _recent_identified_lines(lines, as_of, PERIOD_DAYS)
        .groupBy("customer_id")
        .agg(_purchase_days(as_of))
    )


def customer_preferences(lines: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's most frequent product, channel and payment method, breaking ties by smallest string.

    Values are counted with a group-by first, as the built-in ``mode`` would hold all of a customer's in memory.
    """
    value_counts = (
        _recent_identified_lines(lines, as_of, PERIOD_DAYS)
        .selectExpr(
            "customer_id",
            f"posexplode(array({', '.join(PREFERENCE_COLUMNS.values())})) AS (habit, choice)",
        )
        .filter("choice IS NOT NULL")
        .groupBy("customer_id", "habit", "choice")
        .agg(F.expr("-count(*) AS rarity"))
    )
    mode_exprs = (
        F.expr(
            f"(min(struct(rarity, choice)) FILTER (WHERE habit = {index})).choice AS {name}"
        )
        for index, name in enumerate(PREFERENCE_COLUMNS)
    )
    segment = F.when(
        F.col("primary_order_type").isin(*BUSINESS_CHANNELS), BUSINESS
    ).otherwise(CONSUMER)
    return (
        value_counts.groupBy("customer_id")
        .agg(*mode_exprs)
        .withColumn("customer_segment_b2b_b2c", segment)
    )


def _purchase_days(as_of: date) -> Column:
    """Collect the last year's distinct purchase dates as ``days``. The period length bounds the array size."""
    is_recent = f"datediff(DATE '{as_of}', order_date_day) <= {PERIOD_DAYS}"
    return F.expr(
        f"sort_array(collect_set(IF({is_recent}, order_date_day, NULL))) AS days"
    )


def _with_interval_stats(customers: DataFrame) -> DataFrame:
    """Replace the purchase ``days`` with their count and the mean and standard deviation of their intervals."""
    num_gaps = "bigint(size(days) - 1)"
    span = "bigint(datediff(array_max(days), array_min(days)))"
    gaps = (
        "transform(days, (day, at) -> bigint(datediff(day, days[greatest(at - 1, 0)])))"
    )
    sum_of_squares = F.expr(f"aggregate({gaps}, 0L, (total, gap) -> total + gap * gap)")
    # Use integer arithmetic so that a standard deviation exactly on a rounding midpoint doesn't fall just below it.
    variance = f"try_divide({num_gaps} * squares - {span} * {span}, {num_gaps} * ({num_gaps} - 1))"
    interval_stats = {
        "active_days": F.expr("bigint(size(days))"),
        "avg_days_between_orders": rounded_ratio(span, num_gaps),
        "stddev_days_between_orders": F.expr(
            f"CAST(sqrt({variance}) AS decimal(38,2))"
        ),
    }
    return (
        customers.withColumn("squares", sum_of_squares)
        .withColumns(interval_stats)
        .drop("days", "squares")
    )


def _aggregate_by_customer(
    lines: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the last two years of order lines by customer."""
    current_period = f"FILTER (WHERE age <= {PERIOD_DAYS})"
    prior_period = f"FILTER (WHERE age > {PERIOD_DAYS})"
    with_age = _recent_identified_lines(lines, as_of, 2 * PERIOD_DAYS).withColumn(
        "age", F.datediff(F.lit(as_of), "order_date_day")
    )
    totals = with_age.groupBy("customer_id").agg(
        F.expr("min(age) AS recency_days"),
        F.expr(f"count(*) {current_period} AS order_count"),
        F.expr(f"CAST(sum(qty_sold) {current_period} AS decimal(38,2)) AS total_qty"),
        F.expr(f"sum(revenue) {current_period} AS total_revenue"),
        F.expr(f"sum(gross_profit) {current_period} AS total_gross_profit"),
        F.expr(
            f"CAST(max(revenue) {current_period} AS decimal(38,0)) AS max_order_value"
        ),
        F.expr(f"min(order_date_day) {current_period} AS first_order_date"),
        F.expr("max(order_date_day) AS last_order_date"),
        F.expr(f"count(*) {prior_period} AS prev_order_count"),
        F.expr(f"coalesce(sum(revenue) {prior_period}, 0) AS prev_total_revenue"),
        *extra_aggs,
    )
    yoy_pct = percentage("total_revenue - prev_total_revenue", "prev_total_revenue")
    return totals.filter("order_count > 0").withColumns(
        {
            "avg_order_value": rounded_ratio("total_revenue", "order_count", places=0),
            "customer_lifetime_days": F.expr(
                "datediff(last_order_date, first_order_date) + 1"
            ),
            "gross_margin_pct": margin_pct("total_gross_profit", "total_revenue"),
            "revenue_yoy_pct": F.when(F.expr("prev_total_revenue > 0"), yoy_pct),
        }
    )


def _recent_identified_lines(
    lines: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    return filter_recent(lines, as_of, lookback_days).filter(
        f"customer_id != '{WALK_IN_CUSTOMER_ID}'"
    )
