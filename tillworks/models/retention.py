"""Retention models: churn risk, the customer 360 mart and the win-back call list."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match
from tillworks.operators.filters import filter_without_pushdown
from tillworks.operators.ranking import with_ranks
from tillworks.session import materialize

DEFAULT_INTERVAL_DAYS = 90

# Churn probability by recency: in days for one-time buyers, otherwise in multiples of the expected purchase interval.
CHURN_RULES = (
    ("order_count = 1 AND recency_days <= 30", Decimal("0.10")),
    ("order_count = 1 AND recency_days <= 60", Decimal("0.25")),
    ("order_count = 1 AND recency_days <= 90", Decimal("0.45")),
    ("order_count = 1 AND recency_days <= 180", Decimal("0.70")),
    ("order_count = 1", Decimal("0.90")),
    ("recency_days <= 0.5 * expected_interval_days", Decimal("0.05")),
    ("recency_days <= 1 * expected_interval_days", Decimal("0.15")),
    ("recency_days <= 1.5 * expected_interval_days", Decimal("0.35")),
    ("recency_days <= 2 * expected_interval_days", Decimal("0.55")),
    ("recency_days <= 3 * expected_interval_days", Decimal("0.75")),
    ("recency_days <= 5 * expected_interval_days", Decimal("0.90")),
    ("true", Decimal("0.97")),
)
HEALTH_RULES = (
    ("churn_probability >= 0.85", "CHURNED"),
    ("churn_probability >= 0.50", "AT_RISK"),
    ("churn_probability >= 0.25", "WATCHING"),
    ("true", "HEALTHY"),
)
PRIORITY_RULES = (
    ("is_vip AND health_status IN ('AT_RISK', 'WATCHING')", 100),
    ("is_vip AND health_status = 'HEALTHY'", 80),
    ("m_score >= 4 AND health_status = 'CHURNED'", 70),
    ("is_new AND m_score >= 3", 65),
    ("health_status = 'AT_RISK'", 50),
    ("is_new", 35),
    ("health_status = 'HEALTHY'", 30),
    ("true", 10),
)
# Weights for the recency, frequency and monetary scores. The maximum score is 63; (8, 4, 8) would make it 100.
ENGAGEMENT_WEIGHTS = (5, 2.5, 5)

CUSTOMER_360_COLUMNS = (
    "customer_id",
    "segment",
    "health_status",
    "rfm_code",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "engagement_score",
    "churn_probability",
    "crm_priority_score",
    "order_count",
    "total_revenue",
    "total_gross_profit",
    "avg_order_value",
    "max_order_value",
    "gross_margin_pct",
    "recency_days",
    "expected_interval_days",
    "days_overdue",
    "expected_next_order_date",
    "avg_days_between_orders",
    "stddev_days_between_orders",
    "first_order_date",
    "last_order_date",
    "customer_lifetime_days",
    "predicted_clv_2y",
    "revenue_yoy_pct",
    "customer_segment_b2b_b2c",
    "favorite_product",
    "next_best_action",
    "is_vip",
    "is_new",
    "needs_winback",
)


def with_churn(metrics: DataFrame) -> DataFrame:
    """Add the expected purchase interval and next order date, days overdue, churn probability and health status."""
    interval = F.expr(f"coalesce(avg_days_between_orders, {DEFAULT_INTERVAL_DAYS})")
    return (
        metrics.withColumn("expected_interval_days", interval)
        .withColumn("churn_probability", first_match(CHURN_RULES).cast("decimal(38,2)"))
        .withColumn("health_status", first_match(HEALTH_RULES))
        .selectExpr(
            "*",
            """CAST(last_order_date AS timestamp_ntz) + INTERVAL 1 DAY * expected_interval_days
               AS expected_next_order_date""",
            "greatest(recency_days - expected_interval_days, 0) AS days_overdue",
        )
    )


def customer_360(
    rfm: DataFrame,
    metrics: DataFrame,
    weights: tuple[float, float, float] = ENGAGEMENT_WEIGHTS,
) -> DataFrame:
    """Build the customer 360 mart: segment, lifetime value, churn risk, engagement score and CRM priority."""
    interval_stddev = metrics.select("customer_id", "stddev_days_between_orders")
    engagement = F.expr(
        "int(round({} * r_score + {} * f_score + {} * m_score))".format(*weights)
    )
    return (
        _with_priority(rfm)
        .join(interval_stddev, "customer_id", "left")
        .withColumn("engagement_score", engagement)
        .select(*CUSTOMER_360_COLUMNS)
    )


def winback_call_list(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Return at-risk and churned customers with their contact details, ranked by call priority."""
    detail_cols = (
        "segment",
        "health_status",
        "crm_priority_score",
        "total_revenue",
        "days_overdue",
    )
    at_risk = filter_without_pushdown(
        _with_priority(rfm), F.expr("needs_winback OR churn_probability >= 0.50")
    )
    sort_key = F.expr("struct(-crm_priority_score, -total_revenue, customer_id)")
    ranked = with_ranks(
        materialize(at_risk.select("customer_id", *detail_cols)),
        {"call_order": sort_key},
        "customer_id",
    )
    return ranked.join(customers, "customer_id", "left").select(
        "customer_id", "call_order", "customer_name", "phone", *detail_cols
    )


def _with_priority(rfm: DataFrame) -> DataFrame:
    return with_churn(rfm).withColumn("crm_priority_score", first_match(PRIORITY_RULES))
