"""Data quality checks for the warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match
from tillworks.models import (
    customers,
    demand,
    inventory,
    products,
    replenishment,
    retention,
    segments,
    staging,
)
from tillworks.operators.filters import filter_without_pushdown
from tillworks.quality.checks import (
    Check,
    accepted_values,
    forecast_is_fresh,
    in_range,
    not_null,
    refers_to,
    unique,
)

LOWEST_MARGIN, HIGHEST_MARGIN = -10, 80
# Payment methods as spelled in the shops' workbooks. The English names used by the feeds fail this check.
PAYMENT_METHODS = ("Tiền mặt", "Chuyển khoản", "Trả góp", "unknown")
RUN_STATUSES = ("RUNNING", "SUCCESS", "FAILED")


def _rule_outcomes(rules: Iterable[tuple[str, str]]) -> list[str]:
    return [outcome for _, outcome in rules]


SUITE = (
    *not_null("raw_orders", "order_id", "order_date", "qty_sold", "selling_price"),
    unique("raw_orders", "order_id"),
    *not_null("raw_products", "product_code"),
    unique("raw_products", "product_code"),
    *not_null("raw_customers", "customer_id"),
    unique("raw_customers", "customer_id"),
    *not_null("raw_forecast_runs", "run_id"),
    unique("raw_forecast_runs", "run_id"),
    accepted_values("raw_forecast_runs", "status", RUN_STATUSES),
    forecast_is_fresh(),
    *not_null("raw_forecast_results", "run_id", "product_code", "ds"),
    refers_to("raw_forecast_results", "run_id", "raw_forecast_runs"),
    *not_null(
        "stg_orders",
        "order_line_key",
        "order_id",
        "order_date",
        "product_code",
        "qty_sold",
        "revenue",
    ),
    unique("stg_orders", "order_line_key"),
    accepted_values(
        "stg_orders",
        "order_type",
        (staging.RETAIL, *staging.BUSINESS_CHANNELS, "unknown"),
    ),
    accepted_values("stg_orders", "payment_method", PAYMENT_METHODS),
    in_range("stg_orders", "revenue", "revenue >= 0"),
    in_range(
        "stg_orders",
        "gross_margin_pct",
        f"gross_margin_pct BETWEEN {LOWEST_MARGIN} AND {HIGHEST_MARGIN}",
    ),
    *not_null("stg_products", "product_code", "list_price", "cost_price"),
    unique("stg_products", "product_code"),
    *not_null(
        "customer_metrics",
        "customer_id",
        "order_count",
        "total_revenue",
        "recency_days",
    ),
    unique("customer_metrics", "customer_id"),
    accepted_values(
        "customer_metrics",
        "customer_segment_b2b_b2c",
        (customers.BUSINESS, customers.CONSUMER),
    ),
    *not_null("demand_history", "product_code", "ds", "qty_sold"),
    unique("demand_history", "product_code", "ds"),
    *not_null("product_seasonality", "product_code", "month", "seasonal_index"),
    accepted_values("product_seasonality", "month", range(1, 13)),
    accepted_values(
        "product_seasonality", "season_status", _rule_outcomes(demand.SEASON_RULES)
    ),
    *not_null("sales_daily", "date", "total_revenue", "total_orders"),
    *not_null(
        "rfm", "customer_id", "segment", *segments.RFM_MEASURES, "predicted_clv_2y"
    ),
    unique("rfm", "customer_id"),
    accepted_values("rfm", "segment", [segment.name for segment in segments.SEGMENTS]),
    *(accepted_values("rfm", score, range(1, 6)) for score in segments.RFM_MEASURES),
    in_range(
        "rfm",
        "scores",
        " AND ".join(f"{score} BETWEEN 1 AND 5" for score in segments.RFM_MEASURES),
    ),
    *not_null(
        "customer_360",
        "customer_id",
        "health_status",
        "engagement_score",
        "churn_probability",
        "crm_priority_score",
    ),
    unique("customer_360", "customer_id"),
    accepted_values(
        "customer_360", "health_status", _rule_outcomes(retention.HEALTH_RULES)
    ),
    in_range("customer_360", "churn_probability", "churn_probability BETWEEN 0 AND 1"),
    *not_null("product_performance", "product_code"),
    unique("product_performance", "product_code"),
    accepted_values("product_performance", "sales_velocity", products.VELOCITY_CLASSES),
    *not_null("inventory_health", "product_code", "stock_status", "qty_on_hand"),
    unique("inventory_health", "product_code"),
    accepted_values("inventory_health", "stock_status", inventory.STATUSES),
    *not_null(
        "demand_forecast",
        "product_code",
        "forecast_qty_30d",
        "forecast_qty_90d",
        "suggested_reorder_qty",
    ),
    unique("demand_forecast", "product_code"),
    accepted_values(
        "demand_forecast",
        "forecast_trust",
        _rule_outcomes(replenishment.CONFIDENCE_RULES),
    ),
    accepted_values(
        "demand_forecast", "stock_alert", _rule_outcomes(replenishment.ALERT_RULES)
    ),
    in_range("demand_forecast", "suggested_reorder_qty", "suggested_reorder_qty >= 0"),
)

# Informational checks that profile the input: duplicate deliveries and orphaned foreign keys are expected.
INPUT_CHECKS = (
    unique("order_batches", "order_id"),
    unique("order_batches", "batch_id", "row_no"),
    unique("feed_pages", "page_id"),
    refers_to("raw_orders", "product_code", "raw_products"),
    refers_to("raw_orders", "customer_id", "raw_customers"),
    refers_to("raw_inventory", "product_code", "raw_products"),
)

SUSPECT_RULES = (
    ("revenue < 0", "negative_revenue"),
    (f"gross_margin_pct > {HIGHEST_MARGIN}", "margin_too_high"),
    (f"gross_margin_pct < {LOWEST_MARGIN}", "margin_too_low"),
)


def get_checks_for(models: Iterable[str]) -> list[Check]:
    """Return the suite's checks for the given tables and models."""
    model_names = set(models)
    return [check for check in SUITE if check.model in model_names]


def suspect_lines(order_lines: DataFrame) -> DataFrame:
    """Return staged order lines that fail revenue or margin checks, usually due to a mistyped cost or discount."""
    metrics = order_lines.select(
        "order_id", "product_code", "revenue", "gross_margin_pct"
    )
    return filter_without_pushdown(
        metrics.withColumn("reason", first_match(SUSPECT_RULES)),
        F.col("reason").isNotNull(),
    )
