"""Named queries that compute a model directly from a source directory, without publishing anything."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF
from tillworks.models import (
    customers,
    demand,
    inventory,
    products,
    replenishment,
    retention,
    sales,
    segments,
    staging,
)
from tillworks.models.registry import Models
from tillworks.schemas import (
    FEED_PAGES,
    RAW_CUSTOMERS,
    RAW_FORECAST_RESULTS,
    RAW_FORECAST_RUNS,
    RAW_INVENTORY,
    RAW_ORDERS,
    RAW_PRODUCTS,
)
from tillworks.session import materialize
from tillworks.sources.feeds import STOCK
from tillworks.sources.tables import read_table


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid order lines with revenue, profit and margin."""
    return staging.stg_orders(read_table(spark, source_dir, RAW_ORDERS))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned catalogue with each product's margin at list price."""
    return staging.stg_products(read_table(spark, source_dir, RAW_PRODUCTS))


def sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order and customer counts, revenue, profit and growth per day and channel."""
    return sales.sales_daily(stg_orders(spark, source_dir))


def basket_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return basket metrics per day and source. A basket is an invoice, order slip or workbook order."""
    return sales.basket_sales(stg_orders(spark, source_dir))


def season_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily sales labelled with the retail season."""
    return sales.season_sales(stg_orders(spark, source_dir))


def holiday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the holiday calendar with sales totals for each holiday window."""
    return sales.holiday_sales(stg_orders(spark, source_dir))


def unique_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct customer counts per channel, by day and by month."""
    return sales.approximate_unique_customers(stg_orders(spark, source_dir))


def product_performance(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each product's metrics for the last 90 days, with rankings and a sales velocity label."""
    return Models.over(spark, source_dir, as_of)("product_performance")


def sales_velocity(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each product's average daily sales and the time since its last sale."""
    return products.sales_velocity(
        demand.product_days(stg_orders(spark, source_dir)), as_of
    ).drop("qty_30d")


def inventory_health(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the latest stock with sales velocity to derive a stock status and a reorder flag."""
    return Models.over(spark, source_dir, as_of)("inventory_health")


def stockout_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's stockout days and estimated lost sales."""
    return inventory.stockout_losses(
        read_table(spark, source_dir, RAW_INVENTORY), stg_orders(spark, source_dir)
    )


def stock_across_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum daily stock across branches. The stored snapshot keeps one row per product and loses this total."""
    return inventory.stock_across_branches(
        STOCK.rows(read_table(spark, source_dir, FEED_PAGES))
    )


def customer_metrics(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's metrics for the trailing year, with a year-over-year comparison."""
    return customers.customer_metrics(stg_orders(spark, source_dir), as_of)


def purchase_intervals(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return purchase interval statistics for each customer."""
    return customers.purchase_intervals(stg_orders(spark, source_dir), as_of)


def customer_preferences(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's preferred product, channel and payment method."""
    return customers.customer_preferences(stg_orders(spark, source_dir), as_of)


def rfm_scores(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores using exact quintiles."""
    return segments.with_scores(_load_rfm_measures(spark, source_dir, as_of))


def rfm_scores_approx(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores using approximate quintiles."""
    return segments.with_approximate_scores(
        _load_rfm_measures(spark, source_dir, as_of)
    )


def customer_lifetime_value(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's predicted lifetime value (CLV) over a two-year horizon."""
    columns = (
        "customer_id",
        "order_count",
        "avg_order_value",
        "avg_days_between_orders",
    )
    return segments.with_lifetime_value(
        _load_customer_activity(spark, source_dir, as_of).select(*columns)
    )


def rfm(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's RFM scores, segment, predicted CLV and next best action."""
    return Models.over(spark, source_dir, as_of)("rfm")


def customer_churn(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's churn probability, health status and expected next order date."""
    input_cols = ("avg_days_between_orders", "last_order_date")
    activity = _load_customer_activity(spark, source_dir, as_of).select(
        "customer_id", "order_count", "recency_days", *input_cols
    )
    return retention.with_churn(activity).drop(*input_cols)


def customer_360(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's segment, CLV, churn risk, engagement score and CRM priority."""
    return Models.over(spark, source_dir, as_of)("customer_360")


def winback_call_list(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return at-risk and churned customers, ranked by call priority."""
    columns = (
        "customer_id",
        *segments.RFM_MEASURES.values(),
        "avg_days_between_orders",
        "last_order_date",
    )
    scored = segments.with_scores(
        materialize(_load_customer_activity(spark, source_dir, as_of).select(*columns))
    )
    return retention.winback_call_list(
        segments.with_segments(scored), read_table(spark, source_dir, RAW_CUSTOMERS)
    )


def demand_history(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a gap-filled daily demand series for each product with enough sales days."""
    return Models.over(spark, source_dir, as_of)("demand_history")


def product_seasonality(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the seasonal index and year-over-year growth per product and calendar month."""
    return demand.product_seasonality(demand_history(spark, source_dir, as_of), as_of)


def holiday_demand_lift(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the demand lift per product and holiday, relative to non-holiday days."""
    return demand.holiday_demand_lift(demand_history(spark, source_dir, as_of), as_of)


def forecast_daily(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest successful run's daily forecast, with forecast error, seasonality and current stock."""
    inputs = (
        "raw_forecast_runs",
        "raw_forecast_results",
        "stg_products",
        "product_seasonality",
        "raw_inventory",
    )
    return Models.over(spark, source_dir, as_of).apply(
        replenishment.forecast_daily, inputs
    )


def forecast_trust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the MAPE and confidence label of each product's latest forecast."""
    runs, results = (
        read_table(spark, source_dir, spec)
        for spec in (RAW_FORECAST_RUNS, RAW_FORECAST_RESULTS)
    )
    return replenishment.forecast_trust(runs, results)


def demand_forecast(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return 30-, 60- and 90-day demand from the latest stored run, with reorder quantities and a stock alert."""
    return Models.over(spark, source_dir, as_of)("demand_forecast")


def _load_customer_activity(
    spark: SparkSession, source_dir: str, as_of: date
) -> DataFrame:
    return customers.customer_activity(stg_orders(spark, source_dir), as_of)


def _load_rfm_measures(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    totals = customers.customer_totals(stg_orders(spark, source_dir), as_of)
    return materialize(totals.select("customer_id", *segments.RFM_MEASURES.values()))
