"""Replenishment models: forecast demand versus stock, reorder suggestions and forecast confidence."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match
from tillworks.functions.numbers import percentage, rounded_ratio
from tillworks.models.inventory import with_current_stock
from tillworks.models.products import CATALOGUE_COLUMNS

# Thresholds apply to the unrounded mean absolute percentage error (MAPE).
CONFIDENCE_RULES = (
    ("error_sum <= 15 * scored_days", "HIGH"),
    ("error_sum <= 30 * scored_days", "MEDIUM"),
    ("error_sum <= 50 * scored_days", "LOW"),
    ("true", "UNRELIABLE"),
)
ALERT_RULES = (
    ("current_stock_qty = 0 AND forecast_qty_30d > 0", "OUT_OF_STOCK"),
    ("current_stock_qty < 0.3 * forecast_qty_30d", "CRITICAL_LOW"),
    ("current_stock_qty < forecast_qty_30d", "NEED_REORDER"),
    ("current_stock_qty > 1.5 * forecast_qty_90d", "OVERSTOCK"),
    ("true", "ADEQUATE"),
)
# Output column -> (forecast column to sum, horizon in days).
HORIZONS = {
    "forecast_qty_30d": ("yhat", 30),
    "forecast_qty_60d": ("yhat", 60),
    "forecast_qty_90d": ("yhat", 90),
    "forecast_upper_30d": ("yhat_upper", 30),
}


def latest_run_id(runs: DataFrame) -> Column:
    """Return the ID of the last successful run to finish as a scalar subquery; null if there is none."""
    successful_runs = runs.filter("status = 'SUCCESS' AND run_finished_at IS NOT NULL")
    return successful_runs.agg(
        F.expr("max(struct(run_finished_at, run_id)).run_id")
    ).scalar()


def latest_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest successful run's results, adding the error (``ape_pct``) on training days with sales."""
    abs_pct_error = F.when(
        F.expr("is_actual AND actual_qty > 0"),
        percentage("abs(yhat - actual_qty)", "actual_qty"),
    )
    return results.filter(F.col("run_id") == latest_run_id(runs)).withColumn(
        "ape_pct", abs_pct_error
    )


def forecast_daily(
    runs: DataFrame,
    results: DataFrame,
    products: DataFrame,
    seasonality: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Enrich the latest run's daily forecast with product attributes, seasonality and current stock."""
    daily = (
        latest_results(runs, results)
        .withColumn("month", F.month("ds"))
        .join(products, "product_code", "left")
    )
    return (
        with_current_stock(daily, inventory)
        .join(seasonality, ["product_code", "month"], "left")
        .selectExpr(
            "product_code",
            "ds",
            "run_id",
            "yhat AS forecast_qty",
            "yhat_lower AS forecast_qty_lower",
            "yhat_upper AS forecast_qty_upper",
            "CAST(yhat_upper - yhat_lower AS decimal(38,2)) AS confidence_width",
            "is_actual",
            "actual_qty",
            "ape_pct",
            "product_name",
            "category_l1",
            "coalesce(seasonal_index, 1) AS seasonal_index",
            "coalesce(season_status, 'NORMAL') AS season_status",
            "current_stock_qty",
        )
    )


def forecast_trust(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the in-sample MAPE and a confidence label for each product in the latest run."""
    errors = (
        latest_results(runs, results)
        .groupBy("product_code", "run_id")
        .agg(*_error_totals())
    )
    return _with_forecast_confidence(errors).drop("error_sum")


def demand_forecast(
    runs: DataFrame,
    results: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the forecast mart from the latest run: demand per horizon, reorder quantities, confidence and alerts."""
    demand = (
        latest_results(runs, results)
        .groupBy("product_code")
        .agg(*_forecast_horizon_totals(as_of), *_error_totals())
    )
    days_of_stock = rounded_ratio(
        "current_stock_qty", "forecast_qty_30d", places=0, times=30
    ).cast("bigint")
    return (
        _with_reorder_suggestions(_with_forecast_confidence(demand), inventory)
        .withColumn(
            "days_of_stock", F.when(F.expr("forecast_qty_30d > 0"), days_of_stock)
        )
        .join(products, "product_code", "left")
        .select(
            *CATALOGUE_COLUMNS,
            "list_price",
            "current_stock_qty",
            *HORIZONS,
            "suggested_reorder_qty",
            "safety_reorder_qty",
            "days_of_stock",
            "backtest_mape_pct",
            "forecast_trust",
            "stock_alert",
        )
    )


def reorder_advice(forecast: DataFrame, inventory: DataFrame, as_of: date) -> DataFrame:
    """Compute per-product reorder quantities to cover 30 days of a daily forecast's expected and upper-bound demand."""
    demand = forecast.groupBy("product_code").agg(*_forecast_horizon_totals(as_of))
    return _with_reorder_suggestions(demand, inventory).select(
        "product_code",
        "current_stock_qty",
        "forecast_qty_30d",
        "forecast_qty_90d",
        "forecast_upper_30d",
        "suggested_reorder_qty",
        "safety_reorder_qty",
        "stock_alert",
    )


def _forecast_horizon_totals(as_of: date) -> list[Column]:
    filter_prefix = f"NOT is_actual AND datediff(ds, DATE '{as_of}') BETWEEN 0 AND"
    return [
        F.expr(
            f"CAST(coalesce(sum({column}) FILTER (WHERE {filter_prefix} {days}), 0) AS decimal(38,2)) AS {name}"
        )
        for name, (column, days) in HORIZONS.items()
    ]


def _with_reorder_suggestions(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    return with_current_stock(demand, inventory).withColumns(
        {
            "suggested_reorder_qty": F.expr(
                "bigint(greatest(ceil(forecast_qty_30d - current_stock_qty), 0))"
            ),
            "safety_reorder_qty": F.expr(
                "bigint(greatest(ceil(forecast_upper_30d - current_stock_qty), 0))"
            ),
            "stock_alert": first_match(ALERT_RULES),
        }
    )


def _error_totals() -> list[Column]:
    return [
        F.expr("count(ape_pct) AS scored_days"),
        F.expr("sum(ape_pct) AS error_sum"),
    ]


def _with_forecast_confidence(errors: DataFrame) -> DataFrame:
    return errors.withColumns(
        {
            "backtest_mape_pct": rounded_ratio("error_sum", "scored_days"),
            "forecast_trust": first_match(CONFIDENCE_RULES),
        }
    )
