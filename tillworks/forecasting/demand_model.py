"""Fit the demand model to all products in parallel and predict their daily quantities.

The history is aggregated to one compact row per product and repartitioned evenly. Every fit costs
the same, so high-volume products do not cause skew.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.forecasting.design import COMPONENTS, ForecastSettings, build_design
from tillworks.forecasting.solvers import forecast_batches
from tillworks.models.demand import MIN_SALES_DAYS, product_days
from tillworks.models.staging import filter_recent
from tillworks.session import task_count

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def check_eligibility(
    lines: DataFrame,
    as_of: date,
    settings: ForecastSettings,
    min_sales_days: int = MIN_SALES_DAYS,
) -> DataFrame:
    """Check whether each sold product has enough sales days and history to be forecast."""
    span_sql = f"least(datediff(DATE '{as_of}', first_sale_date), {settings.train_window_days}) + 1"
    return (
        product_days(lines.filter("product_code IS NOT NULL"))
        .groupBy("product_code")
        .agg(
            F.expr("count(*) AS days_with_sales"),
            F.expr("min(ds) AS first_sale_date"),
            F.expr("max(ds) AS last_sale_date"),
        )
        .selectExpr(
            "*",
            f"bigint(IF(days_with_sales >= {min_sales_days}, greatest({span_sql}, 0), 0)) AS training_days",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN days_with_sales < {min_sales_days} THEN 'too_few_sales'
                     WHEN training_days < {settings.min_history_days} THEN 'short_history'
                     ELSE 'trained' END AS outcome""",
        )
    )


def build_training_series(
    history: DataFrame, as_of: date, settings: ForecastSettings
) -> DataFrame:
    """Build one row per selected product with its first day and training window ``sales``, by day index.

    The array has at most one entry per day of the window.
    """
    daily_df = filter_recent(history, as_of, settings.train_window_days, "ds").filter(
        f"(order_count > 0 AND ds < DATE '{as_of}') OR ds = DATE '{as_of}'"
    )
    if settings.products:
        daily_df = daily_df.filter(F.col("product_code").isin(*settings.products))
    indexed_df = daily_df.withColumn(
        "at", F.datediff("ds", F.lit(as_of)) + settings.train_window_days
    )
    series = indexed_df.groupBy("product_code").agg(
        F.expr("greatest(min(at - days_since_launch), 0) AS first_day"),
        F.expr("collect_list(struct(at, qty_sold AS qty)) AS sales"),
    )
    max_first_day = settings.train_window_days + 1 - settings.min_history_days
    return series.selectExpr(
        "product_code",
        "first_day",
        "CAST(sales AS array<struct<at: int, qty: double>>) AS sales",
        "sales.qty AS quantities",
        f"first_day <= {max_first_day} AS long_enough",
    )


def forecast(
    series: DataFrame, as_of: date, settings: ForecastSettings, with_past: bool = True
) -> DataFrame:
    """Return the predicted quantity and prediction interval per product and day, through the end of the horizon."""
    return extract_predictions(fit_products(series, as_of, settings, with_past))


def fit_products(
    series: DataFrame, as_of: date, settings: ForecastSettings, with_past: bool = True
) -> DataFrame:
    """Forecast each product, reporting fit issues in ``trouble``. A failed product has one row with a null ``ds``."""
    return _fit_and_predict(
        series, as_of, settings, PREDICTION_COLUMNS, with_past
    ).selectExpr(
        "product_code",
        "ds",
        *(
            f"CAST(bigint(rint({name} * 100)) * 0.01 AS decimal(12,2)) AS {name}"
            for name in PREDICTION_COLUMNS
        ),
        "is_actual",
        "IF(is_actual, coalesce(actual_qty, 0), NULL) AS actual_qty",
        "trouble",
    )


def extract_predictions(fits: DataFrame) -> DataFrame:
    """Extract the predictions from ``fit_products`` output, dropping failed products."""
    return fits.filter("ds IS NOT NULL").drop("trouble")


def troubled_products(fits: DataFrame) -> DataFrame:
    """Return the products with a fit issue (``trouble``) and whether the fit ``failed``."""
    return (
        fits.filter("trouble IS NOT NULL")
        .selectExpr("product_code", "trouble", "ds IS NULL AS failed")
        .distinct()
    )


def decompose_forecast(
    series: DataFrame, as_of: date, settings: ForecastSettings
) -> DataFrame:
    """Decompose each daily prediction into the trend and the weekly, monthly, yearly and holiday effects.

    The trend is in units per day. The effects multiply it, or are added to it in additive mode.
    ``slope_change`` is the change in annual growth rate starting on that day, if it is a changepoint.
    Changepoints are about two months apart; a sharp change between two leaks slightly into the yearly effect.
    ``trouble`` reports any fit issue, and a failed product has one row with a null ``ds``.
    """
    daily_df = _fit_and_predict(
        series, as_of, settings, ("yhat", *COMPONENTS, "slope_change"), with_past=True
    )
    return daily_df.drop("actual_qty").withColumn(
        "is_change_point", F.col("slope_change") != 0
    )


def _fit_and_predict(
    series: DataFrame,
    as_of: date,
    settings: ForecastSettings,
    columns: Sequence[str],
    with_past: bool,
) -> DataFrame:
    design = build_design(as_of, settings)
    fit_fn = partial(
        forecast_batches,
        design=design,
        columns=columns,
        from_day=0 if with_past else design.train_days,
    )
    # Rows are small but expensive to fit, so set the partition count explicitly rather than by data size.
    partitioned_df = series.filter("long_enough").repartition(
        task_count(series.sparkSession), "product_code"
    )
    columns_ddl = ", ".join(f"{name} double" for name in columns)
    schema = f"product_code string, ds date, {columns_ddl}, actual_qty decimal(38,2), trouble string"
    return partitioned_df.mapInArrow(fit_fn, schema).withColumn(
        "is_actual", F.col("ds") <= F.lit(as_of)
    )
