"""Evaluate forecast accuracy in-sample, on a holdout set, and against subsequent actual sales."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.forecasting.demand_model import (
    PREDICTION_COLUMNS,
    fit_products,
    extract_predictions,
    build_training_series,
    troubled_products,
)
from tillworks.forecasting.design import MODES, ForecastSettings
from tillworks.models.demand import MIN_SALES_DAYS, demand_history, product_days
from tillworks.models.replenishment import latest_run_id
from tillworks.models.staging import filter_recent
from tillworks.session import materialize

# MAPE over fewer days with sales is too unreliable to report.
MIN_SCORED_DAYS = 10


def score_runs(results: DataFrame) -> DataFrame:
    """Compute each run's row count, product counts and in-sample MAPE averaged over products."""
    product_scores = results.groupBy("run_id", "product_code").agg(
        F.expr("count(*) AS days"), _mape("IF(is_actual, actual_qty, NULL)")
    )
    return product_scores.groupBy("run_id").agg(
        F.expr("sum(days) AS result_rows"),
        F.expr("count(*) AS sku_count"),
        F.expr("count(mape) AS sku_scored"),
        F.expr("avg(mape) AS avg_mape"),
    )


def summarize_product_fits(series: DataFrame, fits: DataFrame) -> DataFrame:
    """Return each product's outcome (succeeded, skipped or failed), reason, row count, MAPE and any ``warning``."""
    fit_stats = fits.groupBy("product_code", "trouble").agg(
        F.expr("count(ds) AS days"), _mape("actual_qty")
    )
    return series.join(fit_stats, "product_code", "left").selectExpr(
        "product_code",
        "CASE WHEN NOT long_enough THEN 'skipped' WHEN days > 0 THEN 'succeeded' ELSE 'failed' END AS outcome",
        "CASE WHEN NOT long_enough THEN 'short_history' WHEN days = 0 THEN trouble END AS reason",
        "coalesce(days, 0) AS result_rows",
        "bigint(size(filter(sales, it -> it.qty > 0))) AS scored_days",
        "mape",
        "IF(days > 0, trouble, NULL) AS warning",
    )


def summarize_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return every run with its scores, flagging the one that the forecast mart uses."""
    return (
        runs.select("run_id", "status")
        .join(score_runs(results), "run_id", "left")
        .fillna(0, ["result_rows", "sku_count", "sku_scored"])
        .withColumn("is_latest", F.col("run_id").eqNullSafe(latest_run_id(runs)))
    )


def compute_realised_error(
    runs: DataFrame, results: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute out-of-sample error against actual sales through ``as_of``, per successful run and product."""
    predictions = results.filter(
        f"NOT is_actual AND yhat IS NOT NULL AND ds <= DATE '{as_of}'"
    )
    errors = (
        _with_sales(predictions, product_days(lines), "ds", "sold")
        .groupBy("run_id", "product_code")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("CAST(sum(yhat) AS decimal(38,2)) AS forecast_qty"),
            F.expr("sum(sold) AS sold_qty"),
            F.expr("double(sum(abs(yhat - sold))) / count(*) AS mean_abs_error"),
            _mape("sold"),
            F.expr(
                "count_if(sold BETWEEN yhat_lower AND yhat_upper) AS days_in_interval"
            ),
        )
    )
    return errors.join(runs.filter("status = 'SUCCESS'"), "run_id", "left_semi")


@dataclass(frozen=True)
class HoldoutSplit:
    """Training ``series`` up to ``cutoff``, and daily product ``sales`` from the last training week onward."""

    cutoff: date
    series: DataFrame
    sales: DataFrame

    def fit(self, settings: ForecastSettings) -> DataFrame:
        """Forecast the days after the cutoff using ``fit_products``."""
        return fit_products(self.series, self.cutoff, settings, with_past=False)

    def compare(self, fits: DataFrame) -> DataFrame:
        """Join predictions to actual sales and ``naive_qty``, a seasonal naive baseline repeating the last week."""
        same_weekday = F.expr(
            f"date_sub(DATE '{self.cutoff}', pmod(datediff(DATE '{self.cutoff}', ds), 7))"
        )
        predictions = (
            extract_predictions(fits)
            .drop("actual_qty")
            .withColumn("same_weekday", same_weekday)
        )
        joined_df = _with_sales(predictions, self.sales, "ds", "actual_qty")
        return _with_sales(joined_df, self.sales, "same_weekday", "naive_qty").select(
            "product_code", "ds", "actual_qty", "naive_qty", *PREDICTION_COLUMNS
        )


def split_off_horizon(
    lines: DataFrame,
    as_of: date,
    settings: ForecastSettings,
    min_sales_days: int = MIN_SALES_DAYS,
) -> HoldoutSplit:
    """Hold out the horizon that ends on ``as_of``, scanning the order lines once."""
    cutoff = as_of - timedelta(settings.horizon_days)
    sales = materialize(product_days(lines).drop("gross_profit", "margin_sum"))
    history = demand_history(
        sales.filter(F.col("ds") <= F.lit(cutoff)), cutoff, min_sales_days
    )
    return HoldoutSplit(
        cutoff,
        build_training_series(history, cutoff, settings),
        filter_recent(sales, cutoff, 6, "ds"),
    )


def holdout(lines: DataFrame, as_of: date, settings: ForecastSettings) -> DataFrame:
    """Backtest the horizon that ends on ``as_of``: train on earlier sales and join predictions to actuals."""
    split = split_off_horizon(lines, as_of, settings)
    return split.compare(split.fit(settings))


def compute_pooled_accuracy(holdout_df: DataFrame) -> DataFrame:
    """Return one row with the model and naive baseline RMSE, forecast bias and prediction interval coverage."""
    return holdout_df.selectExpr(
        "count(*) AS scored_days",
        "sqrt(avg(pow(double(yhat) - double(actual_qty), 2))) AS rmse",
        "sqrt(avg(pow(double(naive_qty) - double(actual_qty), 2))) AS naive_rmse",
        "try_divide(sum(double(yhat)), sum(double(actual_qty))) AS forecast_over_actual",
        "avg(int(actual_qty BETWEEN yhat_lower AND yhat_upper)) AS interval_coverage",
    )


def compare_modes(
    lines: DataFrame, as_of: date, settings: ForecastSettings
) -> DataFrame:
    """Compare the multiplicative and additive modes by holdout accuracy and number of products with fit issues."""
    split = split_off_horizon(lines, as_of, settings)
    split = replace(split, series=materialize(split.series))
    scores = []
    for mode in MODES:
        fits = materialize(split.fit(replace(settings, mode=mode)))
        issue_count = (
            troubled_products(fits)
            .select(F.count("*"))
            .scalar()
            .alias("troubled_products")
        )
        scores.append(
            compute_pooled_accuracy(split.compare(fits)).select(
                F.lit(mode).alias("mode"), "*", issue_count
            )
        )
    return reduce(DataFrame.union, scores)


def _with_sales(
    df: DataFrame, sales: DataFrame, date_col: str, qty_col: str
) -> DataFrame:
    actuals = sales.selectExpr(
        "product_code", f"ds AS {date_col}", f"qty_sold AS {qty_col}"
    )
    return df.join(actuals, ["product_code", date_col], "left").withColumn(
        qty_col, F.expr(f"coalesce({qty_col}, 0)")
    )


def _mape(actual_sql: str) -> Column:
    error_sql = f"IF({actual_sql} > 0, 100 * double(abs(yhat - {actual_sql})) / double({actual_sql}), NULL)"
    return F.expr(
        f"IF(count({error_sql}) >= {MIN_SCORED_DAYS}, avg({error_sql}), NULL) AS mape"
    )
