"""Named queries on the demand models and the stored forecast runs. Each takes a session and a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF
from tillworks.forecasting import demand_model, evaluation
from tillworks.forecasting.design import ForecastSettings
from tillworks.forecasting.factors import fit_seasonal_factors
from tillworks.models.queries import demand_history, stg_orders
from tillworks.schemas import RAW_FORECAST_RESULTS, RAW_FORECAST_RUNS
from tillworks.sources.tables import read_table


def forecast_eligibility(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check whether each sold product has enough sales and history to be forecast."""
    return demand_model.check_eligibility(
        stg_orders(spark, source_dir), as_of, ForecastSettings()
    )


def seasonal_factor_fit(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each product's jointly fitted month and weekday factors."""
    return fit_seasonal_factors(
        demand_history(spark, source_dir, as_of), as_of, ForecastSettings()
    )


def forecast_components(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return the trend, changepoints, and seasonal and holiday effects per product and day."""
    series = demand_model.build_training_series(
        demand_history(spark, source_dir, as_of), as_of, settings
    )
    return demand_model.decompose_forecast(series, as_of, settings)


def forecast_mode_comparison(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the accuracy of the demand model's modes on a holdout set of the last 90 days."""
    return evaluation.compare_modes(
        stg_orders(spark, source_dir), as_of, ForecastSettings()
    )


def forecast_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product count, row count and average MAPE of each stored run."""
    return evaluation.summarize_runs(*_runs_and_results(spark, source_dir))


def forecast_realised_error(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the predictions of earlier runs with subsequent actual sales."""
    return evaluation.compute_realised_error(
        *_runs_and_results(spark, source_dir), stg_orders(spark, source_dir), as_of
    )


def _runs_and_results(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, RAW_FORECAST_RUNS), read_table(
        spark, source_dir, RAW_FORECAST_RESULTS
    )
