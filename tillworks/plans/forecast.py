"""Forecast jobs: the weekly run, reorder advice, holdout evaluation and run retention."""

import hashlib
import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.forecasting import evaluation
from tillworks.forecasting.demand_model import (
    fit_products,
    extract_predictions,
    build_training_series,
    troubled_products,
)
from tillworks.forecasting.design import ForecastSettings
from tillworks.functions.literals import create_literal_df
from tillworks.functions.times import time_literal, utc_now
from tillworks.models.demand import demand_history
from tillworks.models.replenishment import reorder_advice
from tillworks.plans.build import build_models, published_models
from tillworks.schemas import (
    FORECAST_RESULTS,
    PRODUCT_OUTCOMES,
    RAW_FORECAST_RUNS,
    TableSpec,
)
from tillworks.session import concurrently, materialize, scratch_copy
from tillworks.warehouse import RunPartitionedTable, Table, Warehouse

log = logging.getLogger(__name__)

REORDER_ADVICE = TableSpec("reorder_advice")
HOLDOUT = TableSpec("forecast_holdout")
HOLDOUT_ACCURACY = TableSpec("forecast_holdout_accuracy")


class ForecastRejectedError(RuntimeError):
    """A run completed but failed validation and must not be used. ``outcomes`` holds each product's outcome."""

    def __init__(self, message: str, outcomes: DataFrame):
        super().__init__(message)
        self.outcomes = outcomes


class NoDemandHistory(ForecastRejectedError):
    """There is no training data, so retrying won't help."""


class TooFewForecasts(ForecastRejectedError):
    """Fewer than half of the products with a demand history were forecast."""


@dataclass(frozen=True)
class ForecastRun:
    """The metadata, stored results and per-product outcomes of a successful run."""

    header: dict[str, Any]
    results: DataFrame
    outcomes: DataFrame


def run_weekly_forecast(
    warehouse: Warehouse,
    as_of: date,
    settings: ForecastSettings = ForecastSettings(),
    run_id: str | None = None,
) -> ForecastRun:
    """Rebuild the demand history, forecast every product, store the run and rebuild the forecast mart.

    The default run ID is derived from the date and settings, so a rerun overwrites the run's rows.
    A failed run is marked ``FAILED``, and the mart keeps using the last successful one. A rerun of a
    successful run is therefore recorded as ``<id>-rerun`` until it succeeds. Per-product outcomes are
    stored even if the run is rejected.
    """
    run_id = run_id or default_run_id(as_of, settings)
    runs = warehouse.table(RAW_FORECAST_RUNS)
    results = RunPartitionedTable(warehouse, FORECAST_RESULTS)
    is_rerun = (
        not runs.read()
        .filter((F.col("run_id") == run_id) & (F.col("status") == "SUCCESS"))
        .isEmpty()
    )
    attempt_id = f"{run_id}-rerun" if is_rerun else run_id
    metadata = {
        "run_id": attempt_id,
        "run_started_at": utc_now(),
        "horizon_days": settings.horizon_days,
        "train_window_days": settings.train_window_days,
    }

    def upsert_run(**fields: Any) -> DataFrame:
        metadata.update(fields)
        df = create_literal_df(warehouse.spark, [metadata], RAW_FORECAST_RUNS.ddl)
        runs.replace(
            runs.read()
            .filter(~F.col("run_id").isin(attempt_id, metadata["run_id"]))
            .union(df)
            .coalesce(1)
        )
        return df

    upsert_run(status="RUNNING")
    try:
        history_df = build_models(
            warehouse, as_of, select=["demand_history"]
        ).published["demand_history"]
        series_df = materialize(build_training_series(history_df, as_of, settings))
        with scratch_copy(
            fit_products(series_df, as_of, settings)
        ) as fits_df, concurrently(warehouse.spark) as submit:
            staged = submit(
                results.stage_run,
                run_id,
                _result_rows(fits_df, settings, metadata["run_started_at"]),
            )
            outcomes_df = _store_outcomes(
                warehouse,
                attempt_id,
                evaluation.summarize_product_fits(series_df, fits_df),
            )
            metadata |= _count_outcomes(outcomes_df)
        rejection_error = _get_rejection_error(metadata, outcomes_df)
        if not (rejection_error and is_rerun):
            results.publish_runs({run_id: staged.result()})
        if rejection_error:
            raise rejection_error
        if is_rerun:
            outcomes_df = _store_outcomes(warehouse, run_id, outcomes_df, attempt_id)
    except Exception as error:
        upsert_run(
            status="FAILED",
            run_finished_at=utc_now(),
            error_message=f"{type(error).__name__}: {error}",
        )
        raise
    run_df = upsert_run(run_id=run_id, status="SUCCESS", run_finished_at=utc_now())
    log.info("Forecast run stored: %s", metadata)
    inputs = {
        RAW_FORECAST_RUNS.name: run_df,
        FORECAST_RESULTS.name: results.read_staged(staged.result()),
    }
    build_models(warehouse, as_of, select=["demand_forecast"], inputs=inputs)
    return ForecastRun(metadata, inputs[FORECAST_RESULTS.name], outcomes_df)


def default_run_id(as_of: date, settings: ForecastSettings) -> str:
    """Return a deterministic run ID for the given date and settings."""
    return (
        f"fc-{as_of:%Y%m%d}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:6]}"
    )


def publish_reorder_advice(
    warehouse: Warehouse, as_of: date, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Publish reorder advice from a new forecast and the latest inventory, without storing a run.

    Products with model fitting issues are listed in ``reorder_advice_troubles``.
    """
    history_df = published_models(warehouse, as_of).apply(
        demand_history, ["product_days"]
    )
    fits_df = fit_products(
        build_training_series(history_df, as_of, settings),
        as_of,
        settings,
        with_past=False,
    )
    forecast_df = extract_predictions(
        _publish_fit_issues(warehouse, REORDER_ADVICE, fits_df)
    )
    advice_df = reorder_advice(forecast_df, warehouse.stored("raw_inventory"), as_of)
    return Table(warehouse, REORDER_ADVICE).replace(advice_df, as_of=str(as_of))


def publish_holdout(
    warehouse: Warehouse, as_of: date, settings: ForecastSettings = ForecastSettings()
) -> tuple[DataFrame, DataFrame]:
    """Backtest on the last horizon before ``as_of`` and publish daily results, accuracy and any fit issues."""
    reader = published_models(warehouse, as_of)
    split = reader.apply(
        partial(evaluation.split_off_horizon, settings=settings), ["stg_orders"]
    )
    holdout_df = split.compare(
        _publish_fit_issues(warehouse, HOLDOUT, split.fit(settings))
    )
    df = Table(warehouse, HOLDOUT).replace(holdout_df, as_of=str(as_of))
    return df, Table(warehouse, HOLDOUT_ACCURACY).replace(
        evaluation.compute_pooled_accuracy(df), as_of=str(as_of)
    )


def retire_runs(warehouse: Warehouse, started_before: datetime) -> DataFrame:
    """Delete runs that started before the cutoff and any orphaned results, without rewriting retained results.

    Run records are deleted first. If the job stops there, its next run cleans up the orphaned results.
    Returns each run ID's action (kept, expired or orphan) and its row counts before and after.
    """
    runs = warehouse.table(RAW_FORECAST_RUNS)
    results = RunPartitionedTable(warehouse, FORECAST_RESULTS)
    is_retained = F.col("run_started_at") >= time_literal(started_before)
    runs_df = runs.read().select(
        "run_id", F.when(is_retained, "kept").otherwise("expired").alias("action")
    )
    actions_df = materialize(
        runs_df.join(_rows_per_run(results, "rows_before"), "run_id", "full").fillna(
            "orphan"
        )
    )
    # Safe to collect: there is only one ID per weekly run.
    if runs_to_delete := dict.fromkeys(
        row.run_id for row in actions_df.filter("action != 'kept'").collect()
    ):
        runs.replace(runs.read().filter(is_retained))
        for table in (RunPartitionedTable(warehouse, PRODUCT_OUTCOMES), results):
            table.publish_runs(runs_to_delete)
    return actions_df.join(
        _rows_per_run(results, "rows_after"), "run_id", "left"
    ).fillna(0)


def _rows_per_run(table: Table, count_col: str) -> DataFrame:
    return table.read().groupBy("run_id").agg(F.count("*").alias(count_col))


def _result_rows(
    fits_df: DataFrame, settings: ForecastSettings, created_at: datetime
) -> DataFrame:
    audit_cols = {
        "model_type": F.lit(f"ridge_{settings.mode}"),
        "created_at": time_literal(created_at),
    }
    return extract_predictions(fits_df).withColumns(audit_cols)


def _store_outcomes(
    warehouse: Warehouse, run_id: str, outcomes_df: DataFrame, *replaced_run_ids: str
) -> DataFrame:
    table = RunPartitionedTable(warehouse, PRODUCT_OUTCOMES)
    folder = table.stage_run(run_id, outcomes_df)
    table.publish_runs(dict.fromkeys(replaced_run_ids) | {run_id: folder})
    return table.read_staged(folder)


def _count_outcomes(outcomes_df: DataFrame) -> dict[str, Any]:
    counts_df = outcomes_df.selectExpr(
        "count_if(outcome = 'succeeded') AS sku_count",
        "count_if(outcome = 'skipped') AS sku_skipped",
        "count_if(outcome = 'failed') AS sku_failed",
        "coalesce(sum(result_rows), 0) AS result_rows",
        "avg(mape) AS avg_mape",
    )
    return counts_df.first().asDict()


def _get_rejection_error(
    counts: dict[str, Any], outcomes: DataFrame
) -> ForecastRejectedError | None:
    num_products = counts["sku_count"] + counts["sku_skipped"] + counts["sku_failed"]
    if not num_products:
        return NoDemandHistory(
            "The demand history is empty: no chosen product has sold on enough days.",
            outcomes,
        )
    if 2 * counts["sku_count"] < num_products:
        return TooFewForecasts(
            f"Only {counts['sku_count']} of {num_products} products were forecast.",
            outcomes,
        )
    return None


def _publish_fit_issues(
    warehouse: Warehouse, result_spec: TableSpec, fits_df: DataFrame
) -> DataFrame:
    fits_df = materialize(fits_df)
    Table(warehouse, TableSpec(f"{result_spec.name}_troubles")).replace(
        troubled_products(fits_df)
    )
    return fits_df
