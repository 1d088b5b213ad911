"""Tests for the demand model (holdout and synthetic series with known effects) and the forecast jobs."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    Stop,
    assert_matches_arrow,
    batch,
    days_ago,
    make_source_df,
    line,
    run_reference_sql,
    inject_publish_failure,
    values,
)
from tillworks.defaults import AS_OF
from tillworks.forecasting import demand_model, evaluation, queries, solvers
from tillworks.forecasting.design import ADDITIVE, COMPONENTS, MODES, ForecastSettings
from tillworks.forecasting.factors import fit_seasonal_factors
from tillworks.functions.calendar import holidays
from tillworks.models.demand import demand_history, product_days
from tillworks.models.staging import stg_orders
from tillworks.plans import forecast
from tillworks.plans import queries as jobs
from tillworks.plans.build import build_models
from tillworks.plans.order_batches import load_order_batches
from tillworks.schemas import TableSpec
from tillworks.warehouse import Table, Warehouse

DEFAULT_SETTINGS = ForecastSettings()
VALID_INTERVAL_RULE = "0 <= yhat_lower AND yhat_lower <= yhat AND yhat <= yhat_upper"
NEW_YEAR_DAYS = {
    day
    for holiday in holidays()
    if holiday.name == "tet_lunar_new_year"
    for day in holiday.window
}


def make_daily_lines(product_code, num_days, qty_fn=lambda day: 5):
    return [
        line(
            f"{product_code}_{age}",
            age,
            product_code=product_code,
            qty_sold=qty_fn(days_ago(age)),
        )
        for age in range(num_days)
    ]


def make_demand_history(spark, lines):
    return demand_history(
        product_days(stg_orders(make_source_df(spark, "raw_orders", lines))),
        AS_OF,
        min_sales_days=1,
    )


def make_training_series(spark, lines):
    return demand_model.build_training_series(
        make_demand_history(spark, lines), AS_OF, DEFAULT_SETTINGS
    )


def count_violations(df, rule):
    return df.where(f"NOT coalesce({rule}, false)").count()


def sales_by_day(source_dir):
    return {
        (row["product_code"], row["ds"]): row["qty"]
        for row in run_reference_sql(source_dir, "product_days").to_pylist()
    }


@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir"])
def test_weekly_run_covers_and_fits_all_trained_products(
    spark, request, tmp_path, shop
):
    warehouse = Warehouse(spark, request.getfixturevalue(shop), str(tmp_path))
    run = forecast.run_weekly_forecast(warehouse, AS_OF)
    products = run_reference_sql(
        warehouse.source_dir, "forecast_eligibility"
    ).to_pylist()
    trained = [product for product in products if product["outcome"] == "trained"]
    daily_sales = sales_by_day(warehouse.source_dir)
    keys = [
        (product["product_code"], days_ago(age))
        for product in trained
        for age in range(-90, product["training_days"])
    ]
    expected = sorted(
        (*key, daily_sales.get(key, 0) if key[1] <= AS_OF else None) for key in keys
    )
    assert values(run.results, "product_code", "ds", "actual_qty") == expected
    assert count_violations(run.results, VALID_INTERVAL_RULE) == 0
    succeeded = values(
        run.outcomes.where("outcome = 'succeeded'"), "product_code", "result_rows"
    )
    assert succeeded == sorted(
        (product["product_code"], product["training_days"] + 90) for product in trained
    )
    scores = (
        evaluation.score_runs(run.results)
        .select("sku_count", "result_rows", "avg_mape")
        .first()
        .asDict()
    )
    assert {name: run.header[name] for name in scores} == pytest.approx(scores)

    mean_qty = F.expr("avg(actual_qty) OVER (PARTITION BY product_code)")
    in_sample_df = run.results.where("is_actual").withColumn("naive_qty", mean_qty)
    accuracy = evaluation.compute_pooled_accuracy(in_sample_df).first()
    assert (
        accuracy.rmse < accuracy.naive_rmse
        and accuracy.forecast_over_actual == pytest.approx(1, abs=0.02)
    )
    assert 0.70 <= accuracy.interval_coverage <= 0.98

    advice_df = forecast.publish_reorder_advice(warehouse, AS_OF)
    assert_matches_arrow(
        advice_df,
        warehouse.stored("demand_forecast").select(advice_df.columns).toArrow(),
    )


@pytest.mark.parametrize(
    "job", [jobs.weekly_forecast, jobs.forecast_holdout, jobs.weekly_reorder_advice]
)
def test_forecasts_are_independent_of_partitioning(spark, sample_dir, job):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", 1)
    assert_matches_arrow(
        job(spark, sample_dir), job(single_partition_session, sample_dir).toArrow()
    )


def test_components_multiply_to_weekly_forecast(spark, odd_dir):
    components_df = queries.forecast_components(spark, odd_dir).withColumn(
        "explained", F.expr(" * ".join(COMPONENTS))
    )
    joined_df = jobs.weekly_forecast(spark, odd_dir).join(
        components_df.drop("yhat"), ["product_code", "ds"], "full"
    )
    assert count_violations(joined_df, "abs(yhat - explained) < 0.0051") == 0


def test_both_modes_beat_seasonal_naive_baseline_on_holdout(spark, sample_dir):
    scores = queries.forecast_mode_comparison(spark, sample_dir).collect()
    assert {score.mode for score in scores} == set(MODES)
    for score in scores:
        assert score.rmse < 0.8 * score.naive_rmse
        assert (
            0.8 < score.forecast_over_actual < 1.25
            and 0.65 <= score.interval_coverage <= 0.99
        )


def test_holdout_is_scored_against_actual_sales(spark, odd_dir, tmp_path):
    holdout_df, accuracy_df = forecast.publish_holdout(
        Warehouse(spark, odd_dir, str(tmp_path)), AS_OF
    )
    daily_sales = sales_by_day(odd_dir)
    last_week = {days_ago(age).weekday(): days_ago(age) for age in range(90, 97)}
    rows = holdout_df.collect()
    assert (
        len(rows)
        == accuracy_df.first().scored_days
        == 90 * len({row.product_code for row in rows})
        > 0
    )
    for code, day, actual, naive, *_ in rows:
        assert (actual, naive) == (
            daily_sales.get((code, day), 0),
            daily_sales.get((code, last_week[day.weekday()]), 0),
        )


def test_holdout_sales_do_not_leak_into_forecast(spark):
    def get_predictions(holdout_qty):
        lines = make_daily_lines(
            "A", 200, lambda day: holdout_qty if day > days_ago(90) else 1 + day.day % 3
        ) + make_daily_lines("LATE", 100)
        holdout_df = evaluation.holdout(
            stg_orders(make_source_df(spark, "raw_orders", lines)),
            AS_OF,
            DEFAULT_SETTINGS,
        )
        return values(holdout_df, "product_code", "ds", "yhat", "yhat_upper")

    assert get_predictions(1) == get_predictions(900)


def make_growing_demand(growth_days):
    """Build flat demand that doubles yearly over the last `growth_days`, with 1.5x Saturdays and 2x Lunar New Year."""

    def get_daily_qty(day):
        level = 100 * 2 ** (max(growth_days - (AS_OF - day).days, 0) / 365)
        return int(
            level
            * (1.5 if day.weekday() == 5 else 1)
            * (2 if day in NEW_YEAR_DAYS else 1)
        )

    return make_daily_lines("A", 731, get_daily_qty)


def test_decomposition_recovers_known_effects(spark):
    components = (
        demand_model.decompose_forecast(
            make_training_series(spark, make_growing_demand(336)),
            AS_OF,
            DEFAULT_SETTINGS,
        )
        .toPandas()
        .set_index("ds")
    )
    assert components.weekly[days_ago(3)] / components.weekly[
        days_ago(2)
    ] == pytest.approx(1.5, rel=0.02)
    assert components.holiday[days_ago(135)] == pytest.approx(2, rel=0.02)
    assert list(
        components.trend[[days_ago(700), days_ago(450), AS_OF]]
    ) == pytest.approx([106, 106, 200.6], rel=0.02)
    assert (
        components.slope_change.idxmax() == days_ago(336)
        and components.is_change_point.sum() == 10
    )
    assert np.allclose(components[list(COMPONENTS)].prod(axis=1), components.yhat)


def test_slope_change_between_change_points_is_split_across_trend_and_yearly(spark):
    components = (
        demand_model.decompose_forecast(
            make_training_series(spark, make_growing_demand(365)),
            AS_OF,
            DEFAULT_SETTINGS,
        )
        .toPandas()
        .set_index("ds")
    )
    combined = components.trend * components.yearly
    assert list(combined[[days_ago(700), days_ago(450), AS_OF]]) == pytest.approx(
        [106, 106, 212], rel=0.02
    )
    assert abs((components.slope_change.idxmax() - days_ago(365)).days) < 70


def test_additive_components_sum_to_forecast(spark):
    series_df = make_training_series(
        spark, make_daily_lines("A", 400, lambda day: 30 if day.weekday() == 5 else 10)
    )
    components = (
        demand_model.decompose_forecast(
            series_df, AS_OF, replace(DEFAULT_SETTINGS, mode=ADDITIVE)
        )
        .toPandas()
        .set_index("ds")
    )
    assert components.weekly[days_ago(3)] - components.weekly[
        days_ago(2)
    ] == pytest.approx(20, rel=0.01)
    assert np.allclose(components[list(COMPONENTS)].sum(axis=1), components.yhat)


def test_intervals_reach_nominal_coverage_on_stationary_demand(spark):
    rng = np.random.default_rng(5)
    lines = [
        order_line
        for code in "ABCDE"
        for order_line in make_daily_lines(code, 821, lambda day: rng.poisson(60))
    ]
    holdout_df = evaluation.holdout(
        stg_orders(make_source_df(spark, "raw_orders", lines)), AS_OF, DEFAULT_SETTINGS
    )
    assert evaluation.compute_pooled_accuracy(
        holdout_df
    ).first().interval_coverage == pytest.approx(0.8, abs=0.07)


@pytest.mark.parametrize("mode", MODES)
def test_extreme_series_produce_valid_forecasts(spark, mode):
    lines = [
        *make_daily_lines("FLAT", 60),
        *make_daily_lines(
            "SPIKE", 700, lambda day: "99999999.99" if day == days_ago(1) else "0.01"
        ),
        *make_daily_lines("HUGE", 100, lambda day: "99999999.99"),
        *make_daily_lines(
            "BOOM", 60, lambda day: int(1.3 ** (60 - (AS_OF - day).days))
        ),
        *make_daily_lines("SUNDAYS", 731, lambda day: 50 * (day.weekday() == 6)),
        line("GONE", 800, product_code="GONE"),
    ]
    forecast_df = demand_model.forecast(
        make_training_series(spark, lines), AS_OF, replace(DEFAULT_SETTINGS, mode=mode)
    )
    assert count_violations(forecast_df, VALID_INTERVAL_RULE) == 0
    max_yhat = dict(forecast_df.groupBy("product_code").agg(F.max("yhat")).collect())
    assert len(max_yhat) == 6 and (
        max_yhat["FLAT"],
        max_yhat["GONE"],
        round(max_yhat["SUNDAYS"]),
    ) == (5, 0, 50)


def test_fit_failure_does_not_affect_other_products(spark):
    series_df = make_training_series(
        spark, make_daily_lines("A", 60) + make_daily_lines("B", 60)
    )
    # Synthetic failure: stored quantities can never be infinite.
    corrupted_sales = F.expr(
        "transform(sales, it -> struct(it.at, IF(product_code = 'B', double('inf'), it.qty) AS qty))"
    )
    fits_df = demand_model.fit_products(
        series_df.withColumn("sales", corrupted_sales), AS_OF, DEFAULT_SETTINGS
    )
    assert set(
        values(demand_model.extract_predictions(fits_df), "product_code", "yhat")
    ) == {("A", 5)}
    outcomes = values(
        evaluation.summarize_product_fits(series_df, fits_df),
        "product_code",
        "outcome",
        "reason",
        "result_rows",
    )
    assert outcomes == [
        ("A", "succeeded", None, 150),
        ("B", "failed", "fit_not_finite", 0),
    ]


def test_non_converged_fits_are_reported(spark, monkeypatch):
    monkeypatch.setattr(solvers, "MAX_NEWTON_STEPS", 1)
    series_df = make_training_series(
        spark,
        make_daily_lines("FLAT", 60)
        + make_daily_lines("SUNDAYS", 90, lambda day: 50 * (day.weekday() == 6)),
    )
    fit_issues_df = demand_model.troubled_products(
        demand_model.fit_products(series_df, AS_OF, DEFAULT_SETTINGS)
    )
    assert fit_issues_df.collect() == [("SUNDAYS", "fit_not_settled", False)]


def test_large_daily_total_is_stored_exactly_and_clipped_forecast_is_flagged(
    warehouse_of,
):
    lines = [
        line(f"L{age}_{n}", age, qty_sold="99999999.99")
        for age in range(60)
        for n in range(101)
    ]
    run = forecast.run_weekly_forecast(warehouse_of(raw_orders=lines), AS_OF)
    assert set(values(run.results.where("is_actual"), "actual_qty")) == {
        Decimal("10099999998.99")
    }
    assert values(run.outcomes, "outcome", "warning") == [
        ("succeeded", "prediction_clipped")
    ]


def test_single_bulk_sale_does_not_inflate_safety_stock(warehouse_of):
    lines = make_daily_lines(
        "BULK", 700, lambda day: 5000 if day == days_ago(335) else 1
    ) + make_daily_lines("EVEN", 700, lambda day: 1)
    advice_df = forecast.publish_reorder_advice(warehouse_of(raw_orders=lines), AS_OF)
    assert (
        values(advice_df, "suggested_reorder_qty", "safety_reorder_qty")
        == [(30, 31)] * 2
    )


def test_interrupted_or_failed_rerun_keeps_last_successful_run_active(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(raw_orders=make_daily_lines("A", 60))
    run_id = forecast.run_weekly_forecast(warehouse, AS_OF).header["run_id"]

    def rerun(expected_error, batch_id, lines):
        load_order_batches(
            warehouse, make_source_df(spark, "order_batches", batch(batch_id, *lines))
        )
        with pytest.raises(expected_error):
            forecast.run_weekly_forecast(warehouse, AS_OF)
        mart_df = build_models(warehouse, AS_OF, select=["demand_forecast"]).published[
            "demand_forecast"
        ]
        assert values(mart_df, "product_code", "forecast_qty_30d") == [("A", 150)]
        return values(warehouse.stored("raw_forecast_runs"), "run_id", "status")

    inject_publish_failure(monkeypatch, "raw_forecast_results")
    assert rerun(Stop, 1, make_daily_lines("A", 60, lambda day: 9)) == [
        (run_id, "SUCCESS"),
        (f"{run_id}-rerun", "RUNNING"),
    ]
    assert rerun(
        forecast.TooFewForecasts,
        2,
        make_daily_lines("B", 40) + make_daily_lines("C", 40),
    )[1] == (f"{run_id}-rerun", "FAILED")
    outcomes_df = warehouse.stored("forecast_outcomes").where("run_id LIKE '%-rerun'")
    assert values(outcomes_df, "reason") == [None, "short_history", "short_history"]


@pytest.mark.parametrize("days", [[], [60, 59, 40]], ids=["empty", "refused"])
def test_every_product_has_an_outcome_even_if_run_is_rejected(
    spark, warehouse_of, days
):
    warehouse = warehouse_of(
        raw_orders=[
            order_line
            for length in days
            for order_line in make_daily_lines(f"P{length}", length)
        ]
    )
    expected = [
        (f"P{length}", "skipped", "short_history", 0, length, None)
        for length in (40, 59)
    ]
    expected.append(("P60", "succeeded", None, 150, 60, 0))
    assert (
        sorted(jobs.forecast_product_outcomes(spark, warehouse.source_dir).collect())
        == expected[: len(days)]
    )


def test_seasonal_factors_reproduce_marginal_totals(spark, sample_dir):
    first_day = days_ago(61)
    # first_day is the only day in its month and the only sale on its weekday: the slowest case to converge.
    edge_case_lines = make_daily_lines(
        "CORNER",
        62,
        lambda day: (
            900 if day == first_day else int(day.weekday() != first_day.weekday())
        ),
    )
    edge_case_df = fit_seasonal_factors(
        make_demand_history(
            spark, [*edge_case_lines, line("GONE", 800, product_code="GONE")]
        ),
        AS_OF,
        DEFAULT_SETTINGS,
    )
    assert set(
        values(
            edge_case_df.where("product_code = 'GONE'"),
            "month_factor",
            "weekday_factor",
        )
    ) == {(0, 1)}

    cells = (
        queries.seasonal_factor_fit(spark, sample_dir)
        .union(edge_case_df)
        .toPandas()
        .astype({"actual_qty": float})
    )
    cells["fitted_qty"] = cells.day_count * cells.fitted_daily_qty
    for dimension in ("month", "day_of_week"):
        totals = cells.groupby(["product_code", dimension])[
            ["fitted_qty", "actual_qty"]
        ].sum()
        assert list(totals.fitted_qty) == pytest.approx(
            list(totals.actual_qty), rel=0.001, abs=0.05
        )
    weekday_factors = cells.groupby(
        ["product_code", "day_of_week"]
    ).weekday_factor.first()
    assert np.allclose(weekday_factors.groupby("product_code").mean(), 1)


def test_seasonal_factors_are_fitted_on_training_window(spark, odd_dir):
    history = run_reference_sql(odd_dir, "demand_history").to_pandas()
    training = (
        history[history.ds >= days_ago(730)]
        .groupby("product_code")
        .filter(lambda group: len(group) >= 60)
    )
    cells = training.groupby(["product_code", "month", "day_of_week"]).qty_sold.agg(
        day_count="size", actual_qty="sum"
    )
    actual = values(
        queries.seasonal_factor_fit(spark, odd_dir), *cells.index.names, *cells.columns
    )
    assert actual == sorted(cells.reset_index().itertuples(index=False, name=None))


def test_rerun_overwrites_results_and_new_settings_create_new_run(warehouse_of):
    warehouse = warehouse_of(
        raw_orders=make_daily_lines("A", 60)
        + make_daily_lines("B", 70)
        + make_daily_lines("SHORT", 59)
    )
    for settings in (
        DEFAULT_SETTINGS,
        DEFAULT_SETTINGS,
        replace(DEFAULT_SETTINGS, horizon_days=7, products=("B",)),
    ):
        forecast.run_weekly_forecast(warehouse, AS_OF, settings)
    columns = (
        "status",
        "sku_count",
        "sku_skipped",
        "sku_failed",
        "result_rows",
        "avg_mape",
    )
    runs = values(warehouse.stored("raw_forecast_runs"), *columns)
    assert runs == [("SUCCESS", 1, 0, 0, 77, 0), ("SUCCESS", 2, 1, 0, 310, 0)]
    assert warehouse.stored("raw_forecast_results").count() == 387
    mart_df = warehouse.stored("demand_forecast")
    assert values(mart_df, "product_code", "forecast_qty_30d") == [("B", 35)]


@pytest.mark.parametrize(
    ("days", "error"),
    [([29], forecast.NoDemandHistory), ([60, 59, 59], forecast.TooFewForecasts)],
)
def test_insufficient_history_fails_run_without_publishing_mart(
    warehouse_of, days, error
):
    warehouse = warehouse_of(
        raw_orders=[
            order_line
            for n, length in enumerate(days)
            for order_line in make_daily_lines(f"P{n}", length)
        ]
    )
    with pytest.raises(error):
        forecast.run_weekly_forecast(warehouse, AS_OF)
    [run] = warehouse.stored("raw_forecast_runs").collect()
    assert run.status == "FAILED" and run.error_message.startswith(error.__name__)
    assert not Table(warehouse, TableSpec("demand_forecast")).is_published


def test_interrupted_cleanup_completes_on_retry(warehouse_of, monkeypatch):
    runs = [
        {"run_id": "old", "run_started_at": NOON - timedelta(1)},
        {"run_id": "new", "run_started_at": NOON},
    ]
    results = [
        {"run_id": run_id, "product_code": "A", "ds": AS_OF}
        for run_id in ("old", "new")
    ]
    warehouse = warehouse_of(raw_forecast_runs=runs, raw_forecast_results=results)
    inject_publish_failure(monkeypatch, "raw_forecast_results")
    with pytest.raises(Stop):
        forecast.retire_runs(warehouse, NOON)
    assert sorted(forecast.retire_runs(warehouse, NOON).collect()) == [
        ("new", "kept", 1, 1),
        ("old", "orphan", 1, 0),
    ]
    assert forecast.retire_runs(warehouse, NOON).collect() == [("new", "kept", 1, 1)]
    assert warehouse.files.names(f"{warehouse.root}/raw_forecast_results/data") == []


@pytest.mark.parametrize(
    "wrong", [{"mode": "cubic"}, {"horizon_days": 0}, {"interval_width": 1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        ForecastSettings(**wrong)
