"""Tests for model builds, data quality checks and the job CLI."""

import pytest

from tests.support import (
    NOON,
    assert_matches_arrow,
    batch,
    executed_scans,
    make_source_df,
    invoice,
    line,
    page,
    run_reference_sql,
    inject_publish_failure,
    values,
)
from tillworks import cli
from tillworks.defaults import AS_OF
from tillworks.models.registry import MODELS, select_models
from tillworks.plans.build import build_models, check_warehouse, publish_reports
from tillworks.quality import checks
from tillworks.schemas import INPUT_TABLES
from tillworks.warehouse import Warehouse


def run(warehouse, *args):
    return cli.main(
        [*args, "--source", warehouse.source_dir, "--warehouse", warehouse.root],
        warehouse.spark,
    )


def test_models_are_registered_in_dependency_order():
    available = set(INPUT_TABLES)
    for model in MODELS.values():
        assert available >= set(model.sources)
        available.add(model.name)


def test_selects_models_by_name_or_layer():
    selected = select_models(select=["rfm", "intermediate"], exclude=["demand_history"])
    assert [model.name for model in selected] == [
        "customer_metrics",
        "product_seasonality",
        "rfm",
    ]
    with pytest.raises(ValueError, match="rmf"):
        select_models(exclude=["rmf"])


def test_publishes_staging_as_views_and_other_models_as_tables(spark, warehouse_of):
    warehouse = warehouse_of(raw_orders=[line("A")])
    build_models(warehouse, AS_OF, select=["staging", "sales_daily"])
    assert warehouse.files.names(warehouse.root) == ["sales_daily"]
    assert (
        spark.sql(
            "SELECT * FROM stg_orders JOIN sales_daily ON order_date_day = date"
        ).count()
        == 1
    )


def test_build_scans_orders_four_times(spark, warehouse_of):
    warehouse = warehouse_of(raw_orders=[line(f"L{age}", age) for age in range(40)])
    with executed_scans(spark) as scans:
        build_models(warehouse, AS_OF)
    assert sum("raw_orders" in scan.location for scan in scans) == 4


def test_stop_at_failed_checks_skips_downstream_models(warehouse_of):
    warehouse = warehouse_of(
        raw_orders=[line("A")], raw_products=[{"product_code": "UNPRICED"}]
    )
    selected = ["staging", "sales_daily", "inventory_health"]
    build = build_models(warehouse, AS_OF, select=selected, stop_at_failed_checks=True)
    assert build.skipped == ["inventory_health"]
    assert warehouse.files.names(warehouse.root) == ["sales_daily"]


def test_published_models_and_reports_match_reference_sql(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, odd_dir, str(tmp_path))
    for name, df in build_models(warehouse, AS_OF).published.items():
        assert_matches_arrow(df, run_reference_sql(odd_dir, name))
    for name, df in publish_reports(warehouse, AS_OF).items():
        assert_matches_arrow(df, run_reference_sql(odd_dir, f"report_{name}"))


def test_each_check_type_counts_failures(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("a", 7),
        ("b", 7),
        ("b", 8),
        (None, 1),
        (None, 1),
        ("c", None),
    ]
    tables = {
        "child": spark.createDataFrame(rows, "code string, n int"),
        "parent": spark.sql("SELECT 'a' AS code"),
    }
    rules = [
        *checks.not_null("child", "code"),
        checks.in_range("child", "n", "n < 8"),
        checks.accepted_values("child", "n", [1]),
        checks.unique("child", "code", "n"),
        checks.refers_to("child", "code", "parent"),
    ]
    results_df = checks.run_checks(spark, rules, tables.get, AS_OF)
    assert values(results_df, "kind", "checked_rows", "bad_rows", "failures") == [
        ("accepted_values", 9, 3, 2),
        ("not_null", 9, 2, 2),
        ("range", 9, 1, 1),
        ("relationships", 7, 3, 3),
        ("unique", 9, 2, 1),
    ]


@pytest.mark.parametrize(("day", "passed"), [(16, True), (15, False)])
def test_forecast_is_fresh_for_fourteen_days(spark, day, passed):
    finish_times = {"SUCCESS": NOON.replace(day=day), "FAILED": NOON}
    runs = [
        {"status": status, "run_finished_at": finished_at}
        for status, finished_at in finish_times.items()
    ]
    assert (
        checks.freshness(make_source_df(spark, "raw_forecast_runs", runs), AS_OF)
        .first()
        .passed
        is passed
    )


def test_rejects_checks_on_unknown_models(warehouse_of):
    with pytest.raises(ValueError, match="raw_order"):
        check_warehouse(warehouse_of(), AS_OF, ["raw_order"])


def test_exit_code_reflects_job_outcome(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        raw_orders=[line("A", qty_sold=None)],
        feed_pages=[page(1, "customers", {"code": "C"})],
    )
    assert run(warehouse, "check", "--models", "raw_products") == cli.SUCCEEDED
    assert run(warehouse, "check", "--models", "raw_orders") == cli.FAILED
    assert run(warehouse, "forecast") == cli.NO_HISTORY
    inject_publish_failure(monkeypatch, "raw_customers", error=OSError)
    assert (
        run(warehouse, "sync", "--full-refresh", "--entities", "customers", "products")
        == cli.FAILED
    )


def test_cli_commands_run_sequentially_on_same_warehouse(warehouse_of, capsys):
    lines = [line(f"L{age}", age) for age in range(1, 8)]
    warehouse = warehouse_of(
        feed_pages=[page(1, "invoices", invoice("A"))], order_batches=batch(1, *lines)
    )
    short_history_args = [
        "--as-of",
        str(AS_OF),
        "--min-sales-days",
        "3",
        "--min-history",
        "3",
        "--horizon",
        "2",
    ]
    for args in (
        ["first-load"],
        ["stream", "order-upsert"],
        ["load-batches"],
        ["load-files"],
        ["upkeep"],
        ["forecast", *short_history_args],
        ["advise", *short_history_args],
        ["holdout", *short_history_args],
        ["retire-runs", "--before", "2020-01-01"],
        ["build", "--select", "sales_daily"],
        ["monitor"],
        ["table", "order_file_reports", "--where", "NOT accepted"],
        ["report", "--only", "latest_day"],
    ):
        assert run(warehouse, *args) == cli.SUCCEEDED, args
    assert "|2026-06-30|     100.0000|           1|" in capsys.readouterr().out
    assert values(warehouse.stored("demand_forecast"), "forecast_qty_30d") == [2]
