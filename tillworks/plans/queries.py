"""Named batch jobs that return their published output.

Each takes a Spark session, a read-only source directory and an optional warehouse ``output_dir``.
If that is omitted, a new warehouse is created in the shared working directory. Extra ``options``
are passed to the underlying job: ``branches``, ``entities``, ``select``, ``models``, ``settings`` and so on.
"""

from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.defaults import (
    AS_OF,
    RUN_RETENTION_CUTOFF,
    LATE_PAGES_FROM,
    NEXT_POLL_START,
    POLL_START,
)
from tillworks.plans import (
    build,
    forecast,
    nightly,
    order_batches,
    order_files,
    poll,
    sync,
    upkeep,
)
from tillworks.schemas import (
    FEED_PAGES,
    LINE_COLUMNS,
    ORDER_BATCHES,
    ORDER_FILES,
    RAW_ORDERS,
)
from tillworks.session import materialize
from tillworks.sources import pages, workbooks
from tillworks.sources.tables import read_table
from tillworks.warehouse import Warehouse


def order_file_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the workbooks and publish a report on each; return their valid order lines."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    sheets = workbooks.select_order_sheets(warehouse.landed(ORDER_FILES))
    rows = materialize(
        workbooks.parse_sheet_rows(sheets).select(
            "file_name", "row_no", *LINE_COLUMNS, "reason"
        )
    )
    order_files.report_files(warehouse, sheets, rows)
    return workbooks.filter_valid_lines(rows).drop("reason")


def order_file_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each workbook's headers, missing required columns and rejected row count."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    sheets = workbooks.select_order_sheets(warehouse.landed(ORDER_FILES))
    return order_files.report_files(
        warehouse, sheets, workbooks.parse_sheet_rows(sheets)
    )


def order_file_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid workbook rows; return each with its rejection reason."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    rows = workbooks.parse_sheet_rows(
        workbooks.select_order_sheets(warehouse.landed(ORDER_FILES))
    )
    return order_files.quarantine_rejects(warehouse, rows).drop("cells")


def order_file_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the workbooks; return the full order table."""
    result = order_files.load_order_files(Warehouse(spark, source_dir, output_dir))
    return result.merged.table.read().select(*LINE_COLUMNS)


def upsert_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order batches; return the full order table with each line's merge action."""
    return order_batches.load_order_batches(
        Warehouse(spark, source_dir, output_dir)
    ).table_with_actions("ingested_at")


def upsert_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that each order batch would insert, update and skip, without loading it."""
    orders, batches = (
        read_table(spark, source_dir, spec) for spec in (RAW_ORDERS, ORDER_BATCHES)
    )
    return order_batches.batch_counts(orders, batches)


def feed_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unreadable feed pages; return one row per record in the remaining pages."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    parsed = materialize(pages.parse_pages(warehouse.landed(FEED_PAGES)))
    sync.quarantine_pages(warehouse, [parsed])
    return pages.page_records(parsed).selectExpr(
        "page_id",
        "record_no",
        *pages.POLL_KEY,
        "record.id AS record_id",
        "code",
        "modified_at",
    )


def order_feed_union(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and return the order table using only the landed invoices and slips."""
    return sync.load_all_documents(Warehouse(spark, source_dir, output_dir)).select(
        *LINE_COLUMNS
    )


def sync_state(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the watermark and latest sync outcome for each shop account and entity."""
    state = sync.rebuild_state(Warehouse(spark, source_dir, output_dir))
    return state.withColumns(
        {name: F.col(name).cast("int") for name in ("rows_fetched", "rows_upserted")}
    )


def invoice_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Sync the invoices; return the full order table with each line's merge action."""
    return _run_entity_sync(
        Warehouse(spark, source_dir, output_dir), "invoices", **options
    )


def order_slip_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Sync the order slips; return the full order table with each line's merge action."""
    return _run_entity_sync(
        Warehouse(spark, source_dir, output_dir), "orders", **options
    )


def product_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Sync the products; return the full catalogue with each row's merge action."""
    return _run_entity_sync(
        Warehouse(spark, source_dir, output_dir), "products", **options
    )


def customer_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Sync the customers; return the full customer table with each row's merge action."""
    return _run_entity_sync(
        Warehouse(spark, source_dir, output_dir), "customers", **options
    )


def inventory_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Sync the inventory; return all snapshots. A recounted row is reported as updated, even if unchanged."""
    snapshots = _run_entity_sync(
        Warehouse(spark, source_dir, output_dir), "inventory", **options
    )
    return snapshots.replace("skipped", "updated", "action")


def poll_cycle(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    started_at: datetime = POLL_START,
    **options: Any,
) -> DataFrame:
    """Run the 15-minute job; return its counts per entity."""
    run = poll.run_poll(Warehouse(spark, source_dir, output_dir), started_at, **options)
    return run.summary.drop("undated_records")


def second_poll_cycle(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    starts: tuple[datetime, datetime] = (POLL_START, NEXT_POLL_START),
    late_from: datetime = LATE_PAGES_FROM,
) -> DataFrame:
    """Poll twice, deferring pages fetched at or after ``late_from`` to the second poll; return both polls' counts."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    first = poll.run_poll(warehouse, starts[0], fetched_before=late_from)
    second = poll.run_poll(warehouse, starts[1])
    return first.summary.selectExpr("1 AS poll_no", "*").union(
        second.summary.selectExpr("2", "*")
    )


def warehouse_upkeep(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order batches and run warehouse maintenance; return a row count reconciliation per sale day."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    orders_before = warehouse.stored(RAW_ORDERS.name)
    daily_changes = materialize(
        upkeep.count_daily_changes(
            orders_before, order_batches.load_order_batches(warehouse)
        )
    )
    upkeep.run_maintenance(warehouse)
    return upkeep.reconcile_daily_changes(
        daily_changes, warehouse.stored(RAW_ORDERS.name)
    )


def full_refresh_sync(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    started_at: datetime = POLL_START,
    **options: Any,
) -> DataFrame:
    """Resync the last year of every entity; return a change summary per table."""
    run = sync.sync_entities(
        Warehouse(spark, source_dir, output_dir),
        started_at,
        full_refresh=True,
        **options,
    )
    return run.raise_if_any_failed().table_changes()


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Publish all eleven models; return each one's row count and control total."""
    return build.build_models(
        Warehouse(spark, source_dir, output_dir), as_of, **options
    ).control_totals()


def dq_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Run all data quality checks; publish and return their results."""
    checks = build.check_warehouse(
        Warehouse(spark, source_dir, output_dir), as_of, **options
    )
    return checks.results.select("kind", "model", "subject", "failures", "passed")


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Run the nightly job; return the published daily sales mart."""
    run = nightly.run_nightly(
        Warehouse(spark, source_dir, output_dir), as_of, **options
    )
    return run.build.published["sales_daily"]


def weekly_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Run the weekly job; return the daily predictions that it stored."""
    results = forecast.run_weekly_forecast(
        Warehouse(spark, source_dir, output_dir), as_of, **options
    ).results
    actual_qty = F.col("actual_qty").cast("decimal(38,2)")
    return results.drop("run_id", "model_type", "created_at").withColumn(
        "actual_qty", actual_qty
    )


def forecast_product_outcomes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Run the weekly job; return each product's forecast outcome, even if the run is rejected."""
    try:
        outcomes = forecast.run_weekly_forecast(
            Warehouse(spark, source_dir, output_dir), as_of, **options
        ).outcomes
    except forecast.ForecastRejectedError as error:
        outcomes = error.outcomes
    return outcomes.drop("run_id", "warning")


def weekly_reorder_advice(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Publish and return reorder recommendations based on a fresh forecast."""
    return forecast.publish_reorder_advice(
        Warehouse(spark, source_dir, output_dir), as_of, **options
    )


def forecast_holdout(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    **options: Any,
) -> DataFrame:
    """Evaluate the demand model on a holdout of the last 90 days and publish its accuracy; return the daily results."""
    daily_results, _ = forecast.publish_holdout(
        Warehouse(spark, source_dir, output_dir), as_of, **options
    )
    return daily_results


def forecast_run_cleanup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RUN_RETENTION_CUTOFF,
) -> DataFrame:
    """Retire forecast runs older than the retention cutoff; return the action taken for each run."""
    return forecast.retire_runs(Warehouse(spark, source_dir, output_dir), cutoff)


def _run_entity_sync(
    warehouse: Warehouse, entity: str, started_at: datetime = POLL_START, **options: Any
) -> DataFrame:
    run = sync.sync_entities(
        warehouse, started_at, [entity], **options
    ).raise_if_any_failed()
    return run.merges[entity].table_with_actions()
