"""Load the shops' order workbooks into the order table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.merge import MergeResult, merge, with_delivery_order
from tillworks.schemas import ORDER_FILES, RAW_ORDERS, TableSpec
from tillworks.session import concurrently, materialize
from tillworks.sources import workbooks
from tillworks.warehouse import KeyedTable, Warehouse

log = logging.getLogger(__name__)

FILE_REPORTS = TableSpec(
    "order_file_reports",
    {
        "file_name": "string",
        "sheet_name": "string",
        "found_columns": "string",
        "missing_columns": "string",
        "accepted": "boolean",
        "headers": "string",
        "data_rows": "bigint",
        "rejected_rows": "bigint",
    },
    key=("file_name",),
)
REJECTED_ROWS = TableSpec(
    "rejected_order_rows",
    {
        "file_name": "string",
        "row_no": "int",
        "order_id": "string",
        "reason": "string",
        "cells": "array<string>",
    },
    key=("file_name", "row_no"),
)
LOADED_FILES = TableSpec(
    "loaded_order_files",
    {"target": "string", "file_name": "string", "received_at": "timestamp_ntz"},
    key=("target", "file_name", "received_at"),
)

# If a file omits one of these columns, the order line keeps its existing value.
CARRY_FORWARD_COLUMNS = (
    "customer_id",
    "customer_phone",
    "product_name",
    "payment_method",
    "staff_id",
    "notes",
)


@dataclass(frozen=True)
class FileLoadResult:
    """The merge result of a workbook load, with file, row and order line counts."""

    merged: MergeResult
    counts: dict[str, int]


def load_order_files(
    warehouse: Warehouse,
    files: DataFrame | None = None,
    target: TableSpec = RAW_ORDERS,
    reload: bool = False,
) -> FileLoadResult:
    """Merge valid workbook rows into an order table. ``files`` defaults to the landed workbooks.

    Rejected files and rows don't fail the load; they are recorded in the file reports and the quarantine table.
    Files that were already loaded are skipped unless ``reload`` is set, so that an old workbook
    doesn't overwrite later corrections from the feeds.
    """
    loaded_files = KeyedTable(warehouse, LOADED_FILES)
    files = (warehouse.landed(ORDER_FILES) if files is None else files).withColumn(
        "target", F.lit(target.name)
    )
    if loaded_files.is_published and not reload:
        files = files.join(loaded_files.read(), list(LOADED_FILES.key), "left_anti")
    sheets = workbooks.select_order_sheets(files)
    rows = materialize(workbooks.parse_sheet_rows(sheets))
    with concurrently(warehouse.spark) as submit:
        submit(quarantine_rejects, warehouse, rows)
        totals_future = submit(
            lambda: _file_totals(report_files(warehouse, sheets, rows))
        )
        carry_forward_conditions = {
            name: F.col(f"stated_{name}").isNull() for name in CARRY_FORWARD_COLUMNS
        }
        merge_result = merge(
            warehouse.table(target),
            _latest_order_lines(rows),
            keep_stored=carry_forward_conditions,
        )
    loaded_files.upsert(files)
    counts = {**totals_future.result(), **merge_result.counts}
    log.info(
        "Loaded order files: %s. See the table %s for each file.",
        counts,
        FILE_REPORTS.name,
    )
    return FileLoadResult(merge_result, counts)


def report_files(warehouse: Warehouse, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Publish a report of each file's headers, missing required columns and rejected row count."""
    counts = rows.groupBy("file_name").agg(
        F.expr("count(*) AS data_rows"), F.expr("count(reason) AS rejected_rows")
    )
    headers_expr = "coalesce(array_join(header, ',', ''), '') AS headers"
    reports = (
        workbooks.build_header_report(sheets, headers_expr)
        .join(counts, "file_name", "left")
        .fillna(0)
    )
    return KeyedTable(warehouse, FILE_REPORTS).upsert(reports)


def quarantine_rejects(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Publish the rejected rows with their reasons and cells, so that the shops can correct them."""
    return KeyedTable(warehouse, REJECTED_ROWS).upsert(workbooks.rejected_rows(rows))


def _file_totals(reports: DataFrame) -> dict[str, int]:
    totals = reports.selectExpr(
        "count(*) AS files",
        "count_if(NOT accepted) AS refused_files",
        "coalesce(sum(rejected_rows), 0) AS rejected_rows",
    )
    return totals.first().asDict()


def _latest_order_lines(rows: DataFrame) -> DataFrame:
    """Return the latest valid row per order line, taking each carry-forward column from the latest file that has it."""
    carry_forward_aggs = (
        F.expr(
            f"max_by(struct({name}), turn) FILTER (WHERE {workbooks.has_column(name)}) AS stated_{name}"
        )
        for name in CARRY_FORWARD_COLUMNS
    )
    overwrite_columns = [
        name
        for name in RAW_ORDERS.content
        if name not in (*CARRY_FORWARD_COLUMNS, "order_id")
    ]
    lines = (
        workbooks.filter_valid_lines(rows)
        .withColumn("turn", F.struct("received_at", "file_name", "row_no"))
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct(*overwrite_columns, "received_at"), "turn").alias("last"),
            *carry_forward_aggs,
        )
        .selectExpr(
            "*", "last.*", *(f"stated_{name}.{name}" for name in CARRY_FORWARD_COLUMNS)
        )
    )
    return with_delivery_order(lines, ORDER_FILES.name, "received_at")
