"""Warehouse maintenance between loads: compact changed tables and remove superseded copies."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.merge import MergeResult
from tillworks.schemas import STORED_TABLES
from tillworks.session import concurrently
from tillworks.warehouse import DayPartitionedTable, Warehouse

log = logging.getLogger(__name__)

CHANGE_COUNT_COLUMNS = ("before", "added", "changed", "moved_in", "moved_out")


@dataclass(frozen=True)
class MaintenanceResult:
    """The day partitions compacted per table, and the superseded paths ``removed`` or ``left`` for their owner."""

    days: Mapping[str, list[str]]
    removed: list[str]
    left: list[str]


def run_maintenance(warehouse: Warehouse, all_days: bool = False) -> MaintenanceResult:
    """Compact every table that has change sets, without changing any rows. Don't run this alongside other jobs.

    For orders and inventory, only changed day partitions are rewritten. ``all_days`` also partitions data
    still read from the source directory, which is needed once for a new warehouse. Each new copy is validated
    and published before the old one is removed. Only directories written through this ``warehouse``
    instance are removed; those from earlier runs are just reported.
    """
    names = {
        *warehouse.files.names(warehouse.root),
        *(spec.name for spec in STORED_TABLES.values() if spec.day),
    }
    tables = [warehouse.table(name) for name in sorted(names)]
    with concurrently(warehouse.spark) as submit:
        futures = [
            (
                submit(t.compact, all_days)
                if isinstance(t, DayPartitionedTable)
                else submit(t.compact)
            )
            for t in tables
        ]
    days = {
        table.spec.name: future.result()
        for table, future in zip(tables, futures)
        if future.result()
    }
    removed = {
        path: warehouse.files.remove_own(path)
        for table in tables
        for path in table.superseded()
    }
    result = MaintenanceResult(
        days, [p for p in removed if removed[p]], [p for p in removed if not removed[p]]
    )
    day_counts = {name: len(table_days) for name, table_days in days.items()}
    log.info(
        "Days compacted: %s. Copies removed: %d, left: %d.",
        day_counts,
        len(result.removed),
        len(result.left),
    )
    return result


def count_daily_changes(
    orders_before: DataFrame, merge_result: MergeResult
) -> DataFrame:
    """Count each sale day's order lines before a merge, and those added, changed, moved in and moved out."""
    day_exprs = ("date(order_date) AS new_day", "date(previous.order_date) AS old_day")
    actions = merge_result.outcome.selectExpr("action", *day_exprs)
    updated = actions.filter("action = 'updated'")
    events = (
        orders_before.selectExpr("sale_day", "'before' AS event")
        .union(actions.filter("action = 'inserted'").selectExpr("new_day", "'added'"))
        .union(
            updated.selectExpr(
                "new_day", "IF(new_day <=> old_day, 'changed', 'moved_in')"
            )
        )
        .union(
            updated.filter("NOT new_day <=> old_day").selectExpr(
                "old_day", "'moved_out'"
            )
        )
    )
    return events.groupBy("sale_day").agg(
        *(
            F.expr(f"count_if(event = '{name}') AS rows_{name}")
            for name in CHANGE_COUNT_COLUMNS
        )
    )


def reconcile_daily_changes(daily_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Combine each day's change counts with its current row count and total quantity in the order table."""
    totals = orders.groupBy("sale_day").agg(
        F.expr("count(*) AS rows_after"), F.expr("sum(qty_sold) AS total_qty")
    )
    counts = (
        F.expr(f"coalesce(sum(rows_{name}), 0) AS rows_{name}")
        for name in (*CHANGE_COUNT_COLUMNS, "after")
    )
    total_qty = F.expr(
        "CAST(coalesce(sum(total_qty), 0) AS decimal(38,2)) AS total_qty"
    )
    return (
        daily_changes.unionByName(totals, allowMissingColumns=True)
        .groupBy("sale_day")
        .agg(*counts, total_qty)
    )
