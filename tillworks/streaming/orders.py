"""Streaming jobs over incoming order lines.

A correction can arrive years later and move a line to another day or channel, which a watermarked
window aggregation cannot handle. These streams merge each micro-batch into a table of current lines,
then incrementally update their sales aggregates from the lines that the merge removed and added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.models import sales
from tillworks.models.staging import LINE_REVENUE, RETAIL, VALID_LINE, stg_orders
from tillworks.operators.merge import MergeResult, merge
from tillworks.plans.order_batches import batch_deliveries
from tillworks.schemas import (
    LINE_COLUMNS,
    LOAD_COLUMNS,
    ORDER_BATCHES,
    RAW_ORDERS,
    TableSpec,
)
from tillworks.streaming.runner import MicroBatch, Pace, start_stream
from tillworks.warehouse import KeyedTable, Table, Warehouse

WINDOW = "15 minutes"
WINDOW_INPUTS = (
    "order_id",
    "order_date",
    "order_type",
    "qty_sold",
    "selling_price",
    "discount_amount",
)
WINDOW_TOTALS = {
    "total_orders": "bigint",
    "total_qty": "decimal(38,2)",
    "total_revenue": "decimal(38,4)",
}

SALES_DAILY = TableSpec("sales_daily")
LIVE_LINES = TableSpec(
    "live_lines",
    {name: LINE_COLUMNS[name] for name in WINDOW_INPUTS} | LOAD_COLUMNS,
    key=RAW_ORDERS.key,
)
LIVE_SALES = TableSpec(
    "live_sales",
    {
        "window_start": "timestamp_ntz",
        "order_type": "string",
        "window_end": "timestamp_ntz",
        **WINDOW_TOTALS,
    },
    key=("window_start", "order_type"),
)


def start_order_upsert(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that upserts new, corrected and replayed lines into the order table."""
    return start_stream(
        warehouse,
        "order_upsert",
        ORDER_BATCHES,
        lambda batch: _merge_batch(warehouse, batch, RAW_ORDERS),
        pace,
    )


def start_sales_daily(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that updates both the order table and the daily sales mart."""

    def merge_and_refresh(batch: MicroBatch) -> None:
        refresh_sales_daily(warehouse, _merge_batch(warehouse, batch, RAW_ORDERS))

    return start_stream(
        warehouse, "sales_daily", ORDER_BATCHES, merge_and_refresh, pace
    )


def refresh_sales_daily(
    warehouse: Warehouse, merge_result: MergeResult | None = None
) -> DataFrame:
    """Refresh the daily sales mart from the order table and return it.

    The mart records the order table revision it was built from. If that revision is current, this is a
    no-op. If it is the base revision of ``merge_result``, only the affected days are recomputed.
    Otherwise the mart is fully rebuilt.
    """
    orders = merge_result.table if merge_result else warehouse.table(RAW_ORDERS)
    mart = Table(warehouse, SALES_DAILY)
    applied_revision = mart.version.notes.get("revision")
    if applied_revision == orders.version.revision:
        return mart.read()
    lines = stg_orders(orders.read())
    if merge_result and applied_revision == merge_result.base_revision:
        removed, added = merge_result.changes()
        # Collects at most one value per calendar day. Inlining them as literals enables partition pruning.
        (affected_dates,) = (
            removed.union(added)
            .selectExpr("collect_set(string(date(order_date)))")
            .first()
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in affected_dates) or "NULL"
        daily_sales = sales.aggregate_daily_channel_sales(
            lines.filter(f"order_date_day IN ({date_literals})")
        )
        daily_sales = daily_sales.union(
            mart.read()
            .filter(f"(date IN ({date_literals})) IS NOT TRUE")
            .select(daily_sales.columns)
        )
    else:
        daily_sales = sales.aggregate_daily_channel_sales(lines)
    return mart.replace(
        sales.with_growth(daily_sales), revision=orders.version.revision
    )


def start_live_sales(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Start a stream that aggregates sales per 15-minute window and channel, upserting the changed windows."""

    def update_windows(batch: MicroBatch) -> None:
        merge_result = _merge_batch(warehouse, batch, LIVE_LINES)
        sales_table = KeyedTable(warehouse, LIVE_SALES)
        revision = merge_result.table.version.revision
        applied_revision = sales_table.version.notes.get("revision")
        if applied_revision == revision:
            return
        if applied_revision == merge_result.base_revision:
            removed, added = merge_result.changes()
            deltas = _aggregate_window_totals(
                _compute_window_deltas(added, 1).union(
                    _compute_window_deltas(removed, -1)
                )
            )
            previous_totals = sales_table.read().join(
                deltas, list(LIVE_SALES.key), "left_semi"
            )
            sales_table.upsert(
                _aggregate_window_totals(deltas.unionByName(previous_totals)),
                revision=revision,
            )
        else:
            sales_table.replace(
                _aggregate_window_totals(
                    _compute_window_deltas(merge_result.table.read(), 1)
                ),
                revision=revision,
            )

    return start_stream(warehouse, "live_sales", ORDER_BATCHES, update_windows, pace)


def live_sales(warehouse: Warehouse) -> DataFrame:
    """Return the non-empty sales windows. The underlying table also retains windows emptied by corrections."""
    return KeyedTable(warehouse, LIVE_SALES).read().filter("total_orders > 0")


def _merge_batch(
    warehouse: Warehouse, batch: MicroBatch, target: TableSpec
) -> MergeResult:
    return merge(warehouse.table(target), batch_deliveries(batch.rows), batch.label)


def _compute_window_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return (
        lines.filter(VALID_LINE)
        .withColumn("window", F.window("order_date", WINDOW))
        .selectExpr(
            "window.start AS window_start",
            f"coalesce(order_type, '{RETAIL}') AS order_type",
            "window.end AS window_end",
            f"{sign} AS total_orders",
            f"{sign} * qty_sold AS total_qty",
            f"{sign} * ({LINE_REVENUE}) AS total_revenue",
        )
    )


def _aggregate_window_totals(partial_totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in WINDOW_TOTALS.items()
    )
    return partial_totals.groupBy("window_start", "order_type", "window_end").agg(
        *sum_exprs
    )
