"""Load flat batches of order lines into the order table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.filters import prefilter_by_keys
from tillworks.operators.merge import (
    ACTIONS,
    MergeResult,
    merge,
    row_actions,
    with_delivery_order,
)
from tillworks.operators.versions import max_rows_per_key
from tillworks.schemas import BATCH_ARRIVAL_ORDER, ORDER_BATCHES, RAW_ORDERS, TableSpec
from tillworks.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED_BATCHES = TableSpec(
    "loaded_order_batches",
    {"batch_id": "bigint", "batch_rows": "bigint"},
    key=("batch_id",),
)


def batch_deliveries(batches: DataFrame) -> DataFrame:
    """Add the ``delivery`` column, which orders batch rows by arrival."""
    return with_delivery_order(batches, ORDER_BATCHES.name, *BATCH_ARRIVAL_ORDER)


def load_order_batches(
    warehouse: Warehouse, batches: DataFrame | None = None
) -> MergeResult:
    """Upsert batches into the order table without validating them.

    Defaults to the landed batches that haven't been fully loaded, so an old batch doesn't overwrite
    later corrections. A batch is reprocessed if more of its rows have landed since it was loaded.
    """
    load_log = warehouse.table(LOADED_BATCHES)
    batch_sizes_df = None
    if batches is None:
        batches = warehouse.landed(ORDER_BATCHES)
        batch_sizes_df = batches.groupBy("batch_id").agg(
            F.countDistinct("row_no").alias("batch_rows")
        )
        if load_log.is_published:
            batch_sizes_df = batch_sizes_df.join(
                load_log.read(), list(LOADED_BATCHES.columns), "left_anti"
            )
            batches = prefilter_by_keys(batches, batch_sizes_df, ["batch_id"]).join(
                batch_sizes_df, "batch_id", "left_semi"
            )
    merge_result = merge(warehouse.table(RAW_ORDERS), batch_deliveries(batches))
    if batch_sizes_df is not None and any(merge_result.counts.values()):
        load_log.upsert(batch_sizes_df)
    log.info("Loaded order batches: %s", merge_result.counts)
    return merge_result


def batch_counts(orders_df: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the rows per batch that would be inserted, updated and skipped if applied sequentially."""
    target_df = prefilter_by_keys(orders_df, batches, RAW_ORDERS.key)
    max_per_key = max_rows_per_key(batches, RAW_ORDERS.key)
    actions_df = row_actions(
        target_df,
        batch_deliveries(batches.distinct()),
        RAW_ORDERS,
        max_per_key,
        "batch_id",
    )
    return actions_df.groupBy("batch_id").agg(
        F.expr("count(*) AS batch_rows"),
        *(F.expr(f"count_if(action = '{action}') AS {action}") for action in ACTIONS),
    )
