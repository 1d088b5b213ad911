"""Schema definitions for the warehouse tables and the landed input data."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types and upsert key.

    If ``day`` is set, it names the partition column, which holds the date of the ``dated_by`` column.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    day: str | None = None
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def content(self) -> list[str]:
        """The source column names, excluding ingestion metadata."""
        return [name for name in self.columns if name not in LOAD_COLUMNS]

    def typed(self, names: Iterable[str]) -> list[str]:
        """Return select expressions for the named columns, casting each to its declared type if it has one."""
        return [
            (
                f"CAST({name} AS {self.columns[name]}) AS {name}"
                if name in self.columns
                else name
            )
            for name in names
        ]

    def with_columns(self, **column_types: str) -> "TableSpec":
        """Return a copy of the spec with widened or added columns. Existing files remain readable."""
        return replace(self, columns={**self.columns, **column_types})


# Ingestion metadata set by the loader: when a key was first ingested, and which delivery supplied its current values.
LOAD_COLUMNS = {
    "ingested_at": "timestamp_ntz",
    "delivery": "struct<feed: string, at: timestamp_ntz, position: array<bigint>>",
}

LINE_COLUMNS = {
    "order_id": "string",
    "order_date": "timestamp_ntz",
    "customer_id": "string",
    "customer_phone": "string",
    "product_code": "string",
    "product_name": "string",
    "qty_sold": "decimal(10,2)",
    "selling_price": "decimal(15,2)",
    "cost_price": "decimal(15,2)",
    "discount_amount": "decimal(15,2)",
    "payment_method": "string",
    "order_type": "string",
    "staff_id": "string",
    "notes": "string",
    "source_system": "string",
}

RAW_ORDERS = TableSpec(
    "raw_orders",
    LINE_COLUMNS | LOAD_COLUMNS,
    key=("order_id",),
    day="sale_day",
    dated_by="order_date",
)

RAW_PRODUCTS = TableSpec(
    "raw_products",
    {
        "product_code": "string",
        "product_name": "string",
        "category_l1": "string",
        "category_l2": "string",
        "brand": "string",
        "unit": "string",
        "cost_price": "decimal(15,2)",
        "list_price": "decimal(15,2)",
        "supplier_code": "string",
        "is_active": "boolean",
        **LOAD_COLUMNS,
    },
    key=("product_code",),
)

RAW_CUSTOMERS = TableSpec(
    "raw_customers",
    {
        "customer_id": "string",
        "customer_name": "string",
        "phone": "string",
        "address": "string",
        "customer_type": "string",
        "first_order_date": "date",
        **LOAD_COLUMNS,
    },
    key=("customer_id",),
)

RAW_INVENTORY = TableSpec(
    "raw_inventory",
    {
        "snapshot_date": "date",
        "product_code": "string",
        "qty_on_hand": "decimal(10,2)",
        "qty_reserved": "decimal(10,2)",
        "warehouse_loc": "string",
        **LOAD_COLUMNS,
    },
    key=("snapshot_date", "product_code"),
    day="snapshot_date",
    dated_by="snapshot_date",
)

RAW_FORECAST_RUNS = TableSpec(
    "raw_forecast_runs",
    {
        "run_id": "string",
        "run_started_at": "timestamp_ntz",
        "run_finished_at": "timestamp_ntz",
        "horizon_days": "int",
        "train_window_days": "int",
        "status": "string",
        "error_message": "string",
        "sku_count": "bigint",
        "sku_skipped": "bigint",
        "sku_failed": "bigint",
        "result_rows": "bigint",
        "avg_mape": "double",
    },
    key=("run_id",),
)

RAW_FORECAST_RESULTS = TableSpec(
    "raw_forecast_results",
    {
        "run_id": "string",
        "product_code": "string",
        "ds": "date",
        "yhat": "decimal(12,2)",
        "yhat_lower": "decimal(12,2)",
        "yhat_upper": "decimal(12,2)",
        "is_actual": "boolean",
        "actual_qty": "decimal(12,2)",
        "model_type": "string",
        "created_at": "timestamp_ntz",
    },
)

SYNC_HISTORY = TableSpec(
    "sync_history",
    {
        "sync_id": "bigint",
        "source_system": "string",
        "entity_name": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "duration_ms": "int",
        "status": "string",
        "rows_fetched": "int",
        "rows_upserted": "int",
        "error_message": "string",
        "sync_window_from": "timestamp_ntz",
        "sync_window_to": "timestamp_ntz",
    },
    key=("source_system", "sync_id"),
)

ORDER_BATCHES = TableSpec(
    "order_batches",
    {
        "batch_id": "bigint",
        "row_no": "bigint",
        "received_at": "timestamp_ntz",
        **LINE_COLUMNS,
    },
)
BATCH_ARRIVAL_ORDER = ("received_at", "batch_id", "row_no")

FEED_PAGES = TableSpec(
    "feed_pages",
    {
        "page_id": "bigint",
        "source_system": "string",
        "entity_name": "string",
        "fetched_at": "timestamp_ntz",
        "page_offset": "int",
        "body": "string",
    },
)

ORDER_FILES = TableSpec(
    "order_files",
    {
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "sheets": "array<struct<sheet_name: string, header: array<string>, cells: array<array<string>>>>",
    },
)

INPUT_TABLES = {
    spec.name: spec
    for spec in (
        RAW_ORDERS,
        RAW_PRODUCTS,
        RAW_CUSTOMERS,
        RAW_INVENTORY,
        RAW_FORECAST_RUNS,
        RAW_FORECAST_RESULTS,
        SYNC_HISTORY,
        ORDER_BATCHES,
        FEED_PAGES,
        ORDER_FILES,
    )
}

# These two tables are stored with wider types than their input, so daily quantities and row counts don't overflow.
FORECAST_RESULTS = RAW_FORECAST_RESULTS.with_columns(actual_qty="decimal(20,2)")
SYNC_LOG = SYNC_HISTORY.with_columns(
    rows_fetched="bigint", rows_upserted="bigint", synced_here="boolean"
)

PRODUCT_OUTCOMES = TableSpec(
    "forecast_outcomes",
    {
        **dict.fromkeys(("run_id", "product_code", "outcome", "reason"), "string"),
        "result_rows": "bigint",
        "scored_days": "bigint",
        "mape": "double",
        "warning": "string",
    },
)
RUN_TABLES = (FORECAST_RESULTS, PRODUCT_OUTCOMES)
STORED_TABLES = INPUT_TABLES | {spec.name: spec for spec in (*RUN_TABLES, SYNC_LOG)}
