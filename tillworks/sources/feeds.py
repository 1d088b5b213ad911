"""Record schemas and row transformations for the five point-of-sale (POS) API feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match, lookup_label
from tillworks.functions.text import clean, strip
from tillworks.functions.times import parse_feed_time
from tillworks.models.staging import DEFAULT_UNIT
from tillworks.operators.versions import latest_per_key
from tillworks.schemas import (
    RAW_CUSTOMERS,
    RAW_INVENTORY,
    RAW_ORDERS,
    RAW_PRODUCTS,
    TableSpec,
)
from tillworks.sources.pages import COMMON_FIELDS, page_records, parse_pages

# POS API codes, and defaults for values the API omits.
STATUS_CANCELLED = 2
CUSTOMER_TYPE_COMPANY = 1
PAYMENT_METHODS = ("Cash", "Card", "Transfer", "Voucher", "Debt")
CONTRACTOR_MIN_TOTAL = 50_000_000
DEFAULT_LOCATION = "main"
INVOICE_SOURCE, SLIP_SOURCE = "pos", "pos_order"
CHANNEL_RULES = (
    (f"record.customerType = {CUSTOMER_TYPE_COMPANY}", "wholesale"),
    (f"record.total >= {CONTRACTOR_MIN_TOTAL}", "contractor"),
)

# Row lineage. Order lines have their own source_system, so the shop's source_system is carried as account.
LINEAGE_COLUMNS = ("page_id", "record_no", "fetched_at", "account")

DETAIL_FIELDS = """productCode string, productName string, note string, quantity decimal(10,2),
    price decimal(15,2), discount decimal(15,2), costPrice decimal(15,2)"""
DOCUMENT_FIELDS = """branchId bigint, status bigint, purchaseDate string, total decimal(38,2),
    customerId bigint, customerCode string, customerPhone string, customerType bigint, soldById bigint,
    description string, payments array<struct<method string>>"""
# isActive is a variant to distinguish a missing flag (active) from an explicit null (inactive).
PRODUCT_FIELDS = """name string, categoryName string, tradeMarkName string, unit string,
    basePrice decimal(15,2), orderTemplate decimal(15,2), isActive variant"""
CUSTOMER_FIELDS = (
    "name string, contactNumber string, address string, type bigint, createdDate string"
)
STOCK_FIELDS = (
    "branchId bigint, branchName string, onHand decimal(10,2), reserved decimal(10,2)"
)


def invoice_lines(records: DataFrame) -> DataFrame:
    """Flatten non-cancelled invoices into one order line per sold item."""
    return _document_lines(
        records, "invoiceDetails", F.col("record.purchaseDate"), INVOICE_SOURCE
    )


def slip_lines(records: DataFrame) -> DataFrame:
    """Flatten unpaid order slips into order lines, using the creation date if the purchase date is missing."""
    sold_at = F.expr("coalesce(nullif(record.purchaseDate, ''), record.createdDate)")
    return _document_lines(records, "orderDetails", sold_at, SLIP_SOURCE)


def product_rows(records: DataFrame) -> DataFrame:
    """Map product records to catalogue rows, keeping the first two levels of the category path."""
    category_levels = F.array_remove(
        F.transform(F.split("record.categoryName", ">"), strip), ""
    )
    return _select_with_lineage(
        records.filter("code IS NOT NULL").withColumn("levels", category_levels),
        product_code=F.col("code"),
        product_name=clean("record.name"),
        category_l1=F.get("levels", 0),
        category_l2=F.get("levels", 1),
        brand=clean("record.tradeMarkName"),
        unit=F.coalesce(clean("record.unit"), F.lit(DEFAULT_UNIT)),
        cost_price=F.expr("coalesce(record.basePrice, 0.0)"),
        list_price=F.expr(
            "IF(record.basePrice IS NOT NULL AND record.orderTemplate != 0, record.orderTemplate, record.basePrice)"
        ),
        supplier_code=F.expr("string(NULL)"),
        is_active=F.expr(
            "record.isActive IS NULL OR try_cast(record.isActive AS boolean) <=> true"
        ),
    )


def customer_rows(records: DataFrame) -> DataFrame:
    """Map customer records to rows keyed by customer code."""
    return _select_with_lineage(
        records.filter("code IS NOT NULL"),
        customer_id=F.col("code"),
        customer_name=clean("record.name"),
        phone=clean("record.contactNumber"),
        address=clean("record.address"),
        customer_type=F.expr(
            f"IF(record.type = {CUSTOMER_TYPE_COMPANY}, 'company', 'individual')"
        ),
        first_order_date=parse_feed_time(strip("record.createdDate")).cast("date"),
    )


def stock_rows(entries: DataFrame) -> DataFrame:
    """Return one row per product and branch entry, using the poll date as the snapshot date."""
    return _select_with_lineage(
        entries.filter("code IS NOT NULL"),
        entry_no=F.expr("pos + 1"),
        snapshot_date=F.expr("date(fetched_at)"),
        product_code=F.col("code"),
        branch_id=F.col("record.branchId"),
        qty_on_hand=F.expr("coalesce(record.onHand, 0.0)"),
        qty_reserved=F.expr("coalesce(record.reserved, 0.0)"),
        warehouse_loc=F.coalesce(clean("record.branchName"), F.lit(DEFAULT_LOCATION)),
    )


def is_sold(detail: Column) -> Column:
    """Check whether a line item has a product code and a positive quantity."""
    return (strip(detail["productCode"]) != "") & (detail["quantity"] > 0)


def line_id(code_expr: str, line_no_expr: str) -> Column:
    """Build a line ID from the document code and the line number, zero-padded to at least three digits."""
    return F.expr(
        f"concat({code_expr}, '_', IF({line_no_expr} < 1000, lpad({line_no_expr}, 3, '0'), string({line_no_expr})))"
    )


def combine_documents(invoices: DataFrame, slips: DataFrame) -> DataFrame:
    """Union invoice and slip lines and deduplicate by key. Slips load after invoices, so they take precedence."""
    lines = invoices.withColumn("turn", F.lit(1)).unionByName(
        slips.withColumn("turn", F.lit(2))
    )
    return latest_per_key(
        lines, RAW_ORDERS.key, ["turn", "fetched_at", "page_id", "record_no"]
    ).drop("turn")


@dataclass(frozen=True)
class Feed:
    """A POS API entity and its mapping to a target table."""

    entity: str
    target: TableSpec
    fields: str
    to_rows: Callable[[DataFrame], DataFrame]
    position: tuple[str, ...] = ("page_id", "record_no")
    first_lookback_days: int = 30

    @property
    def is_snapshot(self) -> bool:
        """Whether each poll is a full snapshot (stock only) rather than incremental changes since a watermark."""
        return self.target is RAW_INVENTORY

    def parse(self, pages: DataFrame, are_distinct: bool = False) -> DataFrame:
        """Filter pages to this entity and parse them."""
        entity_pages = pages.filter(F.col("entity_name") == self.entity)
        return parse_pages(
            entity_pages, f"{COMMON_FIELDS}, {self.fields}", are_distinct
        )

    def records(
        self, parsed_pages: DataFrame, branches: Sequence[int] = ()
    ) -> DataFrame:
        """Explode parsed pages into records, or into branch entries for the stock feed.

        Documents and stock are filtered to ``branches`` if any are given.
        """
        records = page_records(parsed_pages)
        if self.is_snapshot:
            records = records.selectExpr(
                "* EXCEPT (record)", "posexplode(record.inventories) AS (pos, record)"
            )
        if branches and "branchId" in records.schema["record"].dataType.names:
            records = records.filter(F.col("record.branchId").isin(*branches))
        return records

    def rows(self, pages: DataFrame, branches: Sequence[int] = ()) -> DataFrame:
        """Transform landed pages into target table rows, keeping every delivered version."""
        return self.to_rows(self.records(self.parse(pages), branches))


INVOICES = Feed(
    "invoices",
    RAW_ORDERS,
    f"{DOCUMENT_FIELDS}, invoiceDetails array<struct<{DETAIL_FIELDS}>>",
    invoice_lines,
)
SLIPS = Feed(
    "orders",
    RAW_ORDERS,
    f"{DOCUMENT_FIELDS}, createdDate string, orderDetails array<struct<{DETAIL_FIELDS}>>",
    slip_lines,
)
PRODUCTS = Feed("products", RAW_PRODUCTS, PRODUCT_FIELDS, product_rows)
CUSTOMERS = Feed("customers", RAW_CUSTOMERS, CUSTOMER_FIELDS, customer_rows)
STOCK = Feed(
    "inventory",
    RAW_INVENTORY,
    f"inventories array<struct<{STOCK_FIELDS}>>",
    stock_rows,
    position=("page_id", "record_no", "entry_no"),
    first_lookback_days=1,
)

# Listed in load order.
FEEDS = {feed.entity: feed for feed in (INVOICES, SLIPS, PRODUCTS, CUSTOMERS, STOCK)}


def _document_lines(
    records: DataFrame, details_field: str, sold_at: Column, source_system: str
) -> DataFrame:
    payment_method = strip(F.expr("get(record.payments, 0).method"))
    documents = _select_with_lineage(
        records.filter(
            f"code IS NOT NULL AND NOT record.status <=> {STATUS_CANCELLED}"
        ),
        code=F.col("code"),
        order_date=parse_feed_time(strip(sold_at)),
        customer_id=F.coalesce(
            clean("record.customerCode"), F.expr("string(record.customerId)")
        ),
        customer_phone=clean("record.customerPhone"),
        payment_method=F.coalesce(
            lookup_label(
                payment_method, {name: name.lower() for name in PAYMENT_METHODS}
            ),
            F.lit("unknown"),
        ),
        order_type=first_match(CHANNEL_RULES, otherwise="retail"),
        staff_id=F.expr("string(record.soldById)"),
        description=clean("record.description"),
        details=F.col(f"record.{details_field}"),
    )
    items = documents.selectExpr("*", "posexplode(details) AS (pos, item)").filter(
        is_sold(F.col("item"))
    )
    lines = items.withColumns(
        {
            "order_id": line_id("code", "pos + 1"),
            "product_code": strip("item.productCode"),
            "product_name": clean("item.productName"),
            "qty_sold": F.col("item.quantity"),
            "selling_price": F.expr("coalesce(item.price, 0.0)"),
            "cost_price": F.expr("coalesce(item.costPrice, 0.0)"),
            "discount_amount": F.expr("coalesce(item.discount, 0.0)"),
            "notes": F.coalesce(clean("item.note"), "description"),
            "source_system": F.lit(source_system),
        }
    )
    return lines.select(*LINEAGE_COLUMNS, *RAW_ORDERS.content)


def _select_with_lineage(records: DataFrame, **columns: Column) -> DataFrame:
    return records.withColumns({"account": F.col("source_system"), **columns}).select(
        *LINEAGE_COLUMNS, *columns
    )
