"""Parse order workbooks sent by shops. Sheet selection and header mapping are resolved per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal, first_match, lookup_label
from tillworks.functions.numbers import parse_number
from tillworks.functions.text import strip
from tillworks.functions.times import parse_sheet_time
from tillworks.schemas import LINE_COLUMNS

# Keywords that identify the order sheet, and header aliases accepted alongside the canonical column names.
ORDER_SHEET_KEYWORDS = ("order", "sale", "đơn", "bán")
HEADER_ALIASES = {
    "order_id": ("mã đơn",),
    "order_date": ("ngày bán", "ngày", "date"),
    "customer_id": ("mã khách",),
    "customer_phone": ("sdt", "số điện thoại", "phone"),
    "product_code": ("mã sp", "mã hàng"),
    "product_name": ("tên sp", "tên hàng"),
    "qty_sold": ("số lượng", "sl", "qty", "quantity"),
    "selling_price": ("đơn giá", "giá bán", "price"),
    "cost_price": ("giá vốn", "cost"),
    "discount_amount": ("chiết khấu", "ck", "discount"),
    "payment_method": ("thanh toán", "payment"),
    "order_type": ("loại đơn", "loại"),
    "staff_id": ("nhân viên", "nv"),
    "notes": ("ghi chú",),
}
REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "product_code",
    "qty_sold",
    "selling_price",
)
WORKBOOK_SOURCE = "excel"
ROWS_PER_PART = 10_000

HEADER_STATUSES = (
    ("array_position(columns, matched_column) = position", "used"),
    ("matched_column IS NOT NULL", "repeated"),
    ("trimmed != ''", "unknown"),
)
REJECT_REASONS = (
    ("NOT accepted", "file_refused"),
    ("order_id IS NULL", "missing_order_id"),
    ("order_date IS NULL", "bad_date"),
    ("qty_sold <= 0", "bad_quantity"),
    ("selling_price <= 0", "bad_price"),
)


def select_order_sheets(files: DataFrame) -> DataFrame:
    """Return one row per file with its order sheet, header-to-column mapping and ``accepted`` flag."""
    sheet_name_pattern = "|".join(ORDER_SHEET_KEYWORDS)
    matching_sheets = F.filter(
        "sheets", lambda sheet: F.lower(sheet["sheet_name"]).rlike(sheet_name_pattern)
    )
    header_to_column = {
        header: name
        for name, aliases in HEADER_ALIASES.items()
        for header in (name, *aliases)
    }
    required_columns = typed_literal(sorted(REQUIRED_COLUMNS), "array<string>")
    mapped_columns = F.transform(
        "header", lambda header: lookup_label(F.lower(strip(header)), header_to_column)
    )
    return (
        files.withColumn(
            "sheet", F.coalesce(F.get(matching_sheets, 0), F.get("sheets", 0))
        )
        .selectExpr("file_name", "received_at", "inline_outer(array(sheet))")
        .withColumn("columns", F.coalesce(mapped_columns, F.array()))
        .withColumn("missing", F.array_except(required_columns, "columns"))
        .withColumn("accepted", F.expr("size(missing) = 0"))
    )


def build_header_report(sheets: DataFrame, *extra_exprs: str) -> DataFrame:
    """Report the matched columns and missing required columns per file, plus any ``extra_exprs``."""
    return sheets.selectExpr(
        "file_name",
        "sheet_name",
        "array_join(sort_array(array_distinct(columns)), ',') AS found_columns",
        "array_join(missing, ',') AS missing_columns",
        "accepted",
        *extra_exprs,
    )


def audit_headers(sheets: DataFrame) -> DataFrame:
    """Return each raw header with its matched column and status: used, repeated, blank or unknown."""
    headers = build_header_report(
        sheets, "columns", "posexplode(header) AS (place, header)"
    )
    return (
        headers.withColumns(
            {
                "position": F.expr("place + 1"),
                "matched_column": F.expr("columns[place]"),
            }
        )
        .withColumn("trimmed", strip("header"))
        .withColumn("status", first_match(HEADER_STATUSES, otherwise="blank"))
        .select(
            "file_name",
            "position",
            "sheet_name",
            "header",
            "matched_column",
            "status",
            "accepted",
            "missing_columns",
        )
    )


def parse_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Parse each data row into a typed order line, with its raw ``cells`` and rejection ``reason``, if any."""
    index_exprs = [
        f"int(array_position(columns, '{name}')) - 1 AS {name}"
        for name in HEADER_ALIASES
    ]
    cell_exprs = [
        f"nullif(get(cells, place.{name}), '') AS {name}" for name in HEADER_ALIASES
    ]
    file_columns = ("file_name", "received_at", "accepted")
    numeric_columns = {
        name: F.coalesce(parse_number(F.col(name), LINE_COLUMNS[name]), F.expr("0.0"))
        for name in ("qty_sold", "selling_price", "cost_price", "discount_amount")
    }
    # Each file is a single input row, so split large sheets into chunks that tasks can process in parallel.
    chunk_expr = f"struct(start, slice(cells, start + 1, {ROWS_PER_PART}))"
    chunks = sheets.filter("cells IS NOT NULL").selectExpr(
        *file_columns,
        f"struct({', '.join(index_exprs)}) AS place",
        f"inline(transform(sequence(0, size(cells), {ROWS_PER_PART}), start -> {chunk_expr})) AS (start, part)",
    )
    return (
        chunks.repartition("file_name", "start")
        .selectExpr(*file_columns, "place", "start", "posexplode(part) AS (pos, cells)")
        .selectExpr(
            *file_columns, "place", "cells", "start + pos + 1 AS row_no", *cell_exprs
        )
        .withColumns(
            {
                **numeric_columns,
                "order_date": parse_sheet_time(F.col("order_date")),
                "order_type": F.expr(
                    f"IF({has_column('order_type')}, order_type, 'retail')"
                ),
                "source_system": F.lit(WORKBOOK_SOURCE),
            }
        )
        .withColumn("reason", first_match(REJECT_REASONS))
    )


def has_column(name: str) -> str:
    """Return a SQL predicate that checks whether a ``parse_sheet_rows`` row came from a file with this column."""
    return f"place.{name} >= 0"


def filter_valid_lines(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return rows.filter("reason IS NULL")


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return rows.filter("reason IS NOT NULL")
