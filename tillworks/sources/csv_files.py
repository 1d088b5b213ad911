"""Read a directory of CSV exports as order workbooks, so that each file is loaded using its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's CSV source uses one header for all files and skips blank lines, which would shift the row
# numbers reported to shops. Instead, split records on line breaks outside quotes and parse each
# record with from_csv.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
RECORD_PATTERN = rf"(?!\z)({CELL_PATTERN}(?:,{CELL_PATTERN})*+)(?:\r\n|\n|\r|\z)"
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
BYTE_ORDER_MARK = "﻿"


def read_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recursively read a directory into one ``order_files`` row per file, keeping cell values as strings.

    ``received_at`` is the file's modification time. A file that isn't UTF-8 CSV, such as an ``.xls`` or
    ``.xlsx`` workbook, gets null ``sheets``, so the load reports it as rejected and continues.
    """
    is_csv = F.lower("path").endswith(".csv")
    text = F.when(
        is_csv,
        F.ltrim(
            F.try_validate_utf8(F.col("content").cast("string")), F.lit(BYTE_ORDER_MARK)
        ),
    )
    files = spark.read.load(source_dir, "binaryFile", recursiveFileLookup=True).select(
        F.col("path").alias("file_name"),
        F.convert_timezone(
            None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
        ).alias("received_at"),
        F.regexp_extract_all(text, F.lit(RECORD_PATTERN)).alias("records"),
    )
    (max_header_commas,) = files.select(
        F.max(F.regexp_count(F.get("records", 0), F.lit(",")))
    ).first()
    columns = [f"c{i}" for i in range((max_header_commas or 0) + 1)]
    parsed = F.transform(
        "records",
        lambda row: F.from_csv(row, " string, ".join(columns) + " string", CSV_OPTIONS),
    )
    rows = F.transform(
        parsed,
        lambda row: F.array(*(F.coalesce(row[name], F.lit("")) for name in columns)),
    )
    # Rows are padded to the widest header, so truncate each file's rows at its last non-empty header column.
    width_expr = (
        "array_max(transform(get(rows, 0), (it, place) -> IF(it = '', 0, place + 1)))"
    )
    cells_expr = "transform(slice(rows, 2, size(rows)), it -> slice(it, 1, width))"
    sheet_expr = f"struct(string(NULL) AS sheet_name, slice(rows[0], 1, width) AS header, {cells_expr} AS cells)"
    return (
        files.withColumn("rows", rows)
        .withColumn("width", F.expr(width_expr))
        .selectExpr(
            "file_name",
            "received_at",
            f"IF(size(rows) > 0, array({sheet_expr}), NULL) AS sheets",
        )
    )
