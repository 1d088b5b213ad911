"""Test helpers for building small input tables and comparing results. All data is synthetic."""

import io
import json
import re
import traceback
from collections import Counter, namedtuple
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count, takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillworks import statements
from tillworks.catalog import named_queries
from tillworks.defaults import AS_OF
from tillworks.files import HadoopFiles
from tillworks.schemas import INPUT_TABLES
from tillworks.session import session_builder, setting

NOON = datetime.combine(AS_OF, time(12))
STRING_LIST_TYPE = pa.list_(pa.string())
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 12, 15)
    },
    INPUT_TABLES["order_files"].columns["sheets"]: pa.list_(
        pa.struct(
            {
                "sheet_name": pa.string(),
                "header": STRING_LIST_TYPE,
                "cells": pa.list_(STRING_LIST_TYPE),
            }
        )
    ),
}


Scan = namedtuple("Scan", "location files")


class Stop(BaseException):
    """Simulates a killed process by bypassing the library's exception handlers and their cleanup."""


def start_spark(catalog_dir):
    session = (
        session_builder("tillworks-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(catalog_dir))
        # Use a time zone with daylight saving time, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def line(order_id, age=0, **changes):
    """Build a valid order line dated ``age`` days ago."""
    defaults = {
        "product_code": "P1",
        "qty_sold": 1,
        "selling_price": 100,
        "cost_price": 70,
        "customer_id": "C1",
    }
    return {
        "order_id": order_id,
        "order_date": NOON - timedelta(age),
        **defaults,
        **changes,
    }


def batch(batch_id, *lines, minute=None):
    received_at = NOON + timedelta(minutes=batch_id if minute is None else minute)
    return [
        {"batch_id": batch_id, "row_no": n, "received_at": received_at, **row}
        for n, row in enumerate(lines, 1)
    ]


def page(page_id, entity, *records, **changes):
    body = json.dumps({"total": len(records), "pageSize": 100, "data": records})
    fetched_at = NOON + timedelta(minutes=page_id)
    defaults = {
        "source_system": "shop",
        "entity_name": entity,
        "fetched_at": fetched_at,
        "page_offset": 0,
        "body": body,
    }
    return {"page_id": page_id, **defaults, **changes}


def item(product="P1", quantity=1, **changes):
    return {
        "productCode": product,
        "quantity": quantity,
        "price": 100,
        "costPrice": 70,
        **changes,
    }


def invoice(code, *items, **changes):
    timestamps = {"purchaseDate": NOON.isoformat(), "modifiedDate": NOON.isoformat()}
    return {
        "code": code,
        "status": 1,
        "branchId": 1,
        "invoiceDetails": items or [item()],
        **timestamps,
        **changes,
    }


def order_slip(code, *items, **changes):
    document = invoice(code, *items, **changes)
    return {"orderDetails": document.pop("invoiceDetails"), **document}


def workbook(name, header, *rows, hour=0):
    sheets = [{"sheet_name": "Orders", "header": header, "cells": rows}]
    return {
        "file_name": name,
        "received_at": NOON + timedelta(hours=hour),
        "sheets": sheets,
    }


def arrow_table(name, rows):
    """Build an Arrow table with a source table's schema from row dicts. Missing columns are null."""
    types = {
        column: ARROW_TYPES[dtype]
        for column, dtype in INPUT_TABLES[name].columns.items()
        if column != "delivery"
    }

    def coerce_value(row, column):
        value = row.get(column)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(types[column])
            else value
        )

    return pa.table(
        {column: [coerce_value(row, column) for row in rows] for column in types},
        pa.schema(types),
    )


def append_source_file(source_dir, name, rows):
    """Append a Parquet file to a source table."""
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    final_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table(name, rows), temp_path)
    temp_path.rename(final_path)


def write_source(source_dir, **tables):
    for name in INPUT_TABLES:
        append_source_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def make_source_df(spark, name, rows):
    table = arrow_table(name, rows)
    types = INPUT_TABLES[name].columns
    return spark.createDataFrame(
        table, ", ".join(f"{column} {types[column]}" for column in table.column_names)
    )


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(
        collected,
        key=lambda row: [
            (value is not None, value) for value in (row if len(columns) > 1 else [row])
        ],
    )


def duckdb_rows(source_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(source_dir, name):
    """Run the named reference SQL statement in DuckDB and return an Arrow table."""
    return duckdb_rows(source_dir, statements.build_sql(name))


def assert_matches_arrow(df, expected):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table, ignoring row order."""
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert not (
        actual_rows - expected_rows or expected_rows - actual_rows
    ), f"surplus {sorted(actual_rows - expected_rows, key=str)[:3]}, missing {sorted(expected_rows - actual_rows, key=str)[:3]}"


def compare_with_statements(cases, catalog_dir):
    """Compare each (source directory, query name) case with its reference SQL.

    Return a traceback per case, or None if it matches. Cases run concurrently because
    query planning dominates the runtime on tables this small.
    """
    spark = start_spark(catalog_dir)

    def compare_case(source_dir, name):
        try:
            return assert_matches_arrow(
                named_queries()[name](spark.newSession(), source_dir),
                run_reference_sql(source_dir, name),
            )
        except Exception:
            return traceback.format_exc()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(cases, pool.map(compare_case, *zip(*cases.values()))))


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the SQL execution record of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    executions = []

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        all_executions = store.executionsList()
        return (all_executions.apply(n) for n in reversed(range(all_executions.size())))

    last_id = next((execution.executionId() for execution in iter_executions()), -1)
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        yield executions
    executions += takewhile(
        lambda execution: execution.executionId() > last_id, iter_executions()
    )


@contextmanager
def executed_scans(spark):
    """Yield a list that is populated on exit with the location and file count of each Parquet scan that read files."""
    store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    with executed_plans(spark) as plans:
        yield scans
    for execution_id in (plan.executionId() for plan in plans):
        graph = store.planGraph(execution_id).makeDotFile(
            store.executionMetrics(execution_id)
        )
        matches = re.findall(
            r"number of files read: ([1-9]\d*).*?Location: (.*?), PartitionFilters",
            graph,
        )
        scans += (Scan(location, int(file_count)) for file_count, location in matches)


def measure_shuffle_bytes(spark, action):
    """Call ``action`` and return its result and the number of shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before


def inject_publish_failure(monkeypatch, table_name, after=0, error=Stop):
    """Raise ``error`` just before a table version is published, once ``after`` versions have succeeded."""
    attempts = count()
    original_create = HadoopFiles.create

    def create_or_raise(files, location, text):
        if f"/{table_name}/versions/" in location and next(attempts) == after:
            raise error(table_name)
        original_create(files, location, text)

    monkeypatch.setattr(HadoopFiles, "create", create_or_raise)


def _to_multiset(table):
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*columns)
    )
