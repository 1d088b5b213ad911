"""Tests for order workbook ingestion and the nightly job that runs it."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    Stop,
    assert_matches_arrow,
    batch,
    make_source_df,
    append_source_file,
    line,
    get_query_plan,
    run_reference_sql,
    inject_publish_failure,
    values,
    workbook,
)
from tillworks.defaults import AS_OF
from tillworks.plans import queries
from tillworks.plans.nightly import run_nightly
from tillworks.plans.order_batches import load_order_batches
from tillworks.plans.order_files import load_order_files
from tillworks.sources import workbooks
from tillworks.sources.csv_files import read_csv_files

HEADER = ["Mã đơn", " NGÀY BÁN ", "mã sp", "SL", "price"]


def row(order_id, *extra_cells, day="30/06/2026", qty="1"):
    return [order_id, day, "P1", qty, "100", *extra_cells]


def test_rejected_files_and_rows_are_reported_without_failing_load(warehouse_of):
    mixed_workbook = workbook(
        "mixed",
        HEADER,
        row("A"),
        row(""),
        row("B", day="31/06/2026"),
        row("C", qty="two"),
    )
    warehouse = warehouse_of(
        order_files=[mixed_workbook, workbook("short", HEADER[:3], row("D"))]
    )
    result = load_order_files(warehouse)
    assert result.counts == dict(
        files=2, refused_files=1, rejected_rows=4, inserted=1, updated=0, skipped=0
    )
    reports_df = warehouse.stored("order_file_reports")
    assert values(
        reports_df, "file_name", "missing_columns", "headers", "rejected_rows"
    ) == [
        ("mixed", "", ",".join(HEADER), 3),
        ("short", "qty_sold,selling_price", "Mã đơn, NGÀY BÁN ,mã sp", 1),
    ]
    quarantine_df = warehouse.stored("rejected_order_rows")
    assert ("bad_quantity", row("C", qty="two")) in values(
        quarantine_df, "reason", "cells"
    )


@pytest.mark.parametrize(
    "query", [queries.order_file_lines, queries.order_file_rejects]
)
def test_row_numbers_are_preserved_when_sheet_is_read_in_chunks(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(workbooks, "ROWS_PER_PART", 3)
    assert_matches_arrow(
        query(spark, odd_dir), run_reference_sql(odd_dir, query.__name__)
    )


def test_upsert_keeps_existing_value_when_file_lacks_column(warehouse_of):
    existing_lines = [
        line("A", notes="stored", staff_id="7"),
        line("B", notes="stored"),
    ]
    files = [
        workbook("later", HEADER, row("A", qty="3"), row("B"), hour=1),
        workbook("sooner", [*HEADER, "ghi chú"], row("A", "sent"), row("B", "")),
    ]
    warehouse = warehouse_of(raw_orders=existing_lines, order_files=files)
    for expected_updates in (2, 0):
        result = load_order_files(warehouse, reload=True)
        assert result.counts["updated"] == expected_updates
        assert values(
            result.merged.table.read(),
            "order_id",
            "qty_sold",
            "notes",
            "staff_id",
            "cost_price",
        ) == [
            ("A", 3, "sent", "7", 0),
            ("B", 1, None, None, 0),
        ]


@pytest.mark.parametrize(
    "stopped_at", ["raw_orders", "rejected_order_rows", "loaded_order_files"]
)
def test_file_is_marked_loaded_only_after_load_completes(
    warehouse_of, monkeypatch, stopped_at
):
    warehouse = warehouse_of(order_files=[workbook("one", HEADER, row("A"), row(""))])
    inject_publish_failure(monkeypatch, stopped_at)
    with pytest.raises(Stop):
        load_order_files(warehouse)
    assert [load_order_files(warehouse).counts["files"] for _ in range(2)] == [1, 0]
    assert (
        warehouse.stored("raw_orders").count()
        == warehouse.stored("rejected_order_rows").count()
        == 1
    )


def test_loaded_workbook_does_not_overwrite_later_correction(warehouse_of):
    corrections = batch(1, line("A", qty_sold=2))
    warehouse = warehouse_of(
        order_files=[workbook("one", HEADER, row("A"))], order_batches=corrections
    )
    for loader in (load_order_files, load_order_batches, load_order_files):
        loader(warehouse)
    assert values(warehouse.stored("raw_orders"), "qty_sold") == [2]


def test_header_audit_classifies_every_header(spark):
    files = [
        workbook("shop", ["SL", " Qty\xa0", None, " ", "prise"]),
        workbook("bare", []),
    ]
    audit_df = workbooks.audit_headers(
        workbooks.select_order_sheets(make_source_df(spark, "order_files", files))
    )
    assert values(audit_df, "position", "header", "matched_column", "status") == [
        (1, "SL", "qty_sold", "used"),
        (2, " Qty\xa0", "qty_sold", "repeated"),
        (3, None, None, "blank"),
        (4, " ", None, "blank"),
        (5, "prise", None, "unknown"),
    ]


def test_csv_files_load_like_landed_workbooks(spark, warehouse_of, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    rows = ['2026063000000001,01/06/2026,P1,2,50,"a,\n""b"""', "", ",,,,,"]
    rows.append('2026063000000002,30/06/2026,7,1.1,100,32" TV')
    (landing_dir / "till.csv").write_text(
        "\r\n".join([",".join([*HEADER, "notes"]), *rows, ""]), "utf-8-sig", newline=""
    )
    (landing_dir / "other.CSV").write_text(
        "price,qty,product_code,date,order_id\n5,1,P2,02/06/2026,X1"
    )
    # Synthetic invalid input: files that are not CSV.
    (landing_dir / "old.xls").write_bytes(b"not a workbook")
    (landing_dir / "broken.csv").write_bytes(b"\xff\xfe")
    warehouse = warehouse_of()
    files_df = read_csv_files(spark, str(landing_dir))
    assert "Python" not in get_query_plan(files_df)
    first_load, second_load = (load_order_files(warehouse, files_df) for _ in range(2))
    assert (
        first_load.counts["files"],
        first_load.counts["refused_files"],
        second_load.counts["files"],
    ) == (4, 2, 0)
    columns = (
        "order_id",
        "order_date",
        "product_code",
        "qty_sold",
        "selling_price",
        "notes",
    )
    assert values(first_load.merged.table.read(), *columns) == [
        ("2026063000000001", datetime(2026, 6, 1), "P1", 2, 50, 'a,\n"b"'),
        ("2026063000000002", datetime(2026, 6, 30), "7", Decimal("1.1"), 100, '32" TV'),
        ("X1", datetime(2026, 6, 2), "P2", 1, 5, None),
    ]
    assert values(warehouse.stored("rejected_order_rows"), "row_no") == [2, 3]


def test_nightly_job_does_not_reload_files_after_crash(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        raw_orders=[line("A", age=9)],
        order_files=[workbook("moved", HEADER, row("A"), row("B"))],
    )
    inject_publish_failure(monkeypatch, "sales_daily")
    with pytest.raises(Stop):
        run_nightly(warehouse, AS_OF)
    run = run_nightly(warehouse, AS_OF)
    assert values(run.build.published["sales_daily"], "date", "total_orders") == [
        (AS_OF, 2)
    ]
    assert run.checks.failed == ["range on stg_orders.gross_margin_pct: 2"]
    summaries_df = warehouse.stored("nightly_runs")
    assert values(summaries_df, "outcome", "inserted", "updated", "skipped") == [
        ("CHECKS_FAILED", 0, 0, 0),
        ("FAILED", 1, 1, 0),
    ]


def test_nightly_checks_run_against_newly_built_models(warehouse_of):
    warehouse = warehouse_of(raw_orders=[line("A")])
    assert run_nightly(warehouse, AS_OF).checks.passed
    append_source_file(
        warehouse.source_dir,
        "order_files",
        [workbook("uncoded", HEADER, ["B", "30/06/2026", "", "1", "100"])],
    )
    checks = run_nightly(warehouse, AS_OF).checks
    assert (
        checks.results.count() == 86
        and "not_null on product_performance.product_code: 1" in checks.failed
    )
