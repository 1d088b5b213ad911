from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.odd_shop import MALFORMED_BODIES
from tests.support import (
    NOON,
    make_source_df,
    invoice,
    item,
    line,
    page,
    order_slip,
    values,
)
from tillworks.sources import pages
from tillworks.sources.feeds import CUSTOMERS, FEEDS, INVOICES, PRODUCTS, SLIPS, STOCK
from tillworks.sources.stale_lines import find_stale_lines


@pytest.fixture
def rows_of(spark):
    def parse_records(feed, *records, branches=()):
        return feed.rows(
            make_source_df(spark, "feed_pages", [page(1, feed.entity, *records)]),
            branches,
        )

    return parse_records


def test_invoice_produces_one_line_per_item(rows_of):
    fridge = item(
        "TL",
        price=5_000_000,
        discount=500_000,
        costPrice=3_500_000.005,
        productName=" Tủ lạnh\xa0",
    )
    fan = {"productCode": "QU", "quantity": 2.5, "note": "gift"}
    sale = invoice(
        "A",
        fridge,
        fan,
        customerId=9,
        soldById=4,
        description="deliver",
        payments=[{"method": "Cash"}],
    )
    first, second = (
        rows_of(INVOICES, sale)
        .select(*INVOICES.target.content)
        .sort("order_id")
        .collect()
    )
    assert first == (
        *(
            "A_001",
            NOON,
            "9",
            None,
            "TL",
            "Tủ lạnh",
            1,
            5_000_000,
            Decimal("3500000.01"),
            500_000,
        ),
        *("cash", "retail", "4", "deliver", "pos"),
    )
    assert (second.order_id, second.qty_sold, second.selling_price, second.notes) == (
        "A_002",
        2.5,
        0,
        "gift",
    )


def test_lines_are_numbered_before_filtering(rows_of):
    sale = invoice("A", item(quantity=0), item(" "), None, *[item()] * 998)
    ids = values(rows_of(INVOICES, sale), "order_id")
    assert len(ids) == 998 and {"A_004", "A_999", "A_1000", "A_1001"} <= set(ids)


def test_skips_cancelled_empty_and_blank_code_documents(rows_of):
    skipped = [
        invoice("A", status=2),
        invoice("B", invoiceDetails=[]),
        invoice("C", invoiceDetails=None),
        invoice(" "),
    ]
    assert values(
        rows_of(INVOICES, *skipped, invoice("D", status=None)), "order_id"
    ) == ["D_001"]


def test_derives_channel_from_customer_type_then_total(rows_of):
    sales = [
        invoice("A", customerType=1, total=6e7),
        invoice("B", total=5e7),
        invoice("C", total=49_999_999.99),
    ]
    channels = values(rows_of(INVOICES, *sales), "order_id", "order_type")
    assert channels == [
        ("A_001", "wholesale"),
        ("B_001", "contractor"),
        ("C_001", "retail"),
    ]


def test_payment_method_uses_first_payment_only(rows_of):
    payment_lists = [
        [{"method": "Card"}, {"method": "Cash"}],
        [{"method": "cash"}],
        [{}, {"method": "Cash"}],
        [],
        None,
    ]
    sales = [
        invoice(f"A{n}", payments=payments) for n, payments in enumerate(payment_lists)
    ]
    assert (
        values(rows_of(INVOICES, *sales), "payment_method")
        == ["card"] + ["unknown"] * 4
    )


def test_order_slip_without_purchase_date_falls_back_to_created_date(rows_of):
    slips = [
        order_slip(f"S{n}", purchaseDate=value, createdDate="2026-06-01T07:00:00")
        for n, value in enumerate([None, "", " "])
    ]
    created_at = datetime(2026, 6, 1, 7)
    assert values(
        rows_of(SLIPS, *slips), "order_id", "order_date", "source_system"
    ) == [
        ("S0_001", created_at, "pos_order"),
        ("S1_001", created_at, "pos_order"),
        ("S2_001", None, "pos_order"),
    ]


def test_products_get_two_category_levels_and_default_prices(rows_of):
    products = [
        {
            "code": "A",
            "categoryName": "X > Y > Z",
            "basePrice": 5,
            "orderTemplate": 8,
            "unit": "mét",
        },
        {
            "code": "B",
            "categoryName": " > X",
            "basePrice": 5,
            "orderTemplate": 0,
            "isActive": None,
        },
        {"code": "C", "orderTemplate": 8, "isActive": False},
        {"name": "no code"},
    ]
    columns = (
        "product_code",
        "category_l1",
        "category_l2",
        "unit",
        "cost_price",
        "list_price",
        "is_active",
    )
    assert values(rows_of(PRODUCTS, *products), *columns) == [
        ("A", "X", "Y", "mét", 5, 8, True),
        ("B", "X", None, "cái", 5, 5, False),
        ("C", None, None, "cái", 0, None, False),
    ]


def test_customer_type_defaults_to_individual(rows_of):
    customers = [
        {"code": "A", "type": 1, "createdDate": "2025-01-02T03:04:05"},
        {"code": "B", "type": 7},
        {"id": 3},
    ]
    assert values(
        rows_of(CUSTOMERS, *customers),
        "customer_id",
        "customer_type",
        "first_order_date",
    ) == [
        ("A", "company", date(2025, 1, 2)),
        ("B", "individual", None),
    ]


def test_branch_filter_preserves_stock_entry_numbers(rows_of):
    entries = [{"branchId": 1, "onHand": 5}, {"branchId": 2, "onHand": -1}]
    records = [
        {"code": "A", "inventories": entries},
        {"inventories": entries},
        {"code": "B"},
    ]
    columns = (
        "product_code",
        "entry_no",
        "snapshot_date",
        "qty_on_hand",
        "qty_reserved",
        "warehouse_loc",
    )
    assert values(rows_of(STOCK, *records, branches=[2]), *columns) == [
        ("A", 2, NOON.date(), -1, 0, "main")
    ]


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_empty_feed_preserves_target_schema(rows_of, feed):
    df = rows_of(feed).select(*feed.target.content)
    assert df.isEmpty() and df.dtypes == [
        (name, feed.target.columns[name]) for name in feed.target.content
    ]


@pytest.mark.parametrize("parse", [pages.parse_pages, INVOICES.parse])
def test_quarantines_malformed_pages_without_emitting_records(spark, parse):
    valid_body = '{"total":1,"data":[{"code":"D1"}]}'
    bodies = [
        *MALFORMED_BODIES,
        valid_body + ',"pageSize":100',
        valid_body + ',{"seal":"1"}]}',
    ]
    raw_pages = [page(n, "invoices", body=body) for n, body in enumerate(bodies)]
    parsed_df = parse(
        make_source_df(spark, "feed_pages", raw_pages * 2 + [page(99, "invoices")])
    )
    assert values(pages.unreadable_pages(parsed_df), "page_id", "body") == list(
        enumerate(bodies)
    )
    assert pages.page_records(parsed_df).isEmpty()


def test_field_type_mismatch_does_not_drop_page(rows_of):
    mistyped_invoice = invoice(
        "A", item(price="free", discount=1e40), customerType={"id": 1}, payments="cash"
    )
    assert values(
        rows_of(INVOICES, mistyped_invoice, invoice("B")), "order_id", "selling_price"
    ) == [("A_001", 0), ("B_001", 100)]


def test_non_object_elements_count_as_records(spark, rows_of):
    pages_df = make_source_df(
        spark, "feed_pages", [page(1, "products", 7, {"code": "R"}, "text", [1], None)]
    )
    records_df = pages.page_records(pages.parse_pages(pages_df))
    assert values(records_df, "record_no", "code") == [
        (1, None),
        (2, "R"),
        (3, None),
        (4, None),
        (5, None),
    ]
    assert values(
        pages.audit_polls(pages_df), "unreadable_pages", "records", "complete"
    ) == [(0, 5, True)]
    assert values(
        rows_of(INVOICES, 7, invoice("A")), "record_no", "order_id", "qty_sold"
    ) == [(2, "A_001", 1)]


def test_finds_stale_lines_using_latest_document_version(spark):
    stored_lines = [
        line(order_id, source_system="pos")
        for order_id in ("A_001", "A_002", "B_001", "C_001", "UNSEEN_001")
    ]
    raw_pages = [
        page(
            1,
            "invoices",
            invoice("A", item(), item()),
            invoice("B"),
            invoice("C", status=2),
        ),
        page(2, "invoices", invoice("A"), invoice("B", status=2), invoice("C")),
    ]
    stale_df = find_stale_lines(
        make_source_df(spark, "raw_orders", stored_lines),
        make_source_df(spark, "feed_pages", raw_pages),
    )
    assert values(stale_df, "order_id", "reason", "revenue") == [
        ("A_002", "line_gone", 100),
        ("B_001", "cancelled", 100),
    ]
