"""Test reports and monitors against hand-computed results, covering windows, ties, nulls and sort order."""

from datetime import timedelta

import pytest

from tests.support import NOON, days_ago, make_source_df, line, page, values
from tillworks.defaults import AS_OF
from tillworks.functions.literals import create_literal_df
from tillworks.models.registry import Models
from tillworks.models.staging import stg_orders
from tillworks.reports import monitoring
from tillworks.reports.dashboards import report
from tillworks.sources.pages import audit_polls

MONEY, QUANTITY = "decimal(38,4)", "decimal(38,2)"


@pytest.fixture
def shown(spark):
    """Return a factory that builds a mart from row tuples and column types and returns a report runner for it."""

    def make_report_runner(rows, **column_types):
        ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        mart_df = create_literal_df(
            spark, [dict(zip(column_types, row)) for row in rows], ddl
        )
        models = Models(lambda _: mart_df, AS_OF)
        return lambda name, *columns: [
            tuple(row) for row in report(name, models).select(*columns or "*").collect()
        ]

    return make_report_runner


def attempt(
    sync_id,
    minutes_ago,
    status="SUCCESS",
    entity="invoices",
    account="shop",
    **overrides,
):
    started_at = NOON - timedelta(minutes=minutes_ago)
    base_fields = {
        "sync_id": sync_id,
        "source_system": account,
        "entity_name": entity,
        "status": status,
    }
    return {
        **base_fields,
        "started_at": started_at,
        "sync_window_to": started_at,
        **overrides,
    }


def test_sales_reports_include_window_start_and_future_dates(shown):
    sales = [
        (-1, "retail", 1),
        (-1, "online", 2),
        (30, "wholesale", 4),
        (31, "contractor", 8),
    ]
    sales += [(90, "retail", 8), (91, "retail", 32)]
    daily_sales = [
        (days_ago(age), channel, revenue, 10 * revenue)
        for age, channel, revenue in sales
    ]
    run_report = shown(
        daily_sales,
        date="date",
        order_type="string",
        total_revenue=MONEY,
        total_orders="bigint",
    )
    assert run_report("latest_day") == [(days_ago(-1), 3, 30)]
    assert run_report("revenue_trend") == [(days_ago(30), 4), (days_ago(-1), 3)]
    assert run_report("channel_split") == [("B2B sỉ/contractor", 6), ("B2C lẻ", 1)]
    assert run_report("top_days", "position", "date") == list(
        enumerate(map(days_ago, [90, 31, 30, -1]), 1)
    )
    assert run_report("b2b_totals") == [(4, 40)]
    expected_trend = [
        (90, "B2C", 8),
        (31, "B2B", 8),
        (30, "B2B", 4),
        (-1, "B2B", 2),
        (-1, "B2C", 1),
    ]
    assert run_report("b2b_trend") == [
        (days_ago(age), *rest) for age, *rest in expected_trend
    ]


def test_top_days_breaks_ties_by_earliest_date(shown):
    run_report = shown(
        [(days_ago(age), 1, 1) for age in range(11)],
        date="date",
        total_revenue=MONEY,
        total_orders="bigint",
    )
    assert run_report("top_days", "date") == [
        (days_ago(age),) for age in range(10, 0, -1)
    ]


def test_top_b2b_ranks_non_null_customers_by_rounded_revenue(spark):
    sales = [(f"C{n:02d}", 0, "wholesale", 100) for n in range(20)]
    sales += [
        ("Z", 90, "contractor", "100.5"),
        ("C05", 91, "wholesale", 900),
        ("C06", 0, "retail", 900),
    ]
    sales += [(None, 0, "wholesale", 900), ("Y", 0, "wholesale", "100.49")]
    lines = [
        line(
            str(row),
            row[1],
            customer_id=row[0],
            order_type=row[2],
            selling_price=row[3],
        )
        for row in sales
    ]
    top_b2b_df = report(
        "top_b2b",
        Models(lambda _: stg_orders(make_source_df(spark, "raw_orders", lines)), AS_OF),
    )
    expected = [("Z", 101), *((f"C{n:02d}", 100) for n in range(19))]
    assert top_b2b_df.select("customer_id", "total_revenue").collect() == expected


def test_product_reports_keep_ties_and_label_null_categories_and_brands(shown):
    products = [
        (f"P{n:02d}", 100 - min(n, 9) - (n > 10), n, "A", f"B{n:02d}", "CHẬM", 5)
        for n in range(20)
    ]
    products += [
        (None, 1, 0, None, None, "CHẬM BÁN", 61),
        ("Q", 1, 0, None, None, "CHẬM BÁN", 61),
    ]
    products += [("R", 90, 0, None, None, "BÌNH THƯỜNG", 99)]
    string_columns = dict.fromkeys(("category_l1", "brand", "sales_velocity"), "string")
    numeric_columns = {"total_revenue": MONEY, "total_qty_sold": QUANTITY}
    run_report = shown(
        products,
        product_code="string",
        **numeric_columns,
        **string_columns,
        days_since_last_sale="int",
        product_name="string",
    )
    by_quantity = [("quantity", f"P{20 - rank}", rank) for rank in range(1, 11)]
    by_revenue = [("revenue", f"P{n:02d}", min(n + 1, 10)) for n in range(11)]
    assert (
        run_report("top_products", "measure", "product_code", "product_rank")
        == by_quantity + by_revenue
    )
    assert run_report("category_revenue") == [("A", 1856), ("Khác", 92)]
    assert run_report("top_brands", "brand") == [
        *((f"B{n:02d}",) for n in range(9)),
        ("Không rõ",),
    ]
    assert run_report("slow_movers", "product_code") == [
        ("Q",),
        (None,),
        *((f"P{n:02d}",) for n in range(18)),
    ]


def test_customer_reports(shown):
    customers = [(f"C{n:02d}", "LOYAL", True, 10 + (n == 20)) for n in range(21)]
    customers += [("X", "LOST", False, 500), ("Y", "AT_RISK", False, 1)]
    unused_columns = dict.fromkeys(
        ("order_count", "recency_days", "last_order_date"), "string"
    )
    run_report = shown(
        customers,
        customer_id="string",
        segment="string",
        is_vip="boolean",
        total_revenue=MONEY,
        **unused_columns,
    )
    assert run_report("vip_totals") == [(21, 211, 1)]
    assert run_report("segments") == [("LOYAL", 21), ("AT_RISK", 1), ("LOST", 1)]
    assert run_report("top_vip", "customer_id") == [
        ("C20",),
        *((f"C{n:02d}",) for n in range(19)),
    ]


def test_stock_reports_sort_by_urgency(shown):
    stock = [(f"D{n:02d}", "HÀNG CHẾT", 1 + (n == 20), None, None) for n in range(21)]
    stock += [(f"R{n:02d}", "CẦN NHẬP", 9, 9, True) for n in range(19)]
    stock += [("S", "SẮP HẾT", 3, 3, True), ("T", "HẾT HÀNG", 0, None, True)]
    stock += [("U", "CHẬM BÁN", 100, None, None), ("V", "BÌNH THƯỜNG", 50, 50, False)]
    unused_columns = (
        "product_name",
        "category_l1",
        "avg_daily_sales_30d",
        "days_since_last_sale",
        "last_sale_date",
    )
    column_types = {
        "stock_status": "string",
        "qty_on_hand": QUANTITY,
        "days_of_stock": "bigint",
        "need_reorder": "boolean",
    }
    run_report = shown(
        stock,
        product_code="string",
        **column_types,
        **dict.fromkeys(unused_columns, "string"),
    )
    assert run_report("stock_counts") == [(1, 20, 21, 22, 122)]
    status_counts = {
        "HẾT HÀNG": 1,
        "SẮP HẾT": 1,
        "CẦN NHẬP": 19,
        "HÀNG CHẾT": 21,
        "CHẬM BÁN": 1,
        "BÌNH THƯỜNG": 1,
    }
    assert run_report("stock_status") == list(status_counts.items())
    assert run_report("reorder", "product_code") == [
        ("T",),
        ("S",),
        *((f"R{n:02d}",) for n in range(18)),
    ]
    assert run_report("dead_stock", "product_code") == [
        ("D20",),
        *((f"D{n:02d}",) for n in range(19)),
    ]


def test_last_syncs_and_upserted_last_hour(spark):
    attempts = [attempt(n, 0, "RUNNING", rows_upserted=100) for n in range(8)]
    attempts += [
        attempt(8, 61, rows_upserted=1),
        attempt(9, 60, rows_upserted=2),
        attempt(10, 5, entity="orders"),
    ]
    history_df = make_source_df(spark, "sync_history", attempts)
    recent_syncs = values(monitoring.last_syncs(history_df), "position", "sync_id")
    assert recent_syncs == list(enumerate([7, 6, 5, 4, 3, 2, 1, 0, 10, 9], 1))
    assert sorted(monitoring.upserted_last_hour(history_df, NOON).collect()) == [
        ("invoices", 2),
        ("orders", None),
    ]


def test_lagging_feeds_include_stale_and_never_synced_feeds(spark):
    attempts = [
        attempt(1, 30),
        attempt(2, 31, entity="orders"),
        attempt(3, 1, "RUNNING", "products"),
    ]
    attempts += [attempt(4, 1, "FAILED", "customers", error_message="refused")]
    pages_df = make_source_df(
        spark, "feed_pages", [page(1, "invoices", source_system="new shop")]
    )
    lagging_df = monitoring.lagging_feeds(
        make_source_df(spark, "sync_history", attempts), pages_df, NOON
    )
    assert (
        lagging_df.filter(
            "source_system = 'new shop' AND last_synced_at IS NULL"
        ).count()
        == 5
    )
    assert values(
        lagging_df.filter("source_system = 'shop'"),
        "entity_name",
        "minutes_behind",
        "error_message",
    ) == [
        ("customers", None, "refused"),
        ("inventory", None, None),
        ("orders", 31, None),
        ("products", None, None),
    ]


def test_poll_summary_flags_failure_only_if_over_half_of_attempts_are_unsuccessful(
    spark,
):
    counts = {"rows_fetched": 5, "rows_upserted": 2}
    attempts = [
        attempt(1, 15, **counts),
        attempt(2, 1, "FAILED", **counts),
        attempt(3, 0, rows_fetched=5),
    ]
    attempts += [
        attempt(4, 16, **counts),
        attempt(5, 20, "RUNNING"),
        attempt(6, 30, "FAILED"),
    ]
    polls_df = monitoring.poll_summaries(
        make_source_df(spark, "sync_history", attempts)
    ).sort("poll_start")
    assert polls_df.drop("source_system").collect() == [
        (NOON - timedelta(minutes=30), 3, 2, 5, 2, True, False),
        (NOON - timedelta(minutes=15), 2, 1, 5, 2, False, True),
        (NOON, 1, 0, 5, 0, False, False),
    ]


def test_poll_completeness_uses_latest_readable_page_per_offset(spark):
    def make_page(page_id, entity, offset, body):
        return page(page_id, entity, fetched_at=NOON, page_offset=offset, body=body)

    responses = [
        (0, '{"total":9,"data":[{}]}'),
        (0, '{"total":3,"data":[{},{}]}'),
        (2, '{"total":3,"data":[{}]}'),
    ]
    pages = [
        make_page(n, "invoices", *response)
        for n, response in enumerate([*responses, (2, "cut off")])
    ] * 2
    pages += [
        make_page(8, "orders", 0, '{"total":1,"data":[]}'),
        make_page(9, "products", 0, None),
    ]
    assert sorted(
        audit_polls(make_source_df(spark, "feed_pages", pages))
        .drop("source_system", "fetched_at")
        .collect()
    ) == [
        ("invoices", 4, 1, 3, 3, True),
        ("orders", 1, 0, 0, 1, False),
        ("products", 1, 1, 0, None, False),
    ]
