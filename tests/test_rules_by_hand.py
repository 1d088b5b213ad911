"""Test the business rules implemented in both PySpark and the reference SQL against hand-computed values."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import NOON, batch, days_ago, line, page, values, write_source
from tillworks.catalog import named_queries
from tillworks.defaults import AS_OF
from tillworks.functions.literals import create_literal_df
from tillworks.models import retention

# customer_id -> (is_vip, is_new, m_score, recency_days, expected priority). Each customer has a single order.
PRIORITIES = {
    "vip at risk": (True, False, 5, 91, 100),
    "vip watched": (True, True, 4, 31, 100),
    "vip healthy": (True, True, 4, 30, 80),
    "big and churned": (False, True, 4, 181, 70),
    "new and promising": (False, True, 3, 181, 65),
    "at risk": (False, True, 2, 180, 50),
    "new": (False, True, 2, 30, 35),
    "healthy": (False, False, 5, 30, 30),
    "watched": (False, False, 5, 90, 10),
    "churned": (False, False, 3, 181, 10),
}


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory that writes source tables and returns a function to run named queries on them."""

    def make_query_runner(**tables):
        source_dir = write_source(tmp_path, **tables)
        return lambda name: named_queries()[name](spark, source_dir)

    return make_query_runner


@pytest.fixture
def segmented(spark):
    input_columns = ("customer_id", "is_vip", "is_new", "m_score", "recency_days")
    rows = [
        dict(zip(input_columns, (name, *case))) for name, case in PRIORITIES.items()
    ]
    ddl = "customer_id string, is_vip boolean, is_new boolean, m_score int, recency_days int, last_order_date date"
    return create_literal_df(spark, rows, ddl).selectExpr(
        "*",
        "1 AS order_count",
        "2 AS r_score",
        "3 AS f_score",
        "100 * m_score AS total_revenue",
        "double(NULL) AS avg_days_between_orders",
        "customer_id = 'watched' AS needs_winback",
        "'OTHERS' AS segment",
    )


def sold_on(day, **changes):
    return line(f"{day}{changes}", (AS_OF - day).days, **changes)


def make_finished_run(run_id, hours_ago=0, status="SUCCESS"):
    return {
        "run_id": run_id,
        "run_finished_at": NOON - timedelta(hours=hours_ago),
        "status": status,
    }


def predicted(product_code, age, yhat, actual_qty=None, run_id="last", **overrides):
    key_fields = {"run_id": run_id, "product_code": product_code, "ds": days_ago(age)}
    return {
        **key_fields,
        "yhat": yhat,
        "actual_qty": actual_qty,
        "is_actual": actual_qty is not None,
        **overrides,
    }


def test_customer_360_priority_and_engagement_scores(segmented):
    churn_columns = retention.with_churn(segmented).columns
    rfm_df = segmented.selectExpr(
        "*",
        *(
            f"0 AS {column}"
            for column in retention.CUSTOMER_360_COLUMNS
            if column not in churn_columns
        ),
    )
    mart_df = retention.customer_360(rfm_df.drop("stddev_days_between_orders"), rfm_df)
    assert dict(values(mart_df, "customer_id", "crm_priority_score")) == {
        name: PRIORITIES[name][-1] for name in PRIORITIES
    }
    assert dict(values(mart_df, "m_score", "engagement_score")) == {
        2: 28,
        3: 33,
        4: 38,
        5: 43,
    }


def test_winback_call_list_sorts_by_priority_then_revenue(spark, segmented):
    contacts_df = spark.sql(
        "SELECT 'at risk' AS customer_id, 'An' AS customer_name, '0123' AS phone"
    )
    calls = values(
        retention.winback_call_list(segmented, contacts_df),
        "call_order",
        "customer_id",
        "phone",
    )
    expected_order = [
        "vip at risk",
        "big and churned",
        "new and promising",
        "at risk",
        "watched",
        "churned",
    ]
    assert calls == [
        (n, name, "0123" if name == "at risk" else None)
        for n, name in enumerate(expected_order, 1)
    ]


def test_row_hash_deduplication_and_product_defaults(shop):
    batches = (
        batch(2, line("A", qty_sold=3), minute=1)
        + batch(1, line("A", qty_sold=3), line("A"), minute=2) * 2
    )
    products = [
        {"product_code": "A", "cost_price": 2, "list_price": 3, "is_active": False},
        {"product_code": "B"},
    ]
    run_query = shop(
        raw_orders=[line("A", notes="x|y")],
        order_batches=batches,
        raw_products=products,
    )
    hash_input = (
        b"A|2026-06-30 12:00:00|C1|nan|P1|nan|1.00|100.00|70.00|nan|nan|nan|nan|x|y|nan"
    )
    assert run_query("order_row_hash").collect() == [
        ("A", hashlib.md5(hash_input).hexdigest())
    ]
    assert values(
        run_query("dedupe_latest"), "qty_sold", "batch_id", "deliveries", "versions"
    ) == [(1, 1, 3, 2)]
    assert values(
        run_query("stg_products"),
        "catalog_margin_pct",
        "is_active",
        "category_l2",
        "brand",
        "unit",
    ) == [
        (0, True, "Chưa phân loại", "Không rõ", "cái"),
        (Decimal("33.33"), False, "Chưa phân loại", "Không rõ", "cái"),
    ]


def test_stock_sums_branches_from_latest_page_per_day(shop):
    def make_inventory_page(page_id, *levels, **changes):
        entries = [
            {"branchId": n, "onHand": level, "reserved": 1}
            for n, level in enumerate(levels)
        ]
        return page(
            page_id, "inventory", {"code": "P1", "inventories": entries}, **changes
        )

    run_query = shop(
        feed_pages=[
            make_inventory_page(1, 50),
            make_inventory_page(2, 5, 0, -1),
            make_inventory_page(3, 8, fetched_at=NOON - timedelta(1)),
        ]
    )
    expected = [(days_ago(1), "P1", 1, 8, 1, 7, 0), (AS_OF, "P1", 3, 4, 3, 1, 2)]
    assert sorted(run_query("stock_across_branches").collect()) == expected


def test_season_and_holiday_window_bounds_are_inclusive(shop):
    expected_labels = {
        date(2026, 2, 7): ("TẾT", True, False),
        date(2026, 2, 8): ("TẾT", True, False),
        date(2026, 2, 15): ("TẾT", True, True),
        date(2026, 2, 22): ("TẾT", True, True),
        date(2026, 2, 23): ("TẾT", True, True),
        date(2026, 2, 24): ("TẾT", True, False),
        date(2026, 4, 30): ("BÌNH THƯỜNG", False, False),
        date(2026, 5, 2): ("HÈ", True, False),
        date(2026, 9, 22): ("TRUNG THU", False, False),
        date(2026, 11, 29): ("CUỐI NĂM (Sale)", True, False),
    }
    run_query = shop(raw_orders=list(map(sold_on, expected_labels)))
    assert {
        row.date: row[1:4] for row in run_query("season_sales").collect()
    } == expected_labels
    expected_orders = {
        "tet_lunar_new_year": 3,
        "giai_phong_mien_nam": 1,
        "quoc_te_lao_đong": 2,
    }
    expected_orders |= {"mid_autumn": 1, "black_friday": 1}
    assert (
        dict(
            values(
                run_query("holiday_sales").filter("total_orders > 0"),
                "holiday",
                "total_orders",
            )
        )
        == expected_orders
    )


def test_holiday_lift_baseline_excludes_all_holidays(shop):
    run_query = shop(
        raw_orders=[
            line(f"L{age}", age, qty_sold=8 if age == 62 else 2) for age in range(70)
        ]
    )
    assert values(
        run_query("holiday_demand_lift"),
        "holiday",
        "holiday_days",
        "ordinary_avg_qty",
        "lift",
    ) == [
        ("giai_phong_mien_nam", 3, 2, 2),
        ("quoc_te_lao_đong", 3, 2, 1),
    ]


def test_trust_thresholds_and_daily_forecast_for_latest_successful_run(shop):
    expected_trust = {
        "115": "HIGH",
        "115.01": "MEDIUM",
        "130": "MEDIUM",
        "130.01": "LOW",
        "150": "LOW",
        "150.01": "UNRELIABLE",
    }
    results = [
        predicted(yhat, 1, yhat, 100, yhat_lower=90, yhat_upper=160)
        for yhat in expected_trust
    ]
    results += [
        predicted("unsold", 1, 5, 0),
        predicted("old", 1, 1, 1, "first"),
        predicted("bad", 1, 1, 1, "failed"),
    ]
    runs = [
        make_finished_run("first", 2),
        make_finished_run("last", 1),
        make_finished_run("failed", status="FAILED"),
    ]
    stock = [
        {"snapshot_date": days_ago(age), "product_code": "115", "qty_on_hand": 4 + age}
        for age in (0, 1)
    ]
    run_query = shop(
        raw_forecast_runs=runs, raw_forecast_results=results, raw_inventory=stock
    )
    assert dict(
        values(run_query("forecast_trust"), "product_code", "forecast_trust")
    ) == expected_trust | {"unsold": "UNRELIABLE"}
    daily_df = run_query("forecast_daily").filter(
        "product_code IN ('115', 'unsold', 'old', 'bad')"
    )
    columns = (
        "ape_pct",
        "confidence_width",
        "current_stock_qty",
        "seasonal_index",
        "season_status",
    )
    assert values(daily_df, *columns) == [
        (None, None, 0, 1, "NORMAL"),
        (15, 70, 4, 1, "NORMAL"),
    ]


def test_product_mape_requires_ten_scored_days(shop):
    results = [
        predicted(code, age, yhat, 10)
        for code, yhat in (("A", 11), ("B", 13))
        for age in range(10)
    ]
    results += [predicted("C", age, 99, 10 * (age > 0)) for age in range(10)]
    run_query = shop(
        raw_forecast_runs=[make_finished_run("first", 1), make_finished_run("last")],
        raw_forecast_results=results,
    )
    columns = (
        "run_id",
        "result_rows",
        "sku_count",
        "sku_scored",
        "avg_mape",
        "is_latest",
    )
    assert values(run_query("forecast_run_summary"), *columns) == [
        ("first", 0, 0, 0, None, False),
        ("last", 30, 3, 2, 20, True),
    ]


def test_realised_error_compares_predictions_with_actuals_for_elapsed_days(shop):
    results = [
        predicted("P1", age, 3, yhat_lower=2, yhat_upper=4) for age in range(-1, 11)
    ]
    results += [predicted("P1", 11, 3, 3), predicted("P1", 0, 3, run_id="failed")]
    lines = [line(f"L{age}", age, qty_sold=2) for age in (*range(-1, 10), 11)]
    runs = [make_finished_run("last"), make_finished_run("failed", status="FAILED")]
    run_query = shop(
        raw_forecast_runs=runs, raw_forecast_results=results, raw_orders=lines
    )
    assert run_query("forecast_realised_error").collect() == [
        ("last", "P1", 11, 33, 20, 13 / 11, 50, 10)
    ]
