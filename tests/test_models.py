"""Boundary tests for each model's business rules, with hand-computed expected values."""

from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from tests.support import (
    days_ago,
    duckdb_rows,
    make_source_df,
    line,
    run_reference_sql,
    values,
)
from tillworks import statements
from tillworks.defaults import AS_OF
from tillworks.models import (
    customers,
    demand,
    inventory,
    products,
    queries,
    replenishment,
    retention,
    sales,
    segments,
)
from tillworks.models.staging import stg_orders, stg_products


@pytest.fixture
def staged(spark):
    return lambda *lines: stg_orders(make_source_df(spark, "raw_orders", lines))


@pytest.fixture
def no_products(spark):
    return stg_products(make_source_df(spark, "raw_products", []))


def test_staging_drops_invalid_lines_and_derives_revenue_and_margin(staged):
    invalid = [
        line("X", qty_sold=0),
        line("Y", selling_price=None),
        line("Z", order_date=None),
    ]
    valid = [
        line("A", qty_sold=3, discount_amount=30),
        line("B", cost_price=None),
        line("C", discount_amount=150),
    ]
    assert values(
        staged(*invalid, *valid),
        "order_id",
        "revenue",
        "gross_profit",
        "gross_margin_pct",
    ) == [
        ("A", 270, 60, Decimal("22.22")),
        ("B", 100, 100, 100),
        ("C", -50, -120, 0),
    ]


def test_revenue_growth_uses_previous_sales_day_per_channel(staged):
    earlier_lines = [line("A", 9, qty_sold=3), line("B", 5, order_type="wholesale")]
    orders_df = staged(*earlier_lines, line("C"), line("D", customer_id=None))
    today_df = sales.sales_daily(orders_df).filter(f"date = DATE '{AS_OF}'")
    assert values(
        today_df, "unique_customers", "prev_day_revenue", "revenue_growth_pct"
    ) == [(2, 300, Decimal("-33.33"))]


def test_baskets_group_lines_by_document(staged):
    baskets_df = sales.basket_sales(
        staged(line("A_1_001"), line("A_1_002"), line("A_2_001"), line("LOOSE"))
    )
    assert values(baskets_df, "baskets", "lines", "avg_basket_value") == [(3, 4, 133)]


def test_customer_metrics_window_includes_start_date(staged):
    orders_df = staged(
        *(
            line(f"L{n}", age)
            for n, age in enumerate([731, 730, 366, 365, 365, 355, 325])
        )
    )
    [customer] = customers.customer_metrics(orders_df, AS_OF).collect()
    assert (customer.order_count, customer.prev_order_count, customer.active_days) == (
        4,
        2,
        3,
    )
    assert (customer.avg_days_between_orders, customer.stddev_days_between_orders) == (
        20,
        Decimal("14.14"),
    )
    assert (
        customer.recency_days,
        customer.customer_lifetime_days,
        customer.revenue_yoy_pct,
    ) == (325, 41, 100)


def test_preference_ties_break_lexicographically(staged):
    orders_df = staged(
        *(
            line(f"L{n}", product_code=code)
            for n, code in enumerate(["b", "B", None, None, "é"])
        )
    )
    assert values(
        customers.customer_preferences(orders_df, AS_OF), "favorite_product"
    ) == ["B"]


def test_every_rfm_score_combination_maps_to_a_segment(spark):
    scored_df = spark.createDataFrame(
        list(product(range(1, 6), repeat=3)), "r_score int, f_score int, m_score int"
    )
    segmented_df = segments.with_segments(
        scored_df.selectExpr("*", "0 AS total_revenue")
    )
    assert dict(segmented_df.groupBy("segment").count().collect()) == {
        "CHAMPIONS": 4,
        "LOYAL": 8,
        "NEW_CUSTOMER": 5,
        "POTENTIAL_LOYAL": 12,
        "PROMISING": 24,
        "RECENT_LOW_VALUE": 1,
        "CANT_LOSE": 8,
        "AT_RISK": 16,
        "HIBERNATING": 8,
        "LOST": 5,
        "OTHERS": 34,
    }


def test_vip_threshold_uses_unrounded_revenue(spark):
    scored_df = spark.sql(
        "FROM VALUES (5, 5, 5, 19999999.5), (5, 5, 4, 20000000) AS t(r_score, f_score, m_score, total_revenue) SELECT *"
    )
    assert values(segments.with_segments(scored_df), "is_vip", "total_revenue") == [
        (False, 20e6),
        (True, 20e6),
    ]


@pytest.mark.parametrize(
    ("order_count", "gap", "percent_by_recency"),
    [
        (1, None, {30: 10, 31: 25, 60: 25, 61: 45, 90: 45, 91: 70, 180: 70, 181: 90}),
        (
            2,
            Decimal(10),
            {
                5: 5,
                6: 15,
                10: 15,
                11: 35,
                15: 35,
                16: 55,
                20: 55,
                21: 75,
                30: 75,
                31: 90,
                50: 90,
                51: 97,
            },
        ),
        (2, None, {45: 5, 46: 15}),
    ],
)
def test_churn_thresholds_are_inclusive(spark, order_count, gap, percent_by_recency):
    metrics_df = spark.createDataFrame(
        [(order_count, gap, days, AS_OF) for days in percent_by_recency],
        "order_count long, avg_days_between_orders decimal(38,2), recency_days int, last_order_date date",
    )
    actual = values(
        retention.with_churn(metrics_df), "recency_days", "churn_probability"
    )
    assert {
        days: 100 * probability for days, probability in actual
    } == percent_by_recency


def test_lifetime_value_and_next_order_date_use_order_frequency(staged):
    orders_df = staged(
        line("A", 5),
        line("B", 2),
        line("C"),
        line("D", customer_id="C2"),
        line("E", customer_id="C2"),
    )
    metrics_df = retention.with_churn(
        segments.with_lifetime_value(customers.customer_metrics(orders_df, AS_OF))
    )
    assert values(
        metrics_df, "customer_id", "predicted_clv_2y", "expected_next_order_date"
    ) == [
        ("C1", 29_200, datetime(2026, 7, 2, 12)),
        ("C2", 150, datetime(2026, 9, 28)),
    ]


def test_sales_velocity_thresholds(staged, no_products):
    cases = {
        (61, 90): "CHẬM BÁN",
        (60, "89.55"): "BÁN CHẠY",
        (0, "89.54"): "BÌNH THƯỜNG",
        (0, "26.54"): "CHẬM",
    }
    orders_df = staged(
        *(
            line(label, age, product_code=label, qty_sold=qty)
            for (age, qty), label in cases.items()
        )
    )
    sales_df = products.product_sales(
        demand.product_days(orders_df), no_products, AS_OF
    )
    actual = values(sales_df, "product_code", "sales_velocity")
    assert actual == sorted((label, label) for label in cases.values())


def test_stock_status_thresholds(spark, staged, no_products):
    # (quantity on hand, days since a 30-unit sale, expected status, expected reorder flag)
    cases = [
        (0, 200, "HẾT HÀNG", True),
        ("6.49", 30, "SẮP HẾT", True),
        ("6.5", 30, "CẦN NHẬP", True),
        (13, 0, "CẦN NHẬP", True),
        (14, 0, "BÌNH THƯỜNG", False),
        (1, 60, "BÌNH THƯỜNG", None),
        (1, 61, "CHẬM BÁN", None),
        (1, 180, "CHẬM BÁN", None),
        (1, 181, "HÀNG CHẾT", None),
    ]
    stock = [
        {"snapshot_date": AS_OF, "product_code": f"P{n}", "qty_on_hand": case[0]}
        for n, case in enumerate(cases)
    ]
    orders_df = staged(
        *(
            line(f"L{n}", case[1], product_code=f"P{n}", qty_sold=30)
            for n, case in enumerate(cases)
        )
    )
    daily_sales_df = demand.product_days(orders_df)
    health_df = inventory.inventory_health(
        make_source_df(spark, "raw_inventory", stock),
        daily_sales_df,
        no_products,
        AS_OF,
    )
    expected = [(f"P{n}", *case[2:]) for n, case in enumerate(cases)]
    assert values(health_df, "product_code", "stock_status", "need_reorder") == expected


def test_stockout_losses_use_in_stock_sales_rate(spark, staged):
    levels = [0, 0, 0, 5, 5]
    stock = [
        {"snapshot_date": days_ago(age), "product_code": "P1", "qty_on_hand": qty}
        for age, qty in enumerate(levels)
    ]
    orders_df = staged(line("A", 4, qty_sold=4), line("B"))
    losses_df = inventory.stockout_losses(
        make_source_df(spark, "raw_inventory", stock), orders_df
    )
    assert values(losses_df, "days_out_of_stock", "lost_qty", "lost_revenue") == [
        (3, 5, 500)
    ]


def test_demand_history_fills_date_gaps_for_products_with_thirty_sales_days(staged):
    eligible = [line(f"A{n}", 3 * n - 3, product_code="A") for n in range(30)]
    ineligible = [line(f"B{n}", n, product_code="B") for n in range(29)]
    history_df = demand.demand_history(
        demand.product_days(staged(*eligible, *ineligible)), AS_OF
    )
    assert values(history_df, "product_code", "ds") == [
        ("A", days_ago(age)) for age in range(84, -1, -1)
    ]
    assert sum(values(history_df, "qty_sold")) == 29


def test_mean_of_repeating_decimal_growth_rates_rounds_half_away_from_zero(staged):
    # Growth rates of 2/3 and 3,001/30,000 average to exactly 38.335%.
    june_lines = [
        line("A", 730, qty_sold=18_000),
        line("B", 365, qty_sold=30_000),
        line("C", qty_sold=33_001),
    ]
    history_df = demand.demand_history(
        demand.product_days(staged(*june_lines)), AS_OF, min_sales_days=1
    )
    seasonality_df = demand.product_seasonality(history_df, AS_OF)
    assert values(
        seasonality_df.filter("month = 6"), "avg_yoy_growth_pct", "season_status"
    ) == [(Decimal("38.34"), "PEAK")]


def test_stock_alert_thresholds(spark):
    alerts = {
        0: "OUT_OF_STOCK",
        2.99: "CRITICAL_LOW",
        3: "NEED_REORDER",
        10: "ADEQUATE",
        30: "ADEQUATE",
        30.01: "OVERSTOCK",
    }
    forecast_rows = [
        {
            "product_code": str(qty),
            "ds": days_ago(-days_ahead),
            "yhat": 10,
            "yhat_upper": "12.01",
            "is_actual": False,
        }
        for qty, days_ahead in product(alerts, [-1, 30, 31, 91])
    ]
    stock = [
        {"snapshot_date": AS_OF, "product_code": str(qty), "qty_on_hand": qty}
        for qty in alerts
    ]
    forecast_df = make_source_df(spark, "raw_forecast_results", forecast_rows)
    advice_df = replenishment.reorder_advice(
        forecast_df, make_source_df(spark, "raw_inventory", stock), AS_OF
    )
    actual_df = advice_df.sort("current_stock_qty").select(
        "stock_alert", "suggested_reorder_qty", "safety_reorder_qty"
    )
    assert actual_df.collect() == list(
        zip(alerts.values(), [10, 8, 7, 0, 0, 0], [13, 10, 10, 3, 0, 0])
    )


@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_customers_are_close_to_exact_counts(spark, request, shop):
    source_dir = request.getfixturevalue(shop)
    exact = duckdb_rows(
        source_dir,
        f"""SELECT grain, date_trunc(grain, order_date)::DATE, order_type, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({statements.build_sql("stg_orders")}))
            GROUP BY ALL""",
    )
    counts = {tuple(row)[:4]: row[4] for row in zip(*exact.to_pydict().values())}
    estimates = {
        row[:4]: row[4]
        for row in queries.unique_customers_approx(spark, source_dir).collect()
    }
    assert estimates == pytest.approx(counts, rel=0.05, abs=2)


@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_rfm_scores_are_within_one_percent_of_exact_quintiles(
    spark, request, shop
):
    source_dir = request.getfixturevalue(shop)
    rows = queries.rfm_scores_approx(spark, source_dir).collect()
    assert len(rows) == run_reference_sql(source_dir, "customer_metrics").num_rows
    for score, measure in segments.RFM_MEASURES.items():
        assignments = sorted(
            {
                (row[measure], 6 - row[score] if score == "r_score" else row[score])
                for row in rows
            }
        )
        assert len(assignments) == len(dict(assignments)) and [
            q for _, q in assignments
        ] == sorted(q for _, q in assignments)
        sorted_values = sorted(row[measure] for row in rows)
        for value, quintile in assignments:
            lower_quantile = bisect_left(sorted_values, value) / len(rows)
            upper_quantile = bisect_right(sorted_values, value) / len(rows)
            assert (
                lower_quantile - 0.01 <= quintile / 5
                and upper_quantile + 0.01 >= (quintile - 1) / 5
            )
