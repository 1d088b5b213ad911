"""Synthetic shop tables covering the edge cases that their schemas allow.

Values are sampled from small pools so that ties, duplicates and reverts to an earlier value are common.
The malformed JSON and unparseable cells are intentional.
"""

import json
import unicodedata
from datetime import datetime, timedelta
from random import Random

from tests.support import NOON, days_ago

ABSENT = object()
PRODUCTS = ["HOT"] * 8 + [
    "P1",
    "P1",
    "P2",
    "P2",
    "P3",
    "p1",
    " P1",
    "",
    "Ω",
    "\U0001f6d2",
    "\uff30",
    None,
]
CHANNELS = ["retail", "retail", "wholesale", "contractor", "Retail", "", None]
ACCOUNTS = ["shop", "shop", "Shop", "", "late's"]
ENTITIES = ["invoices", "orders", "products", "customers", "inventory"]
# Falls in the hour skipped by daylight saving time in the session time zone.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30, 0, 999_999)
FEED_TIMES = [
    "2026-06-30T14:05:09",
    "2026-06-30T11:00:00",
    "2026-06-30T14:05:09.1239999",
    "2026-03-08T02:30:00",
    "2026-05-31T23:00:00",
    "2024-01-01T00:00:00.5",
    "2026-02-30T10:00:00",
    "2026-06-30T24:00:00",
    "2026-06-30 14:05:09",
    "2026-06-30T14:05:09Z",
    "2026-06-30",
    "",
    " ",
    None,
    ABSENT,
]
FEED_TEXTS = [
    "Kho A",
    "Kho A",
    " pad\n",
    "\xa0nbsp\u3000",
    "\tTủ lạnh ",
    "",
    "  ",
    "a|b",
    None,
    ABSENT,
]
FEED_AMOUNTS = [100, 100, 0, 1.005, -2.675, 2.5e3, 1234.5678, None, ABSENT]
MALFORMED_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"error":{"code":429}}',
    '{"total":2,"data":[{"code":"D1"},{"code":',
    '{"total":1,"data":[{"code":"D1"}]',
    '{"total":1,"data":[{"code":"D1"}]} trailing',
    '{"total":1,"data":[{"code":"D1"}]}}',
    '[{"data":[{"code":"D1"}]}]',
    "{'data':[]}",
    '{"data":[{"code":"D1","payments":[{"method":"Cash"}}],"status":1}]}',
    '{"data":[{"code":"D1","invoiceDetails":[{"price":1}x,{"price":2}],"status":1}]}',
    '{"total":1,"data":{"code":"D1"}}',
    '{"total":9,"data":null}',
]
SHEET_CELLS = {
    ("order_id", " Mã Đơn "): [
        "D1_001",
        "D2_001",
        "X1",
        "X2",
        "X3",
        "x1",
        " X1",
        "",
        None,
    ],
    ("DATE", "ngày bán\n"): [
        *["30/06/2026", " 2026-06-29 ", "08/03/2026 02:30:00", "2026-06-01 23:59:59"]
        * 3,
        *[
            "31/02/2026",
            "1/6/2026",
            "30/06/2026\n",
            "2026-06-30T10:00:00",
            "hôm qua",
            "",
        ],
    ],
    ("product_code", "MÃ SP"): ["HOT", "P1", ""],
    ("qty", "Số lượng"): [
        *["1", " 2 ", "+.5", "3.", "1.005"] * 3,
        "0.004",
        "-1",
        "1,5",
        "1e2",
        "99999999.995",
        ".",
    ],
    ("price", "đơn giá"): [
        *["100", "0099.999"] * 4,
        "1.000.000",
        "100đ",
        "\t100",
        "1" * 45,
        "0." + "7" * 60,
    ],
    ("cost", "giá vốn"): ["70", "?", None],
    ("ck", "discount"): ["0", "5%", "-2.555"],
    ("customer_id", "mã khách"): ["C1", "C2", ""],
    ("sdt", "phone"): ["0001", None],
    ("loại", "order_type"): ["wholesale", ""],
    ("notes", "ghi chú"): ["a", " ", ""],
    ("nv", "staff_id"): ["7", ""],
}


def make_edge_case_tables(seed=1):
    rng = Random(seed)
    orders = _make_orders(rng)
    return {
        "raw_orders": orders,
        "raw_products": _make_products(rng),
        "raw_customers": [
            _sample_fields(
                rng,
                customer_name=["Kho A", None],
                phone=["0001", None],
                customer_type=["individual", None],
            )
            | {"customer_id": f"C{n}"}
            for n in range(0, 60, 2)
        ],
        "raw_inventory": _make_inventory(rng),
        "raw_forecast_runs": _make_forecast_runs(),
        "raw_forecast_results": _make_forecast_results(rng),
        "sync_history": _make_sync_history(rng),
        "order_batches": _make_order_batches(rng, orders),
        "feed_pages": _make_feed_pages(rng),
        "order_files": _files(rng),
    }


def _sample_fields(rng, **pools):
    sampled = {name: rng.choice(pool) for name, pool in pools.items()}
    return {name: value for name, value in sampled.items() if value is not ABSENT}


def _product_codes():
    return [code for code in dict.fromkeys(PRODUCTS) if code is not None] + [
        f"R{n}" for n in range(40)
    ]


def _make_order_line(rng, order_id):
    ages = [
        rng.randrange(-3, 800),
        rng.randrange(400),
        rng.choice([-1, 0, 30, 31, 90, 91, 365, 366, 730, 731]),
    ]
    return {"order_id": order_id} | _sample_fields(
        rng,
        order_date=[NOON - timedelta(age, hours=rng.choice([0, 12])) for age in ages]
        * 15
        + [DST_GAP_TIME, None],
        customer_id=["C1"] * 5
        + [f"C{int(rng.expovariate(0.03))}"] * 8
        + ["c1", "", "UNKNOWN", None],
        customer_phone=["0001", "nan", "", None],
        product_code=PRODUCTS + [f"R{rng.randrange(40)}"] * 2,
        product_name=["Quạt", None],
        qty_sold=[1] * 12 + [2, 3, "0.5", "0.01", 8, 0, -1, None],
        selling_price=[100, 200, 200, 8000, "33.33", "0.01", 30_000_000] * 3
        + ["9999999999999.99", 0, None],
        cost_price=[70, 70, "199.99", "150.01", 0, -5, "9999999999999.99", None],
        discount_amount=[0, 0, 0, 100, "0.5", 250, -10, None],
        payment_method=[
            "cash",
            "Tiền mặt",
            unicodedata.normalize("NFD", "Tiền mặt"),
            "",
            None,
        ],
        order_type=CHANNELS,
        staff_id=["7", None],
        notes=["a|b\nc", "", None],
        source_system=["pos", "pos", "pos_order", "excel", None],
        ingested_at=[NOON, None],
    )


def _make_orders(rng):
    ids = [f"D{n // 3}_{n % 3 + 1:03d}" for n in range(1500)]
    ids += [
        "D1",
        "",
        "_001",
        "D1_",
        "D1_1",
        "D1_0001",
        "D1_000",
        "D1_-01",
        "D_1_001",
        "LONG_1001",
        "LONG_1002",
    ]
    orders = [_make_order_line(rng, order_id) for order_id in ids]
    valid_fields = {"qty_sold": 1, "selling_price": 100}
    boundary_cases = [
        ("GONE", 900, 30),
        ("YOUNG", 58, 30),
        ("SIXTY", 59, 30),
        ("FEW", 99, 29),
        ("AHEAD", -1, 30),
    ]
    for code, first_age, days in boundary_cases:
        sales = [
            {"product_code": code, "order_date": NOON - timedelta(first_age - n)}
            for n in range(days)
        ]
        orders += [
            _make_order_line(rng, f"{code}_{n:03d}") | valid_fields | sale
            for n, sale in enumerate(sales)
        ]
    return orders


def _make_products(rng):
    return [
        {"product_code": code}
        | _sample_fields(
            rng,
            product_name=["Quạt", "", None],
            category_l1=["Gia dụng", "", None],
            category_l2=["Quạt", None],
            brand=[f"B{rng.randrange(14)}"] * 4 + ["Không rõ", "b1", None],
            unit=["mét", None],
            cost_price=[70, "199.99", "9999999999999.99", None],
            list_price=[200, "0.01", 0, -1, None],
            supplier_code=["S1", None],
            is_active=[True, False, None],
        )
        for code in _product_codes()[1:-5]
    ]


def _make_inventory(rng):
    quantities = [0, 0, 1, 5, "0.25", -3, 900, "99999999.99", None]
    return [
        {"snapshot_date": days_ago(age), "product_code": code}
        | _sample_fields(
            rng,
            qty_on_hand=quantities,
            qty_reserved=quantities,
            warehouse_loc=["main", None],
        )
        for age in (0, 1)
        for code in _product_codes()
        if rng.random() < 0.9
    ]


def _make_forecast_runs():
    runs = [
        ("old", datetime(2026, 4, 30, 23, 59), NOON - timedelta(50), "SUCCESS"),
        ("", datetime(2026, 5, 1), NOON - timedelta(15), "SUCCESS"),
        ("tie/b", NOON - timedelta(16), NOON - timedelta(15), "SUCCESS"),
        ("unfinished", NOON, None, "SUCCESS"),
        ("failed", NOON, NOON, "FAILED"),
        ("miscased", NOON, NOON, "success"),
        ("unknown", NOON, NOON, None),
    ]
    return [
        dict(
            zip(("run_id", "run_started_at", "run_finished_at", "status"), run),
            horizon_days=90,
        )
        for run in runs
    ]


def _make_forecast_results(rng):
    return [
        {"run_id": run_id, "product_code": code, "ds": days_ago(age)}
        | _sample_fields(
            rng,
            yhat=[level] * 8 + ["1.15", None],
            yhat_lower=[0, 1, None],
            yhat_upper=[1, "2.51", None],
            is_actual=[age > 40] * 8 + [None],
            actual_qty=[1] * 12 + ["1.6", 0, -1, None],
        )
        for run_id in ("old", "", "tie/b", "failed", "deleted")
        for code, level in zip(
            _product_codes(),
            [1, "1.15", "1.3", "1.5", 0, -2, "9999999999.99", None, "0.01", 1],
        )
        for age in range(-92, 60)
        if age % 30 == 0 or rng.random() < 0.7
    ]


def _make_sync_history(rng):
    timestamps = [NOON - timedelta(minutes=n) for n in (0, 1, 15, 16, 60, 61)] + [
        DST_GAP_TIME
    ]
    counts = [0, 3, -3, 2**31 - 1, None]
    return [
        {"sync_id": sync_id}
        | _sample_fields(
            rng,
            source_system=ACCOUNTS[:-1],
            entity_name=[*ENTITIES, "Invoices"],
            started_at=timestamps,
            finished_at=[*timestamps, None],
            duration_ms=counts,
            status=["SUCCESS", "SUCCESS", "FAILED", "FAILED", "RUNNING", "success"],
            rows_fetched=counts,
            rows_upserted=counts,
            error_message=["timeout", None],
            sync_window_from=[*timestamps, None],
            sync_window_to=[*timestamps, None],
        )
        for sync_id in rng.sample(range(1000), 70)
    ]


def _make_order_batches(rng, orders):
    ids = [order["order_id"] for order in orders[:25]] + [f"N{n}" for n in range(25)]
    orders_by_id = {order["order_id"]: order for order in orders}
    versions = {
        key: [
            orders_by_id.get(key) or _make_order_line(rng, key),
            _make_order_line(rng, key),
        ]
        for key in ids
    }
    rows = []
    for batch_id in range(12):
        received_at = NOON + timedelta(minutes=rng.randrange(4))
        for row_no in range(25):
            first, second = versions[
                rng.choice([ids[0], rng.choice(ids), rng.choice(ids)])
            ]
            version = rng.choice([first, first, second, first | {"notes": "nan"}])
            rows.append(
                version
                | {"batch_id": batch_id, "row_no": row_no, "received_at": received_at}
            )
    rows += rng.choices(rows, k=40) + [rows[0]] * 40
    return rng.sample(rows, len(rows))


def _make_optional_list(rng, make_item):
    return rng.choice(
        [[make_item() for _ in range(rng.randrange(4))]] * 6
        + [[None, make_item()], None, ABSENT]
    )


def _make_feed_record(rng, entity):
    common_fields = {"id": [2**62, 1, None], "modifiedDate": FEED_TIMES}
    if entity == "products":
        categories = ["A > B > C", "A", " > \xa0> B >", ">", None]
        product_fields = {
            "basePrice": FEED_AMOUNTS,
            "orderTemplate": FEED_AMOUNTS,
            "isActive": [True, False, None, ABSENT],
        }
        text_fields = dict.fromkeys(("name", "tradeMarkName", "unit"), FEED_TEXTS)
        return _sample_fields(
            rng,
            code=PRODUCTS,
            categoryName=categories,
            **product_fields,
            **text_fields,
            **common_fields,
        )
    if entity == "customers":
        text_fields = dict.fromkeys(("name", "contactNumber", "address"), FEED_TEXTS)
        codes = ["C1", "C2", " C2", "C4", "C99", None]
        return _sample_fields(
            rng,
            code=codes,
            type=[0, 1, 7, None],
            createdDate=FEED_TIMES,
            **text_fields,
            **common_fields,
        )
    if entity == "inventory":
        stock_fields = dict(
            branchId=[1, 2, 3, None],
            branchName=FEED_TEXTS,
            onHand=FEED_AMOUNTS,
            reserved=FEED_AMOUNTS,
        )
        return _sample_fields(
            rng,
            code=PRODUCTS,
            inventories=[
                _make_optional_list(rng, lambda: _sample_fields(rng, **stock_fields))
            ],
        )
    amount_fields = dict.fromkeys(("price", "discount", "costPrice"), FEED_AMOUNTS)
    item_fields = dict(
        productCode=PRODUCTS,
        productName=FEED_TEXTS,
        note=FEED_TEXTS,
        quantity=[1, 1, 2.345, 0, -1, None],
    )
    methods = ["Cash", "Card", " Debt ", "cash", "Wallet", None, ABSENT]
    return _sample_fields(
        rng,
        code=[
            "D1",
            "D1",
            "D1\n",
            f"D{rng.randrange(12)}",
            f"N{rng.randrange(9)}",
            "D_1",
            " ",
            None,
        ],
        status=[1, 1, 1, 2, None, ABSENT],
        branchId=[1, 2, None],
        purchaseDate=FEED_TIMES,
        createdDate=FEED_TIMES,
        total=[100, 49_999_999.99, 50_000_000, None],
        customerId=[2**62 + 1, None],
        customerType=[0, 0, 1, None],
        soldById=[0, 7, ABSENT],
        payments=[
            _make_optional_list(rng, lambda: _sample_fields(rng, method=methods))
        ],
        unknown=[{"data": [1]}, ABSENT],
        **dict.fromkeys(("customerCode", "customerPhone", "description"), FEED_TEXTS),
        **{
            key: [
                _make_optional_list(
                    rng, lambda: _sample_fields(rng, **item_fields, **amount_fields)
                )
            ]
            for key in ("invoiceDetails", "orderDetails")
        },
        **common_fields,
    )


def _make_feed_pages(rng):
    pools = {
        entity: [_make_feed_record(rng, entity) for _ in range(90)] + [None]
        for entity in [*ENTITIES, "refunds"]
    }
    bodies = [(rng.choice(ENTITIES), body) for body in MALFORMED_BODIES]
    for entity in [*pools] * 14:
        records = rng.choices(pools[entity], k=rng.randrange(30))
        page = _sample_fields(
            rng, total=[len(records), len(records), 9, None, ABSENT], data=[records]
        )
        bodies.append(
            (
                entity,
                json.dumps(page, ensure_ascii=rng.random() < 0.5)
                + rng.choice(["", "\n"]),
            )
        )
    long_invoice = {
        "code": "LONG",
        "invoiceDetails": [{"productCode": "P1", "quantity": 1}] * 1001,
    }
    bodies.append(("invoices", json.dumps({"data": [long_invoice]})))
    timestamps = [NOON, NOON + timedelta(hours=1), NOON - timedelta(1)]
    pages = [
        {"page_id": page_id, "entity_name": entity, "body": body}
        | _sample_fields(
            rng, source_system=ACCOUNTS, fetched_at=timestamps, page_offset=[0, 0, 100]
        )
        for page_id, (entity, body) in zip(rng.sample(range(1000), len(bodies)), bodies)
    ]
    return pages + rng.choices(pages, k=20)


def _make_sheet(rng):
    columns = [
        aliases
        for n, aliases in enumerate(SHEET_CELLS)
        if rng.random() < (0.97 if n < 5 else 0.5)
    ]
    columns = rng.sample(columns, len(columns)) + [rng.choice(columns)]
    header = [rng.choice(aliases) for aliases in columns] + [
        None,
        unicodedata.normalize("NFD", "tên hàng"),
        "source_system",
    ]
    rows = [
        [rng.choice(SHEET_CELLS[aliases]) for aliases in columns] + ["a", "b", "c"]
        for _ in range(rng.randrange(12))
    ]
    name = rng.choice(["ĐƠN hàng", "Sales", "Cover", None])
    return {
        "sheet_name": name,
        "header": header,
        "cells": [*rows, *(row[:6] for row in rows[:1]), [], None],
    }


def _files(rng):
    workbooks = [
        [_make_sheet(rng) for _ in range(rng.randrange(1, 4))] for _ in range(40)
    ]
    workbooks += [
        None,
        [],
        [None],
        [_make_sheet(rng) | {"header": None}],
        [_make_sheet(rng) | {"cells": None}],
    ]
    return [
        {
            "file_name": f"{rng.choice('aBđ')}{n}.xlsx",
            "received_at": NOON - timedelta(n % 3),
            "sheets": sheets,
        }
        for n, sheets in enumerate(workbooks)
    ]
