"""Registry of dashboard reports, each with its source model and sort order."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.inventory import STATUSES
from tillworks.models.registry import Models
from tillworks.reports import customers, products, sales, stock


class Report(NamedTuple):
    function: Callable[..., DataFrame]
    model: str
    order: tuple[str, ...] = ()


REPORTS = {
    spec.function.__name__: spec
    for spec in (
        Report(sales.latest_day, "sales_daily"),
        Report(sales.revenue_trend, "sales_daily", ("date",)),
        Report(sales.channel_split, "sales_daily", ("-total_revenue", "channel")),
        Report(sales.top_days, "sales_daily", ("position",)),
        Report(sales.b2b_totals, "sales_daily"),
        Report(sales.b2b_trend, "sales_daily", ("date", "channel")),
        Report(sales.top_b2b, "stg_orders", ("position",)),
        Report(
            products.top_products,
            "product_performance",
            ("measure", "product_rank", "product_code"),
        ),
        Report(
            products.category_revenue,
            "product_performance",
            ("-total_revenue", "category"),
        ),
        Report(products.top_brands, "product_performance", ("position",)),
        Report(products.slow_movers, "product_performance", ("position",)),
        Report(customers.vip_totals, "rfm"),
        Report(customers.segments, "rfm", ("-customers", "segment")),
        Report(customers.top_vip, "rfm", ("position",)),
        Report(stock.stock_counts, "inventory_health"),
        Report(
            stock.stock_status,
            "inventory_health",
            (f"array_position(array{STATUSES}, stock_status)",),
        ),
        Report(stock.reorder, "inventory_health", ("position",)),
        Report(stock.dead_stock, "inventory_health", ("position",)),
    )
}


def report(name: str, models: Models) -> DataFrame:
    """Build the named report from ``models`` and apply its sort order."""
    if name not in REPORTS:
        raise ValueError(f"Unknown report {name!r}; choose from {list(REPORTS)}.")
    report_fn, model_name, sort_exprs = REPORTS[name]
    df = models.apply(report_fn, [model_name])
    return df.orderBy(*map(F.expr, sort_exprs)) if sort_exprs else df
