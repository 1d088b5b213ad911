"""Check that physical query plans will scale on a large cluster."""

import re

import pytest

from tests.support import executed_plans, get_query_plan
from tillworks.catalog import named_queries
from tillworks.reports import queries as reports

PYTHON_UDF_QUERIES = {"seasonal_factor_fit", "forecast_components"}
READ_ONLY_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if not re.search("plans|streaming|quality", query.__module__)
}
# Together, these jobs cover every load, sync, build, quality check, forecast and streaming step.
JOBS = (
    "warehouse_upkeep",
    "forecast_run_cleanup",
    "stream_order_sync",
    "stream_sales_tumbling",
)


@pytest.fixture(scope="module")
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_and_single_partition_sorts(
    large_cluster, odd_dir, name
):
    plan = get_query_plan(READ_ONLY_QUERIES[name](large_cluster, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert bool(re.search("MapInArrow|ArrowEvalPython", plan)) == (
        name in PYTHON_UDF_QUERIES
    )
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[]", exchange_child)


@pytest.mark.parametrize("name", [*JOBS, "forecast_mode_comparison"])
def test_jobs_avoid_cross_joins_and_unpartitioned_windows(large_cluster, odd_dir, name):
    with executed_plans(large_cluster) as executions:
        named_queries()[name](large_cluster, odd_dir).collect()
    assert len(executions) > 3
    for plan in (execution.physicalPlanDescription() for execution in executions):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) NULLS)", plan
        )


def test_report_prunes_columns_and_pushes_down_date_filter(spark, sample_dir):
    plan = get_query_plan(reports.report_revenue_trend(spark, sample_dir), "formatted")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "order_date",
        "qty_sold",
        "selling_price",
        "discount_amount",
        "order_type",
    ]
    assert "GreaterThanOrEqual(order_date,2026-05-31T00:00)" in plan
