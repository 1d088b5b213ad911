"""Customer reports built from the RFM segmentation mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ranking import top_n


def vip_totals(rfm: DataFrame) -> DataFrame:
    """Return one row with the VIP count, VIP revenue over the last year, and the at-risk customer count."""
    return rfm.selectExpr(
        "count_if(is_vip) AS vip_count",
        "sum(total_revenue) FILTER (WHERE is_vip) AS vip_revenue",
        "count_if(segment = 'AT_RISK') AS at_risk_count",
    )


def segments(rfm: DataFrame) -> DataFrame:
    """Count customers per segment, omitting empty segments."""
    return rfm.groupBy("segment").agg(F.count("*").alias("customers"))


def top_vip(rfm: DataFrame, count: int = 20) -> DataFrame:
    """Return the top VIP customers by revenue over the last year."""
    return top_n(
        rfm.filter("is_vip"), count, F.desc("total_revenue"), "customer_id"
    ).select(
        "customer_id",
        "position",
        "segment",
        "order_count",
        "total_revenue",
        "recency_days",
        "last_order_date",
    )
