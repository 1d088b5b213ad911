"""Recency, frequency and monetary (RFM) segmentation and predicted customer lifetime value (CLV)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import first_match, lookup_label
from tillworks.functions.numbers import rounded_ratio, round_to_integer
from tillworks.operators.ranking import with_ntiles

NUM_SCORE_LEVELS = 5
RFM_MEASURES = {
    "r_score": "recency_days",
    "f_score": "order_count",
    "m_score": "total_revenue",
}
QUANTILE_ACCURACY = 1000
VIP_REVENUE = 20_000_000
VALUE_HORIZON_DAYS = 730
ONE_OFF_VALUE_FACTOR = 1.5


class Segment(NamedTuple):
    name: str
    rule: str
    advice: str


# Order matters: the first matching rule determines the customer's segment.
SEGMENTS = (
    Segment(
        "CHAMPIONS",
        "r_score = 5 AND f_score >= 4 AND m_score >= 4",
        "Thank them and offer new arrivals first",
    ),
    Segment(
        "LOYAL",
        "r_score >= 4 AND f_score >= 4 AND m_score >= 3",
        "Show the premium range",
    ),
    Segment(
        "NEW_CUSTOMER",
        "r_score = 5 AND f_score = 1",
        "Welcome them and invite a second purchase",
    ),
    Segment(
        "POTENTIAL_LOYAL",
        "r_score >= 4 AND f_score >= 2 AND m_score >= 3",
        "Enrol them in a loyalty reward",
    ),
    Segment(
        "PROMISING",
        "r_score >= 3 AND f_score >= 2 AND m_score >= 2",
        "Suggest what goes with their purchases",
    ),
    Segment(
        "RECENT_LOW_VALUE",
        "r_score >= 4 AND f_score = 1 AND m_score = 1",
        "Introduce the best sellers",
    ),
    Segment(
        "NEED_ATTENTION",
        "r_score = 3 AND f_score = 3 AND m_score = 3",
        "Send a small time-limited offer",
    ),
    Segment(
        "CANT_LOSE",
        "r_score <= 2 AND f_score >= 4 AND m_score >= 4",
        "Have a manager call them now",
    ),
    Segment(
        "AT_RISK",
        "r_score <= 2 AND f_score >= 2 AND m_score >= 3",
        "Make a personal offer and follow up",
    ),
    Segment(
        "HIBERNATING",
        "r_score = 1 AND f_score >= 2",
        "Include them in the next big campaign",
    ),
    Segment(
        "LOST", "r_score = 1 AND f_score = 1", "Reach out only through cheap channels"
    ),
    Segment("OTHERS", "true", "Ask what they are looking for"),
)

RFM_COLUMNS = (
    "customer_id",
    "segment",
    "rfm_code",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "order_count",
    "total_qty",
    "total_revenue",
    "total_gross_profit",
    "avg_order_value",
    "max_order_value",
    "gross_margin_pct",
    "recency_days",
    "avg_days_between_orders",
    "first_order_date",
    "last_order_date",
    "customer_lifetime_days",
    "predicted_clv_2y",
    "revenue_yoy_pct",
    "favorite_product",
    "customer_segment_b2b_b2c",
    "next_best_action",
    "is_vip",
    "needs_winback",
    "is_new",
)


def rfm(metrics: DataFrame) -> DataFrame:
    """Build the RFM segmentation mart from stored or materialized customer metrics."""
    enriched = with_lifetime_value(with_segments(with_scores(metrics)))
    return enriched.withColumn(
        "total_gross_profit", round_to_integer(F.col("total_gross_profit"))
    ).select(*RFM_COLUMNS)


def with_scores(metrics: DataFrame) -> DataFrame:
    """Add RFM scores (1-5) by exact quintile. Ties are broken by customer ID, so equal values may score differently."""
    scored = _invert_recency_score(
        with_ntiles(metrics, RFM_MEASURES, "customer_id", NUM_SCORE_LEVELS)
    )
    return scored.selectExpr(
        "*",
        "100 * r_score + 10 * f_score + m_score AS rfm_code",
        "r_score + f_score + m_score AS rfm_total",
    )


def with_approximate_scores(metrics: DataFrame) -> DataFrame:
    """Add RFM scores by approximate quintile, using sketches to avoid a sort. Equal values get the same score."""
    percentiles = [level / NUM_SCORE_LEVELS for level in range(1, NUM_SCORE_LEVELS)]
    quantile_aggs = (
        F.percentile_approx(
            F.col(measure).cast("double"), percentiles, QUANTILE_ACCURACY
        ).alias(measure)
        for measure in RFM_MEASURES.values()
    )
    score_exprs = {
        score: F.expr(
            f"1 + size(filter(limits.{measure}, limit -> limit < double({measure})))"
        )
        for score, measure in RFM_MEASURES.items()
    }
    boundaries = metrics.agg(F.struct(*quantile_aggs)).scalar()
    return _invert_recency_score(
        metrics.withColumn("limits", boundaries).withColumns(score_exprs).drop("limits")
    )


def with_segments(scored: DataFrame) -> DataFrame:
    """Add the segment, next best action and flags, and round revenue. The VIP flag uses unrounded revenue."""
    segmented = scored.withColumn(
        "segment", first_match((seg.rule, seg.name) for seg in SEGMENTS)
    )
    return segmented.withColumns(
        {
            "next_best_action": lookup_label(
                F.col("segment"), {seg.name: seg.advice for seg in SEGMENTS}
            ),
            "is_vip": F.expr(f"m_score >= 4 AND total_revenue >= {VIP_REVENUE}"),
            "needs_winback": F.expr("segment IN ('AT_RISK', 'CANT_LOSE')"),
            "is_new": F.expr("segment = 'NEW_CUSTOMER'"),
            "total_revenue": round_to_integer(F.col("total_revenue")),
        }
    )


def with_lifetime_value(metrics: DataFrame) -> DataFrame:
    """Add two-year CLV projected from the purchase interval, falling back to a multiple of average order value."""
    projected_clv = rounded_ratio(
        "avg_order_value", "avg_days_between_orders", places=0, times=VALUE_HORIZON_DAYS
    )
    fallback_clv = round_to_integer(F.expr(f"avg_order_value * {ONE_OFF_VALUE_FACTOR}"))
    return metrics.withColumn(
        "predicted_clv_2y", F.coalesce(projected_clv, fallback_clv)
    )


def _invert_recency_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("r_score", F.expr(f"{NUM_SCORE_LEVELS + 1} - r_score"))
