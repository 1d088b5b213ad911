"""Daily demand per product, with monthly seasonality and holiday lift.

Order lines are pre-aggregated by product and day before any grouping by product alone. This avoids
skew, because even the best seller has at most one row per calendar day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.calendar import holiday_days, get_holiday_years
from tillworks.functions.literals import first_match, lookup_label
from tillworks.functions.numbers import rounded_ratio
from tillworks.models.staging import filter_recent
from tillworks.session import task_count

MIN_SALES_DAYS = 30
SEASONALITY_LOOKBACK_DAYS = 730

# Total quantity over demand history rows. Most days have no sales, and skipping them saves decimal additions.
SOLD_QTY = "coalesce(sum(qty_sold) FILTER (WHERE order_count > 0), 0)"

SEASON_RULES = (
    ("seasonal_index >= 1.5", "PEAK"),
    ("seasonal_index >= 1.2", "HIGH"),
    ("seasonal_index >= 0.8", "NORMAL"),
    ("seasonal_index >= 0.5", "LOW"),
    ("true", "OFF_SEASON"),
)
# Dashboard label suffixes for notable months.
MONTH_NOTES = {2: " (Tết)", 6: " (Hè)", 7: " (Hè)", 12: " (Cuối năm)"}
MONTH_LABELS = {
    month: f"Tháng {month}{MONTH_NOTES.get(month, '')}" for month in range(1, 13)
}


def product_days(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by product and sale date ``ds``. Lines with a null product code count as one product.

    All product models derive from these rows, so a build scans the order lines only once for them.
    """
    return lines.groupBy("product_code", F.col("order_date_day").alias("ds")).agg(
        F.expr("CAST(sum(qty_sold) AS decimal(38,2)) AS qty_sold"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("count(*) AS order_count"),
        F.expr("sum(gross_profit) AS gross_profit"),
        F.expr("sum(gross_margin_pct) AS margin_sum"),
    )


def demand_history(
    days: DataFrame, as_of: date, min_sales_days: int = MIN_SALES_DAYS
) -> DataFrame:
    """Return one row per day from first sale to ``as_of``, for products sold on at least ``min_sales_days`` days.

    Each ``product_days`` row is exploded to zero-fill the gap until the next sale, which avoids a calendar join.
    """
    product_window = Window.partitionBy("product_code").orderBy("sold_on")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_ranges = (
        days.filter("product_code IS NOT NULL")
        .withColumnRenamed("ds", "sold_on")
        # Use a fixed partition count, because sizing by these rows would leave too few partitions after the explode.
        .repartition(task_count(days.sparkSession), "product_code")
        .withColumns(
            {
                "selling_days": F.count("*").over(unbounded_window),
                "launch": F.min("sold_on").over(unbounded_window),
                "quiet_until": F.least(
                    F.date_sub(F.lead("sold_on").over(product_window), 1), F.lit(as_of)
                ),
            }
        )
        .filter(f"selling_days >= {min_sales_days} AND sold_on <= quiet_until")
    )
    return date_ranges.selectExpr(
        "*", "explode(sequence(sold_on, quiet_until)) AS ds"
    ).selectExpr(
        "product_code",
        "ds",
        "IF(ds = sold_on, qty_sold, 0) AS qty_sold",
        "IF(ds = sold_on, revenue, 0) AS revenue",
        "IF(ds = sold_on, order_count, 0) AS order_count",
        "year(ds) AS year",
        "month(ds) AS month",
        "day(ds) AS day_of_month",
        "dayofweek(ds) - 1 AS day_of_week",
        "weekofyear(ds) AS iso_week",
        "int(weekday(ds) >= 5) AS is_weekend",
        "datediff(ds, launch) AS days_since_launch",
    )


def product_seasonality(history: DataFrame, as_of: date) -> DataFrame:
    """Compute the seasonal index and year-over-year growth per product and calendar month over the last two years."""
    month_window = Window.partitionBy("product_code", "month").orderBy("year")
    product_window = Window.partitionBy("product_code")
    monthly_stats = (
        filter_recent(history, as_of, SEASONALITY_LOOKBACK_DAYS, "ds")
        .groupBy("product_code", "month", "year")
        .agg(
            F.expr(f"CAST({SOLD_QTY} AS decimal(20,2)) AS qty"),
            F.expr("count(*) AS days"),
        )
        .withColumn("qty_before", F.lag("qty").over(month_window))
        .withColumn(
            "growth", F.expr("CAST(try_divide(qty, qty_before) AS decimal(34,18)) - 1")
        )
        .groupBy("product_code", "month")
        .agg(
            F.expr("sum(qty) AS qty"),
            F.expr("sum(days) AS days"),
            F.expr("int(count(*)) AS years_observed"),
            # Reduce the scale so that repeating decimals such as thirds still sum to an exact rounding midpoint.
            F.expr("CAST(sum(growth) AS decimal(30,15)) * 100 AS growth_pct"),
            F.expr("count(growth) AS growth_years"),
        )
        .withColumns(
            {
                "all_qty": F.sum("qty").over(product_window),
                "all_days": F.sum("days").over(product_window),
            }
        )
        .withColumn(
            "seasonal_index",
            F.coalesce(rounded_ratio("qty * all_days", "all_qty * days"), F.lit(1)),
        )
    )
    # Truncating to four decimal places doesn't change the rounded quotient, since the divisor is an integer.
    mean_growth = rounded_ratio("growth_pct - growth_pct % 0.0001", "growth_years")
    return monthly_stats.select(
        "product_code",
        "month",
        lookup_label(F.col("month"), MONTH_LABELS).alias("month_label"),
        rounded_ratio("qty", "days").alias("avg_qty_in_month"),
        rounded_ratio("all_qty", "all_days").alias("avg_qty_overall"),
        "seasonal_index",
        first_match(SEASON_RULES).alias("season_status"),
        "years_observed",
        F.coalesce(mean_growth, F.lit(0)).alias("avg_yoy_growth_pct"),
    )


def holiday_demand_lift(history: DataFrame, as_of: date) -> DataFrame:
    """Compute each product's mean daily quantity around each holiday, relative to its non-holiday baseline."""
    years = get_holiday_years(as_of - timedelta(SEASONALITY_LOOKBACK_DAYS), as_of)
    calendar = F.broadcast(
        holiday_days(history.sparkSession, years).selectExpr("day AS ds", "holiday")
    )
    baseline_qty = F.max(F.expr("IF(holiday IS NULL, holiday_avg_qty, NULL)")).over(
        Window.partitionBy("product_code")
    )
    return (
        filter_recent(history, as_of, SEASONALITY_LOOKBACK_DAYS, "ds")
        .join(calendar, "ds", "left")
        .groupBy("product_code", "holiday")
        .agg(
            F.expr("count(*) AS holiday_days"),
            F.expr(f"double({SOLD_QTY}) / count(*) AS holiday_avg_qty"),
        )
        .withColumn("ordinary_avg_qty", baseline_qty)
        .filter("holiday IS NOT NULL")
        .withColumn("lift", F.try_divide("holiday_avg_qty", "ordinary_avg_qty"))
    )
