"""Per-product seasonal profiles that model daily demand as a month factor times a weekday factor."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.forecasting.design import ForecastSettings
from tillworks.forecasting.solvers import scale_factors
from tillworks.models.demand import SOLD_QTY
from tillworks.models.staging import filter_recent


def fit_seasonal_factors(
    history: DataFrame, as_of: date, settings: ForecastSettings
) -> DataFrame:
    """Fit factors that match each product's sales totals by month and by weekday; weekday factors average 1.

    Simple averages would confound month and weekday effects (e.g. in a month with five weekends), so
    both sets of factors are fitted jointly on the product's 84 month-by-weekday totals.
    """
    cells = (
        filter_recent(history, as_of, settings.train_window_days, "ds")
        .groupBy("product_code", "month", "day_of_week")
        .agg(F.expr("count(*) AS day_count"), F.expr(f"{SOLD_QTY} AS actual_qty"))
        .selectExpr(
            "*", "(month - 1) * 7 + day_of_week AS at", "double(actual_qty) AS qty"
        )
    )
    return (
        cells.groupBy("product_code")
        .agg(
            F.expr(
                "collect_list(struct(at, qty, month, day_of_week, day_count, actual_qty)) AS cells"
            ),
            F.expr("sum(day_count) AS days"),
        )
        .filter(f"days >= {settings.min_history_days}")
        .withColumn("factors", F.arrow_udf(scale_factors, "array<double>")("cells"))
        .selectExpr("product_code", "factors", "inline(cells)")
        .selectExpr(
            "*",
            "factors[month - 1] AS month_factor",
            "factors[12 + day_of_week] AS weekday_factor",
        )
        .selectExpr(
            "* EXCEPT (factors, at, qty)",
            "month_factor * weekday_factor AS fitted_daily_qty",
        )
    )
