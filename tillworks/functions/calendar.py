"""The Vietnamese retail calendar: holidays, their sales impact windows, and selling seasons."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.literals import create_literal_df, lookup_label

log = logging.getLogger(__name__)

# Gregorian dates of the lunar holidays. Extend both tuples to support more years.
LUNAR_NEW_YEAR_STARTS = (
    date(2022, 1, 29),
    date(2023, 1, 20),
    date(2024, 2, 8),
    date(2025, 1, 25),
    date(2026, 2, 15),
    date(2027, 2, 4),
    date(2028, 1, 24),
)
MID_AUTUMN_DAYS = (
    date(2022, 9, 10),
    date(2023, 9, 29),
    date(2024, 9, 17),
    date(2025, 10, 6),
    date(2026, 9, 25),
    date(2027, 9, 15),
    date(2028, 10, 3),
)
LUNAR_YEARS = tuple(day.year for day in LUNAR_NEW_YEAR_STARTS)
LUNAR_NEW_YEAR_BREAK_DAYS = 9

# Fixed-date holidays and sale days, as (month, day).
YEARLY_HOLIDAYS = {
    "tet_duong_lich": (1, 1),
    "8_3__phu_nu": (3, 8),
    "giai_phong_mien_nam": (4, 30),
    "quoc_te_lao_đong": (5, 1),
    "quoc_khanh": (9, 2),
    "20_10__phu_nu_vn": (10, 20),
    "sale_11_11": (11, 11),
    "nha_giao_vn": (11, 20),
    "sale_12_12": (12, 12),
    "giang_sinh": (12, 25),
}

# Selling seasons and their months.
SEASONS = {
    "TẾT": (1, 2),
    "HÈ": (5, 6, 7),
    "TRUNG THU": (9,),
    "CUỐI NĂM (Sale)": (11, 12),
}
DEFAULT_SEASON = "BÌNH THƯỜNG"
HIGH_SEASON_MONTHS = (1, 2, 5, 6, 7, 11, 12)

FRIDAY = 4


@dataclass(frozen=True)
class Holiday:
    """A single occurrence of a holiday and the window of days in which it affects sales."""

    name: str
    day: date
    days_before: int = 1
    days_after: int = 1

    @property
    def window(self) -> list[date]:
        return [
            self.day + timedelta(offset)
            for offset in range(-self.days_before, self.days_after + 1)
        ]


def holidays(years: Collection[int] = LUNAR_YEARS) -> list[Holiday]:
    """Return all holidays in ``years``. For years without lunar dates, warn and omit the lunar holidays."""
    if missing_years := sorted(set(years) - set(LUNAR_YEARS)):
        log.warning("The calendar has no lunar holidays for %s.", missing_years)
    result = [
        Holiday("tet_lunar_new_year", day, 7, 7)
        for day in LUNAR_NEW_YEAR_STARTS
        if day.year in years
    ]
    result += [
        Holiday("mid_autumn", day, 3, 1) for day in MID_AUTUMN_DAYS if day.year in years
    ]
    for year in years:
        month_end = date(year, 11, 30)
        last_friday = month_end - timedelta((month_end.weekday() - FRIDAY) % 7)
        result.append(Holiday("black_friday", last_friday, 1, 2))
        result += [
            Holiday(name, date(year, *month_day))
            for name, month_day in YEARLY_HOLIDAYS.items()
        ]
    return result


def holiday_days(
    spark: SparkSession, years: Collection[int] = LUNAR_YEARS
) -> DataFrame:
    """Return one row per holiday and ``day`` in its window, so dates can be matched with an equi-join.

    The result has 54 rows per calendar year regardless of data volume, so it is always safe to broadcast.
    """
    rows = (
        {
            "holiday": h.name,
            "holiday_date": h.day,
            "window_start": h.window[0],
            "window_end": h.window[-1],
        }
        for h in holidays(years)
    )
    windows_df = create_literal_df(
        spark,
        rows,
        "holiday string, holiday_date date, window_start date, window_end date",
    )
    return windows_df.selectExpr(
        "*", "explode(sequence(window_start, window_end)) AS day"
    )


def get_holiday_years(start_date: date, end_date: date) -> range:
    """Return the years whose holidays can affect a date range. The New Year window starts on December 31."""
    return range(start_date.year, (end_date + timedelta(1)).year + 1)


def season(date_col: str) -> Column:
    """Return the selling season for a date column."""
    season_by_month = {
        month: name for name, months in SEASONS.items() for month in months
    }
    return F.coalesce(
        lookup_label(F.month(date_col), season_by_month), F.lit(DEFAULT_SEASON)
    )


def is_high_season(date_col: str) -> Column:
    """Return whether a date falls in a high-season month."""
    return F.month(date_col).isin(*HIGH_SEASON_MONTHS)


def in_lunar_new_year(date_col: str) -> Column:
    """Return whether a date falls within the Lunar New Year break."""
    end_offset = timedelta(LUNAR_NEW_YEAR_BREAK_DAYS - 1)
    conditions = (
        f"{date_col} BETWEEN DATE '{start}' AND DATE '{start + end_offset}'"
        for start in LUNAR_NEW_YEAR_STARTS
    )
    return F.expr(" OR ".join(conditions))
