import math
import sys
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tillworks.functions import calendar
from tillworks.functions.literals import create_literal_df
from tillworks.functions.numbers import parse_number, rounded_ratio
from tillworks.functions.text import WHITESPACE, clean
from tillworks.functions.times import parse_feed_time, parse_sheet_time


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def round_half_away_from_zero(value, places):
    return Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    ) * (1 if value > 0 else -1)


@pytest.mark.parametrize(("places", "times"), [(0, 1), (2, 1), (2, 100), (0, 730)])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, places, times):
    rng, pairs = Random(3), [(1, 0), (0, 0), (0, 5), (10**25, 1), (-(10**25), 3)]
    for _ in range(300):
        unit = rng.randrange(1, 10 ** rng.randrange(1, 19))
        midpoint_numerator = unit * rng.randrange(-9999, 9999, 2)
        denominator = rng.choice([2, -2]) * unit * times * 10**places
        pairs += [
            (midpoint_numerator + offset, denominator)
            for offset in (-1, 0, 1, rng.randrange(10**9))
        ]
    df = spark.createDataFrame(
        [(Decimal(f"{a}e-4"), Decimal(f"{b}e-4")) for a, b in pairs],
        "a decimal(38,4), b decimal(38,4)",
    )
    for a, b, ratio in df.withColumn(
        "ratio", rounded_ratio("a", "b", places, times)
    ).collect():
        assert ratio == (
            round_half_away_from_zero(times * Fraction(a) / Fraction(b), places)
            if b
            else None
        ), (a, b)


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {" 2 ": 2, "+.5": Decimal("0.5"), "3.": 3, "-1.005": Decimal("-1.01")}
    expected = valid | dict.fromkeys(
        ["1,5", "1e2", "5%", "", ".", "1\n", "１", "99999999.995", None]
    )
    assert (
        apply_to_texts(
            spark, lambda text: parse_number(text, "decimal(10,2)"), expected
        )
        == expected
    )


def test_parse_feed_time_truncates_to_microseconds_and_rejects_invalid_input(spark):
    valid = {"2026-03-08T02:30:09.1239999": datetime(2026, 3, 8, 2, 30, 9, 123_999)}
    invalid = [
        "2026-02-29T00:00:00",
        "2026-06-30T23:59:60",
        "2026-06-30T10:00:00+07:00",
        "2026-06-30",
        "n/a",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parse_feed_time, expected) == expected


def test_parse_sheet_time_uses_day_first_format(spark):
    valid = {
        "02/03/2026": datetime(2026, 3, 2),
        " 2026-03-02 10:11:12 ": datetime(2026, 3, 2, 10, 11, 12),
    }
    expected = valid | dict.fromkeys(
        ["03/13/2026", "2/3/2026", "02/03/2026 10:11", "01/01/0000", ""]
    )
    assert apply_to_texts(spark, parse_sheet_time, expected) == expected


def test_clean_trims_all_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )
    expected = {
        f"{WHITESPACE}a  à{WHITESPACE}": "a  à",
        WHITESPACE: None,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, clean, expected) == expected


def test_literal_df_preserves_values_exactly(spark):
    record = {
        "text": 'it\'s "đ"\n\U0001f6d2',
        "at": datetime(2026, 3, 8, 2, 30, 0, 123_456),
        "count": 2**62 + 1,
    }
    df = create_literal_df(
        spark, [record, {}], "text string, at timestamp_ntz, count bigint"
    )
    assert [row.asDict() for row in df.collect()] == [record, dict.fromkeys(record)]


def test_calendar_has_thirteen_holidays_per_year(spark):
    assert len(calendar.holidays()) == 13 * 7
    assert calendar.holiday_days(spark).count() == 54 * 7
    black_fridays = [
        holiday.day for holiday in calendar.holidays() if holiday.name == "black_friday"
    ]
    assert black_fridays[1:3] == [date(2023, 11, 24), date(2024, 11, 29)]


def test_years_beyond_lunar_table_keep_non_lunar_holidays(caplog):
    holidays = calendar.holidays(
        calendar.get_holiday_years(date(2028, 6, 1), date(2028, 12, 31))
    )
    assert [
        sum(holiday.day.year == year for holiday in holidays)
        for year in (2027, 2028, 2029)
    ] == [0, 13, 11]
    assert "no lunar holidays for [2029]" in caplog.text
