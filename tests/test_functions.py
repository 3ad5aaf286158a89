"""Tests for the money and date column expressions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.brute_force import round_to_cents
from tests.shops import INVALID_PRICES, VALID_PRICES, collect_rows
from tillwork.functions.dates import (
    format_year_month,
    month_of,
    calendar_months_between,
)
from tillwork.functions.money import percentage, ratio, to_price


def reference_ratio(numerator, denominator):
    if not denominator:
        return None
    exact = Fraction(numerator) / Fraction(denominator)
    hundredths = int(abs(exact) * 100 + Fraction(1, 2))
    return Decimal(f"{hundredths if exact >= 0 else -hundredths}e-2")


def test_ratios_are_exact_and_rounded_once(spark):
    rng = random.Random(0)
    pairs = [
        ("23", "160"),
        ("12344.96", "100000"),
        ("-0.05", "10"),
        ("1", "-8"),
        ("5", "0"),
    ]
    for _ in range(500):
        limits = (10 ** rng.randint(1, 24) for _ in range(2))
        pairs.append(tuple(f"{rng.randint(-limit, limit)}e-2" for limit in limits))
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    df = spark.createDataFrame(pairs, "a decimal(38,2), b decimal(38,2)")

    assert collect_rows(df.select(ratio(df.a, df.b))) == [
        (reference_ratio(*pair),) for pair in pairs
    ]
    percentages = [
        row[0] for row in df.limit(5).select(percentage(df.a, df.b)).collect()
    ]
    assert percentages == [
        Decimal("14.38"),
        Decimal("12.34"),
        Decimal("-0.50"),
        Decimal("-12.50"),
        None,
    ]


def test_prices_round_from_shortest_decimal_representation(spark):
    prices = [
        *VALID_PRICES,
        *INVALID_PRICES,
        1e300,
        5e-324,
        *(n / 1000 for n in range(-2000, 2000, 5)),
    ]
    df = spark.createDataFrame([(price,) for price in prices], "price double")
    assert collect_rows(df.select(to_price(F.col("price")))) == [
        (round_to_cents(p),) for p in prices
    ]


def test_month_functions_ignore_day_and_session_time_zone(strained):
    rows = [
        (date(2025, 1, 31), datetime(2025, 2, 1)),
        (date(2025, 1, 1), datetime(2024, 12, 31, 23, 59, 59, 999999)),
    ]
    df = strained.createDataFrame(rows, "signup date, ordered timestamp_ntz")
    months_df = df.select(
        month_of("ordered"),
        format_year_month("ordered"),
        calendar_months_between(*df.columns),
    )
    assert collect_rows(months_df) == [
        (date(2025, 2, 1), "2025-02", 1),
        (date(2024, 12, 1), "2024-12", -1),
    ]
