"""Report tests on a small dataset whose expected values were calculated by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.shops import bag, write_data_folder
from tillwork.catalog import JOBS

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))

# Two products tie on revenue, one is free, one has no orders, and two categories differ only by
# a trailing space.
PRODUCTS = [
    (1, "p1", "Hose", "Garden", D(10)),
    (2, "p2", "Rake", "Garden", D(5)),
    (3, "p3", "Ball", "Toys", D(0)),
    (4, "p4", "Kite", "Toys ", D("2.5")),
    (5, "p5", "Lamp", "Lighting", D(7)),
]

# Two synthetic users share a name and tie on lifetime value, the third has no orders, and the
# fourth has an order before signup.
USERS = [
    (1, "u1", "Ana", "e1", date(2025, 1, 31)),
    (2, "u2", "Ana", "e2", date(2025, 1, 2)),
    (3, "u3", "Cy", "e3", date(2025, 1, 15)),
    (4, "u4", "Di", "e4", date(2025, 3, 10)),
]

# Columns: order_id, user_id, product_id, order_date, quantity.
# User 8 and product 9 are missing from the store, and April has no orders.
SALES = [
    (7, 1, 1, datetime(2025, 2, 1, 0, 0, 0, 1), 1),
    (4, 4, 4, datetime(2025, 2, 27), 1),
    (1, 1, 2, datetime(2025, 3, 1), 2),
    (2, 1, 3, datetime(2025, 3, 1, 12), 1),
    (3, 2, 1, datetime(2025, 3, 3), 2),
    (6, 8, 2, datetime(2025, 3, 3), 4),
    (5, 4, 9, datetime(2025, 5, 2), 1),
]

# Only the first price has an effect: the others are invalid, round to the stored price, or have
# an unmatched source ID.
NEW_PRICES = [("p1", 12.005), ("p1", -1.0), ("p2", 5.004), ("P4", 9.0)]
NEW_SIGNUPS = [("u4", date(2025, 1, 20)), ("u4", None), ("not stored", JAN)]

EXPECTED = {
    "category_list": [("Garden",), ("Lighting",), ("Toys",), ("Toys ",)],
    "order_date_bounds": [(datetime(2025, 2, 1, 0, 0, 0, 1), datetime(2025, 5, 2))],
    "category_performance": [("Garden", 9, 60), ("Toys ", 1, 2.5), ("Toys", 1, 0)],
    "category_revenue_share": [
        ("Garden", 9, 60, 96),
        ("Toys ", 1, 2.5, 4),
        ("Toys", 1, 0, 0),
    ],
    "filtered_category_revenue": [("Garden", 50), ("Toys", 0)],
    "monthly_sales_trend": [(MAR, 50, 4)],
    "product_performance": [
        (1, "Garden", 2, 2, 3, 30, 1, 50),
        (2, "Garden", 2, 2, 6, 30, 1, 50),
        (3, "Toys", 1, 1, 1, 0, 1, None),
        (4, "Toys ", 1, 1, 1, 2.5, 1, 100),
        (5, "Lighting", 0, 0, 0, 0, 1, None),
    ],
    "kpi_cube": [
        ("month_category", "2025-02", "Garden", 1, 1, 10, 10),
        ("month_category", "2025-02", "Toys ", 1, 1, 2.5, 2.5),
        ("month_category", "2025-03", "Garden", 3, 3, 50, D("16.67")),
        ("month_category", "2025-03", "Toys", 1, 1, 0, 0),
        ("month", "2025-02", "", 2, 2, 12.5, 6.25),
        ("month", "2025-03", "", 4, 3, 50, 12.5),
        ("category", "", "Garden", 4, 3, 60, 15),
        ("category", "", "Toys", 1, 1, 0, 0),
        ("category", "", "Toys ", 1, 1, 2.5, 2.5),
        ("all", "", "", 6, 4, 62.5, D("10.42")),
    ],
    "rolling_kpis": [
        (FEB, 1, 10, 1, 10, 1),
        *((date(2025, 2, day), 0, 0, 1, 10, 1) for day in range(2, 27)),
        (date(2025, 2, 27), 1, 2.5, 2, 12.5, 2),
        (date(2025, 2, 28), 0, 0, 2, 12.5, 2),
        (MAR, 2, 10, 4, 22.5, 2),
        (date(2025, 3, 2), 0, 0, 4, 22.5, 2),
        (date(2025, 3, 3), 2, 40, 5, 52.5, 4),
    ],
    "customer_ltv_ranking": [
        (1, 3, 20, 1, 40, D("94.12")),
        (2, 1, 20, 1, 40, D("94.12")),
        (4, 1, 2.5, 3, 42.5, 100),
    ],
    "top_customers_by_category": [
        ("Garden", 1, 1, "Ana", 2, 3, 20),
        ("Garden", 2, 2, "Ana", 1, 2, 20),
        ("Toys", 1, 1, "Ana", 1, 1, 0),
        ("Toys ", 1, 4, "Di", 1, 1, 2.5),
    ],
    "rfm_scores": [
        (1, 2, 3, 20, 2, 4, 2),
        (2, 0, 1, 20, 3, 1, 2),
        (4, 4, 1, 2.5, 1, 1, 1),
        (8, 0, 1, 20, 3, 1, 2),
    ],
    "repeat_purchase_gaps": [
        (1, 3, 1, 14, 28),
        (2, 1, 60, None, None),
        (3, 0, None, None, None),
        (4, 2, -11, 64, 64),
    ],
    "cohort_heatmap_cells": [
        ("2025-01-01", 1, D("33.33")),
        ("2025-01-01", 2, D("66.67")),
        ("2025-03-01", -1, 100),
        ("2025-03-01", 2, 100),
    ],
    "cohort_matrix": [
        ("2025-01-01", (-1, 1, 2), (None, D("33.33"), D("66.67"))),
        ("2025-03-01", (-1, 1, 2), (100, None, 100)),
    ],
    "cohort_ltv_curve": [
        (JAN, 1, 3, 10, 10, D("3.33")),
        (JAN, 2, 3, 30, 40, D("13.33")),
        (MAR, -1, 1, 2.5, 2.5, 2.5),
    ],
    "first_order_retention": [
        (FEB, 2, 0, 2, 100),
        (FEB, 2, 1, 1, 50),
        (FEB, 2, 3, 1, 50),
        (MAR, 2, 0, 2, 100),
    ],
    "customer_lifecycle": [
        (FEB, 2, 2, 0, 0, 0),
        (MAR, 3, 2, 1, 0, 1),
        (APR, 0, 0, 0, 0, 3),
        (MAY, 1, 0, 0, 1, 0),
    ],
    "price_restatement": [
        (FEB, "Garden", 10, D("12.01"), D("2.01"), 1),
        (FEB, "Toys ", 2.5, 2.5, 0, 0),
        (MAR, "Garden", 50, D("54.02"), D("4.02"), 1),
        (MAR, "Toys", 0, 0, 0, 0),
    ],
    "cohort_restatement": [
        (JAN, 1, 3, 4, 1, 2),
        (JAN, 2, 3, 4, 2, 2),
        (JAN, 4, 3, 4, 0, 1),
        (MAR, -1, 1, 0, 1, 0),
        (MAR, 2, 1, 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("by-hand"),
        store_products=PRODUCTS,
        store_users=USERS,
        store_orders=[
            (n, f"o{n}", f"u{u}", f"p{p}", u, p, *rest) for n, u, p, *rest in SALES
        ],
        raw_products=[
            (n, 1, p, "Name", "Other", price) for n, (p, price) in enumerate(NEW_PRICES)
        ],
        raw_users=[
            (n, 1, user, "Name", "e", day) for n, (user, day) in enumerate(NEW_SIGNUPS)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    assert bag(JOBS[name](spark, shop)) == bag(EXPECTED[name])
