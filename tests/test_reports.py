"""Reports and filters on a small synthetic dataset with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import collect_rows, write_data_folder
from tillwork.plans.publications import dashboard_refresh
from tillwork.reports import jobs
from tillwork.sources.commits import TableSet

NO_FILTERS = {"start": None, "end": None, "categories": None}
FILTERED_JOBS = [
    jobs.filtered_kpis,
    jobs.monthly_sales_trend,
    jobs.filtered_category_revenue,
    jobs.filtered_top_customers,
    dashboard_refresh,
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Return a shop that covers the reporting edge cases.

    It includes an LTV tie, duplicate user names, a user with no orders, a free product, an unsold
    product, and an order placed before signup.
    """
    users = [("Ada", 1, 31), ("Bo", 1, 5), ("Cy", 1, 20), ("Bo", 3, 10)]
    products = [("Office", "10"), ("Home", "25.5"), ("Promo", "0"), ("Garden", "5")]
    orders = [
        (1, 1, datetime(2025, 1, 31, 9), 2),
        (1, 2, datetime(2025, 2, 1), 2),
        (2, 2, datetime(2025, 2, 1, 5), 2),
        (2, 1, datetime(2025, 2, 14, 12), 2),
        (4, 2, datetime(2025, 2, 20, 8), 1),
        (1, 3, datetime(2025, 4, 1, 10), 3),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("by-hand"),
        store_users=[
            (n, f"u{n}", name, f"u{n}@shop.example", date(2025, month, day))
            for n, (name, month, day) in enumerate(users, start=1)
        ],
        store_products=[
            (n, f"p{n}", f"Product {n}", category, Decimal(price))
            for n, (category, price) in enumerate(products, start=1)
        ],
        store_orders=[
            (n, f"o{n}", f"u{o[0]}", f"p{o[1]}", *o) for n, o in enumerate(orders)
        ],
    )


def test_sales_kpis(spark, shop):
    assert collect_rows(jobs.sales_kpis(spark, shop)) == [
        (6, 3, Decimal("167.50"), Decimal("27.92"))
    ]


def test_tied_customers_share_rank_but_not_row_number(spark, shop):
    ltv_df = jobs.customer_ltv(spark, shop).select(
        "user_id", "lifetime_value_ltv", "customer_rank"
    )
    assert collect_rows(ltv_df) == [(1, 71, 1), (2, 71, 1), (4, 25.5, 3)]
    top_customers_df = jobs.filtered_top_customers(spark, shop, **NO_FILTERS)
    assert collect_rows(top_customers_df) == [
        (1, "Ada", 3, 7, 71),
        (2, "Bo", 2, 4, 71),
        (3, "Bo", 1, 1, 25.5),
    ]
    assert [
        row.user_id for row in jobs.customer_ltv(spark, shop, limit=1).collect()
    ] == [1]


def test_cohorts_include_non_buyers_and_months_before_signup(spark, shop):
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    assert collect_rows(jobs.cohort_retention(spark, shop)) == [
        (january, 3, 0, 1, Decimal("33.33")),
        (january, 3, 1, 2, Decimal("66.67")),
        (january, 3, 3, 1, Decimal("33.33")),
        (march, 1, -1, 1, 100),
    ]


@pytest.mark.parametrize(
    ("end", "orders"),
    [(date(2025, 2, 1), 2), (datetime(2025, 2, 1, 23, 59), 3), (None, 6)],
)
def test_end_date_is_treated_as_midnight_and_none_includes_all_dates(
    spark, shop, end, orders
):
    kpis_df = jobs.filtered_kpis(
        spark, shop, start=date(2025, 1, 31), end=end, categories=None
    )
    assert kpis_df.first().total_orders == orders


def test_kpis_are_null_or_zero_when_no_rows_match(spark, shop):
    assert collect_rows(jobs.filtered_kpis(spark, shop)) == [(0, 0, None, None)]
    assert collect_rows(jobs.filtered_kpis(spark, shop, missing_as_zero=True)) == [
        (0, 0, 0, 0)
    ]


@pytest.mark.parametrize("job", FILTERED_JOBS)
def test_rejects_empty_category_list(spark, shop, job):
    with pytest.raises(ValueError, match="category"):
        job(spark, shop, categories=[])


def test_dashboard_filters_all_panels_except_retention(spark, shop, tmp_path):
    def refresh_and_count_orders(**filters):
        dashboard_refresh(spark, shop, output=tmp_path, **filters)
        return TableSet(spark, tmp_path).read("kpi").first().total_orders

    assert refresh_and_count_orders() == 5
    assert refresh_and_count_orders(start=date(2025, 3, 1)) == 6
    assert (
        refresh_and_count_orders(
            start=date(2025, 2, 2), end=date(2025, 3, 1), categories=["Home"]
        )
        == 1
    )

    panels = TableSet(spark, tmp_path)
    assert collect_rows(panels.read("trend")) == [(date(2025, 2, 1), 25.5, 1)]
    assert panels.read("cohort").count() == 4
    date_bounds = panels.read("date_bounds").first()
    assert date_bounds == (datetime(2025, 1, 31, 9), datetime(2025, 4, 1, 10))
    categories = [row.category for row in panels.read("category_choices").collect()]
    assert categories == ["Garden", "Home", "Office", "Promo"]
