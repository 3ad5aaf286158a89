"""Every job that has SQL beside it returns what that SQL returns."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.shops import bag
from tests.statements import STATEMENTS, run_sql
from tillwork.catalog import JOBS

SORTED_JOBS = [
    "category_list",
    "category_performance",
    "category_revenue_share",
    "cohort_heatmap_cells",
    "cohort_matrix",
    "cohort_retention",
    "customer_ltv",
    "filtered_category_revenue",
    "filtered_top_customers",
    "monthly_sales_trend",
]


@pytest.fixture(scope="module")
def runs(request, shops):
    """Start the jobs of all selected cases side by side, as each alone leaves most cores idle."""

    def run(name, shop):
        result = JOBS[name](*shop)
        return result.columns, bag(result)

    cases = [
        (item.callspec.params["name"], shops[item.callspec.params["any_shop"]])
        for item in request.session.items
        if item.originalname == test_job_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_its_sql(runs, any_shop, name):
    expected_columns, expected = run_sql(any_shop[1], STATEMENTS[name])
    columns, rows = runs[name, any_shop].result()
    assert columns == expected_columns
    assert rows == bag(expected)
