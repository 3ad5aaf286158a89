"""Models beat their baselines on held-out orders, avoid data leakage, and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import score_unpurchased_products
from tests.shops import bag, read_table, write_data_folder
from tests.statements import expected_rows, run_sql
from tillwork.models import jobs, recommendations
from tillwork.models.linear import LinearModel
from tillwork.models.segments import Segmentation
from tillwork.sources.commits import TableSet

CUTOFF = datetime(2025, 10, 1)
ORDER_LINES_SQL = "store_orders JOIN store_products USING (product_id)"
BEFORE_CUTOFF_FILTER = "order_date < '2025-10-01'"
PRIOR_QUARTER_FILTER = f"{BEFORE_CUTOFF_FILTER} AND order_date >= '2025-07-01'"
HORIZON_FILTER = "order_date >= '2025-10-01' AND order_date < '2026-01-01'"

PREDICTION_COLUMNS = {
    jobs.retention_prediction: ["user_id", "probability"],
    jobs.ltv_prediction: ["user_id", "past_ltv", "predicted_revenue"],
    jobs.category_revenue_forecast: ["category", "day", "forecast_revenue"],
    jobs.product_recommendations: ["user_id", "rank", "product_id", "score"],
}


def read_evaluation_metrics(spark, output):
    return {
        row.metric: row[1:]
        for row in TableSet(spark, output).read("evaluation").collect()
    }


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )


def test_segments_are_compact_and_deterministic(spark, strained, sample_shop, tmp_path):
    segments_df = jobs.customer_segments(spark, sample_shop, output=tmp_path)
    buyers = segments_df.collect()
    rfm_rows = expected_rows(sample_shop, "rfm_scores")
    assert bag(buyer[:4] for buyer in buyers) == bag(row[:4] for row in rfm_rows)

    features = np.log1p(np.array([buyer[1:4] for buyer in buyers], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([buyer.segment for buyer in buyers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroids = (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroids == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()

    assert bag(jobs.customer_segments(strained, sample_shop)) == bag(buyers)
    tables = TableSet(spark, tmp_path)
    model = Segmentation.from_tables(
        tables.read("segment_scaling"), tables.read("segment_centres")
    )
    assert bag(model.assign(segments_df.drop("segment"))) == bag(buyers)


def test_retention_model_meets_brier_score_and_auc_thresholds(
    spark, sample_shop, tmp_path
):
    predictions_df = jobs.retention_prediction(spark, sample_shop, output=tmp_path)
    _, buyers = run_sql(
        sample_shop,
        f"""SELECT user_id, bool_or({HORIZON_FILTER}), max(order_date) FILTER ({BEFORE_CUTOFF_FILTER}) AS latest
            FROM store_orders JOIN store_users USING (user_id)
            GROUP BY user_id HAVING latest IS NOT NULL ORDER BY user_id""",
    )
    rows = sorted(predictions_df.collect())
    assert [row[:2] for row in rows] == [buyer[:2] for buyer in buyers]

    probabilities, labels = (np.array([row[index] for row in rows]) for index in (2, 1))
    brier_score = ((probabilities - labels) ** 2).mean()
    auc = area_under_roc(probabilities, labels)
    recency_auc = area_under_roc([buyer[2] for buyer in buyers], labels)
    assert brier_score < labels.var() and auc >= recency_auc - 0.03
    assert read_evaluation_metrics(spark, tmp_path) == {
        "mean_squared_error": pytest.approx((brier_score, labels.var())),
        "area_under_roc": pytest.approx((auc, recency_auc)),
    }
    saved_model = LinearModel.from_table(TableSet(spark, tmp_path).read("model"))
    assert saved_model.weights["sqrt_days_since_last"] < 0


def test_ltv_prediction_beats_prior_quarter_baseline(spark, sample_shop, tmp_path):
    rows = sorted(jobs.ltv_prediction(spark, sample_shop, output=tmp_path).collect())
    _, buyers = run_sql(
        sample_shop,
        f"""SELECT user_id, sum(quantity * price) FILTER ({BEFORE_CUTOFF_FILTER}) AS past,
                   coalesce(sum(quantity * price) FILTER ({HORIZON_FILTER}), 0),
                   coalesce(sum(quantity * price) FILTER ({PRIOR_QUARTER_FILTER}), 0)
            FROM {ORDER_LINES_SQL} JOIN store_users USING (user_id)
            GROUP BY user_id HAVING past IS NOT NULL ORDER BY user_id""",
    )
    assert [row[:3] for row in rows] == [buyer[:3] for buyer in buyers]
    error = sum(abs(row.predicted_revenue - float(row.actual_revenue)) for row in rows)
    baseline_error = float(sum(abs(buyer[3] - buyer[2]) for buyer in buyers))
    assert error < baseline_error
    assert read_evaluation_metrics(spark, tmp_path) == {
        "total_absolute_error": pytest.approx((error, baseline_error))
    }


def test_forecast_beats_daily_mean_baseline(spark, large_shop, tmp_path):
    rows = jobs.category_revenue_forecast(spark, large_shop, output=tmp_path).collect()
    sql = f"SELECT category, order_date::DATE, sum(quantity * price) FROM {ORDER_LINES_SQL} GROUP BY ALL"
    daily_revenue = {row[:2]: row[2] for row in run_sql(large_shop, sql)[1]}
    history_days = (CUTOFF.date() - min(day for _, day in daily_revenue)).days
    daily_means = defaultdict(float)
    for (category, day), revenue in daily_revenue.items():
        if day < CUTOFF.date():
            daily_means[category] += float(revenue) / history_days

    keys = [
        (category, date(2025, 10, day))
        for category in daily_means
        for day in range(1, 29)
    ]
    assert bag(row[:3] for row in rows) == bag(
        (*key, daily_revenue.get(key, 0)) for key in keys
    )
    error = sum(abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows)
    baseline_error = sum(
        abs(daily_means[row.category] - float(row.actual_revenue)) for row in rows
    )
    assert error <= 0.8 * baseline_error
    assert read_evaluation_metrics(spark, tmp_path) == {
        "total_absolute_error": pytest.approx((error, baseline_error))
    }


def test_recommendations_match_brute_force_scoring(any_shop, tmp_path):
    session, data_dir = any_shop
    recs_by_user = defaultdict(list)
    for row in sorted(
        jobs.product_recommendations(session, data_dir, output=tmp_path).collect()
    ):
        recs_by_user[row.user_id].append(row)
    prior = TableSet(session, tmp_path).read("taste_prior").first().prior
    sql = f"SELECT DISTINCT user_id, product_id, category FROM {ORDER_LINES_SQL} WHERE {BEFORE_CUTOFF_FILTER}"
    purchases = run_sql(data_dir, sql)[1]
    popularity = Counter(purchase[1] for purchase in purchases)

    holdout = {
        order[4:6]
        for order in read_table(data_dir, "store_orders")
        if order[6] >= CUTOFF
    }
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    hits = baseline_hits = 0
    for user, scores in score_unpurchased_products(purchases, prior):
        rows = recs_by_user.pop(user, [])
        assert [row.rank for row in rows] == list(
            range(1, len({r.product_id for r in rows}) + 1)
        )
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [scores[row.product_id] for row in rows] == top_scores
        assert [row.score for row in rows] == top_scores
        hits += sum((user, row.product_id) in holdout for row in rows)
        baseline_recs = [product for product in best_sellers if product in scores][:10]
        baseline_hits += sum((user, product) in holdout for product in baseline_recs)
    assert not recs_by_user
    assert read_evaluation_metrics(session, tmp_path) == {"hits": (hits, baseline_hits)}
    assert hits > baseline_hits or baseline_hits < 200


def test_outlier_account_does_not_mask_other_users_preferences(spark):
    outlier_pairs = [(0, product) for product in range(3000)]
    regular_pairs = [(user, user + 5 * n) for user in range(1, 60) for n in range(4)]
    rows = [
        (user, product, f"c{product % 5}")
        for user, product in outlier_pairs[:-3] + regular_pairs
    ]
    purchases_df = spark.createDataFrame(
        [*rows, (99, 2999, "c4")], "user_id long, product_id long, category string"
    )
    recs = recommendations.recommend(
        recommendations.fit(purchases_df), purchases_df, 10
    ).collect()
    assert [row.product_id for row in recs if row.user_id == 0] == [2999]
    assert all(row.product_id % 5 == row.user_id % 5 for row in recs if row.user_id)


def test_recommendations_use_similar_users_within_single_category(spark):
    """Each of 40 regions buys its own 12 products, and all products share one category."""
    rows = [
        (user, 100 * (user % 40) + product, "Garden")
        for user in range(4400)
        for product in (0, 1 + user // 40 % 11)
    ]
    purchases_df = spark.createDataFrame(
        rows, "user_id long, product_id long, category string"
    )
    recs = recommendations.recommend(
        recommendations.fit(purchases_df), purchases_df, 10
    ).collect()
    assert len(recs) == 44_000
    assert all(row.product_id // 100 == row.user_id % 40 for row in recs)


def test_nearly_identical_features_produce_no_empty_segments(spark, tmp_path):
    prices = [Decimal(0), *(1000 + Decimal(n) / 100 for n in range(1, 1201))]
    day = datetime(2025, 5, 1)
    data_dir = write_data_folder(
        tmp_path,
        store_products=[
            (n, f"p{n}", "Pen", "Office", price) for n, price in enumerate(prices)
        ],
        store_orders=[
            (n, f"o{n}", "u", "p", n, max(n - 299, 0), day, 1) for n in range(1500)
        ],
    )
    assert {
        row.segment for row in jobs.customer_segments(spark, data_dir).collect()
    } == set(range(5))


def test_forecast_preserves_weekly_seasonality_with_no_sunday_sales(spark, tmp_path):
    orders_by_weekday = [10, 10, 10, 10, 10, 30, 0]
    days = [CUTOFF - timedelta(days=offset) for offset in range(1, 141)]
    order_dates = [day for day in days for _ in range(orders_by_weekday[day.weekday()])]
    data_dir = write_data_folder(
        tmp_path,
        store_products=[(1, "p", "Pen", "Office", Decimal(1))],
        store_orders=[
            (n, f"o{n}", "u", "p", 1, 1, day, 1) for n, day in enumerate(order_dates)
        ],
    )
    forecasts = jobs.category_revenue_forecast(spark, data_dir).collect()
    expected = [orders_by_weekday[row.day.weekday()] for row in forecasts]
    assert len(forecasts) == 28
    assert [row.forecast_revenue for row in forecasts] == pytest.approx(
        expected, abs=0.2
    )


@pytest.fixture(scope="module")
def other_future(small_shop, tmp_path_factory):
    """Return the small shop with all orders on or after the cutoff replaced by one huge order."""
    tables = {
        name: read_table(small_shop, name) for name in ("store_products", "store_users")
    }
    orders = [
        order for order in read_table(small_shop, "store_orders") if order[6] < CUTOFF
    ]
    orders.append((10**9, "huge", *orders[0][2:6], CUTOFF, 10**6))
    return write_data_folder(
        tmp_path_factory.mktemp("future"), store_orders=orders[::-1], **tables
    )


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_holdout_orders_do_not_affect_predictions(
    spark, strained, small_shop, other_future, job
):
    expected_df = job(spark, small_shop).select(*PREDICTION_COLUMNS[job])
    assert bag(job(strained, other_future).select(*PREDICTION_COLUMNS[job])) == bag(
        expected_df
    )


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory):
    """Return a shop with two buyers who have the same history, only one of whom orders again."""
    orders = [
        (1, datetime(2025, 5, 1)),
        (2, datetime(2025, 5, 1)),
        (1, datetime(2025, 9, 30)),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("tiny"),
        store_products=[(1, "p", "Pen", "Office", Decimal(2))],
        store_users=[(n, f"u{n}", "N", f"e{n}", date(2025, 1, 1)) for n in (1, 2)],
        store_orders=[
            (n, f"o{n}", f"u{u}", "p", u, 1, day, 1)
            for n, (u, day) in enumerate(orders)
        ],
    )


@pytest.mark.parametrize("shop", ["odd_shop", "tiny_shop", "empty_shop"])
@pytest.mark.parametrize("job", [jobs.customer_segments, *PREDICTION_COLUMNS])
def test_predictions_are_finite_and_non_negative_on_edge_cases(
    spark, request, shop, job
):
    predictions = [
        row[-1] for row in job(spark, request.getfixturevalue(shop)).collect()
    ]
    assert all(math.isfinite(value) and value >= 0 for value in predictions)
    assert predictions or shop != "odd_shop"
