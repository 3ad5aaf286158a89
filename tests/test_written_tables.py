"""Test the tables written by the loading and publishing jobs, including on reruns."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.shops import (
    add_parquet_file,
    generate_edge_case_tables,
    bag,
    make_valid_batch,
    read_table,
    write_data_folder,
)
from tests.statements import expected_rows
from tillwork import USERS, DataFolder
from tillwork.loading import jobs as loading
from tillwork.plans.loads import local_load
from tillwork.plans.publications import publish_report_suite
from tillwork.quality.jobs import check_store_constraints
from tillwork.reports import jobs as reports
from tillwork.sources.commits import TableSet

SIGNUP_DATE = date(2025, 1, 1)


@pytest.fixture
def own_shop(tmp_path):
    """Create a per-test data folder that is safe to write to."""
    return write_data_folder(tmp_path / "shop", **generate_edge_case_tables(seed=1))


def test_upserts_are_idempotent(spark, own_shop):
    original_orders = read_table(own_shop, "store_orders")
    loading.upsert_orders(spark, own_shop, output=own_shop)
    merged_tables = DataFolder(spark, own_shop).store
    jobs = (loading.upsert_products, loading.upsert_users, loading.upsert_orders)
    for job, df in zip(jobs, merged_tables, strict=True):
        assert bag(
            job(spark, own_shop).where("action != 'inserted'").drop("action")
        ) == bag(df)
    assert read_table(own_shop, "store_orders") == original_orders

    stored_users, stored_products = (
        {row[1] for row in df.collect()} for df in merged_tables[1::-1]
    )
    dropped_orders = [
        order
        for order in read_table(own_shop, "raw_orders")
        if order[2] is None
        or order[3] not in stored_users
        or order[4] not in stored_products
    ]
    assert bag(TableSet(spark, own_shop).read("dropped_orders")) == bag(dropped_orders)


def test_surrogate_key_of_deleted_user_is_not_reused(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        store_users=[(1, "a", "N", "x", SIGNUP_DATE), (7, "b", "N", "y", SIGNUP_DATE)],
        user_deletions=[("b", None)],
        raw_users=[(1, 1, "c", "N", "z", SIGNUP_DATE)],
    )
    for _ in range(2):
        remaining_df = loading.delete_cascade(spark, data_dir, output=data_dir)
        assert bag(remaining_df) == bag([("users", 1, "a", 1)])
    assert bag(loading.upsert_users(spark, data_dir).select("user_id")) == bag(
        [(1,), (8,)]
    )
    loading.assign_surrogate_keys(spark, data_dir, output=tmp_path / "keys")
    assert DataFolder(spark, tmp_path / "keys").last_key(USERS) == 8


def test_only_products_without_orders_are_deleted(spark, own_shop):
    outcomes = loading.delete_restrict(spark, own_shop, output=own_shop).collect()
    assert {row[0] for row in outcomes if row.outcome == "deleted"} == {"p28", "p29"}
    data = DataFolder(spark, own_shop)
    assert bag(data.products) == bag(read_table(own_shop, "store_products")[:28])
    assert bag(data.orders) == bag(read_table(own_shop, "store_orders"))


def test_load_with_quarantine_satisfies_store_constraints(spark, sample_shop, tmp_path):
    outcomes = loading.load_with_quarantine(
        spark, sample_shop, output=tmp_path
    ).collect()
    assert check_store_constraints(spark, tmp_path).where("violations > 0").isEmpty()

    outcome_by_seq = {
        row.row_seq: row.outcome for row in outcomes if row.table_name == "orders"
    }
    orders = [
        (*order, outcome_by_seq[order[0]])
        for order in read_table(sample_shop, "raw_orders")
    ]
    rejected_orders = [
        order for order in orders if order[-1] not in ("loaded", "superseded")
    ]
    assert bag(TableSet(spark, tmp_path).read("quarantined_orders")) == bag(
        rejected_orders
    )
    stored_df = DataFolder(spark, tmp_path).orders.drop(
        "order_id", "user_id", "product_id"
    )
    assert bag(order[2:-1] for order in orders if order[-1] == "loaded") <= bag(
        stored_df
    )


def test_order_facts_are_overwritten_on_rerun_and_partitioned_by_month(
    spark, small_shop, tmp_path
):
    reports.order_facts_export(spark, small_shop, output=tmp_path)
    facts_df = reports.order_facts_export(spark, small_shop, output=tmp_path)
    assert bag(facts_df) == bag(expected_rows(small_shop, "order_facts_export"))
    partition_dirs = TableSet(spark, tmp_path).folders("order_facts")
    (march_dir,) = (
        path for path in partition_dirs if path.endswith("order_month=2025-03-01")
    )
    march_df = facts_df.where(F.col("order_month") == date(2025, 3, 1)).drop(
        "order_month"
    )
    assert bag(spark.read.parquet(march_dir)) == bag(march_df)


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    def make_order(month):
        return (month, f"o{month}", "u", "p", 1, 1, datetime(2025, month, 9), 1)

    data_dir = write_data_folder(
        tmp_path / "in",
        store_products=[(1, "p", "Pen", "Office", Decimal(10))],
        store_orders=[make_order(1), make_order(2)],
    )
    output = tmp_path / "sales"

    def refresh():
        reports.refresh_monthly_sales(spark, data_dir, output=output)
        return TableSet(spark, output).read("monthly_sales")

    initial_files = set(refresh().inputFiles())
    unchanged_order = ("o1", "u", "p", datetime(2025, 1, 9), 1)
    moved_order = ("o2", "u", "p", datetime(2025, 3, 9), 2)
    add_parquet_file(
        data_dir, "raw_orders", [(1, 1, *unchanged_order), (2, 1, *moved_order)]
    )
    sales_df = refresh()
    assert bag(sales_df) == bag(
        [(date(2025, 1, 1), "Office", 1, 1, 10), (date(2025, 3, 1), "Office", 1, 2, 20)]
    )
    assert {
        path for path in sales_df.inputFiles() if "month=2025-01" in path
    } <= initial_files
    assert set(refresh().inputFiles()) == set(sales_df.inputFiles())


def test_refresh_matches_full_rebuild_after_price_and_order_changes(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "shop",
        store_products=[(1, "p0", "Pen", "Office", Decimal(10))],
        store_users=[(1, "u", "N", "x", SIGNUP_DATE)],
        store_orders=[(1, "o", "u", "p0", 1, 1, datetime(2024, 1, 9), 1)],
        user_deletions=[("u", None)],
        **make_valid_batch(1, users=2, orders=6),
    )

    def collect_metrics(df, suffix):
        metrics_df = df.select(
            "month", "category", f"orders_{suffix}", f"revenue_{suffix}"
        )
        return bag(metrics_df.where(f"orders_{suffix} > 0"))

    previous_df = reports.refresh_monthly_sales(
        spark, data_dir, output=tmp_path / "sales"
    )
    for job in (loading.upsert_products, local_load, loading.delete_cascade):
        job(spark, data_dir, output=data_dir)
        refreshed_df = reports.refresh_monthly_sales(
            spark, data_dir, output=tmp_path / "sales"
        )
        rebuilt_df = reports.refresh_monthly_sales(spark, data_dir)
        assert collect_metrics(refreshed_df, "after") == collect_metrics(
            rebuilt_df, "after"
        )
        assert collect_metrics(refreshed_df, "before") == collect_metrics(
            previous_df, "after"
        )
        previous_df = refreshed_df


def test_refresh_reverts_order_correction_after_its_product_is_deleted(spark, tmp_path):
    order_date = datetime(2025, 1, 9)
    data_dir = write_data_folder(
        tmp_path,
        store_products=[
            (1, "p", "Pen", "Office", Decimal(10)),
            (2, "q", "Ink", "Art", Decimal(3)),
        ],
        store_orders=[(1, "o", "u", "p", 1, 1, order_date, 1)],
        raw_orders=[(1, 1, "o", "u", "q", order_date, 1)],
        product_deletions=[("q", None)],
    )
    reports.refresh_monthly_sales(spark, data_dir, output=data_dir)
    loading.delete_restrict(spark, data_dir, output=data_dir)
    refreshed_df = reports.refresh_monthly_sales(spark, data_dir, output=data_dir).drop(
        "month"
    )
    assert bag(refreshed_df) == bag([("Art", 1, 3, 0, 0), ("Office", 0, 0, 1, 10)])


@pytest.mark.parametrize(
    "name", ["delete_cascade", "delete_restrict", "upsert_products", "upsert_users"]
)
def test_report_on_partial_store_output_matches_in_place_write(
    spark, own_shop, tmp_path, name
):
    job = getattr(loading, name)
    job(spark, own_shop, output=tmp_path / "out")
    job(spark, own_shop, output=own_shop)
    separate_df, in_place_df = (
        reports.customer_ltv(spark, path) for path in (tmp_path / "out", own_shop)
    )
    assert bag(separate_df) == bag(in_place_df)


def test_report_suite_writes_selected_reports_with_their_own_schemas(
    spark, small_shop, tmp_path
):
    metrics_df = publish_report_suite(
        spark, small_shop, reports=["ltv"], output=tmp_path
    )
    assert bag(metrics_df.select("report")) == {("ltv",): 40}
    output_tables = TableSet(spark, tmp_path)
    assert bag(output_tables.read("ltv")) == bag(
        expected_rows(small_shop, "customer_ltv")
    )
    assert "sales" not in output_tables
    with pytest.raises(KeyError, match="profit"):
        publish_report_suite(spark, small_shop, reports=["profit"])
