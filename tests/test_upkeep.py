"""Test the results, written tables and idempotency of order loads and account merges."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.brute_force import parse_line
from tests.shops import bag, read_table, collect_rows, write_data_folder
from tillwork import USERS, DataFolder
from tillwork.plans.upkeep import (
    load_marketplace_orders,
    merge_linked_accounts,
    load_orders_by_month,
)
from tillwork.reports import jobs as reports
from tillwork.sources.commits import TableSet

PEN = (1, "p", "Pen", "Office", Decimal(10))
USER = (1, "u", "N", "x", date(2025, 1, 1))


def ninth_of_month(month):
    return datetime(2025, month, 9)


def read_store_rows(spark, data_dir):
    return [bag(df) for df in DataFolder(spark, data_dir).store]


@pytest.fixture
def four_months(tmp_path):
    incoming = [
        ("o1", 1, 1),
        ("o2", 2, 9),
        ("o2", 2, 5),
        ("o3", 4, 1),
        ("new", 5, 1),
        ("o4", 6, 0),
    ]
    return write_data_folder(
        tmp_path / "in",
        store_products=[PEN],
        store_users=[USER],
        store_orders=[
            (10 * n, f"o{n}", "u", "p", 1, 1, ninth_of_month(n), 1)
            for n in (1, 2, 3, 4)
        ],
        raw_orders=[
            (n, 1, o, "u", "p", ninth_of_month(month), q)
            for n, (o, month, q) in enumerate(incoming)
        ],
    )


def test_monthly_load_rewrites_only_changed_partitions_once(
    strained, four_months, tmp_path
):
    month_stats = collect_rows(
        load_orders_by_month(strained, four_months, output=tmp_path).orderBy("month")
    )
    assert month_stats == [
        (
            date(2025, 1, 1),
            1,
            0,
            0,
            0,
            0,
            1,
            False,
            ninth_of_month(1),
            ninth_of_month(1),
        ),
        (
            date(2025, 2, 1),
            1,
            0,
            0,
            0,
            1,
            1,
            True,
            ninth_of_month(2),
            ninth_of_month(2),
        ),
        (date(2025, 3, 1), 1, 0, 0, 1, 0, 0, True, None, None),
        (
            date(2025, 4, 1),
            1,
            0,
            1,
            0,
            0,
            2,
            True,
            ninth_of_month(4),
            ninth_of_month(4),
        ),
        (
            date(2025, 5, 1),
            0,
            1,
            0,
            0,
            0,
            1,
            True,
            ninth_of_month(5),
            ninth_of_month(5),
        ),
    ]
    orders_df = DataFolder(strained, tmp_path).orders.select("order_id", "quantity")
    assert dict(orders_df.collect()) == {10: 1, 20: 5, 30: 1, 40: 1, 41: 1}
    initial_dirs, loaded_dirs = (
        set(TableSet(strained, tmp_path, n).folders("store_orders")) for n in (1, 2)
    )
    assert [path[-10:] for path in initial_dirs & loaded_dirs] == ["2025-01-01"]

    assert (
        load_orders_by_month(strained, four_months, output=tmp_path)
        .where("touched")
        .isEmpty()
    )
    assert set(TableSet(strained, tmp_path).folders("store_orders")) == loaded_dirs


def test_crash_after_partition_write_leaves_store_unchanged(
    spark, four_months, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_then_crash(writer, path, **options):
        original_write(writer, path, **options)
        if "store_orders/write=v00000002" in path:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power"):
        patch.setattr(DataFrameWriter, "parquet", write_then_crash)
        load_orders_by_month(spark, four_months, output=tmp_path)
    assert read_store_rows(spark, tmp_path) == read_store_rows(spark, four_months)


def test_marketplace_load_counts_reconcile_with_input_lines(any_shop):
    spark, data_dir = any_shop
    prices = {row[1]: row[4] for row in read_table(data_dir, "store_products")}
    stored_users, stored_orders = (
        {r[1] for r in read_table(data_dir, f"store_{n}")} for n in ("users", "orders")
    )
    counts, loaded_orders = Counter(), set()
    for _, file, payload in sorted(read_table(data_dir, "order_feed"), reverse=True):
        status, order, user, product, _, quantity = parse_line(payload)
        if status != "ok" or quantity < 1:
            outcome = "invalid"
        elif user not in stored_users or product not in prices:
            outcome = "orphans"
        elif order in loaded_orders:
            outcome = "superseded"
        else:
            outcome = "updated" if order in stored_orders else "inserted"
            loaded_orders.add(order)
            counts[file, "revenue"] += quantity * prices[product]
        counts.update([(file, outcome), (file, "line_count")])
    result_df = load_marketplace_orders(spark, data_dir)
    files = {file for file, _ in counts}
    assert bag(result_df) == bag(
        (f, *(counts[f, name] for name in result_df.columns[1:])) for f in files
    )


def test_marketplace_load_updates_store_and_reports_idempotently(spark, tmp_path):
    def make_line(order, user="u", quantity=1):
        fields = {
            "source_order_id": order,
            "source_user_id": user,
            "source_product_id": "p",
        }
        return json.dumps(
            fields | {"order_date": str(ninth_of_month(2)), "quantity": quantity}
        )

    lines = [
        make_line("old", quantity=3),
        make_line(7),
        make_line("7", quantity=2),
        make_line(7, "who"),
        "{",
    ]
    data_dir = write_data_folder(
        tmp_path / "in",
        store_products=[PEN],
        store_users=[USER],
        store_orders=[(5, "old", "u", "p", 1, 1, ninth_of_month(1), 1)],
        order_feed=[(n, "a" if n < 2 else "b", text) for n, text in enumerate(lines)],
    )
    file_stats = collect_rows(
        load_marketplace_orders(spark, data_dir, output=tmp_path).orderBy("file_name")
    )
    assert file_stats == [("a", 2, 0, 0, 1, 0, 1, 30), ("b", 3, 1, 1, 0, 1, 0, 20)]
    store_rows = read_store_rows(spark, tmp_path)
    assert sorted((row[0], row[1], row[-1]) for row in store_rows[2]) == [
        (5, "old", 3),
        (6, "7", 2),
    ]

    load_marketplace_orders(spark, data_dir, output=tmp_path)
    output_tables = TableSet(spark, tmp_path)
    assert read_store_rows(spark, tmp_path) == store_rows
    rejected_lines = [(3, "b", lines[3], "orphan"), (4, "b", "{", "malformed")]
    assert bag(output_tables.read("quarantined_lines")) == bag(rejected_lines)
    assert collect_rows(output_tables.read("sales")) == [(2, 1, 50, 25)]
    assert all(
        output_tables.read(name).count() == 1 for name in ("ltv", "category", "cohort")
    )


def test_long_account_chain_and_skewed_email_each_merge_into_one_user(
    strained, tmp_path
):
    # Users 0 to 299 are transitively linked through raw accounts that are not in the store, and
    # 300 to 1299 share one email after normalization. Each user signed up later than the next,
    # except that 298 and 299 tie.
    emails = [f"e{n}" for n in range(300)] + [" SHARED", "shared"] * 500 + ["", ""]
    signups = [
        date(2025, 1, 1) - timedelta(days=n - (n == 299)) for n in range(len(emails))
    ]
    links = [(f"link{n}", f"e{n + step}") for n in range(299) for step in (0, 1)]
    data_dir = write_data_folder(
        tmp_path / "in",
        store_products=[PEN],
        store_users=[
            (n, f"u{n}", "N", email, signups[n]) for n, email in enumerate(emails)
        ],
        store_orders=[
            (n, f"o{n}", f"u{n}", "p", n, 1 + n % 2, ninth_of_month(2), 1)
            for n in range(1303)
        ],
        raw_users=[
            (n, 1, user, "N", email, None) for n, (user, email) in enumerate(links)
        ],
    )
    result = merge_linked_accounts(strained, data_dir, output=tmp_path).collect()
    user_totals = {
        row.user_id: (row.orders_after, row.ltv_after)
        for row in result
        if row.orders_after
    }
    assert user_totals == {
        298: (300, 1500),
        1299: (1000, 5000),
        1300: (1, 10),
        1301: (1, 0),
    }

    merged_data = DataFolder(strained, tmp_path)
    output_tables = TableSet(strained, tmp_path)
    assert bag(merged_data.users) == bag(
        u for u in read_table(data_dir, "store_users") if u[0] in user_totals
    )
    expected_counts = {
        **{user: count for user, (count, _) in user_totals.items()},
        1302: 1,
    }
    order_counts = bag(merged_data.orders.select("user_id", "source_user_id"))
    assert order_counts == {
        (user, f"u{user}"): count for user, count in expected_counts.items()
    }
    assert (
        output_tables.read("merged_users").count() == 1298
        and merged_data.last_key(USERS) == 1302
    )
    for name, source_dir in (("cohort_before", data_dir), ("cohort_after", tmp_path)):
        assert bag(output_tables.read(name)) == bag(
            reports.cohort_retention(strained, source_dir)
        )

    store_rows = read_store_rows(strained, tmp_path)
    rerun_df = merge_linked_accounts(strained, tmp_path, output=tmp_path)
    assert rerun_df.where("user_id != survivor_id").isEmpty()
    assert read_store_rows(strained, tmp_path) == store_rows
