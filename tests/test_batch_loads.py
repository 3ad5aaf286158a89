"""Test that load jobs match sequential batch loading and recover from interruptions."""

from datetime import date, datetime

import pytest

from tests.brute_force import TABLE_NAMES, ReferenceStore
from tests.shops import (
    add_parquet_file,
    generate_edge_case_tables,
    bag,
    read_table,
    write_data_folder,
)
from tillwork import DataFolder
from tillwork.loading import jobs as loading
from tillwork.loading.stores import ParquetStore
from tillwork.plans.loads import incremental_run, local_load, reset_and_reload
from tillwork.reports import jobs as reports
from tillwork.sources.commits import TableSet

SIGNUP_DATE = date(2025, 1, 1)


def assert_same_store(store, expected):
    for name, df in zip(TABLE_NAMES, store, strict=True):
        assert bag(df) == bag(expected.rows(name))


def write_email_dataset(folder, stored_emails, *batches):
    """Write a dataset whose batches are valid except for possible email conflicts."""
    users = [
        (b, user, email)
        for b, batch in enumerate(batches)
        for user, email in batch.items()
    ]
    return write_data_folder(
        folder,
        store_users=[
            (n, user, "N", stored_emails[user], SIGNUP_DATE)
            for n, user in enumerate(stored_emails)
        ],
        raw_users=[
            (n, b, user, "N", email, SIGNUP_DATE)
            for n, (b, user, email) in enumerate(users)
        ],
        raw_products=[
            (b, b, "p", "Pen", "Office", 1.0 + b) for b in range(len(batches))
        ],
        raw_orders=[
            (b, b, f"o{b}", min(batch), "p", datetime(2025, 2, 1), 1)
            for b, batch in enumerate(batches)
        ],
    )


def test_incremental_run_matches_sequential_loads(any_shop, tmp_path):
    session, folder = any_shop
    expected = ReferenceStore(folder)
    assert bag(incremental_run(session, folder, output=tmp_path)) == bag(expected.log)
    assert_same_store(DataFolder(session, tmp_path).store, expected)

    published = TableSet(session, tmp_path)
    assert published.read("quality_report").count() == 11 * len(expected.log)
    revenue = expected.revenue(expected.rows("orders"))
    assert published.read("sales").first().total_revenue == revenue
    assert bag(published.read("ltv")) == bag(reports.customer_ltv(session, tmp_path))
    assert "category" in published and "cohort" in published


@pytest.mark.parametrize("seed", [2, 3])
def test_load_log_matches_reference_with_random_defects(spark, tmp_path, seed):
    folder = write_data_folder(tmp_path, **generate_edge_case_tables(seed))
    expected = ReferenceStore(folder).log
    assert {entry[1] for entry in expected} == {"loaded", "refused", "gate_failed"}
    assert bag(incremental_run(spark, folder, local_only=True)) == bag(expected)


def test_local_load_returns_stored_orders(any_shop):
    session, folder = any_shop
    store = ReferenceStore(folder)
    emails = store.by_key("users", 3)
    prices = store.by_key("products", 4)
    expected = [
        (*o[:4], *o[6:], emails.get(o[4]), prices.get(o[5]))
        for o in store.rows("orders")
    ]
    assert bag(local_load(session, folder)) == bag(expected)


def test_reset_and_reload_restarts_surrogate_keys_at_one(any_shop):
    session, folder = any_shop
    store = ReferenceStore(folder, reset=True)
    expected = [
        (name, source_id, store.tables[name][source_id][0], batch_id)
        for (name, source_id), batch_id in store.last_batches.items()
    ]
    assert bag(reset_and_reload(session, folder)) == bag(expected)


def test_upserts_small_batch_into_store_too_large_to_broadcast(
    spark, sample_shop, tmp_path
):
    store_tables = {
        f"store_{name}": read_table(sample_shop, f"store_{name}")
        for name in TABLE_NAMES
    }
    product, user, order = (rows[0] for rows in store_tables.values())
    order_fields = (user[1], product[1], datetime(2026, 1, 1), 9)
    folder = write_data_folder(
        tmp_path,
        **store_tables,
        raw_products=[(1, 1, *product[1:4], 0.5)],
        raw_users=[(1, 1, *user[1:])],
        raw_orders=[(1, 1, order[1], *order_fields), (2, 1, "new", *order_fields)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    expected = ReferenceStore(folder)
    log = incremental_run(session, folder, output=folder, local_only=True)
    assert bag(log) == bag(expected.log)
    assert_same_store(DataFolder(session, folder).store, expected)
    current = TableSet(session, folder)
    previous = TableSet(session, folder, current.version - 1)
    written_partitions = set(current.folders("store_orders")) - set(
        previous.folders("store_orders")
    )
    assert {name[-10:-3] for name in written_partitions} == {
        f"{order[6]:%Y-%m}",
        "2026-01",
    }


def test_emails_can_be_reassigned_but_must_stay_unique(spark, tmp_path):
    folder = write_email_dataset(
        tmp_path,
        {"a": "x", "b": "y"},
        {"a": "y", "b": "x"},
        {"c": "x", "a": "z"},
        {"d": "y"},
        {"d": "z"},
        {"a": "w"},
        {"c": "y"},
    )
    log = incremental_run(spark, folder, local_only=True).orderBy("batch_id").collect()
    assert [row.status for row in log] == ["loaded", "refused", "refused"] + [
        "loaded"
    ] * 3


def test_batches_are_rejected_until_stored_duplicate_email_is_fixed(spark, tmp_path):
    folder = write_email_dataset(
        tmp_path, {"a": "x", "b": "x"}, {"c": "z"}, {"b": "y"}, {"c": "z"}
    )
    log = incremental_run(spark, folder, local_only=True).orderBy("batch_id").collect()
    assert [row.status for row in log] == ["refused", "loaded", "loaded"]


def test_interrupted_run_leaves_store_unchanged_and_retry_completes(
    spark, odd_shop, tmp_path, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ParquetStore, "commit", raise_interrupt)
        incremental_run(spark, odd_shop, output=tmp_path, local_only=True)
    assert "quality_report" in TableSet(spark, tmp_path)
    assert bag(DataFolder(spark, tmp_path).orders) == bag(
        read_table(odd_shop, "store_orders")
    )

    expected = ReferenceStore(odd_shop)
    for _ in range(2):
        log = incremental_run(spark, odd_shop, output=tmp_path, local_only=True)
        assert bag(log) == bag(expected.log)
        assert_same_store(DataFolder(spark, tmp_path).store, expected)
    assert "sales" not in TableSet(spark, tmp_path)


def test_loads_batches_arriving_between_runs(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    raw = {
        name: tables.pop(name) for name in ("raw_products", "raw_users", "raw_orders")
    }
    folder = write_data_folder(tmp_path / "in", **tables)
    output = tmp_path / "store"
    for batch_ids in (range(-9, 20), range(20, 40), range(40, 99)):
        for name, rows in raw.items():
            add_parquet_file(folder, name, [row for row in rows if row[1] in batch_ids])
        log = incremental_run(spark, folder, output=output, local_only=True)
    expected = ReferenceStore(folder)
    assert bag(log) == bag(expected.log)
    assert_same_store(DataFolder(spark, output).store, expected)


def test_corrected_batch_is_revalidated(spark, tmp_path):
    folder = write_email_dataset(tmp_path / "in", {}, {"a": "x"})
    output = tmp_path / "store"
    add_parquet_file(
        folder, "raw_orders", [(9, 0, "o9", "late", "p", datetime(2025, 2, 1), 1)]
    )
    assert (
        incremental_run(spark, folder, output=output, local_only=True).first().orders
        == 0
    )
    add_parquet_file(folder, "raw_users", [(9, 0, "late", "N", "y", SIGNUP_DATE)])
    assert (
        incremental_run(spark, folder, output=output, local_only=True).first().orders
        == 2
    )


def drop_surrogate_keys(tables):
    products, users, orders = tables
    dimensions = (row[1:] for row in products), (row[1:] for row in users)
    return [*map(bag, dimensions), bag(row[1:4] + row[6:] for row in orders)]


def assert_load_matches_full_reload(spark, folder, output):
    """Assert that a load matches a full reload except for surrogate keys, which must stay stable."""
    before = [df.collect() for df in DataFolder(spark, output).store]
    expected = ReferenceStore(folder)
    log = incremental_run(spark, folder, output=output, local_only=True)
    products, users, orders = after = [
        df.collect() for df in DataFolder(spark, output).store
    ]
    assert bag(log) == bag(expected.log)
    assert drop_surrogate_keys(after) == drop_surrogate_keys(
        map(expected.rows, TABLE_NAMES)
    )
    for rows_before, rows_after in zip(before, after, strict=True):
        key_pairs = {row[:2] for row in rows_before + rows_after}
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({source_id for _, source_id in key_pairs})
        )
    source_ids = [dict(row[:2] for row in rows) for rows in (users, products)]
    assert all(
        (source_ids[0].get(o[4], o[2]), source_ids[1].get(o[5], o[3])) == o[2:4]
        for o in orders
    )


def test_corrected_batch_does_not_overwrite_later_batch(spark, tmp_path):
    folder = write_email_dataset(
        tmp_path / "in", {}, {"a": "x"}, {"b": "y"}, {"c": "x"}
    )
    add_parquet_file(
        folder, "raw_orders", [(9, 0, "o9", "late", "p", datetime(2025, 3, 1), 1)]
    )
    log = incremental_run(
        spark, folder, output=tmp_path / "store", local_only=True
    ).collect()
    assert [row.status for row in log] == ["gate_failed", "loaded", "loaded"]
    # Once batch 0 loads, batch 2 is rejected for a duplicate email; its rows and price must roll back.
    add_parquet_file(folder, "raw_users", [(9, 0, "late", "N", "z", SIGNUP_DATE)])
    assert_load_matches_full_reload(spark, folder, tmp_path / "store")
    assert DataFolder(spark, tmp_path / "store").products.first().price == 2


def test_late_arriving_batches_are_applied_in_batch_order(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    raw = {
        name: tables.pop(name) for name in ("raw_products", "raw_users", "raw_orders")
    }
    folder = write_data_folder(tmp_path / "in", **tables)
    output = tmp_path / "store"
    local_load(spark, folder, output=output)
    for batch_ids in (range(-9, 10), range(40, 99), range(25, 40), range(10, 25)):
        for name, rows in raw.items():
            add_parquet_file(folder, name, [row for row in rows if row[1] in batch_ids])
        assert_load_matches_full_reload(spark, folder, output)


def test_late_arriving_batch_does_not_restore_deleted_rows(spark, tmp_path):
    folder = write_email_dataset(tmp_path, {"gone": "g"}, {"a": "x"}, {"b": "y"})
    add_parquet_file(
        folder, "raw_orders", [(9, 0, "o9", "late", "p", datetime(2025, 3, 1), 1)]
    )
    add_parquet_file(folder, "user_deletions", [("gone", None)])
    local_load(spark, folder, output=folder)
    loading.delete_cascade(spark, folder, output=folder)
    add_parquet_file(folder, "raw_users", [(9, 0, "late", "N", "z", SIGNUP_DATE)])
    assert {
        row.price for row in local_load(spark, folder, output=folder).collect()
    } == {2}
    assert {row[1] for row in DataFolder(spark, folder).users.collect()} == {
        "a",
        "b",
        "late",
    }


def test_reset_clears_store_only_after_a_batch_passes_validation(
    spark, small_shop, tmp_path
):
    output = tmp_path / "store"
    local_load(spark, small_shop, output=output)
    invalid_folder = write_data_folder(
        tmp_path / "failing", raw_users=[(1, 1, "a", "N", "x", SIGNUP_DATE)]
    )
    assert reset_and_reload(spark, invalid_folder, output=output).isEmpty()
    assert_same_store(DataFolder(spark, output).store, ReferenceStore(small_shop))

    expected = ReferenceStore(small_shop, reset=True)
    log = incremental_run(spark, small_shop, output=output, reset=True, local_only=True)
    assert bag(log) == bag(expected.log)
    assert_same_store(DataFolder(spark, output).store, expected)
