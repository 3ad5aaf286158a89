"""Test that streaming results are independent of row order, batching, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import parse_line
from tests.shops import (
    add_parquet_file,
    generate_edge_case_tables,
    bag,
    make_valid_batch,
    read_table,
    write_data_folder,
)
from tests.statements import expected_rows
from tillwork.catalog import JOBS
from tillwork.sources.commits import TableSet
from tillwork.streaming.orders import stream_order_user_match
from tillwork.streaming.runner import progress_metadata_name

STREAMED_TABLES = {
    "stream_order_ingest": ["order_feed"],
    "stream_order_upsert": ["raw_orders"],
    "stream_order_user_match": ["raw_orders", "raw_users"],
    "stream_quality_monitor": ["raw_orders"],
    "stream_monthly_sales": ["raw_orders"],
    "stream_customer_ltv": ["store_orders"],
    "stream_cohort_retention": ["store_orders"],
}


def committed_batch_ids(tables):
    return [
        batch_id
        for key, batch_id in tables.notes.items()
        if key.endswith(progress_metadata_name(""))
    ]


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Run a job over three shuffled micro-batches, forcing a replay of the first.

    The job crashes after committing the first batch's output but before Spark checkpoints it.
    """
    data_dir = tmp_path / "in"
    output = tmp_path / "out"
    original_commit = TableSet.commit

    def commit_then_crash(tables, writes, notes=None):
        original_commit(tables, writes, notes)
        if committed_batch_ids(tables):
            raise OSError("power cut")

    def run(job_name):
        tables = generate_edge_case_tables(seed=1)
        streamed_tables = {
            table: tables.pop(table) for table in STREAMED_TABLES[job_name]
        }
        for table, rows in tables.items():
            add_parquet_file(data_dir, table, rows)
        for table, rows in streamed_tables.items():
            random.Random(0).shuffle(rows)
            add_parquet_file(data_dir, table, rows[0::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(TableSet, "commit", commit_then_crash)
            JOBS[job_name](spark, data_dir, output=output)
        for table, rows in streamed_tables.items():
            add_parquet_file(data_dir, table, rows[1::3])
            add_parquet_file(data_dir, table, rows[2::3])
        result_df = JOBS[job_name](spark, data_dir, output=output, files_per_trigger=1)
        assert committed_batch_ids(TableSet(spark, output)) == [2]
        return result_df, data_dir, TableSet(spark, output)

    return run


def test_ingest_appends_each_valid_record_once(run_roughly):
    result_df, data_dir, output_tables = run_roughly("stream_order_ingest")
    parsed_lines = [parse_line(line[2]) for line in read_table(data_dir, "order_feed")]
    valid_records = [
        line[1:] for line in parsed_lines if line[0] == "ok" and line[-1] >= 1
    ]
    assert bag(result_df) == bag(set(valid_records))
    assert output_tables.read("quarantined_lines").count() == len(parsed_lines) - len(
        valid_records
    )


def test_upsert_batch_boundaries_affect_only_new_surrogate_keys(run_roughly):
    result_df, data_dir, output_tables = run_roughly("stream_order_upsert")
    orders = result_df.collect()
    expected = expected_rows(data_dir, "stream_order_upsert")
    assert bag(order[1:] for order in orders) == bag(order[1:] for order in expected)

    stored_keys = {order[1]: order[0] for order in read_table(data_dir, "store_orders")}
    keys = {order.source_order_id: order.order_id for order in orders}
    new_keys = {key for source_id, key in keys.items() if source_id not in stored_keys}
    assert stored_keys.items() <= keys.items()
    assert len(new_keys) == len(keys) - len(stored_keys) and min(new_keys) > max(
        stored_keys.values()
    )
    assert (
        max(bag(output_tables.read("quarantined_orders").select("row_seq")).values())
        == 1
    )


def test_unmatched_order_persists_across_restarts_and_is_released_once(spark, tmp_path):
    batch_five_order = (1, 5, "o", "u", "p", datetime(2026, 1, 1), 1)
    data_dir = write_data_folder(tmp_path / "in", raw_orders=[batch_five_order])

    def run():
        (order,) = stream_order_user_match(
            spark, data_dir, output=tmp_path / "out"
        ).collect()
        released_count = (
            TableSet(spark, tmp_path / "out").read("released_orders").count()
        )
        return order.status, order.user_batch_id, released_count

    assert run() == ("waiting", None, 0)
    add_parquet_file(data_dir, "raw_users", [(1, 6, "u", "N", "x", date(2026, 1, 1))])
    assert run() == ("late", 6, 1)
    add_parquet_file(data_dir, "raw_users", [(2, 4, "u", "N", "x", date(2026, 1, 1))])
    assert run() == ("on_time", 4, 1)


def test_stream_with_trigger_interval_processes_files_until_stopped(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "in")
    output = tmp_path / "out"

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while committed_batch_ids(TableSet(spark, output)) != [batch_id]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_quality_monitor"]
        future = pool.submit(job, spark, data_dir, output=output, interval="1 second")
        try:
            wait_for_batch(0)
            add_parquet_file(
                data_dir,
                "raw_orders",
                [(n, 5, "o", "u", "p", None, 1) for n in range(3)],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert bag(future.result()) == bag([(5, 3, 3, 0, 2, None, None, False)])


def test_stream_restores_config_and_removes_scratch_files(spark, small_shop, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_state = spark.conf.getAll, set(checkpoint_dir.glob("scratch-*/*"))
    JOBS["stream_cohort_retention"](spark, small_shop, output=tmp_path)
    assert (spark.conf.getAll, set(checkpoint_dir.glob("scratch-*/*"))) == initial_state
    assert not spark.streams.active


def test_streams_sharing_output_match_batch_reports_after_store_changes(
    spark, tmp_path
):
    def make_order(number, user_id, month):
        return (
            number,
            f"o{number}",
            f"u{user_id}",
            "p0",
            user_id,
            1,
            datetime(2025, month, 9),
            number,
        )

    def assert_streams_equal_reports():
        customers_df = JOBS["stream_customer_ltv"](
            spark, data_dir, output=tmp_path / "out"
        )
        report_df = JOBS["customer_ltv"](spark, data_dir).drop("email", "customer_rank")
        assert bag(customers_df.select(*report_df.columns)) == bag(report_df) != {}
        retention_df = JOBS["stream_cohort_retention"](
            spark, data_dir, output=tmp_path / "out"
        )
        assert bag(retention_df) == bag(JOBS["cohort_retention"](spark, data_dir))

    data_dir = write_data_folder(
        tmp_path / "shop",
        store_products=[(1, "p0", "Pen", "Office", Decimal(10))],
        store_users=[(n, f"u{n}", "N", f"e{n}", date(2025, n, 1)) for n in (1, 2)],
        store_orders=[make_order(1, 1, 2), make_order(2, 2, 3)],
        user_deletions=[("u2", None)],
        **make_valid_batch(1, users=2, orders=3),
    )
    add_parquet_file(
        data_dir, "raw_users", [(7, 1, "u1", "Renamed", "e1", date(2024, 12, 1))]
    )
    add_parquet_file(
        data_dir, "raw_orders", [(7, 1, "o1", "u1", "p1", datetime(2025, 6, 1), 5)]
    )
    assert_streams_equal_reports()

    JOBS["upsert_products"](spark, data_dir, output=data_dir)
    JOBS["upsert_users"](spark, data_dir, output=data_dir)
    for number in (3, 4):
        add_parquet_file(data_dir, "store_orders", [make_order(number, 1, 4)])
        assert_streams_equal_reports()
    for job_name in ("local_load", "delete_cascade"):
        JOBS[job_name](spark, data_dir, output=data_dir)
        assert_streams_equal_reports()


def test_product_upsert_restates_streamed_sales_without_new_orders(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        store_products=[(1, "p", "Pen", "Office", Decimal(10))],
        raw_products=[
            (1, 1, "p", "Pen", "School", 20.0),
            (2, 1, "q", "Ink", "School", 1.0),
        ],
        raw_orders=[
            (n, 1, f"o{n}", "u", p, datetime(2026, 1, 9), 3) for n, p in enumerate("pq")
        ],
    )
    job = JOBS["stream_monthly_sales"]
    assert bag(job(spark, data_dir, output=data_dir)) == {
        (date(2026, 1, 1), "Office", 1, 3, 30): 1
    }
    JOBS["upsert_products"](spark, data_dir, output=data_dir)
    assert bag(job(spark, data_dir, output=data_dir)) == {
        (date(2026, 1, 1), "School", 2, 6, 63): 1
    }


def test_order_streams_match_users_and_upsert_against_batch_loaded_store(
    spark, tmp_path
):
    early_order = (1, 9, "x", "b1-u0", "p0", datetime(2026, 1, 1), 1)
    data_dir = write_data_folder(tmp_path / "shop", raw_orders=[early_order])
    assert (
        stream_order_user_match(spark, data_dir, output=data_dir).first().status
        == "waiting"
    )
    JOBS["local_load"](
        spark,
        write_data_folder(tmp_path / "in", **make_valid_batch(1, 1, 2)),
        output=data_dir,
    )
    assert (
        stream_order_user_match(spark, data_dir, output=data_dir).first().status
        == "stored"
    )
    orders_df = JOBS["stream_order_upsert"](spark, data_dir, output=data_dir)
    assert sorted(row[:2] for row in orders_df.collect()) == [
        (1, "b1-o0"),
        (2, "b1-o1"),
        (3, "x"),
    ]
