"""Maintenance pipelines for the Parquet store: standalone order loads and account merges.

The two order loads work like the batch loads: if no store exists at ``output``, one is created
from the data folder's store, and an interrupted run can be safely restarted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.loading import account_merges, order_loads
from tillwork.loading.order_loads import OrderLoad, prepare_order_load
from tillwork.loading.state import StoreState, create_if_missing
from tillwork.loading.stores import (
    ParquetStore,
    build_key_metadata,
    publish_store,
    build_upsert_write,
)
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import prefilter, anti_join
from tillwork.operators.upsert import upsert_rows
from tillwork.quality.accounts import link_accounts
from tillwork.reports import cohorts
from tillwork.reports.named import run_reports
from tillwork.schemas import ORDERS, USERS
from tillwork.sources.commits import Replace, TableSet, Write, open_output, publish
from tillwork.sources.folder import DataFolder
from tillwork.sources.order_feed import parse_order_lines
from tillwork.sources.scratch import materialize


def load_orders_by_month(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert all valid raw orders in a single load and return the change counts per month.

    Only the month partitions flagged ``touched`` are rewritten, all in one commit.
    """
    data = DataFolder(spark, data_dir)
    store = ParquetStore(open_output(spark, output, "store"))
    create_if_missing(store, data)
    state_before = store.state()
    load = prepare_order_load(
        data.table(ORDERS.raw_table),
        state_before.tables,
        state_before.last_keys[ORDERS],
    )
    _commit_orders(store.published, load, {})
    orders_after = store.state().tables.orders
    return order_loads.count_monthly_changes(
        state_before.tables.orders, load.changed, orders_after
    )


def load_marketplace_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the marketplace order files, publish the four reports, and summarize all lines by file.

    Valid lines are deduplicated per order across all files, keeping the highest ``line_id``.
    Invalid lines, and those referencing unknown users or products, go to ``quarantined_lines``.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "store")
    store = ParquetStore(tables)
    create_if_missing(store, data)
    state_before = store.state()
    feed = data.table("order_feed")
    lines = materialize(parse_order_lines(feed).drop("payload"))
    load = prepare_order_load(
        lines.withColumnRenamed("line_id", "row_seq"),
        state_before.tables,
        state_before.last_keys[ORDERS],
        fault=F.nullif("status", F.lit("ok")),
    )
    # Re-read the payload for the few rejected lines to avoid shuffling it for the entire feed.
    reasons = materialize(
        load.rejected.select(F.col("row_seq").alias("line_id"), "reason")
    )
    rejected = prefilter(feed, reasons, "line_id").join(reasons, "line_id")
    if "quarantined_lines" in tables:
        previously_quarantined = anti_join(
            tables.read("quarantined_lines"), lines, "line_id"
        )
        rejected = previously_quarantined.unionByName(rejected)
    _commit_orders(tables, load, {"quarantined_lines": Replace(rejected)})
    publish(tables, **run_reports(store.state().tables))
    return order_loads.summarize_load_by_file(load, state_before.tables.products)


def merge_linked_accounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reassign the orders of linked accounts to one surviving user and report each merge's impact.

    One commit publishes the merged store, ``merged_users`` (removed users mapped to survivors), and
    the retention tables ``cohort_before`` and ``cohort_after``. Removed keys are never reused.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "store")
    state_before = StoreState.found_in(data)
    products, users, orders = state_before.tables
    raw_users = data.table_or_empty(USERS.raw_table)
    account_emails = (df.select("source_user_id", "email") for df in (users, raw_users))
    survivor_mapping = materialize(
        account_merges.map_users_to_survivors(
            users, link_accounts(union_all(account_emails))
        )
    )
    merged = {
        USERS: anti_join(users, survivor_mapping, "user_id"),
        ORDERS: account_merges.reassign_orders(orders, survivor_mapping),
    }
    history = tables.read_or_empty("merged_users", dict(survivor_mapping.dtypes))
    publish_store(
        data,
        tables,
        merged,
        state_before.last_keys,
        merged_users=Replace(upsert_rows(history, survivor_mapping, "user_id")),
        cohort_before=Replace(cohorts.retention(orders, users)),
        cohort_after=Replace(cohorts.retention(merged[ORDERS], merged[USERS])),
    )
    return account_merges.compute_merge_impact(
        users, orders, products, survivor_mapping
    )


def _commit_orders(
    tables: TableSet, load: OrderLoad, extra_writes: dict[str, Write]
) -> None:
    order_writes = {
        ORDERS.store_table: build_upsert_write(tables, ORDERS, load.changed)
    }
    tables.commit(
        order_writes | extra_writes, build_key_metadata({ORDERS: load.keyed.last_key})
    )
