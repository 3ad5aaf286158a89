"""Loading jobs over a data folder.

A job that writes publishes its tables under ``output`` in one commit and leaves its input files
intact; unchanged store tables are referenced, not copied. ``output`` defaults to a new directory
under the cluster's checkpoint directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.faults import is_valid_price
from tillwork.loading import audits, deletes, upserts
from tillwork.loading.quarantine import prepare_row_load
from tillwork.loading.state import StoreState
from tillwork.loading.stores import (
    build_key_metadata,
    get_updated_last_keys,
    publish_store,
    build_upsert_write,
)
from tillwork.operators.frames import run_in_parallel, union_all
from tillwork.operators.upsert import get_latest_per_key
from tillwork.operators.versions import build_version_history
from tillwork.schemas import ENTITIES, ORDERS, PRODUCTS, USERS, Entity, Tables
from tillwork.sources.commits import Replace, open_output, publish
from tillwork.sources.folder import DataFolder
from tillwork.sources.order_feed import extract_user_ids, parse_order_lines
from tillwork.sources.scratch import materialize


def ingest_order_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse JSON order lines into typed orders and return the status of every line.

    Valid lines go to ``feed_orders``; invalid ones go to ``quarantined_lines`` with their payload.
    """
    parsed = parse_order_lines(DataFolder(spark, data_dir).table("order_feed"))
    is_valid = F.col("status") == "ok"
    lines = materialize(
        parsed.withColumn("payload", F.when(~is_valid, F.col("payload")))
    )
    publish(
        open_output(spark, output, "feed"),
        feed_orders=lines.where(is_valid).drop("payload", "status"),
        quarantined_lines=lines.where(~is_valid),
    )
    return lines.drop("payload")


def upsert_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert all raw products by source id without validation, preserving surrogate keys."""
    return _upsert_parent(DataFolder(spark, data_dir), PRODUCTS, output)


def upsert_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert all raw users by source id without validation, preserving surrogate keys."""
    return _upsert_parent(DataFolder(spark, data_dir), USERS, output)


def upsert_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Resolve the user and product keys of raw orders and upsert them without validation.

    The merged users and products are also written, to preserve referential integrity. Raw orders
    with a null id or an unknown parent go to ``dropped_orders``.
    """
    data = DataFolder(spark, data_dir)
    store = data.store
    changes, dropped = upserts.prepare_unvalidated_changes(
        store, data.raw, _get_last_keys(data)
    )
    tables = {
        e: upserts.merge_with_actions(df, changes[e], e) for e, df in store.items()
    }
    target = open_output(spark, output, "store")
    publish_store(
        data,
        target,
        tables,
        get_updated_last_keys(changes),
        dropped_orders=Replace(dropped),
    )
    return target.read(ORDERS.store_table).select(*tables[ORDERS].columns)


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply user deletions, then assign increasing surrogate keys to new users in arrival order.

    Keys are never reused, even after a delete. The mapping is written to ``user_keys``, and the
    highest key is recorded in the commit metadata so that the next load continues from it.
    """
    data = DataFolder(spark, data_dir)
    remaining = deletes.exclude_requested(
        data.users, data.table(USERS.deletions_table), USERS
    )
    incoming = data.table(USERS.raw_table).select("source_user_id", "row_seq")
    keyed = upserts.assign_entity_keys(incoming, remaining, USERS, data.last_key(USERS))
    users = union_all(
        df.select("source_user_id", "user_id", F.lit(is_new).alias("is_new"))
        for df, is_new in ((remaining, False), (keyed.rows.where("is_new"), True))
    )
    target = open_output(spark, output, "keys")
    target.commit(
        {"user_keys": Replace(users)}, build_key_metadata({USERS: keyed.last_key})
    )
    return target.read("user_keys")


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw orders, keeping the latest row by arrival order for each source id."""
    orders = DataFolder(spark, data_dir).table(ORDERS.raw_table)
    return get_latest_per_key(
        orders.where(F.col(ORDERS.source_id).isNotNull()),
        ORDERS.source_id,
        ["row_seq"],
        F.count("*").alias("arrivals"),
        F.min("row_seq").alias("first_row_seq"),
    )


def idempotent_reload(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the raw rows twice without validation and return the change counts of each load.

    This simulates a replayed delivery: the second load must not insert or update any rows.
    """
    data = DataFolder(spark, data_dir)
    store = data.store
    raw = data.raw
    last_keys = StoreState.found_in(data).last_keys
    target = open_output(spark, output, "store")

    first_changes, _ = upserts.prepare_unvalidated_changes(
        store, raw, last_keys, compare=True
    )
    publish_store(
        data,
        target,
        _apply_changes(store, first_changes),
        get_updated_last_keys(first_changes),
    )

    written = Tables.build(lambda entity: target.read(entity.store_table))
    replay_changes, _ = upserts.prepare_unvalidated_changes(
        written, raw, get_updated_last_keys(first_changes), compare=True
    )
    writes = {}
    for entity, keyed in replay_changes.items():
        changed = keyed.rows.where(
            F.col("is_new") | upserts.differs_from_stored(entity)
        )
        if not changed.isEmpty():
            writes[entity.store_table] = build_upsert_write(target, entity, changed)
    target.commit(writes, build_key_metadata(get_updated_last_keys(replay_changes)))

    return union_all(
        audits.change_counts(before.of(entity), changes[entity], entity).select(
            F.lit(load_number).alias("load_number"), "*"
        )
        for load_number, before, changes in (
            (1, store, first_changes),
            (2, written, replay_changes),
        )
        for entity in ENTITIES
    )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the raw rows that satisfy the store's constraints and return every row's outcome.

    Rejected rows go to ``quarantined_<table>`` with their reason, in the same commit as the
    three merged tables. The job is deterministic, so an interrupted run is safe to retry.
    """
    data = DataFolder(spark, data_dir)
    store = data.store
    load = prepare_row_load(store, data.raw, StoreState.found_in(data).last_keys)
    rejected = {
        f"quarantined_{entity.name}": Replace(load.rejected(entity))
        for entity in ENTITIES
    }
    target = open_output(spark, output, "store")
    merged = _apply_changes(store, load.changes)
    publish_store(data, target, merged, get_updated_last_keys(load.changes), **rejected)
    return load.outcomes()


def delete_cascade(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Delete the requested users and their orders, and return the remaining users and orders."""
    data = DataFolder(spark, data_dir)
    users, orders = deletes.cascade_user_deletes(
        data.users, data.orders, data.table(USERS.deletions_table)
    )
    store = open_output(spark, output, "store")
    publish_store(
        data,
        store,
        {USERS: users, ORDERS: orders},
        _get_last_keys(data, (USERS, ORDERS)),
    )
    return union_all(
        store.read(entity.store_table).select(
            F.lit(entity.name).alias("table_name"),
            F.col(entity.key).alias("row_id"),
            F.col(entity.source_id).alias("source_id"),
            "user_id",
        )
        for entity in (USERS, ORDERS)
    )


def audit_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that still reference each user who requested deletion.

    Deletes apply only to the store. The user remains in raw batches and order files, and loading
    such a batch reinserts them. Missing tables are treated as empty.
    """
    data = DataFolder(spark, data_dir)
    names = (USERS.store_table, ORDERS.store_table, USERS.raw_table, ORDERS.raw_table)
    tables = {name: data.table_or_empty(name) for name in names}
    # Materialize first; otherwise filtering on the id would parse every line again.
    tables["order_feed"] = materialize(
        extract_user_ids(data.table_or_empty("order_feed"))
    )
    return deletes.count_remaining_references(
        data.table(USERS.deletions_table), tables, USERS
    )


def delete_restrict(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Delete the requested products that have no orders, and return each request's outcome."""
    data = DataFolder(spark, data_dir)
    products = data.products
    requests = data.table(PRODUCTS.deletions_table)
    outcomes = materialize(
        deletes.restrict_product_deletes(products, data.orders, requests)
    )
    deleted = outcomes.where(F.col("outcome") == "deleted")
    remaining = {PRODUCTS: products.join(deleted, "product_id", "left_anti")}
    publish_store(
        data,
        open_output(spark, output, "store"),
        remaining,
        _get_last_keys(data, (PRODUCTS,)),
    )
    return outcomes


def product_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each product's price and category, with numbered versions.

    The stored row, if any, is version 1. Raw rows without an id, a category or a valid price
    are ignored.
    """
    data = DataFolder(spark, data_dir)
    incoming = data.table(PRODUCTS.raw_table).dropna(
        subset=["source_product_id", "category"]
    )
    change_log = union_all(
        [
            upserts.conform_to_store_schema(incoming.where(is_valid_price()), PRODUCTS),
            data.products,
        ]
    )
    versions = build_version_history(
        change_log.drop("product_id", "product_name"),
        key="source_product_id",
        order=["batch_id", "row_seq"],
        tracked=["category", "price"],
        stamp="batch_id",
    ).withColumnsRenamed({"valid_from": "from_batch_id", "valid_to": "to_batch_id"})
    history = publish(open_output(spark, output, "history"), product_history=versions)
    return history.read("product_history")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and duplicate source ids in the store, in the raw batches and in both."""
    data = DataFolder(spark, data_dir)
    store, raw = data.store, data.raw
    return union_all(audits.id_counts(store.of(e), raw.of(e), e) for e in ENTITIES)


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each table would grow per batch if every batch were accepted."""
    data = DataFolder(spark, data_dir)
    return audits.growth_by_batch(data.store, data.raw)


def skipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders an unvalidated load would skip and the first batch where a retry succeeds."""
    data = DataFolder(spark, data_dir)
    return audits.unresolvable_orders(data.store, data.raw)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the latest source rows and return the discrepancies."""
    data = DataFolder(spark, data_dir)
    store, raw = data.store, data.raw
    return union_all(audits.differences(store.of(e), raw.of(e), e) for e in ENTITIES)


def _upsert_parent(data: DataFolder, entity: Entity, output: str | None) -> DataFrame:
    stored = data.table(entity.store_table)
    keyed = upserts.assign_entity_keys(
        data.table(entity.raw_table), stored, entity, data.last_key(entity)
    )
    merged = {entity: upserts.merge_with_actions(stored, keyed, entity)}
    target = open_output(data.spark, output, "store")
    return publish_store(data, target, merged, {entity: keyed.last_key}).read(
        entity.store_table
    )


def _get_last_keys(
    data: DataFolder, entities: tuple[Entity, ...] = ENTITIES
) -> upserts.LastKeys:
    keys = run_in_parallel(*(partial(data.last_key, entity) for entity in entities))
    return dict(zip(entities, keys, strict=True))


def _apply_changes(store: Tables, changes: upserts.Changes) -> dict[Entity, DataFrame]:
    return {
        entity: changes[entity].applied_to(df, entity.key)
        for entity, df in store.items()
    }
