"""Compute store inserts and updates from raw rows, without running quality checks or publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.faults import any_of
from tillwork.functions.money import to_price
from tillwork.operators.frames import run_in_parallel
from tillwork.operators.lookup import fits_broadcast, join_dimensions, prefilter
from tillwork.operators.upsert import Keyed, assign_keys
from tillwork.schemas import ORDERS, PARENTS, PRODUCTS, Entity, Tables
from tillwork.sources.scratch import materialize

Changes = Mapping[Entity, Keyed]
LastKeys = Mapping[Entity, int]


def conform_to_store_schema(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Rename and cast raw columns to match the store schema."""
    df = raw_df.withColumnsRenamed(dict(entity.renamed))
    return (
        df.withColumn("price", to_price(F.col("price"))) if entity is PRODUCTS else df
    )


def get_source_columns(entity: Entity) -> list[str]:
    """List the stored columns that a raw row overwrites with its own values."""
    return [
        entity.stored_name(name)
        for name in entity.raw_fields
        if name != entity.source_id
    ]


def get_updatable_columns(entity: Entity) -> list[str]:
    """List the stored columns an upsert may change: all but the surrogate key and source id."""
    return [
        name
        for name in entity.stored_columns
        if name not in (entity.key, entity.source_id)
    ]


def differs_from_stored(entity: Entity) -> Column:
    """True for a keyed row whose source columns differ from the stored values in ``before``."""
    return any_of(
        ~F.col(name).eqNullSafe(F.col("before")[name])
        for name in get_source_columns(entity)
    )


def assign_entity_keys(
    raw_df: DataFrame,
    stored: DataFrame,
    entity: Entity,
    last_key: int,
    *,
    order_by: Sequence[str] = ("row_seq",),
    remember: Sequence[str] = (),
) -> Keyed:
    """Conform and deduplicate raw rows and assign surrogate keys. Null source ids are ignored."""
    return assign_keys(
        conform_to_store_schema(
            raw_df.where(F.col(entity.source_id).isNotNull()), entity
        ),
        stored,
        source_id=entity.source_id,
        key=entity.key,
        arrival=order_by,
        last_key=last_key,
        remember=remember,
    )


def build_key_mapping(stored: DataFrame, keyed: Keyed, entity: Entity) -> DataFrame:
    """Return the source id and surrogate key of every stored or new row."""
    columns = (entity.source_id, entity.key)
    return stored.select(*columns).unionByName(
        keyed.rows.where("is_new").select(*columns)
    )


def with_parent_keys(
    raw_orders: DataFrame, parents: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Add ``user_id`` and ``product_id`` by source id; each is null if the parent is unknown."""
    keys = {e.source_id: df.select(e.source_id, e.key) for e, df in parents.items()}
    return join_dimensions(raw_orders, keys, spread_by="row_seq", how="left")


def is_orphan() -> Column:
    """True for a raw order for which :func:`with_parent_keys` found no user or no product."""
    return any_of(F.col(parent.key).isNull() for parent in PARENTS)


def prepare_unvalidated_changes(
    store: Tables, raw: Tables, last_keys: LastKeys, *, compare: bool = False
) -> tuple[Changes, DataFrame]:
    """Assign keys without validation; also return the orders dropped for a missing id or parent.

    Foreign keys are resolved before orders are deduplicated, so an unresolvable update leaves
    the previous version in place. ``compare`` includes the stored values in ``before``.
    """

    def prepare_entity(entity: Entity, df: DataFrame) -> Keyed:
        before_columns = get_source_columns(entity) if compare else ()
        stored = prefilter(store.of(entity), raw.of(entity), entity.source_id)
        return assign_entity_keys(
            df, stored, entity, last_keys[entity], remember=before_columns
        )

    keyed_parents = run_in_parallel(
        *(partial(prepare_entity, parent, raw.of(parent)) for parent in PARENTS)
    )
    changes = dict(zip(PARENTS, keyed_parents, strict=True))
    parent_keys = {
        parent: build_key_mapping(store.of(parent), changes[parent], parent)
        for parent in PARENTS
    }
    orders = with_parent_keys(raw.orders, parent_keys)
    if not all(map(fits_broadcast, parent_keys.values())):
        # These joins feed both the kept and the dropped rows; materialize to avoid shuffling twice.
        orders = materialize(orders)
    is_dropped = is_orphan() | F.col(ORDERS.source_id).isNull()
    changes[ORDERS] = prepare_entity(ORDERS, orders.where(~is_dropped))
    return changes, orders.where(is_dropped).select(*raw.orders.columns)


def merge_with_actions(stored: DataFrame, keyed: Keyed, entity: Entity) -> DataFrame:
    """Return the full merged table, with ``action`` set to inserted, updated or kept."""
    action = F.when(F.col("is_new"), "inserted").otherwise("updated")
    existing = stored.select(*entity.stored_columns, F.lit("kept").alias("action"))
    return replace(keyed, rows=keyed.rows.withColumn("action", action)).applied_to(
        existing, entity.key
    )
