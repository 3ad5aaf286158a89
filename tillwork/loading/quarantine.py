"""Row-level loading: load raw rows that satisfy the store's constraints and quarantine the rest."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.faults import row_rejection_reason
from tillwork.loading.upserts import (
    Changes,
    LastKeys,
    assign_entity_keys,
    build_key_mapping,
    is_orphan,
    with_parent_keys,
)
from tillwork.operators.frames import run_in_parallel, union_all
from tillwork.operators.lookup import join_dimensions, prefilter
from tillwork.operators.upsert import Keyed
from tillwork.schemas import ENTITIES, ORDERS, PRODUCTS, USERS, Entity, Tables
from tillwork.sources.scratch import materialize


@dataclass(frozen=True)
class RowLoad:
    """All raw rows with a rejection ``reason`` (null if valid), and the changes from valid rows."""

    judged: Tables
    changes: Changes

    def rejected(self, entity: Entity) -> DataFrame:
        """Return the rejected rows with their raw values and rejection reason."""
        df = self.judged.of(entity).where(F.col("reason").isNotNull())
        return df.select("row_seq", "batch_id", *entity.raw_fields, "reason")

    def outcomes(self) -> DataFrame:
        """Return each raw row's outcome: ``loaded``, ``superseded`` or its rejection reason."""
        return union_all(self._outcomes(entity) for entity in ENTITIES)

    def _outcomes(self, entity: Entity) -> DataFrame:
        loaded = self.changes[entity].rows.select(
            "row_seq", F.lit("loaded").alias("won")
        )
        df = self.judged.of(entity).join(loaded, "row_seq", "left")
        return df.select(
            F.lit(entity.name).alias("table_name"),
            "row_seq",
            F.col(entity.source_id).alias("source_id"),
            F.coalesce("reason", "won", F.lit("superseded")).alias("outcome"),
        )


def prepare_row_load(store: Tables, raw: Tables, last_keys: LastKeys) -> RowLoad:
    """Validate raw rows across all batches and assign keys to the latest valid row per source id.

    The reasons, in order of precedence, are ``null_field``, ``too_long``, ``out_of_range``,
    ``email_taken`` and ``orphan`` (the order's user or product is neither stored nor loaded).
    """

    def prepare_entity(entity: Entity, df: DataFrame) -> tuple[DataFrame, Keyed]:
        materialized = materialize(df)
        valid = materialized.where(F.col("reason").isNull())
        stored = prefilter(store.of(entity), valid, entity.source_id)
        return materialized, assign_entity_keys(
            valid, stored, entity, last_keys[entity]
        )

    checked = Tables.build(
        lambda entity: raw.of(entity).withColumn("reason", row_rejection_reason(entity))
    )
    (products, product_changes), (users, user_changes) = run_in_parallel(
        partial(prepare_entity, PRODUCTS, checked.products),
        partial(
            prepare_entity, USERS, _flag_email_conflicts(checked.users, store.users)
        ),
    )
    changes = {PRODUCTS: product_changes, USERS: user_changes}
    parents = {
        e: build_key_mapping(store.of(e), keyed, e) for e, keyed in changes.items()
    }
    reason = F.coalesce("reason", F.when(is_orphan(), "orphan"))
    resolved = with_parent_keys(checked.orders, parents).withColumn("reason", reason)
    orders, changes[ORDERS] = prepare_entity(ORDERS, resolved)
    return RowLoad(Tables(products, users, orders), changes)


def _flag_email_conflicts(raw_users: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Flag emails owned by another user. Stored users take precedence, then the first valid row."""

    def select_candidates(df: DataFrame, priority: int, order_by: str) -> DataFrame:
        candidate = F.struct(
            F.lit(priority).alias("tier"), F.col(order_by).alias("at"), "source_user_id"
        )
        return df.select("email", candidate.alias("claim"))

    valid = raw_users.where(F.col("reason").isNull())
    owners = (
        union_all(
            [
                select_candidates(stored_users, 0, "user_id"),
                select_candidates(valid, 1, "row_seq"),
            ]
        )
        .groupBy("email")
        .agg(F.min("claim")["source_user_id"].alias("owner"))
    )
    with_owner = join_dimensions(
        raw_users, {"email": owners}, spread_by="row_seq", how="left"
    )
    conflict_reason = F.when(F.col("owner") != F.col("source_user_id"), "email_taken")
    return with_owner.withColumn("reason", F.coalesce("reason", conflict_reason)).drop(
        "owner"
    )
