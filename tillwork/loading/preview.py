"""Preview the store after an unvalidated merge of all raw rows. No surrogate keys are assigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions, anti_join
from tillwork.operators.upsert import get_latest_per_key
from tillwork.schemas import PARENTS, Entity, Tables
from tillwork.sources.scratch import materialize


def preview_merged_tables(store: Tables, raw: Tables) -> Tables:
    """Merge the latest raw row per id with the store, excluding raw orders with an unknown parent.

    Prices are not rounded, and raw rows with a null id are kept without deduplication.
    """
    parent_ids = {
        parent.source_id: union_all(
            tables.of(parent).select(parent.source_id) for tables in (store, raw)
        ).distinct()
        for parent in PARENTS
    }
    resolvable = join_dimensions(
        raw.orders, parent_ids, spread_by="row_seq", how="left_semi"
    )
    loadable = raw._replace(orders=materialize(resolvable))
    return Tables.build(
        lambda entity: _merge(store.of(entity), loadable.of(entity), entity)
    )


def preview_merged_emails(stored_users: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return each user's email after the merge and whether it matches their stored email."""
    stored_email = F.col("email").alias("stored_email")
    incoming = raw_users.where(F.col("source_user_id").isNotNull())
    versions = union_all(
        [
            stored_users.select("source_user_id", "email", stored_email),
            incoming.select("source_user_id", "email", "row_seq"),
        ]
    )
    users = get_latest_per_key(
        versions, "source_user_id", ["row_seq"], F.max("stored_email").alias("before")
    )
    is_unchanged = F.col("email").eqNullSafe(F.col("before")).alias("held_before")
    return materialize(users.select("source_user_id", "email", is_unchanged))


def _merge(stored: DataFrame, raw_df: DataFrame, entity: Entity) -> DataFrame:
    columns = [entity.stored_name(name) for name in entity.raw_fields]
    incoming = raw_df.withColumnsRenamed(dict(entity.renamed))
    has_null_id = F.col(entity.source_id).isNull()
    latest = get_latest_per_key(
        incoming.where(~has_null_id), entity.source_id, ["row_seq"]
    )
    unmatched = anti_join(stored, latest, entity.source_id)
    return union_all(
        df.select(*columns) for df in (unmatched, latest, incoming.where(has_null_id))
    )
