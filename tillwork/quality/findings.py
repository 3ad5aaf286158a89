"""Row-level details of failed checks, so that issues can be fixed at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.faults import range_violation_reason
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions
from tillwork.schemas import Entity


def find_duplicate_ids(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the source ids duplicated within a batch; ``versions`` above 1 means a conflict."""
    versions = df.groupBy("batch_id", *entity.raw_fields).agg(
        F.count("*").alias("copies"),
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
    )
    id_counts = versions.groupBy(
        "batch_id", F.col(entity.source_id).alias("source_id")
    ).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_row_seq").alias("first_row_seq"),
        F.max("last_row_seq").alias("last_row_seq"),
    )
    return id_counts.where(F.col("copies") > 1).select(
        F.lit(entity.name).alias("table_name"), "*"
    )


def find_out_of_range_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows whose quantity or unrounded price fails its range check, with the reason."""
    return df.select(
        F.lit(entity.name).alias("table_name"),
        "row_seq",
        "batch_id",
        F.col(entity.source_id).alias("source_id"),
        range_violation_reason(entity).alias("reason"),
    ).where(F.col("reason").isNotNull())


def find_missing_parents(
    raw_orders: DataFrame,
    parent: Entity,
    raw_parents: DataFrame,
    stored_parents: DataFrame,
) -> DataFrame:
    """Return the orders whose user or product is missing from their batch, with its location."""
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct(parent.source_id).alias("_id")
    parent_ids = union_all(
        [raw_parents.select(join_key, "batch_id"), stored_parents.select(join_key)]
    )
    parent_locations = parent_ids.groupBy("_id").agg(
        F.collect_set("batch_id").alias("batches"),
        F.bool_or(F.col("batch_id").isNull()).alias("stored"),
    )
    joined = join_dimensions(
        raw_orders.select("*", join_key),
        {"_id": parent_locations},
        spread_by="row_seq",
        how="left",
    )
    in_same_batch = F.coalesce(
        F.array_contains("batches", F.col("batch_id")), F.lit(False)
    )
    found_in = (
        F.when(F.col("stored"), "store")
        .when(F.array_min("batches") < F.col("batch_id"), "earlier_batch")
        .when(F.array_max("batches") > F.col("batch_id"), "later_batch")
        .otherwise("nowhere")
    )
    return joined.where(~in_same_batch).select(
        "row_seq",
        F.lit(parent.singular).alias("parent"),
        "batch_id",
        "source_order_id",
        F.col(parent.source_id).alias("parent_id"),
        found_in.alias("found_in"),
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find stored orders that are identical except for their ids and therefore inflate revenue."""
    groups = orders.groupBy("user_id", "product_id", "order_date", "quantity").agg(
        F.count("*").alias("copies"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )
    return groups.where(F.col("copies") > 1)
