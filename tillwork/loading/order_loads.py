"""Load only orders, with row-level validation against the stored users and products."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of
from tillwork.functions.faults import row_rejection_reason
from tillwork.functions.money import coalesce_zero, total
from tillwork.loading import upserts
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions, prefilter
from tillwork.operators.upsert import Keyed
from tillwork.schemas import ORDERS, PARENTS, Tables
from tillwork.sources.scratch import materialize

ORPHAN = "orphan"

_CHANGE_TYPES = ("inserted", "moved_in", "moved_out", "corrected")


@dataclass(frozen=True)
class OrderLoad:
    """All incoming rows with their rejection ``reason``, if any, and each id's latest valid row."""

    judged: DataFrame
    keyed: Keyed

    @property
    def rejected(self) -> DataFrame:
        return self.judged.where(F.col("reason").isNotNull())

    @property
    def changed(self) -> DataFrame:
        """Return the keyed rows that are new or differ from their stored version."""
        return self.keyed.rows.where(
            F.col("is_new") | upserts.differs_from_stored(ORDERS)
        )


def prepare_order_load(
    incoming: DataFrame, store: Tables, last_key: int, fault: Column | None = None
) -> OrderLoad:
    """Reject rows with a ``fault``, a null, a quantity below 1 or an unknown user or product.

    For each id, keep the valid row with the highest ``row_seq``, with stored values in ``before``.
    """
    resolved = upserts.with_parent_keys(
        incoming, {parent: store.of(parent) for parent in PARENTS}
    )
    checks = [fault, row_rejection_reason(ORDERS), F.when(upserts.is_orphan(), ORPHAN)]
    reason = F.coalesce(*(check for check in checks if check is not None))
    checked = materialize(resolved.withColumn("reason", reason))
    valid = checked.where(F.col("reason").isNull())
    stored = prefilter(store.orders, valid, ORDERS.source_id)
    before_columns = [
        name for name in stored.columns if name not in (ORDERS.key, ORDERS.source_id)
    ]
    return OrderLoad(
        checked,
        upserts.assign_entity_keys(
            valid, stored, ORDERS, last_key, remember=before_columns
        ),
    )


def count_monthly_changes(
    before: DataFrame, changed: DataFrame, after: DataFrame
) -> DataFrame:
    """Count orders per month before and after a load, along with its inserts and updates."""
    month = month_of("order_date").alias("month")
    old_month = month_of("before.order_date")
    moved = ~F.col("is_new") & (old_month != month_of("order_date"))
    change_type = (
        F.when(F.col("is_new"), "inserted")
        .when(moved, "moved_in")
        .otherwise("corrected")
    )
    events = union_all(
        [
            before.select(month, F.lit("orders_before").alias("event")),
            changed.select(month, change_type.alias("event")),
            changed.where(moved)
            .select(old_month, F.lit("moved_out"))
            .toDF("month", "event"),
            after.select(month, F.lit("orders_after").alias("event"), "order_date"),
        ]
    )
    event_types = ("orders_before", *_CHANGE_TYPES, "orders_after")
    return events.groupBy("month").agg(
        *(F.count_if(F.col("event") == name).alias(name) for name in event_types),
        F.bool_or(F.col("event").isin(*_CHANGE_TYPES)).alias("touched"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
    )


def summarize_load_by_file(load: OrderLoad, products: DataFrame) -> DataFrame:
    """Return line counts by outcome and the revenue of loaded orders for each ``file_name``."""
    prices = {"product_id": products.select("product_id", "price")}
    loaded = join_dimensions(load.keyed.rows, prices, spread_by="row_seq")
    events = union_all(
        [
            load.judged.select(
                "file_name", F.coalesce("reason", F.lit("sound")).alias("verdict")
            ),
            loaded.select("file_name", "is_new", "quantity", "price"),
        ]
    )
    verdict = F.col("verdict")
    return events.groupBy("file_name").agg(
        F.count(verdict).alias("line_count"),
        F.count_if(~verdict.isin("sound", ORPHAN)).alias("invalid"),
        F.count_if(verdict == ORPHAN).alias("orphans"),
        (F.count_if(verdict == "sound") - F.count("is_new")).alias("superseded"),
        F.count_if("is_new").alias("inserted"),
        F.count_if(~F.col("is_new")).alias("updated"),
        coalesce_zero(total(F.col("quantity") * F.col("price"))).alias("revenue"),
    )
