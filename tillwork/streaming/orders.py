"""Streaming order jobs: JSON Lines ingestion, store upserts and order-to-user matching.

Each job stores its tables and checkpoint under ``output`` and resumes from there on restart.
``files_per_trigger`` limits the micro-batch size, and ``interval`` keeps the job running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.faults import row_rejection_reason
from tillwork.loading.order_loads import prepare_order_load
from tillwork.loading.stores import (
    build_key_metadata,
    publish_store,
    build_upsert_write,
)
from tillwork.operators.frames import create_empty_df, union_all, with_missing_columns
from tillwork.operators.lookup import join_dimensions, prefilter
from tillwork.operators.upsert import get_max_key
from tillwork.schemas import ARRIVAL_COLUMNS, ORDERS, USERS
from tillwork.sources.commits import Append, open_output
from tillwork.sources.folder import DataFolder, last_key_metadata_name
from tillwork.sources.order_feed import parse_order_lines
from tillwork.sources.partitions import NUM_BUCKETS, BY_ORDER_MONTH, by_hash
from tillwork.sources.scratch import materialize
from tillwork.streaming.novelty import deduplicate_stream
from tillwork.streaming.runner import MicroBatchUpdate, run_stream

_SEQUENCE_COLUMNS = {"row_seq": "bigint"}
_RAW_ORDER_COLUMNS = {**ARRIVAL_COLUMNS, **ORDERS.raw_fields}
_USER_ARRIVAL_COLUMNS = {"source_user_id": "string", "user_batch_id": "bigint"}


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each distinct valid order line to ``feed_orders`` exactly once.

    Malformed lines and lines with a quantity below 1 go to ``quarantined_lines`` with their
    raw payload.
    """
    tables = open_output(spark, output, "feed")
    lines = parse_order_lines(
        DataFolder(spark, data_dir).stream("order_feed", files_per_trigger)
    )
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(
        row_rejection_reason(ORDERS)
    )
    rejection = F.struct("line_id", "file_name", "payload", reason.alias("reason"))
    # Each line is read only once, so rejected lines can stay out of the deduplication state.
    fields = list(ORDERS.raw_fields)
    records = union_all(
        [
            deduplicate_stream(lines.where(reason.isNull()).select(*fields), fields),
            lines.where(reason.isNotNull()).select(rejection.alias("rejection")),
        ]
    )

    def process_batch(batch_df: DataFrame) -> MicroBatchUpdate:
        is_valid = F.col("rejection").isNull()
        return MicroBatchUpdate(
            {
                "feed_orders": Append(batch_df.where(is_valid).drop("rejection")),
                "quarantined_lines": Append(
                    batch_df.where(~is_valid).select("rejection.*")
                ),
            }
        )

    run_stream("feed_orders", records, tables, process_batch, interval)
    return tables.read_or_empty("feed_orders", ORDERS.raw_fields)


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert new and corrected orders into ``store_orders`` as they arrive.

    The table is seeded from the stored orders. It tracks each row's ``row_seq``, so a stale
    version that arrives out of order is ignored. Rows with a null, a quantity below 1 or an unknown
    user or product go to ``quarantined_orders``. A micro-batch rewrites only the affected month
    partitions.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "store")
    table_name = ORDERS.store_table
    if table_name not in tables:
        initial_writes = {
            table_name: BY_ORDER_MONTH.whole(
                with_missing_columns(data.orders, _SEQUENCE_COLUMNS)
            )
        }
        publish_store(
            data, tables, {}, {ORDERS: data.last_key(ORDERS)}, **initial_writes
        )

    def process_batch(batch_df: DataFrame) -> MicroBatchUpdate:
        stored = with_missing_columns(tables.read(table_name), _SEQUENCE_COLUMNS)
        order_lookup = stored.select(
            ORDERS.key, ORDERS.source_id, "order_date", "row_seq"
        )
        last_key = tables.notes.get(last_key_metadata_name(ORDERS)) or get_max_key(
            stored, ORDERS.key
        )
        load = prepare_order_load(
            batch_df, data.refreshed().store._replace(orders=order_lookup), last_key
        )
        stored_seq = F.col("before.row_seq")
        upserts = load.keyed.rows.where(
            stored_seq.isNull() | (F.col("row_seq") > stored_seq)
        )
        writes = {
            table_name: build_upsert_write(tables, ORDERS, upserts, _SEQUENCE_COLUMNS),
            "quarantined_orders": Append(
                load.rejected.select(*batch_df.columns, "reason")
            ),
        }
        return MicroBatchUpdate(
            writes, build_key_metadata({ORDERS: load.keyed.last_key})
        )

    run_stream(
        table_name,
        data.stream(ORDERS.raw_table, files_per_trigger),
        tables,
        process_batch,
        interval,
    )
    return tables.read(table_name).select(*ORDERS.stored_columns)


def stream_order_user_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Buffer streamed orders until their user is known, then emit each exactly once.

    Orders move from ``waiting_orders`` to ``released_orders`` in the commit that first sees their
    user. They are buffered in a table because join state would send all orders of one unknown user
    to a single task. A micro-batch touches only the buckets containing its users.

    The returned ``status`` says whether each order's user was already ``stored``, arrived
    ``on_time`` or ``late`` by batch id, or whether the order is still ``waiting``.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "matches")
    join_key = USERS.source_id
    users = data.stream(USERS.raw_table, files_per_trigger)
    events = union_all(
        [
            data.stream(ORDERS.raw_table, files_per_trigger),
            users.select(join_key, F.col("batch_id").alias("user_batch_id")),
        ]
    )
    partitioning = by_hash(join_key, NUM_BUCKETS)
    revision_key = "waiting_orders_users"

    def process_batch(batch_df: DataFrame) -> MicroBatchUpdate:
        snapshot = data.refreshed()
        is_order = F.col("user_batch_id").isNull()
        revision = snapshot.revision(USERS.store_table)
        users_unchanged = tables.notes.get(revision_key) == revision
        affected_buckets = (
            partitioning.values(batch_df)
            if users_unchanged
            else [str(n) for n in range(NUM_BUCKETS)]
        )
        buffered = partitioning.read(
            tables, "waiting_orders", _RAW_ORDER_COLUMNS, affected_buckets
        )
        pending = buffered.unionByName(
            batch_df.where(is_order).select(*_RAW_ORDER_COLUMNS)
        )

        user_arrivals = _first_batch_per_user(batch_df.where(~is_order))
        stored_users = snapshot.users.select(join_key, F.lit(True).alias("stored"))
        prior_user_dfs = (
            stored_users,
            tables.read_or_empty("arrived_users", _USER_ARRIVAL_COLUMNS),
        )
        known_users = (
            union_all(
                [
                    user_arrivals,
                    *(prefilter(df, pending, join_key) for df in prior_user_dfs),
                ]
            )
            .groupBy(join_key)
            .agg((F.count("stored") > 0).alias("user_stored"))
        )
        joined = materialize(
            join_dimensions(
                pending, {join_key: known_users}, spread_by="row_seq", how="left"
            )
        )
        is_matched = F.col("user_stored").isNotNull()
        unmatched = joined.where(~is_matched).select(*_RAW_ORDER_COLUMNS)
        writes = {
            "arrived_users": Append(user_arrivals),
            "released_orders": Append(
                joined.where(is_matched).select(*_RAW_ORDER_COLUMNS, "user_stored")
            ),
            "waiting_orders": partitioning.only(
                tables, "waiting_orders", unmatched, affected_buckets
            ),
        }
        return MicroBatchUpdate(writes, {revision_key: revision})

    def match_new_stored_users() -> MicroBatchUpdate | None:
        revision = data.refreshed().revision(USERS.store_table)
        is_stale = tables.notes.get(revision_key, revision) != revision
        return (
            process_batch(create_empty_df(spark, dict(events.dtypes)))
            if is_stale
            else None
        )

    run_stream(
        "released_orders",
        events,
        tables,
        process_batch,
        interval,
        match_new_stored_users,
    )

    # Look up each user's first batch at the end, since batches can arrive out of order.
    released = tables.read_or_empty(
        "released_orders", {**_RAW_ORDER_COLUMNS, "user_stored": "boolean"}
    )
    first_batches = _first_batch_per_user(
        tables.read_or_empty("arrived_users", _USER_ARRIVAL_COLUMNS)
    )
    stream_matched = join_dimensions(
        released.where("NOT user_stored"),
        {join_key: first_batches},
        spread_by="row_seq",
    )
    unmatched = tables.read_or_empty("waiting_orders", _RAW_ORDER_COLUMNS)
    arrival_status = F.when(
        F.col("user_batch_id") <= F.col("batch_id"), "on_time"
    ).otherwise("late")
    return union_all(
        [
            stream_matched.withColumn("status", arrival_status),
            released.where("user_stored").withColumn("status", F.lit("stored")),
            unmatched.withColumn("status", F.lit("waiting")),
        ]
    ).select("row_seq", "source_order_id", join_key, "status", "user_batch_id")


def _first_batch_per_user(user_arrivals: DataFrame) -> DataFrame:
    return user_arrivals.groupBy(USERS.source_id).agg(
        F.min("user_batch_id").alias("user_batch_id")
    )
