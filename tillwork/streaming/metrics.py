"""Streaming aggregations: batch quality, monthly sales, customer lifetime value and retention.

Each job stores its tables and checkpoint under ``output`` and resumes from there on restart.
``files_per_trigger`` limits the micro-batch size, and ``interval`` keeps the job running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of
from tillwork.functions.faults import has_null, range_violation_reason
from tillwork.operators.frames import create_empty_df, union_all
from tillwork.operators.lookup import join_dimensions, prefilter
from tillwork.reports import cohorts
from tillwork.reports.customers import buyer_totals
from tillwork.reports.lines import priced_orders
from tillwork.reports.marts import MonthlySales
from tillwork.schemas import MONEY, ORDERS, PARENTS, PERCENT, PRODUCTS, USERS
from tillwork.sources.commits import Append, Replace, Write, open_output
from tillwork.sources.folder import DataFolder
from tillwork.sources.partitions import NUM_BUCKETS, by_hash
from tillwork.sources.scratch import materialize
from tillwork.streaming.follower import OrderStreamConsumer, read_order_stream
from tillwork.streaming.novelty import deduplicate_stream
from tillwork.streaming.runner import MicroBatchUpdate, run_stream

_QUALITY_COLUMNS = {
    "batch_id": "bigint",
    "row_count": "bigint",
    "null_rows": "bigint",
    "bad_quantities": "bigint",
    "repeated_rows": "bigint",
    "min_date": "timestamp_ntz",
    "max_date": "timestamp_ntz",
    "clean": "boolean",
}

_CUSTOMER_COLUMNS = {
    "user_id": "bigint",
    "name": "string",
    "total_orders": "bigint",
    "total_items_bought": "bigint",
    "lifetime_value_ltv": MONEY,
    "first_order_date": "timestamp_ntz",
    "last_order_date": "timestamp_ntz",
}

_RETENTION_COLUMNS = {
    "cohort": "date",
    "cohort_size": "bigint",
    "month_number": "int",
    "active_users": "bigint",
    "retention_rate_pct": PERCENT,
}


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running counts of null, out-of-range and duplicate orders per batch.

    The state store holds the ids seen in each batch, so duplicate counts are exact. The counts
    are published as ``batch_quality``.
    """
    tables = open_output(spark, output, "quality")
    orders = DataFolder(spark, data_dir).stream(ORDERS.raw_table, files_per_trigger)
    dedup_keys = ["batch_id", ORDERS.source_id]
    # Duplicates = rows - distinct ids: every row adds 1, and an id's first occurrence subtracts 1.
    distinct_ids = deduplicate_stream(
        orders.select(*dedup_keys), dedup_keys
    ).withColumn("repeated_rows", F.lit(-1))
    row_metrics = orders.select(
        "batch_id",
        F.lit(1).alias("row_count"),
        has_null(ORDERS).cast("int").alias("null_rows"),
        range_violation_reason(ORDERS).isNotNull().cast("int").alias("bad_quantities"),
        F.lit(1).alias("repeated_rows"),
        *(F.col("order_date").alias(name) for name in ("min_date", "max_date")),
    )

    def process_batch(batch_df: DataFrame) -> MicroBatchUpdate:
        violation_columns = ("null_rows", "bad_quantities", "repeated_rows")
        quality = (
            union_all(
                [tables.read_or_empty("batch_quality", _QUALITY_COLUMNS), batch_df]
            )
            .groupBy("batch_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("row_count", *violation_columns)
                ),
                F.min("min_date").alias("min_date"),
                F.max("max_date").alias("max_date"),
            )
            .withColumn("clean", F.greatest(*violation_columns) == 0)
        )
        return MicroBatchUpdate({"batch_quality": Replace(quality)})

    stream = union_all([row_metrics, distinct_ids.drop(ORDERS.source_id)])
    run_stream("batch_quality", stream, tables, process_batch, interval)
    return tables.read_or_empty("batch_quality", _QUALITY_COLUMNS)


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update ``incoming_sales`` from raw orders, retracting superseded versions.

    Counted orders are split into ``buckets``, and a micro-batch reads and rewrites only those
    containing its ids. Price and category changes restate the table. Orders for unknown products
    are buffered in ``unpriced_orders`` until the product is stored.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "sales")
    sales = MonthlySales(tables, "incoming_sales", buckets)
    orders = data.stream(ORDERS.raw_table, files_per_trigger)

    def process_batch(batch_df: DataFrame) -> MicroBatchUpdate:
        snapshot = data.refreshed()
        if prices_changed := sales.has_other_prices(snapshot):
            batch_df = batch_df.unionByName(tables.read("unpriced_orders"))
        writes, metadata = sales.changes(batch_df, snapshot)
        dimensions = {PRODUCTS.source_id: snapshot.products.select(PRODUCTS.source_id)}
        unpriced = join_dimensions(
            batch_df.dropna(), dimensions, spread_by="row_seq", how="left_anti"
        )
        writes["unpriced_orders"] = (
            Replace(unpriced) if prices_changed else Append(unpriced)
        )
        return MicroBatchUpdate(writes, metadata)

    def reprice_if_stale() -> MicroBatchUpdate | None:
        is_stale = sales.has_other_prices(data.refreshed())
        return (
            process_batch(create_empty_df(spark, dict(orders.dtypes)))
            if is_stale
            else None
        )

    run_stream(
        "incoming_sales", orders, tables, process_batch, interval, reprice_if_stale
    )
    return sales.read()


def stream_customer_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Update each customer's lifetime value in ``customer_ltv`` as loaded orders arrive.

    The table doubles as the aggregation state: a micro-batch adds to its customers' totals and
    rewrites only the affected ``buckets``. Loads and price changes restate the table.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "customers")
    table_name = "customer_ltv"
    partitioning = by_hash("user_id", buckets)

    def aggregate_by_customer(orders: DataFrame, snapshot: DataFolder) -> DataFrame:
        totals = buyer_totals(priced_orders(orders, snapshot.products))
        enriched = totals.join(prefilter(snapshot.users, orders, "user_id"), "user_id")
        return enriched.select("user_id", "name", *totals.columns[1:]).toDF(
            *_CUSTOMER_COLUMNS
        )

    def merge_increment(orders: DataFrame, snapshot: DataFolder) -> Write:
        increment = materialize(aggregate_by_customer(orders, snapshot))
        existing = partitioning.read(
            tables, table_name, _CUSTOMER_COLUMNS, partitioning.values(increment)
        )
        sum_columns = ("total_orders", "total_items_bought", "lifetime_value_ltv")
        customers = (
            increment.unionByName(existing.join(increment, "user_id", "left_semi"))
            .groupBy("user_id", "name")
            .agg(
                *(F.sum(column).alias(column) for column in sum_columns),
                F.min("first_order_date").alias("first_order_date"),
                F.max("last_order_date").alias("last_order_date"),
            )
        )
        return partitioning.upsert(
            tables, table_name, materialize(customers), "user_id"
        )

    def rebuild(orders: DataFrame, snapshot: DataFolder) -> Write:
        return partitioning.whole(aggregate_by_customer(orders, snapshot))

    orders = read_order_stream(data, files_per_trigger).drop(
        *(e.source_id for e in (ORDERS, *PARENTS))
    )
    OrderStreamConsumer(table_name, PARENTS, merge_increment, rebuild).run(
        orders, data, tables, interval
    )
    return tables.read_or_empty(table_name, _CUSTOMER_COLUMNS).select(
        *_CUSTOMER_COLUMNS
    )


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ``cohort_retention`` as loaded orders arrive, counting each user once per month.

    Loads, new users and corrected signup dates restate the table.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "retention")
    table_name = "cohort_retention"

    def merge_increment(activity: DataFrame, snapshot: DataFolder) -> Write:
        increment = cohorts.count_active_users(activity, snapshot.users)
        existing = tables.read_or_empty(table_name, _RETENTION_COLUMNS)
        active_counts = (
            increment.unionByName(existing.select(*increment.columns))
            .groupBy("cohort", "month_number")
            .agg(F.sum("active_users").alias("active_users"))
        )
        sizes = cohorts.cohort_sizes(snapshot.users)
        return Replace(
            cohorts.with_retention_rates(active_counts.join(sizes, "cohort"))
        )

    def rebuild(orders: DataFrame, snapshot: DataFolder) -> Write:
        return Replace(cohorts.retention(orders, snapshot.users))

    month = month_of("order_date").alias("month")
    user_months = read_order_stream(data, files_per_trigger).select(
        "user_id", month, "order_file"
    )
    activity = deduplicate_stream(user_months, ["user_id", "month"])
    OrderStreamConsumer(table_name, [USERS], merge_increment, rebuild).run(
        activity, data, tables, interval
    )
    return tables.read_or_empty(table_name, _RETENTION_COLUMNS)
