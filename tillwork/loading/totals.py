"""Compute the store's row counts and revenue after each batch without building each snapshot.

A price change restates all past orders of that product. Revenue is therefore tracked per product
as units times price, and each batch contributes a delta.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.money import coalesce_zero
from tillwork.loading.state import LOG_COLUMNS, Load
from tillwork.loading.upserts import conform_to_store_schema, with_parent_keys
from tillwork.operators.frames import union_all
from tillwork.schemas import ENTITIES, MONEY, ORDERS, PARENTS, PRODUCTS, Columns

TOTALS_COLUMNS: Columns = {
    "users": "bigint",
    "products": "bigint",
    "orders": "bigint",
    "total_revenue": MONEY,
}


def compute_units_sold(load: Load) -> DataFrame:
    """Return each product's ``units`` and ``orders`` after the load is applied."""
    counts = [_get_initial_units_sold(load)]
    if load.changes:
        keyed = load.changes[ORDERS].rows
        replaced = keyed.where(~F.col("is_new")).select("before.*")
        counts += [_counted(keyed, 1), _counted(replaced, -1)]
    sums = (F.sum(name).alias(name) for name in ("units", "orders"))
    return union_all(counts).groupBy("product_id").agg(*sums)


def compute_batch_totals(load: Load) -> DataFrame:
    """Return the load log with the store's row counts and total revenue after each batch.

    In the summed deltas, a null ``batch_id`` represents the store's state before the load.
    """
    deltas = [load.log, _compute_product_deltas(load)]
    for parent in PARENTS:
        increment = F.lit(1).alias(parent.name)
        deltas.append(load.before.tables.of(parent).select(increment))
        if load.changes:
            inserted = load.changes[parent].rows.where("is_new")
            deltas.append(inserted.select("first_arrival.batch_id", increment))

    measures = ["revenue", "priced_orders", *(entity.name for entity in ENTITIES)]
    per_batch = (
        union_all(deltas)
        .groupBy(*LOG_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    running_totals = {
        name: coalesce_zero(F.sum(name).over(Window.orderBy("batch_id")))
        for name in measures
    }
    revenue = F.when(F.col("priced_orders") > 0, F.col("revenue")).cast(MONEY)
    return (
        per_batch.withColumns(running_totals)
        .where(F.col("status").isNotNull())
        .withColumn("total_revenue", revenue)
        .select(*LOG_COLUMNS, *TOTALS_COLUMNS)
    )


def _counted(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(_order_delta_struct(sign).alias("count")).select("count.*")


def _order_delta_struct(sign: int) -> Column:
    units = F.col("quantity").cast("bigint") * sign
    return F.struct("product_id", units.alias("units"), F.lit(sign).alias("orders"))


def _get_initial_units_sold(load: Load) -> DataFrame:
    """Return the store's precomputed counts, falling back to a full scan of its orders."""
    before = load.before
    return _counted(before.tables.orders, 1) if before.sold is None else before.sold


def _compute_product_deltas(load: Load) -> DataFrame:
    """Return the change in revenue, order count and priced order count per product and batch."""
    stored = load.before.tables.products
    events = [
        stored.select(
            "product_id", F.lit(None).cast("bigint").alias("batch_id"), "price"
        ),
        _get_initial_units_sold(load),
    ]
    if load.changes:
        products = {PRODUCTS: load.changes[PRODUCTS].rows}
        prices = with_parent_keys(
            conform_to_store_schema(load.accepted.products, PRODUCTS), products
        )
        versions = with_parent_keys(load.accepted.orders, products)
        events.append(prices.select("product_id", "batch_id", "price"))
        events.append(_compute_order_deltas(versions, load.changes[ORDERS].rows))
    net_changes = (
        union_all(events)
        .groupBy("product_id", "batch_id")
        .agg(
            F.max("price").alias("price"),
            *(F.sum(n).alias(n) for n in ("units", "orders"))
        )
    )
    window = Window.partitionBy("product_id").orderBy("batch_id")
    price = F.last("price", ignorenulls=True).over(window)
    running_totals = {
        "revenue": coalesce_zero(F.sum("units").over(window) * price),
        "priced_orders": coalesce_zero(
            F.when(price.isNotNull(), F.sum("orders").over(window))
        ),
    }
    deltas = (
        (F.col(name) - coalesce_zero(F.lag(name).over(window))).alias(name)
        for name in running_totals
    )
    return net_changes.withColumns(running_totals).select("batch_id", "orders", *deltas)


def _compute_order_deltas(versions: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Emit a positive delta for each order version and a retraction of the previous version."""
    columns = ["product_id", "quantity"]
    stored = keyed_orders.where(~F.col("is_new")).select("source_order_id", "before.*")
    history = union_all(
        [
            versions.select("source_order_id", "batch_id", *columns),
            stored.select("source_order_id", *columns),
        ]
    )
    window = Window.partitionBy("source_order_id").orderBy("batch_id")
    addition = _order_delta_struct(1)
    retraction = F.lag(_order_delta_struct(-1)).over(window)
    deltas = history.select(
        "batch_id", F.array_compact(F.array(addition, retraction)).alias("moves")
    )
    return deltas.where(F.col("batch_id").isNotNull()).select(
        "batch_id", F.inline("moves")
    )
