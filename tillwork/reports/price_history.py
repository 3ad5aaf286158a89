"""Point-in-time pricing: each order's price at load time alongside its current price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.faults import row_rejection_reason, is_valid_price
from tillwork.functions.money import to_price
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions
from tillwork.schemas import MONEY, ORDERS
from tillwork.sources.scratch import materialize

_PRODUCT_SOURCE_ID = "source_product_id"


def with_historical_and_current_prices(
    orders: DataFrame,
    products: DataFrame,
    raw_orders: DataFrame,
    raw_products: DataFrame,
) -> DataFrame:
    """Return each order's latest version, priced as of its first version with the same product.

    Stored rows have no ``batch_id`` and sort first. Resending an order therefore never reprices
    it, but changing its product does. Raw rows that fail validation, and orders whose product has
    no price yet, are ignored.
    """
    valid_orders = raw_orders.where(row_rejection_reason(ORDERS).isNull())
    prices = _prices_by_batch(products, raw_products, valid_orders)
    is_stored = F.col("batch_id").isNull()
    product_dim = products.join(prices.where(is_stored), _PRODUCT_SOURCE_ID).select(
        "product_id",
        _PRODUCT_SOURCE_ID,
        F.col("price").alias("price_then"),
        "price_now",
    )
    stored_prices = {"product_id": materialize(product_dim)}
    versions = union_all(
        [
            join_dimensions(
                orders.drop(_PRODUCT_SOURCE_ID), stored_prices, spread_by="order_id"
            ),
            join_dimensions(
                valid_orders,
                {(_PRODUCT_SOURCE_ID, "batch_id"): prices.where(~is_stored)},
                spread_by="row_seq",
            ),
        ]
    )
    sequence_cols = ("batch_id", "row_seq", "order_id")
    by_product = versions.groupBy("source_order_id", _PRODUCT_SOURCE_ID).agg(
        F.max(F.struct(*sequence_cols, "order_date", "quantity")).alias("last"),
        F.min(F.struct(*sequence_cols, "price_then", "price_now")).alias("first"),
    )
    latest = F.max(F.struct("last", "first", _PRODUCT_SOURCE_ID)).alias("latest")
    latest_orders = (
        by_product.groupBy("source_order_id")
        .agg(latest)
        .select(
            "source_order_id",
            f"latest.{_PRODUCT_SOURCE_ID}",
            *(f"latest.last.{name}" for name in ("order_date", "quantity")),
            *(
                f"latest.first.{name}"
                for name in ("batch_id", "price_then", "price_now")
            ),
        )
    )
    revenue_cols = {
        f"revenue_{suffix}": (F.col("quantity") * F.col(f"price_{suffix}")).cast(MONEY)
        for suffix in ("then", "now")
    }
    return latest_orders.withColumns(revenue_cols)


def _prices_by_batch(
    products: DataFrame, raw_products: DataFrame, valid_orders: DataFrame
) -> DataFrame:
    """Return each product's price as of every batch that references it, and its latest price.

    Rows are first aggregated to one per product and batch to bound the window partition size.
    """
    valid_products = raw_products.dropna(subset=[_PRODUCT_SOURCE_ID, "category"]).where(
        is_valid_price()
    )
    product_events = union_all(
        [
            valid_products.select(
                _PRODUCT_SOURCE_ID,
                "batch_id",
                "row_seq",
                to_price(F.col("price")).alias("price"),
            ),
            products.select(
                _PRODUCT_SOURCE_ID, F.col("product_id").alias("row_seq"), "price"
            ),
            valid_orders.select(_PRODUCT_SOURCE_ID, "batch_id"),
        ]
    )
    as_of_window = Window.partitionBy(_PRODUCT_SOURCE_ID).orderBy("batch_id")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = F.last("price", ignorenulls=True)
    return materialize(
        product_events.groupBy(_PRODUCT_SOURCE_ID, "batch_id")
        .agg(F.max_by("price", "row_seq").alias("price"))
        .withColumns(
            {
                "price_then": price.over(as_of_window),
                "price_now": price.over(full_window),
            }
        )
        .where(F.col("price_then").isNotNull())
        .drop("price")
    )
