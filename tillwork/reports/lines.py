"""Order pricing, and filtering by date range and category."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import timestamp_literal
from tillwork.operators.lookup import join_dimensions


def priced_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category``, ``price`` and ``amount``, dropping orders with no matching product."""
    product_dim = products.select("product_id", "category", "price")
    joined = join_dimensions(orders, {"product_id": product_dim}, spread_by="order_id")
    return joined.withColumn("amount", F.col("quantity") * F.col("price"))


@dataclass(frozen=True)
class SalesFilter:
    """A date range filter on orders and a category filter on products, applied before any join.

    Both bounds are inclusive, and a plain date is treated as midnight: pass a ``datetime`` as
    ``end`` to include orders placed later that day. Dates are not filtered if either bound is
    ``None``, and categories are not filtered if ``categories`` is ``None``.
    """

    start: date | None = None
    end: date | None = None
    categories: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.categories, str):
            raise TypeError("Pass the categories as a list, even if there is only one.")
        if self.categories is not None and not self.categories:
            raise ValueError("Choose at least one category, or None for all of them.")

    def covers_order(self) -> Column:
        if self.start is None or self.end is None:
            return F.lit(True)
        return F.col("order_date").between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def orders(self, orders: DataFrame) -> DataFrame:
        return orders.where(self.covers_order())

    def products(self, products: DataFrame) -> DataFrame:
        if self.categories is None:
            return products
        return products.where(F.col("category").isin(list(self.categories)))

    def lines(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Return the priced orders that match the filter."""
        return priced_orders(self.orders(orders), self.products(products))
