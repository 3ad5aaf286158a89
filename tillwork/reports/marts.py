"""Data marts derived from the store and persisted for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import month_of, calendar_months_between
from tillwork.functions.faults import row_rejection_reason
from tillwork.operators.frames import union_all
from tillwork.operators.lookup import join_dimensions, prefilter
from tillwork.operators.upsert import get_latest_per_key
from tillwork.reports import sales
from tillwork.schemas import MONEY, ORDERS, PRODUCTS, Tables
from tillwork.sources.commits import TableSet, Write
from tillwork.sources.folder import DataFolder
from tillwork.sources.partitions import NUM_BUCKETS, Partitioning, by_hash
from tillwork.sources.scratch import materialize

_SALES_COLUMNS = {
    "month": "date",
    "category": "string",
    "orders": "bigint",
    "units_sold": "bigint",
    "revenue": MONEY,
}
_UNITS_COLUMNS = {
    "month": "date",
    "product_id": "bigint",
    "orders": "bigint",
    "units": "bigint",
}
_APPLIED_ORDER_COLUMNS = {
    "source_order_id": "string",
    "row_seq": "bigint",
    "month": "date",
    "product_id": "bigint",
    "quantity": "int",
}
_BY_MONTH = Partitioning("month", "month", F.col)


def order_facts(store: Tables) -> DataFrame:
    """Return one denormalized, priced row per order with a matching user and product."""
    cohort = month_of("registration_date").alias("cohort")
    dimensions = {
        "product_id": store.products.select("product_id", "category", "price"),
        "user_id": store.users.select(
            "user_id", F.col("name").alias("customer"), cohort
        ),
    }
    return join_dimensions(store.orders, dimensions, spread_by="order_id").select(
        "order_id",
        "user_id",
        "product_id",
        "order_date",
        "quantity",
        "customer",
        "category",
        "price",
        (F.col("quantity") * F.col("price")).cast(MONEY).alias("amount"),
        month_of("order_date").alias("order_month"),
        "cohort",
        calendar_months_between("cohort", "order_date").alias("month_number"),
    )


class MonthlySales:
    """An incrementally maintained table of sales per month and category.

    Two state tables support the sales table ``name``. ``<name>_orders`` records each order's
    contribution, so a correction can retract it exactly and stale or replayed rows are ignored.
    ``<name>_units`` holds units per month and product. Neither stores prices or categories, so
    when those change, sales are restated from the units table without rereading any orders.
    """

    def __init__(self, tables: TableSet, name: str, num_buckets: int = NUM_BUCKETS):
        self._tables = tables
        self._sales = name
        self._units = f"{name}_units"
        self._counted = f"{name}_orders"
        self._by_id = by_hash("source_order_id", num_buckets)

    def read(self) -> DataFrame:
        return self._tables.read_or_empty(self._sales, _SALES_COLUMNS)

    def has_other_prices(self, data: DataFolder) -> bool:
        """Return whether the products have changed since the sales table was last written."""
        is_current = self._priced_by(data).items() <= self._tables.notes.items()
        return self._sales in self._tables and not is_current

    def follow_stored_orders(self, data: DataFolder) -> None:
        """Rebuild the tables unless they were built from the current revision of the stored orders.

        A deleted product also forces a rebuild, as it invalidates corrections that referenced it.
        """
        orders_revision = {
            f"{self._sales}_stored_orders": data.revision(ORDERS.store_table)
        }
        if (
            orders_revision.items() <= self._tables.notes.items()
            and not self._lost_a_product(data)
        ):
            return
        extra_cols = {
            "row_seq": F.lit(None).cast("bigint"),
            "month": month_of("order_date"),
        }
        units = materialize(sales.sales_by_product_month(data.orders))
        writes = {
            self._counted: self._by_id.whole(
                data.orders.withColumns(extra_cols)[[*_APPLIED_ORDER_COLUMNS]]
            ),
            self._units: _BY_MONTH.whole(units),
            self._sales: self._restated(
                sales.sales_by_category_month(units, data.products), self.read()
            ),
        }
        self._tables.commit(writes, orders_revision | self._priced_by(data))

    def changes(
        self, raw_orders: DataFrame, data: DataFolder
    ) -> tuple[dict[str, Write], dict[str, str]]:
        """Return the writes and commit metadata that apply new, late-arriving and corrected orders.

        Rows with a null, a quantity below 1 or an unknown product are ignored. Only month
        partitions whose totals change are rewritten, and rows with no remaining orders are dropped.
        """
        tables = self._tables
        updates = self._newer_orders(raw_orders, data.products)
        retractions = updates.where("before IS NOT NULL").select("before.*")
        deltas = union_all(
            [_to_signed_deltas(updates, 1), _to_signed_deltas(retractions, -1)]
        )
        months = _BY_MONTH.values(deltas)
        units = materialize(
            deltas.unionByName(
                _BY_MONTH.read(tables, self._units, _UNITS_COLUMNS, months)
            )
            .groupBy("month", "product_id")
            .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
            .where(F.col("orders") > 0)
        )
        products_revision = self._priced_by(data)
        is_affected = F.col("month").cast("string").isin(months)
        if products_revision.items() <= tables.notes.items():
            units_to_price = units
            existing_sales = self.read().where(is_affected)
        else:
            unaffected_units = tables.read_or_empty(self._units, _UNITS_COLUMNS).where(
                ~is_affected
            )
            units_to_price = units.unionByName(unaffected_units)
            existing_sales = self.read()

        applied = updates.select(*_APPLIED_ORDER_COLUMNS)
        writes = {
            self._counted: self._by_id.upsert(
                tables, self._counted, applied, "source_order_id"
            ),
            self._units: _BY_MONTH.only(tables, self._units, units, months),
            self._sales: self._restated(
                sales.sales_by_category_month(units_to_price, data.products),
                existing_sales,
            ),
        }
        return writes, products_revision

    def _lost_a_product(self, data: DataFolder) -> bool:
        orphaned = self._tables.read(self._units).join(
            data.products, "product_id", "left_anti"
        )
        return self.has_other_prices(data) and not orphaned.isEmpty()

    def _priced_by(self, data: DataFolder) -> dict[str, str]:
        return {f"{self._sales}_products": data.revision(PRODUCTS.store_table)}

    def _newer_orders(self, raw_orders: DataFrame, products: DataFrame) -> DataFrame:
        """Return each order's latest valid row if newer than the applied version (``before``)."""
        valid_orders = raw_orders.where(row_rejection_reason(ORDERS).isNull())
        dimensions = {
            "source_product_id": products.select("source_product_id", "product_id")
        }
        matched = join_dimensions(
            valid_orders, dimensions, spread_by="row_seq"
        ).withColumn("month", month_of("order_date"))
        buckets = self._by_id.values(valid_orders)
        applied = self._by_id.read(
            self._tables, self._counted, _APPLIED_ORDER_COLUMNS, buckets
        )
        previous_versions = prefilter(applied, valid_orders, "source_order_id").select(
            "source_order_id", F.struct("*").alias("before")
        )
        applied_seq = F.col("before.row_seq")
        return materialize(
            get_latest_per_key(
                matched.select(*_APPLIED_ORDER_COLUMNS), "source_order_id", ["row_seq"]
            )
            .join(previous_versions, "source_order_id", "left")
            .where(applied_seq.isNull() | (F.col("row_seq") > applied_seq))
        )

    def _restated(self, new_sales: DataFrame, existing_sales: DataFrame) -> Write:
        """Build a write that overwrites month partitions where new and existing sales differ."""
        new_sales = materialize(new_sales)
        row_counts = (
            new_sales.unionByName(existing_sales).groupBy(*_SALES_COLUMNS).count()
        )
        months = _BY_MONTH.values(row_counts.where(F.col("count") == 1))
        changed = new_sales.where(F.col("month").cast("string").isin(months))
        return _BY_MONTH.only(self._tables, self._sales, changed, months)


def _to_signed_deltas(orders: DataFrame, sign: int) -> DataFrame:
    units = F.col("quantity").cast("bigint") * sign
    return orders.select(
        "month", "product_id", F.lit(sign).alias("orders"), units.alias("units")
    )
