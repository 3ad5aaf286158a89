"""Raw and stored schemas for products, users and orders.

Each order has one product and a quantity. Orders have no price column, so revenue is always
quantity times the product's current price. Every row has two keys: a string source ID (the natural
key, used to match rows during loads) and an integer surrogate key (used for joins in reports).
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

PRICE = "decimal(12,2)"
MONEY = "decimal(38,2)"
PERCENT = "decimal(18,2)"

Columns = Mapping[str, str]

# Every raw row starts with its ingestion sequence number and batch ID.
ARRIVAL_COLUMNS: Columns = {"row_seq": "bigint", "batch_id": "bigint"}


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type with its raw and stored schemas."""

    name: str
    key: str
    source_id: str
    raw_fields: Columns
    stored_columns: Columns
    renamed: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def singular(self) -> str:
        return self.name.removesuffix("s")

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def store_table(self) -> str:
        return f"store_{self.name}"

    @property
    def deletions_table(self) -> str:
        return f"{self.singular}_deletions"

    def stored_name(self, raw_field: str) -> str:
        """Return the stored column name for a raw field."""
        return self.renamed.get(raw_field, raw_field)


PRODUCTS = Entity(
    name="products",
    key="product_id",
    source_id="source_product_id",
    raw_fields={
        "source_product_id": "string",
        "name": "string",
        "category": "string",
        "price": "double",
    },
    stored_columns={
        "product_id": "bigint",
        "source_product_id": "string",
        "product_name": "string",
        "category": "string",
        "price": PRICE,
    },
    renamed={"name": "product_name"},
    max_lengths={"name": 255, "category": 100},
)

USERS = Entity(
    name="users",
    key="user_id",
    source_id="source_user_id",
    raw_fields={
        "source_user_id": "string",
        "name": "string",
        "email": "string",
        "reg_date": "date",
    },
    stored_columns={
        "user_id": "bigint",
        "source_user_id": "string",
        "name": "string",
        "email": "string",
        "registration_date": "date",
    },
    renamed={"reg_date": "registration_date"},
    max_lengths={"name": 255, "email": 255},
)

ORDERS = Entity(
    name="orders",
    key="order_id",
    source_id="source_order_id",
    raw_fields={
        "source_order_id": "string",
        "source_user_id": "string",
        "source_product_id": "string",
        "order_date": "timestamp_ntz",
        "quantity": "int",
    },
    stored_columns={
        "order_id": "bigint",
        "source_order_id": "string",
        "source_user_id": "string",
        "source_product_id": "string",
        "user_id": "bigint",
        "product_id": "bigint",
        "order_date": "timestamp_ntz",
        "quantity": "int",
    },
)

ENTITIES = (PRODUCTS, USERS, ORDERS)

# The entities that orders reference by foreign key.
PARENTS = (USERS, PRODUCTS)

TABLE_COLUMNS: Mapping[str, Columns] = {
    **{
        entity.raw_table: {**ARRIVAL_COLUMNS, **entity.raw_fields}
        for entity in ENTITIES
    },
    **{entity.store_table: entity.stored_columns for entity in ENTITIES},
    "order_feed": {"line_id": "bigint", "file_name": "string", "payload": "string"},
    "user_deletions": {"source_user_id": "string", "requested_at": "timestamp_ntz"},
    "product_deletions": {
        "source_product_id": "string",
        "requested_at": "timestamp_ntz",
    },
}


class Tables(NamedTuple):
    """Product, user and order DataFrames for raw batches or a single snapshot of the store."""

    products: DataFrame
    users: DataFrame
    orders: DataFrame

    @classmethod
    def build(cls, factory: Callable[[Entity], DataFrame]) -> "Tables":
        return cls(*(factory(entity) for entity in ENTITIES))

    def of(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def items(self) -> Iterator[tuple[Entity, DataFrame]]:
        return zip(ENTITIES, self, strict=True)

    def where(self, condition: Column) -> "Tables":
        return Tables(*(df.where(condition) for df in self))
