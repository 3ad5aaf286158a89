"""Row-level validation checks for raw data, shared by the batch, row and streaming loaders."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.money import to_price
from tillwork.schemas import ORDERS, PRODUCTS, Entity


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the order given."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def range_violation_reason(entity: Entity) -> Column:
    """Return why an unrounded price or a quantity fails its range check, or null if it passes."""
    if entity not in (PRODUCTS, ORDERS):
        return F.lit(None).cast("string")
    value = F.col("price" if entity is PRODUCTS else "quantity")
    reason = (
        F.when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(value < 0, "negative")
    )
    return reason if entity is PRODUCTS else reason.when(value == 0, "zero")


def has_null(entity: Entity) -> Column:
    """Return true if any field of the raw row is null."""
    return any_of(F.col(name).isNull() for name in entity.raw_fields)


def overlong_fields(entity: Entity) -> dict[str, Column]:
    """Map each length-limited string field to whether it exceeds its limit, in code points."""
    return {name: F.length(name) > limit for name, limit in entity.max_lengths.items()}


def overflowing_fields(entity: Entity) -> dict[str, Column]:
    """Map each numeric field stored as a narrower type to whether its value overflows that type."""
    if entity is not PRODUCTS:
        return {}
    price = F.col("price")
    return {"price": price.isNotNull() & to_price(price).isNull()}


def row_rejection_reason(entity: Entity) -> Column:
    """Return the first reason a raw row fails validation, or null if it is valid."""
    out_of_range = any_of(
        [
            range_violation_reason(entity).isNotNull(),
            *overflowing_fields(entity).values(),
        ]
    )
    return (
        F.when(has_null(entity), "null_field")
        .when(any_of(overlong_fields(entity).values()), "too_long")
        .when(out_of_range, "out_of_range")
    )


def is_valid_price() -> Column:
    """Return true if the raw ``price`` passes its range check and fits the stored decimal type."""
    return (
        range_violation_reason(PRODUCTS).isNull() & to_price(F.col("price")).isNotNull()
    )
