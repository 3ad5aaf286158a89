"""Data quality checks, audits and merges on a small dataset with hand-computed expected rows."""

from datetime import date, datetime
from decimal import Decimal as D
from math import nan

import pytest

from tests.shops import bag, write_data_folder
from tillwork.catalog import JOBS

DAY = date(2025, 1, 1)
TIME = datetime(2025, 2, 1)
LONG = "c" * 101

# All rows and their data quality issues are synthetic. One stored order is a duplicate, and one
# references a missing user.
TABLES = {
    "store_products": [
        (1, "p", "Pen", "Office", D(10)),
        (4, "q", "Ink", "Office", D(-1)),
    ],
    "store_users": [(1, "a", "Ana", "a@x", DAY), (2, "b", "Bo", "b@x", DAY)],
    "store_orders": [
        (1, "o1", "a", "p", 1, 1, TIME, 1),
        (2, "o2", "a", "p", 1, 1, TIME, 1),
        (3, "o3", "z", "q", 9, 4, TIME, 0),
    ],
    "raw_products": [
        (1, 1, "p", "Pen", "Office", 10.004),
        (2, 2, "p", "Pen", "Office", 12.005),
        (3, 2, "r", None, LONG, nan),
        (4, 2, "r", None, LONG, nan),
        (5, 1, None, "No id", "Office", -0.004),
        (6, 3, "s", "Tape", "Office", -0.004),
    ],
    "raw_users": [
        (1, 1, "a", "Ana", "a@x", DAY),
        (2, 2, "c", "Cy", " A@X", DAY),
        (3, 2, "c", "n" * 256, "b@x", None),
    ],
    "raw_orders": [
        (1, 1, "o1", "a", "p", TIME, 1),
        (2, 1, "o4", "c", "p", TIME, 2),
        (3, 2, "o4", "c", "p", TIME, 3),
        (4, 2, "o2", "b", "unknown", TIME, 0),
        (5, 2, None, "a", "p", None, -1),
        (6, 2, "o5", "c", "p", TIME, None),
    ],
    "user_deletions": [("a", None), ("a", TIME), ("B", TIME), (None, TIME)],
    "product_deletions": [("q", None)],
}

EXPECTED = {
    "quality_gate": [
        (1, False, "valid_prices,valid_user_refs", 1, 2, 2),
        (
            2,
            False,
            "unique_user_ids,unique_product_ids,valid_prices,valid_quantities,"
            "valid_user_refs,valid_product_refs",
            *(2, 3, 4),
        ),
        (
            3,
            False,
            "users_not_empty,valid_batch_sizes,orders_not_empty,valid_prices",
            0,
            1,
            0,
        ),
    ],
    "quality_unique": [("products", 2, "r", 2, 1, 3, 4), ("users", 2, "c", 2, 2, 2, 3)],
    "quality_ranges": [
        ("products", 3, 2, "r", "nan"),
        ("products", 4, 2, "r", "nan"),
        ("products", 5, 1, None, "negative"),
        ("products", 6, 3, "s", "negative"),
        ("orders", 4, 2, "o2", "zero"),
        ("orders", 5, 2, None, "negative"),
        ("orders", 6, 2, "o5", "null"),
    ],
    "quality_references": [
        (2, "user", 1, "o4", "c", "later_batch"),
        (4, "user", 2, "o2", "b", "store"),
        (4, "product", 2, "o2", "unknown", "nowhere"),
        (5, "user", 2, None, "a", "store"),
    ],
    "constraint_not_null": [
        ("products", "source_product_id", 5, 1),
        ("products", "product_name", 5, 1),
        ("products", "category", 5, 0),
        ("products", "price", 5, 0),
        ("users", "source_user_id", 3, 0),
        ("users", "name", 3, 0),
        ("users", "email", 3, 0),
        ("users", "registration_date", 3, 1),
        ("orders", "source_order_id", 6, 1),
        ("orders", "order_date", 6, 1),
        ("orders", "quantity", 6, 1),
    ],
    "constraint_check": [
        ("products", "price_not_negative", 4, 1),
        ("orders", "quantity_positive", 5, 1),
    ],
    "constraint_unique": [("b", "b@x", 2, True), ("c", "b@x", 2, False)],
    "constraint_foreign_key": [
        ("orders_user_id", 1, 2, 1),
        ("orders_user_id", 9, 1, 3),
        ("orders_product_id", 4, 1, 3),
    ],
    "constraint_types": [
        ("products", 1, "p", 10, ""),
        ("products", 2, "p", D("12.01"), ""),
        ("products", 3, "r", None, "category,price"),
        ("products", 4, "r", None, "category,price"),
        ("products", 5, None, 0, ""),
        ("products", 6, "s", 0, ""),
        ("users", 1, "a", None, ""),
        ("users", 2, "c", None, ""),
        ("users", 3, "c", None, "name"),
    ],
    "double_submitted_orders": [(1, 1, TIME, 1, 2, 1, 2)],
    "linked_accounts": [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)],
    "approx_hot_keys": [
        *(("user", "a", 2), ("user", "b", 1), ("user", "c", 3)),
        *(("product", "p", 5), ("product", "unknown", 1)),
    ],
    "upsert_products": [
        (1, "p", "Pen", "Office", D("12.01"), "updated"),
        (4, "q", "Ink", "Office", -1, "kept"),
        (5, "r", None, LONG, None, "inserted"),
        (6, "s", "Tape", "Office", 0, "inserted"),
    ],
    "last_write_wins": [
        ("o1", 1, 1, "a", "p", TIME, 1, 1, 1),
        ("o2", 4, 2, "b", "unknown", TIME, 0, 1, 4),
        ("o4", 3, 2, "c", "p", TIME, 3, 2, 2),
        ("o5", 6, 2, "c", "p", TIME, None, 1, 6),
    ],
    "idempotent_reload": [
        (1, "products", 2, 1, 0, 1, 4),
        (1, "users", 1, 0, 1, 1, 3),
        (1, "orders", 2, 0, 1, 2, 5),
        (2, "products", 0, 0, 3, 1, 4),
        (2, "users", 0, 0, 2, 1, 3),
        (2, "orders", 0, 0, 3, 2, 5),
    ],
    "append_batch": [
        *(
            (1, "products", 0, 1, 1, 2),
            (1, "users", 0, 1, 1, 2),
            (1, "orders", 1, 1, 2, 4),
        ),
        *(
            (2, "products", 1, 1, 1, 3),
            (2, "users", 1, 0, 2, 3),
            (2, "orders", 1, 2, 2, 5),
        ),
        *(
            (3, "products", 1, 0, 3, 4),
            (3, "users", 0, 0, 3, 3),
            (3, "orders", 0, 0, 5, 5),
        ),
    ],
    "load_audit": [
        ("products", "store", 2, 2, 0, 0),
        ("products", "raw", 6, 3, 1, 3),
        ("products", "both", 8, 4, 1, 4),
        ("users", "store", 2, 2, 0, 0),
        ("users", "raw", 3, 2, 0, 1),
        ("users", "both", 5, 3, 0, 2),
        ("orders", "store", 3, 3, 0, 0),
        ("orders", "raw", 6, 4, 1, 2),
        ("orders", "both", 9, 5, 1, 4),
    ],
    "skipped_orders": [
        (2, 1, "o4", "user", 2, False),
        (4, 2, "o2", "product", None, True),
    ],
    "store_reconciliation": [
        ("products", "p", 2, "different", "price"),
        ("products", "r", 4, "missing", ""),
        ("products", "s", 6, "missing", ""),
        ("users", "c", 3, "missing", ""),
        ("orders", "o2", 4, "different", "source_user_id,source_product_id,quantity"),
        ("orders", "o4", 3, "missing", ""),
        ("orders", "o5", 6, "missing", ""),
    ],
    "product_history": [
        ("p", 1, "Office", 10, None, 2),
        ("p", 2, "Office", D("12.01"), 2, None),
        ("q", 1, "Office", -1, None, None),
    ],
    "revenue_at_order_time": [
        ("o1", "p", TIME, 1, None, 10, D("12.01"), 10, D("12.01")),
        ("o2", "p", TIME, 1, None, 10, D("12.01"), 10, D("12.01")),
        ("o3", "q", TIME, 0, None, -1, -1, 0, 0),
        ("o4", "p", TIME, 3, 1, 10, D("12.01"), 30, D("36.03")),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop, name):
    assert bag(JOBS[name](spark, shop)) == bag(EXPECTED[name])
