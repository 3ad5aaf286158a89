"""Helpers to generate, write and read test datasets. All users and addresses are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tillwork.schemas import PRICE, TABLE_COLUMNS, Tables, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE: pa.decimal128(12, 2),
}

CATEGORIES = [
    "Garden",
    "garden",
    "Toys",
    "Toys ",
    "Lighting",
    "Caf\u00e9",
    "Cafe\u0301",
    "",
    "🌿",
]
DEFECT_TYPES = [
    "null",
    "repeat",
    "price",
    "quantity",
    "typo",
    "stray",
    "length",
    "email",
    "no table",
]
VALID_PRICES = [
    0.0,
    -0.0,
    0.004,
    0.005,
    1.005,
    2.675,
    19.99,
    19.99,
    250.0,
    9999999999.99,
]
INVALID_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.004,
    -0.005,
    -1e12,
    9999999999.995,
]

# Synthetic malformed and edge-case JSON lines. FIELDS is a placeholder for four valid fields.
EDGE_CASE_LINES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '[{FIELDS, "quantity": 1}]',
    '{FIELDS, "quantity": 1',
    '{FIELDS, "quantity": 1,}',
    '{FIELDS, "quantity": 1} and more',
    '{FIELDS, "quantity": 1}]',
    '{FIELDS, "quantity": 1},{"_end": 1}]',
    '{FIELDS, "quantity": 1}{FIELDS, "quantity": 1}',
    '{FIELDS, "quantity": 1},{FIELDS, "quantity": 1}',
    ' \t{FIELDS, "quantity": 1}\r\n',
    "{FIELDS, 'quantity': 1}",
    '{FIELDS, "Quantity": 1}',
    '{FIELDS, "quantit\\u0079": 5}',
    '{FIELDS, "quantity": 3, "quantity": 3}',
    '{FIELDS, "quantity": 1, "note": NaN}',
    '{FIELDS, "quantity": 1, "note": "\\q"}',
    '{FIELDS, "quantity": 1, "note": {"a": 1, "a": 2}, "_end": [1]}',
    '{"quantity": {"a": 1, "a": {"quantity": 2}}, FIELDS}',
    *(
        f'{{FIELDS, "quantity": {quantity}}}'
        for quantity in '0 -4 2.0 1e2 01 +1 true null [1] "2" 2147483647 2147483648'.split()
    ),
]
EDGE_CASE_IDS = [
    "9" * 25,
    "9" * 45,
    "9" * 25 + ".0",
    *'17 -17 1.5 1e3 true {} "" "é"'.split(),
]
EDGE_CASE_DATES = [
    "2026-02-30 09:00:00",
    "2024-02-29 23:59:59",
    "2026-09-06 00:30:00",
    "2026-01-31T09:00:00",
    "2026-1-31 09:00:00",
    "2026-01-31 24:00:00",
    "2026-01-31 09:00:60",
    "2026-01-31 09:00:00.5",
    "2026-01-31 09:00:00\n",
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2026-01-31",
    20260131,
]


def make_arrow_table(name, rows):
    columns = TABLE_COLUMNS[name]
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def add_parquet_file(folder, name, rows):
    """Append row tuples to a table as a new Parquet file."""
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so rename only after the write completes.
    temp_path = table_folder / "_draft"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_folder / f"{uuid4().hex}.parquet")


def write_data_folder(folder, **tables):
    """Write all tables to a data folder, leaving unspecified tables empty."""
    for name in TABLE_COLUMNS:
        add_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def read_table(folder, name):
    """Read a table as tuples."""
    table = pq.read_table(
        Path(folder) / f"{name}.parquet", columns=list(TABLE_COLUMNS[name])
    )
    return [tuple(record.values()) for record in table.to_pylist()]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def bag(rows):
    """Return the rows as a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def make_valid_batch(batch_id, users, orders):
    """Build a valid batch with its own users and orders, and three products shared across batches."""
    signup_date = date(2025, 1, 1)
    user_ids = [f"b{batch_id}-u{n}" for n in range(users)]
    rows_by_table = {
        "raw_products": [
            (f"p{n}", f"Product {n}", "Garden", 1.5 + n) for n in range(3)
        ],
        "raw_users": [
            (user_id, "N", f"{user_id}@shop.example", signup_date)
            for user_id in user_ids
        ],
        "raw_orders": [
            (
                f"b{batch_id}-o{n}",
                user_ids[n % users],
                f"p{n % 3}",
                datetime(2025, 1 + n % 4, 9),
                1,
            )
            for n in range(orders)
        ],
    }
    return {
        name: [(1000 * batch_id + n, batch_id, *row) for n, row in enumerate(rows)]
        for name, rows in rows_by_table.items()
    }


def make_batch_dfs(spark, batch_id, users, orders):
    return Tables._make(
        spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLE_COLUMNS[name]))
        for name, rows in make_valid_batch(batch_id, users, orders).items()
    )


def generate_edge_case_tables(seed):
    """Generate tables with hot keys, ties, orphaned keys, extreme values and every defect type."""
    rng = random.Random(seed)
    store = _generate_edge_case_store(rng)
    return {
        **store,
        **_generate_edge_case_batches(
            rng, {user[1]: user[3] for user in store["store_users"]}
        ),
        "order_feed": _generate_edge_case_feed(),
        "user_deletions": [
            (u, None) for u in ("u0", "u5", "u5", "U6", "u7 ", "u39", "who", None)
        ],
        "product_deletions": [
            (p, None) for p in ("p0", "p0", "p28", "p29", "P1", "what", None)
        ],
    }


def _random_timestamp(rng):
    day = datetime(2024, 11, 1) + timedelta(
        days=rng.choice([*range(200), *range(290, 420)])
    )
    return day + rng.choice(
        [timedelta(0), timedelta(microseconds=1), timedelta(hours=23.99)]
    )


def _random_signup_date(rng):
    return date(2024, 12, 31) + timedelta(days=rng.randrange(120))


def _random_skewed_index(rng, count):
    return 0 if rng.random() < 0.4 else rng.randrange(count)


def _generate_edge_case_store(rng):
    prices = [
        Decimal(text)
        for text in ("0.00", "10.00", "10.00", "0.01", "-3.35", "123456.78")
    ]
    products = [
        (2 * n + 1, f"p{n}", f"Product {n}", CATEGORIES[n % 9], rng.choice(prices))
        for n in range(30)
    ]
    users = [
        (
            2 * n + 1,
            f"u{n}",
            f"O'Name, {n % 4} ",
            f"u{n}@shop.example",
            _random_signup_date(rng),
        )
        for n in range(40)
    ]
    orders = []
    for n in range(2500):
        # Users 40-41 and products 30-31 are not in the store; some stored ones have no orders.
        user = [*range(28), 40, 41][_random_skewed_index(rng, 30)]
        product = [*range(26), 30, 31][_random_skewed_index(rng, 28)]
        quantity = rng.choice([1, 1, 2, 3, 0, -1] if n else [2**31 - 1])
        ids = (f"o{n}", f"u{user}", f"p{product}", 2 * user + 1, 2 * product + 1)
        orders.append((3 * n + 2, *ids, _random_timestamp(rng), quantity))
    for user in range(28, 36):
        for order_index in range(user % 3 + 1):
            ids = (f"tie{user}-{order_index}", f"u{user}", "p0", 2 * user + 1, 1)
            quantity = 6 // (user % 3 + 1)
            orders.append(
                (9000 + 3 * user + order_index, *ids, datetime(2025, 9, 30), quantity)
            )
    return {"store_products": products, "store_users": users, "store_orders": orders}


def _generate_edge_case_batches(rng, stored_emails):
    tables = {"raw_products": [], "raw_users": [], "raw_orders": []}
    # Arrival order is unrelated to batch order.
    positions = iter(rng.sample(range(-(10**12), 10**12), 20_000))
    batch_defects = (
        [[]] * 8
        + [[defect] for defect in DEFECT_TYPES * 2]
        + [DEFECT_TYPES[:-1] * 5] * 2
    )
    for batch_id, defects in zip(
        rng.sample(range(-3, 60), len(batch_defects)), batch_defects, strict=True
    ):
        batch = _generate_valid_batch(rng, stored_emails)
        for defect in defects:
            _inject_defect(rng, defect, *batch)
        for rows, table in zip(batch, tables.values(), strict=True):
            table += [(next(positions), batch_id, *row) for row in rows]
    hot_key_factories = {
        "raw_products": lambda: (
            "p0",
            "Hot",
            rng.choice("ab"),
            rng.choice([1, 1.001, 2]),
        ),
        "raw_users": lambda: (
            f"crowd{rng.randrange(25)}",
            "Hot",
            " U0@shop.example",
            None,
        ),
        "raw_orders": lambda: (
            "o1",
            rng.choice(["u0", "who", None]),
            "p0",
            _random_timestamp(rng),
            1,
        ),
    }
    for batch_id, (name, make_row) in enumerate(hot_key_factories.items(), start=70):
        tables[name] += [(next(positions), batch_id, *make_row()) for _ in range(1500)]
    return tables


def _generate_valid_batch(rng, stored_emails):
    products = [
        [f"p{n}", f"Product {n}", rng.choice(CATEGORIES), rng.choice(VALID_PRICES)]
        for n in rng.sample(range(40), 8)
    ]
    users = [
        [
            f"u{n}",
            "🌿" * rng.choice([0, 255]),
            stored_emails.get(f"u{n}", f"new{n}@x.example"),
        ]
        + [_random_signup_date(rng)]
        for n in rng.sample(range(60), 12)
    ]
    if rng.random() < 0.2:
        users[0][2], users[1][2] = users[1][2], users[0][2]
    orders = [
        [
            f"o{n}",
            users[_random_skewed_index(rng, 12)][0],
            products[_random_skewed_index(rng, 8)][0],
        ]
        + [_random_timestamp(rng), rng.choice([1, 2, 3, 2**31 - 1])]
        for n in rng.sample(range(2440, 2600), 40)
    ]
    return products, users, orders


def _inject_defect(rng, defect, products, users, orders):
    table = rng.choice([products, users, orders])
    row = rng.choice(table)
    match defect:
        case "null":
            row[rng.randrange(len(row))] = None
        case "repeat":
            table.append([row[0], *rng.choice([row, table[0]])[1:]])
        case "price":
            rng.choice(products)[3] = rng.choice(INVALID_PRICES)
        case "quantity":
            rng.choice(orders)[4] = rng.choice([0, -2, -(2**31)])
        case "typo":
            rng.choice(orders)[rng.choice([1, 2])] = rng.choice(
                ["", "U1", "u55", "p35 "]
            )
        case "stray":
            rng.choice(orders)[1:3] = f"u{rng.randrange(60)}", f"p{rng.randrange(40)}"
        case "length":
            rng.choice(products + users)[rng.choice([1, 2])] = "é" * rng.choice(
                [101, 256]
            )
        case "email":
            rng.choice(users)[2] = rng.choice(
                ["", f"u{rng.randrange(40)}@shop.example"]
            )
        case "no table":
            table.clear()


def _generate_edge_case_feed():
    def format_fields(order_id='"m1"', order_date="2026-01-31 09:00:00"):
        ids = f'"source_order_id": {order_id}, "source_user_id": "u1", "source_product_id": 5'
        return f'{ids}, "order_date": {json.dumps(order_date)}'

    lines = [
        line and line.replace("FIELDS", format_fields()) for line in EDGE_CASE_LINES
    ]
    lines += [
        f'{{{format_fields(order_id=order_id)}, "quantity": 2}}'
        for order_id in EDGE_CASE_IDS
    ]
    lines += [
        f'{{{format_fields(order_date=text)}, "quantity": 2}}'
        for text in EDGE_CASE_DATES
    ]
    return [
        (line_number, f"file-{line_number % 3}", line)
        for line_number, line in enumerate(lines * 2)
    ]
