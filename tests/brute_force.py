"""Brute-force reference implementations of jobs that are hard to express in SQL."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.shops import read_table
from tillwork.models.recommendations import PEER_SMOOTHING, POPULAR_PRODUCT_SHARE

TABLE_NAMES = ("products", "users", "orders")


def round_to_cents(price):
    """Round a raw price as the store does. Return None if it is null, NaN or out of range."""
    if price is None or not abs(price) < 1e11:
        return None
    rounded = Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**10 else None


class ReferenceStore:
    """In-memory store, keyed by source ID, that upserts a data directory's batches in order."""

    def __init__(self, data_dir, *, reset=False):
        stored = {
            name: [] if reset else read_table(data_dir, f"store_{name}")
            for name in TABLE_NAMES
        }
        self.tables = {
            name: {row[1]: row for row in rows} for name, rows in stored.items()
        }
        self.last_keys = {
            name: max(
                [
                    0,
                    *(row[0] for row in stored[name]),
                    *(o[key_index] for o in stored["orders"]),
                ]
            )
            for name, key_index in zip(TABLE_NAMES, (5, 4, 0), strict=True)
        }
        self.last_batches = {}
        self.log = []

        raw_tables = [
            sorted(read_table(data_dir, f"raw_{name}")) for name in TABLE_NAMES
        ]
        for batch_id in sorted({row[1] for rows in raw_tables for row in rows}):
            batch = [
                [row[2:] for row in rows if row[1] == batch_id] for rows in raw_tables
            ]
            status = self._judge(*batch)
            if status == "loaded":
                self._apply(batch_id, *batch)
            row_counts = (
                len(self.tables[name]) for name in ("users", "products", "orders")
            )
            self.log.append(
                (batch_id, status, *row_counts, self.revenue(self.rows("orders")))
            )

    def rows(self, name):
        return list(self.tables[name].values())

    def by_key(self, name, column_index):
        return {row[0]: row[column_index] for row in self.rows(name)}

    def revenue(self, orders):
        prices = self.by_key("products", 4)
        amounts = [
            order[7] * prices[order[5]] for order in orders if order[5] in prices
        ]
        return sum(amounts) if amounts else None

    def _judge(self, products, users, orders):
        source_ids = [{row[0] for row in rows} for rows in (products, users, orders)]
        if (
            not (products and users and orders)
            or [len(ids) for ids in source_ids]
            != [len(products), len(users), len(orders)]
            or any(p[3] is None or math.isnan(p[3]) or p[3] < 0 for p in products)
            or any(o[4] is None or o[4] < 1 for o in orders)
            or any(
                o[1] not in source_ids[1] or o[2] not in source_ids[0] for o in orders
            )
        ):
            return "gate_failed"
        emails = {user[1]: user[3] for user in self.rows("users")} | {
            u[0]: u[2] for u in users
        }
        if (
            any(None in row for row in products + users + orders)
            or any(
                len(p[1]) > 255 or len(p[2]) > 100 or round_to_cents(p[3]) is None
                for p in products
            )
            or any(len(u[1]) > 255 or len(u[2]) > 255 for u in users)
            or len(set(emails.values())) < len(emails)
        ):
            return "refused"
        return "loaded"

    def _apply(self, batch_id, products, users, orders):
        for source_id, name, category, price in products:
            self._put(
                "products", batch_id, source_id, name, category, round_to_cents(price)
            )
        for user in users:
            self._put("users", batch_id, *user)
        for source_id, user, product, *rest in orders:
            foreign_keys = (
                self.tables["users"][user][0],
                self.tables["products"][product][0],
            )
            self._put(
                "orders", batch_id, source_id, user, product, *foreign_keys, *rest
            )

    def _put(self, name, batch_id, source_id, *values):
        table = self.tables[name]
        if source_id not in table:
            self.last_keys[name] += 1
        surrogate_key = (
            table[source_id][0] if source_id in table else self.last_keys[name]
        )
        table[source_id] = (surrogate_key, source_id, *values)
        self.last_batches[name, source_id] = batch_id


def score_unpurchased_products(purchases, prior):
    """Yield ``(user, scores)`` for each buyer, scoring every product they have not purchased."""
    popularity = Counter(product for _, product, _ in purchases)
    category_totals = Counter(category for _, _, category in purchases)
    category_by_product = {product: category for _, product, category in purchases}
    products_by_user = defaultdict(set)
    user_category_counts = defaultdict(Counter)
    peer_groups = defaultdict(Counter)
    for user, product, category in purchases:
        products_by_user[user].add(product)
        user_category_counts[user][category] += 1

    def get_peer_group_key(user):
        max_popularity = POPULAR_PRODUCT_SHARE * len(purchases)
        return max(
            (
                popularity[p] <= max_popularity,
                user_category_counts[user][category_by_product[p]],
                popularity[p],
                p,
            )
            for p in products_by_user[user]
        )[-1]

    for user, products in products_by_user.items():
        peer_groups[get_peer_group_key(user)].update(products)
    for user, products in products_by_user.items():
        peer_counts = peer_groups[get_peer_group_key(user)]
        scores = {}
        peer_weight = 1 / (peer_counts.total() + PEER_SMOOTHING)
        for product in popularity.keys() - products:
            category = category_by_product[product]
            affinity = user_category_counts[user][category] / category_totals[
                category
            ] + prior / len(purchases)
            affinity_score = popularity[product] * affinity / (len(products) + prior)
            scores[product] = max(affinity_score, peer_counts[product] * peer_weight)
        yield user, scores


def parse_line(payload):
    """Parse a JSON feed line and return its status and five order fields."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("malformed", None, None, None, None, None)

    ids = [record.get(f"source_{entity}_id") for entity in ("order", "user", "product")]
    quantity = record.get("quantity")
    fields = (
        *(str(value) if type(value) in (str, int) else None for value in ids),
        _parse_timestamp(record.get("order_date")),
        quantity if type(quantity) is int and -(2**31) <= quantity < 2**31 else None,
    )
    return ("incomplete" if None in fields else "ok", *fields)


def _parse_timestamp(text):
    if not (
        isinstance(text, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None
