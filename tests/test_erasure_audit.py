"""Tests for auditing user IDs that remain after an erasure request. All users are synthetic."""

from collections import Counter
from datetime import date, datetime

from tests.shops import bag, read_table, write_data_folder
from tillwork.loading.jobs import delete_cascade, audit_user_erasure
from tillwork.schemas import TABLE_COLUMNS

DAY = date(2024, 1, 1)
EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)

# Synthetic order feed lines; the second and third are deliberately truncated.
LINES = [
    '{"source_user_id": "u1"}',
    '{"source_user_id": "u1", "quant',
    '{"source_user_id": "u1',
    '{"source_user_id": "u2", "note": {"source_user_id": "u1"}}',
    '{"source_user_id": 7}',
    None,
]


def test_cascade_delete_clears_store_but_not_raw_tables_or_feed(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        store_users=[
            (1, "u1", "Ann", "a@example.com", DAY),
            (2, "u2", "Bo", "b@example.com", DAY),
        ],
        store_orders=[(n, f"o{n}", "u1", "p1", 1, 1, EARLY, 1) for n in (1, 2, 3)],
        raw_users=[(1, 1, "u1", "Ann", None, DAY), (2, 1, None, None, None, None)],
        raw_orders=[(n, 1, "o4", "u1", "p1", LATE, 1) for n in range(4)],
        order_feed=[(n, "orders.json", line) for n, line in enumerate(LINES)],
        user_deletions=[
            ("u1", LATE),
            ("u1", EARLY),
            ("U1", None),
            ("7", LATE),
            (None, LATE),
        ],
    )
    other_rows = [("U1", None, 0, 0, 0, 0, 0), ("7", LATE, 0, 0, 0, 0, 1)]
    assert bag(audit_user_erasure(spark, data_dir)) == bag(
        [("u1", EARLY, 1, 3, 1, 4, 2), *other_rows]
    )
    delete_cascade(spark, data_dir, output=data_dir)
    assert bag(audit_user_erasure(spark, data_dir)) == bag(
        [("u1", EARLY, 0, 0, 1, 4, 2), *other_rows]
    )


def test_row_counts_per_table_match_brute_force(any_shop):
    data_dir = any_shop[1]
    audit_rows = audit_user_erasure(*any_shop).collect()
    requested_ids = {
        user_id for user_id, _ in read_table(data_dir, "user_deletions")
    } - {None}
    assert sorted(row.source_user_id for row in audit_rows) == sorted(requested_ids)
    for table in ("store_users", "store_orders", "raw_users", "raw_orders"):
        user_id_index = list(TABLE_COLUMNS[table]).index("source_user_id")
        counts = Counter(row[user_id_index] for row in read_table(data_dir, table))
        assert [row[table] for row in audit_rows] == [
            counts[row.source_user_id] for row in audit_rows
        ]
