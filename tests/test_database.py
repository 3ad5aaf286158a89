"""JDBC reads and writes against a database embedded in the test process."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tests.shops import bag
from tillwork.plans.loads import incremental_run
from tillwork.plans.publications import dashboard_refresh, publish_report_suite
from tillwork.schemas import to_ddl
from tillwork.sources.database import Database

COLUMNS = {
    "id": "bigint",
    "label": "string",
    "price": "decimal(12,2)",
    "sold": "timestamp_ntz",
}

# The timestamps cover New York's DST gap and overlap, interpreted as local time or as UTC.
ROWS = [
    (-5, "O'Hara {x}", Decimal("9999999999.99"), datetime(2025, 3, 9, 2, 30, 0, 1)),
    (1, "Toys", Decimal("0.10"), datetime(2025, 11, 2, 1, 30)),
    (2, "Toys ", Decimal("0.00"), datetime(2025, 11, 2, 5, 30)),
    (10**15, "🌿" * 255, Decimal("-1.00"), datetime(2025, 11, 3)),
]


@pytest.fixture
def database(spark, address):
    embedded_db = Database(spark, address)
    embedded_db.create_table(
        "sales", spark.createDataFrame(ROWS, to_ddl(COLUMNS)), "id"
    )
    return embedded_db


@pytest.fixture
def new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.parametrize("url", [None, "", "postgres://shop", "jdbc:other:shop"])
def test_rejects_missing_or_unsupported_jdbc_url(spark, url):
    with pytest.raises(ValueError, match="address"):
        Database(spark, url)


@pytest.mark.usefixtures("new_york")
def test_partitioned_read_preserves_values_and_types(database):
    sales_df = database.read_table("sales", COLUMNS, split_on="id")
    assert dict(sales_df.dtypes) == COLUMNS
    assert bag(sales_df) == bag(ROWS)
    assert sales_df.where("label = 'Toys'").count() == 1


def test_task_retry_does_not_duplicate_staged_rows(spark, address, monkeypatch):
    insert = Database._insert
    monkeypatch.setattr(
        Database, "_insert", lambda *args: [insert(*args), insert(*args)]
    )
    database = Database(spark, address)
    database.create_table("sales", spark.createDataFrame(ROWS, to_ddl(COLUMNS)), "id")
    assert bag(database.read_table("sales", COLUMNS)) == bag(ROWS)


def run(database, *statements):
    with database.transaction() as execute:
        for statement in statements:
            execute(statement)
