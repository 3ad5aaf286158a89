"""Load pipelines: validate each raw batch, upsert those that pass, and report on the result.

``output`` is the root of the Parquet store. If no store exists there, one is created from the
data folder's ``store_*`` tables. The store tracks processed batches, so an interrupted run can be
safely restarted, and later runs validate and load only new batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.loading import admission
from tillwork.loading.batches import load_screened
from tillwork.loading.database_store import DatabaseStore
from tillwork.loading.deliveries import validate_raw_batches
from tillwork.loading.state import create_if_missing
from tillwork.loading.stores import ParquetStore
from tillwork.operators.frames import create_empty_df, union_all
from tillwork.operators.lookup import join_dimensions
from tillwork.reports.named import run_reports
from tillwork.sources.commits import open_output, publish
from tillwork.sources.database import DEFAULT_CONNECTIONS, URL_CONF_KEY, Database
from tillwork.sources.folder import DataFolder

_REBUILT_COLUMNS = {
    "table_name": "string",
    "source_id": "string",
    "surrogate_id": "bigint",
    "last_batch_id": "bigint",
}


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    reset: bool = False,
    local_only: bool = False,
    database_url: str | None = None,
    database_properties: Mapping[str, str] | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Validate and load all raw batches, then publish the four reports from the final store.

    Returns each batch's status with the store's row counts and revenue after it. A database is
    also loaded if set in ``database_url`` or the session config. ``local_only`` skips the
    database load and the reports. ``reset`` rebuilds the stores from the batches alone.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "store")
    raw, store = data.raw, ParquetStore(tables)
    validation_results = validate_raw_batches(raw, tables)
    create_if_missing(store, data, empty=reset)
    load = load_screened(store, raw, validation_results, reset=reset)

    if not local_only:
        if url := database_url or spark.conf.get(URL_CONF_KEY, None):
            database = DatabaseStore(
                Database(spark, url, database_properties, connections)
            )
            if not database.exists():
                database.create(load.before)
            load_screened(database, raw, validation_results, reset=reset)
        publish(tables, **run_reports(store.state().tables))
    return store.history().orderBy("batch_id")


def local_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate and load all raw batches into the Parquet store only, and return its orders."""
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "store")
    raw, store = data.raw, ParquetStore(tables)
    validation_results = validate_raw_batches(raw, tables)
    create_if_missing(store, data)
    load_screened(store, raw, validation_results)

    products, users, orders = store.state().tables
    dimensions = {
        "user_id": users.select("user_id", "email"),
        "product_id": products.select("product_id", "price"),
    }
    return join_dimensions(orders, dimensions, spread_by="order_id", how="left").drop(
        "user_id", "product_id"
    )


def reset_and_reload(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the store from valid batches, restarting keys at 1, and return the assigned keys.

    If no batch passes the quality checks, existing data is preserved and the result is empty.
    """
    data = DataFolder(spark, data_dir)
    tables = open_output(spark, output, "store")
    raw = data.raw
    validation_results = validate_raw_batches(raw, tables)
    if not admission.any_passed_gate(validation_results):
        return create_empty_df(spark, _REBUILT_COLUMNS)
    load = load_screened(ParquetStore(tables), raw, validation_results, reset=True)
    return union_all(
        keyed.rows.select(
            F.lit(entity.name), entity.source_id, entity.key, "batch_id"
        ).toDF(*_REBUILT_COLUMNS)
        for entity, keyed in load.changes.items()
    )
