"""Pipelines that publish a set of tables from one store snapshot and return all their metrics.

The store is read from the data folder, or from a relational database if ``database_url`` is set.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwork.loading.database_store import DatabaseStore
from tillwork.plans.figures import panel_figures, report_figures
from tillwork.reports import dashboard, extracts
from tillwork.reports.lines import SalesFilter
from tillwork.reports.named import REPORT_NAMES, run_reports
from tillwork.sources.commits import open_output, publish
from tillwork.sources.database import DEFAULT_CONNECTIONS, Database
from tillwork.sources.folder import DataFolder
from tillwork.sources.scratch import materialize


def publish_report_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: Sequence[str] = REPORT_NAMES,
    output: str | None = None,
    database_url: str | None = None,
    database_properties: Mapping[str, str] | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Publish the sales, ltv, category and cohort reports, or the subset named in ``reports``.

    Each report is a table with its own schema. Returns one metric per row.
    """
    if database_url is None:
        store = DataFolder(spark, data_dir).store
    else:
        database = Database(spark, database_url, database_properties, connections)
        store = extracts.extracted(DatabaseStore(database).tables())
    published = publish(
        open_output(spark, output, "reports"), **run_reports(store, reports)
    )
    tables = {name: published.read(name) for name in reports}
    if "ltv" in tables:
        source_ids = store.users.select("user_id", "source_user_id")
        tables["ltv"] = (
            tables["ltv"].join(source_ids, "user_id").drop("user_id", "name", "email")
        )
    return report_figures(tables)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    categories: Sequence[str] | None = None,
    output: str | None = None,
    database_url: str | None = None,
    database_properties: Mapping[str, str] | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Publish the dashboard's panels and filter options. Returns one metric per row.

    With no dates, the dashboard's default range is used; with only one, no date filter applies.
    """
    sales_filter = SalesFilter(start, end, categories)
    if database_url is None:
        store = DataFolder(spark, data_dir).store
        bounds = materialize(dashboard.date_bounds(store.orders))
        panels = dashboard.panels(
            store, dashboard.with_default_dates(sales_filter, bounds), bounds
        )
    else:
        database = Database(spark, database_url, database_properties, connections)
        bounds = extracts.date_bounds(database)
        sales_filter = dashboard.with_default_dates(sales_filter, bounds)
        cohort = dashboard.heatmap(
            extracts.active_months(database), extracts.signups(database)
        )
        panels = dashboard.database_panels(database, sales_filter, bounds) | {
            "cohort": cohort
        }
    published = publish(open_output(spark, output, "dashboard"), **panels)
    return panel_figures({name: published.read(name) for name in panels})
