"""Data quality jobs that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.loading import deletes, preview
from tillwork.operators.frames import union_all
from tillwork.operators.heavy_hitters import find_heavy_hitters
from tillwork.quality import accounts, checks, constraints, findings
from tillwork.schemas import ENTITIES, ORDERS, PARENTS, PRODUCTS, USERS
from tillwork.sources.folder import DataFolder


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven checks on every raw batch and report PASS or FAIL for each."""
    return checks.report(DataFolder(spark, data_dir).raw)


def quality_gate(
    spark: SparkSession, data_dir: str, *, require: int | None = None
) -> DataFrame:
    """Return the overall validation result for each raw batch.

    If ``require`` is set, raise ``QualityError`` unless that batch passes, so that a scheduler
    stops before any step that writes or resets.
    """
    raw = DataFolder(spark, data_dir).raw
    if require is not None:
        checks.admit(raw.where(F.col("batch_id") == require))
    return checks.verdicts(raw)


def quality_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source ids repeated within a batch, distinguishing exact duplicates from conflicts."""
    raw = DataFolder(spark, data_dir).raw
    return union_all(
        findings.find_duplicate_ids(df, entity) for entity, df in raw.items()
    )


def quality_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with an invalid price or quantity, with the reason."""
    data = DataFolder(spark, data_dir)
    return union_all(
        findings.find_out_of_range_rows(data.table(entity.raw_table), entity)
        for entity in (PRODUCTS, ORDERS)
    )


def quality_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders whose user or product is missing from their batch, with its location."""
    data = DataFolder(spark, data_dir)
    orders = data.table(ORDERS.raw_table)
    return union_all(
        findings.find_missing_parents(
            orders, parent, data.table(parent.raw_table), data.table(parent.store_table)
        )
        for parent in PARENTS
    )


def constraint_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the NOT NULL violations that merging all raw rows without validation would cause."""
    data = DataFolder(spark, data_dir)
    merged = preview.preview_merged_tables(data.store, data.raw)
    counts = []
    for entity in ENTITIES:
        # Orders with a missing user or product id are never merged.
        parent_id_columns = (
            [parent.source_id for parent in PARENTS] if entity is ORDERS else []
        )
        columns = [
            entity.stored_name(name)
            for name in entity.raw_fields
            if name not in parent_id_columns
        ]
        rules = constraints.null_rules(columns)
        counts.append(constraints.count_violations(merged.of(entity), entity, rules))
    return union_all(counts).withColumnRenamed("constraint_name", "column_name")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price and quantity CHECK violations that merging without validation would cause."""
    data = DataFolder(spark, data_dir)
    merged = preview.preview_merged_tables(data.store, data.raw)
    return union_all(
        constraints.count_violations(
            merged.of(entity).where(F.col(entity.source_id).isNotNull()),
            entity,
            constraints.value_rules(entity),
        )
        for entity in (PRODUCTS, ORDERS)
    )


def constraint_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who would share an email after a merge, which batch checks cannot detect."""
    data = DataFolder(spark, data_dir)
    emails = preview.preview_merged_emails(data.users, data.table(USERS.raw_table))
    violations = constraints.find_unique_violations(
        emails, "email", row_id="source_user_id"
    )
    return violations.select("source_user_id", "email", "holders", "held_before")


def constraint_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order foreign keys that would be orphaned by applying deletions unchecked."""
    data = DataFolder(spark, data_dir)
    orders = data.orders
    orphan_keys = []
    for parent in PARENTS:
        stored = data.table(parent.store_table)
        deletion_requests = data.table(parent.deletions_table)
        remaining = deletes.exclude_requested(stored, deletion_requests, parent)
        orphan_keys.append(constraints.find_orphan_keys(orders, remaining, parent))
    return union_all(orphan_keys)


def constraint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round raw prices to cents, and flag prices and strings that exceed their column limits."""
    data = DataFolder(spark, data_dir)
    return union_all(
        constraints.check_type_limits(data.table(entity.raw_table), entity)
        for entity in PARENTS
    )


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the current store's NOT NULL, length, CHECK, UNIQUE and foreign key constraints."""
    return constraints.audit_constraints(DataFolder(spark, data_dir).store)


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders submitted under multiple ids, which an upsert cannot deduplicate."""
    return findings.find_duplicate_orders(DataFolder(spark, data_dir).orders)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by any current or historical email, to review duplicate customers."""
    data = DataFolder(spark, data_dir)
    tables = (data.users, data.table(USERS.raw_table))
    return accounts.link_accounts(
        union_all(df.select("source_user_id", "email") for df in tables)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, percent: float = 1.0
) -> DataFrame:
    """Find the users and products referenced by at least ``percent`` of the incoming orders."""
    orders = DataFolder(spark, data_dir).table(ORDERS.raw_table)
    columns = {parent.singular: parent.source_id for parent in PARENTS}
    return find_heavy_hitters(orders, columns, percent).toDF(
        "kind", "source_id", "estimated_rows"
    )
