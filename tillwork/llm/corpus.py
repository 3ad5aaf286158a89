"""Readers for the document table, and the edge-case handling shared by all operators.

Null text is treated as empty. Columns that an operator does not use are ignored, regardless of
their names. Row-wise operators return one result per input row. Operators that compare or combine
documents first apply ``deduplicate_documents``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.lookup import join_dimensions
from tillwork.sources.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the binary (0 or 1) labels ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to ``data``."""
    return text_or_empty().cast("binary").alias("data")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` equals ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and dropping null ids.

    Duplicates are detected from the id column alone, so a table without any is not shuffled.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    dimensions = {"doc_id": materialize(duplicate_ids)}
    packed = valid_docs.select("doc_id", F.struct("*").alias("row"))
    duplicate_rows, unique_rows = (
        join_dimensions(packed, dimensions, spread_by="row.text", how=how)
        for how in ("left_semi", "left_anti")
    )
    last_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    return unique_rows.unionByName(
        duplicate_rows.groupBy("doc_id").agg(last_row)
    ).select("row.*")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text``, deduplicated by ``doc_id``."""
    return deduplicate_documents(docs.select(doc_id(), text_or_empty().alias("text")))
