"""Validate raw batches incrementally, skipping those that an earlier run already validated."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.loading import admission
from tillwork.loading.admission import Verdict
from tillwork.loading.state import LOG_COLUMNS
from tillwork.operators.frames import create_literal_df, union_all
from tillwork.operators.upsert import upsert_rows
from tillwork.quality import checks
from tillwork.schemas import Tables
from tillwork.sources.commits import TableSet, publish
from tillwork.sources.scratch import materialize

_SCREENED_BATCH_COLUMNS = {**LOG_COLUMNS, "reason": "string"}


def validate_raw_batches(raw: Tables, tables: TableSet) -> list[Verdict]:
    """Validate all raw batches and upsert the results into the published ``quality_report``.

    ``screened_batches`` caches each verdict with a hash of the batch's file metadata. As long as
    the files are unchanged, only the batch's id column is read again.
    """
    file_hashes = _batch_file_hashes(raw)
    cached_verdicts = []
    if "screened_batches" in tables:
        joined = file_hashes.join(
            tables.read("screened_batches"), file_hashes.columns, "left"
        )
        verdicts = [
            Verdict(*row) for row in joined.select(*_SCREENED_BATCH_COLUMNS).collect()
        ]
        cached_verdicts = [verdict for verdict in verdicts if verdict.status]
        if len(cached_verdicts) == len(verdicts):
            return sorted(cached_verdicts)
        raw = raw.where(
            F.col("batch_id").isin([v.batch_id for v in verdicts if not v.status])
        )

    report = materialize(checks.report(raw))
    all_verdicts = sorted(cached_verdicts + admission.screen(raw, report))
    if "quality_report" in tables:
        report = upsert_rows(tables.read("quality_report"), report, "batch_id")
    verdicts_df = create_literal_df(
        tables.spark,
        [asdict(verdict) for verdict in all_verdicts],
        _SCREENED_BATCH_COLUMNS,
    )
    publish(
        tables,
        quality_report=report,
        screened_batches=verdicts_df.join(file_hashes, "batch_id"),
    )
    return all_verdicts


def _batch_file_hashes(raw: Tables) -> DataFrame:
    metadata_columns = (
        f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
    )
    file_hash = F.xxhash64(*metadata_columns).alias("file")
    files = union_all(df.select("batch_id", file_hash) for df in raw).distinct()
    return files.groupBy("batch_id").agg(F.bit_xor("file").alias("delivery"))
