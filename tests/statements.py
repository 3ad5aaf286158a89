"""Helpers to run the jobs' reference SQL queries on DuckDB."""

from pathlib import Path

import duckdb

import tillwork
from tillwork.catalog import JOBS
from tillwork.schemas import TABLE_COLUMNS

STATEMENTS = {
    path.stem: path.read_text()
    for path in sorted(Path(tillwork.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in JOBS
}


def run_sql(folder, sql):
    """Run a query against a data folder and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_COLUMNS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def expected_rows(folder, job_name):
    """Return the rows produced by a job's reference SQL."""
    return run_sql(folder, STATEMENTS[job_name])[1]
