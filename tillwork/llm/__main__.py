"""CLI entry point for the corpus jobs: ``python -m tillwork.llm JOB DATA_DIR [options]``."""

from tillwork.catalog import discover_jobs
from tillwork.cli import main
from tillwork.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
