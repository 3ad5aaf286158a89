"""CLI: ``tillwork JOB DATA_DIR [options]``. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from tillwork.catalog import JOBS, Jobs
from tillwork.session import build_session


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwork", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder that gets the whole result, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_build_argument_kwargs(parameter)
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, num_rows, save_path = (
        options.pop(option) for option in ("job", "show", "save")
    )
    options = {
        key: None if value == [None] else value for key, value in options.items()
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwork").setLevel(logging.INFO)
    spark = build_session(f"tillwork {job_name}")
    result_df = jobs[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=False)


class _KeyValueAction(argparse.Action):
    def __call__(
        self, parser: Any, namespace: Any, values: Any, flag: str | None = None
    ) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{flag} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    if arg_type is bool:
        return {"action": "store_true"}
    kwargs = {} if parameter.default is None else {"help": "default: %(default)s"}
    accepts_all_keyword = (
        get_origin(arg_type) is UnionType and parameter.default is not None
    )
    if get_origin(arg_type) is UnionType:
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    if get_origin(arg_type) is Mapping:
        return {"nargs": "+", "metavar": "NAME=VALUE", "action": _KeyValueAction}
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"], (arg_type,) = "+", get_args(arg_type)
    kwargs["type"] = _parse_date_or_datetime if arg_type is date else arg_type
    if accepts_all_keyword:
        kwargs["help"] += "; 'all' lifts the limit"
        kwargs["type"] = _allow_all_keyword(kwargs["type"])
    return kwargs


def _parse_date_or_datetime(text: str) -> date:
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)


def _allow_all_keyword(convert: Callable[[str], Any]) -> Callable[[str], Any]:
    def value(text: str) -> Any:
        return None if text == "all" else convert(text)

    return value
