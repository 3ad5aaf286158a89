"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from tests.shops import add_parquet_file, make_valid_batch
from tillwork.catalog import JOBS
from tillwork.cli import build_parser, main


def test_options_are_parsed_as_job_parameter_types():
    command = (
        "filtered_kpis shop --start 2025-01-01 --end 2025-01-31T23:59 --categories A B"
    )
    options = build_parser().parse_args([*command.split(), "--missing-as-zero"])
    assert (options.start, options.end) == (
        date(2025, 1, 1),
        datetime(2025, 1, 31, 23, 59),
    )
    assert (options.categories, options.missing_as_zero) == (["A", "B"], True)


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out
    assert "incremental_run" in parser.format_help()


def test_load_and_report_from_empty_folder(spark, tmp_path, capsys):
    folder = str(tmp_path)
    for batch_id in (1, 2):
        for name, rows in make_valid_batch(batch_id, users=20, orders=61).items():
            add_parquet_file(folder, name, rows)
        main(["incremental_run", folder, "--output", folder, "--local-only"])
    capsys.readouterr()
    main(
        [
            "filtered_kpis",
            folder,
            "--end",
            "all",
            "--categories",
            "all",
            "--save",
            f"{folder}/kpis",
        ]
    )
    assert "|122 " in capsys.readouterr().out
    assert spark.read.parquet(f"{folder}/kpis").first().total_orders == 122


def test_connection_properties_are_parsed_as_key_value_pairs():
    # The username is a dummy value.
    command = (
        "database_read shop --connections 32 --database-properties user=ana sslmode=a=b"
    )
    options = build_parser().parse_args(command.split())
    assert options.connections == 32
    assert options.database_properties == {"user": "ana", "sslmode": "a=b"}
