"""Tests for the command-line interface."""

import inspect
from datetime import datetime

import pytest

from tests.support import to_sorted_tuples
from trastienda import cli


def test_required_job_parameters_are_exposed_as_options(capsys):
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        usage = capsys.readouterr().out
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            assert (
                parameter.default is not parameter.empty
                or f"--{parameter.name.replace('_', '-')}" in usage
            )


def test_runs_job_with_typed_options(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    data_dir = raw(shop_orders=[(1, 1, datetime(2021, 1, 1), 1, None)])
    output_dir = str(tmp_path / "result")
    period_args = ["--start", "2021-02-01", "--end", "2021-06-01T12:00"]
    cli.main(
        [
            "recency_migration",
            "--data-dir",
            data_dir,
            *period_args,
            "--output",
            output_dir,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == [
        ("3 meses", "6 meses", 1)
    ]
