"""Tests for the command-line interface."""

import os
import signal
import tomllib
from pathlib import Path

import pytest

from furrow import Settings, cli
from furrow.plans.catalog import JOBS

ROOT = Path(__file__).parents[1]


def test_list_and_readme_include_all_jobs(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in JOBS
        if f"  {name} " not in listing or f"`{name}`" not in readme
    ] == []


def test_describe_shows_parameter_defaults(capsys):
    cli.main(["describe", "sales_summary"])
    assert "--set window_seconds=...  (default 60)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["sensor_alerts"], "give the input folder"),
        (["sensor_alerts", "--data-dir", "in", "--set", "colour=red"], "colour"),
        (["top_products", "--data-dir", "in", "--follow"], "cannot follow"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert message in capsys.readouterr().err


def test_example_config_has_valid_settings():
    config = tomllib.loads((ROOT / "examples/farm.toml").read_text(encoding="utf-8"))
    assert Settings(
        **{
            name: config[name]
            for name in config.keys() - {"data_dir", "parameters", "spark"}
        }
    ).follow
