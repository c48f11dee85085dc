"""End-to-end tests for the pipeline and CLI."""

import pandas as pd
import pytest

from ordersight import cli
from tests.markets import write_market


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


def test_run_fails_on_missing_inputs_before_writing(spark, tmp_path, caplog):
    data_dir = write_market(tmp_path / "data", without=["products", "sellers"])
    assert (
        cli.main(["run", "--data", data_dir, "--output", str(tmp_path / "output")]) == 1
    )
    assert "products, sellers" in caplog.text
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "command",
    ["diagnostics --labels", "stream seller-risk --arrivals", "score --model"],
)
def test_cli_fails_on_nonexistent_path(spark, awkward_dir, tmp_path, caplog, command):
    assert (
        cli.main(
            [
                *command.split(),
                str(tmp_path / "typo"),
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "typo" in caplog.text
    assert not list(tmp_path.iterdir())
