"""Tests for ingesting CSV exports into typed tables."""

import random
import re

import pytest

from ordersight import Marketplace, MissingInputError, cli
from ordersight.jobs.ingest import ingest_exports
from ordersight.sources.schemas import CORE_TABLES, SCHEMAS
from tests.comparison import assert_rows


def test_review_files_load_in_cli_argument_order(spark, tmp_path):
    header = ",".join(name for name in SCHEMAS["order_reviews"] if name != "review_seq")
    files = {
        "z first.csv": 'a,1,,"x\ny",,\nb,2,,,,',
        "none.csv": "",
        "more/2.csv": "a,4,,,,",
        "more/1.csv": "b,3,,,,",
    }
    (tmp_path / "more").mkdir()
    (tmp_path / "void.csv").touch()
    for name, records in files.items():
        (tmp_path / name).write_text(f"{header}\n{records}")
    file_args = [
        f"--file=order_reviews={name}"
        for name in ("z first.csv", "void.csv", "none.csv", "more")
    ]
    command = [
        "ingest",
        f"--exports={tmp_path}",
        f"--data={tmp_path}/data",
        "--only=order_reviews",
        *file_args,
    ]

    assert (
        cli.main([*command, "--file=order_reviews=absent.csv"]) == 1
        and not (tmp_path / "data").exists()
    )
    assert cli.main(command) == 0
    reviews_df = Marketplace(spark, f"{tmp_path}/data")["order_reviews"]
    assert_rows(
        reviews_df.select("review_seq", "review_score"), [(n, n) for n in range(1, 5)]
    )


def test_reports_all_missing_exports_before_writing(spark, tmp_path):
    for table in set(CORE_TABLES) - {"customers", "sellers"}:
        (tmp_path / f"{table}.csv").write_text(",".join(SCHEMAS[table]))
    with pytest.raises(MissingInputError, match=r"customers\.csv, .*shops\.csv$"):
        ingest_exports(
            spark, str(tmp_path), str(tmp_path / "tables"), {"sellers": "shops.csv"}
        )
    assert not (tmp_path / "tables").exists()
