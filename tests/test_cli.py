"""Tests for CLI-specific logic: job discovery, parameter parsing and history import."""

from __future__ import annotations

from datetime import datetime

import pytest

from coverbook import cli
from coverbook.feeds import CUSTOMERS, FEEDS, PAYMENTS
from coverbook.queries.catalog import all_queries
from coverbook.sources.dataset import Dataset
from coverbook.tables import CURRENT, HISTORY
from tests.compare import assert_same_rows, collect_sorted
from tests.datasets import write_parquet


def test_list_prints_one_line_per_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_parameters_are_parsed_and_validated(spark, small_data, tmp_path):
    command = ["query", "mart_loss_ratio_monthly", "--dataset", small_data]
    cli.main(
        [*command, "--set", "run_date=2024-03-09", "--output", str(tmp_path / "out")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).groupBy().max("yearmonth").first()[0]
        == 202403
    )
    with pytest.raises(SystemExit, match="run_date"):
        cli.main([*command, "--set", "year=2024"])


def test_adopt_bootstraps_warehouse_from_exported_histories(
    spark, small_data, tmp_path
):
    output = str(tmp_path / "out")
    cli.main(
        [
            "adopt",
            "--dataset",
            small_data,
            "--warehouse",
            str(tmp_path / "w"),
            "--output",
            output,
        ]
    )
    expected = [
        (HISTORY[feed].name, Dataset(spark, small_data).history(feed).count())
        for feed in FEEDS
    ]
    assert_same_rows(spark.read.parquet(output).drop("amount").collect(), expected)


def test_compacting_twice_leaves_one_unused_folder(
    spark, small_data, warehouse, capsys
):
    warehouse.adopt(
        HISTORY[PAYMENTS], Dataset(spark, small_data).history_path(PAYMENTS)
    )
    outputs = []
    for command in (["compact", "payments"], ["compact", "payments"], ["unused"]):
        cli.main([*command, "--warehouse", warehouse.root])
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]
    assert outputs[2].count("col_payments/data-") == 1


def test_stream_processes_available_data_and_stops(warehouse, tmp_path):
    old, new = (
        (1, name, "IL", None, datetime(2025, 1, day))
        for day, name in ((1, "B"), (2, "A"))
    )
    write_parquet(
        tmp_path / "inbox/customers/1.parquet", CURRENT[CUSTOMERS].types, [new, old]
    )
    path_args = ["--inbox", str(tmp_path / "inbox"), "--warehouse", warehouse.root]
    cli.main(["stream", "current", "--feed", "customers", *path_args])
    assert collect_sorted(warehouse.read(CURRENT[CUSTOMERS])) == [new]
