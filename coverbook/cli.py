"""The command line: the nightly entry points, streams, reports, SQL and the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import FEEDS
from coverbook.plans import refresh
from coverbook.plans.book import Book
from coverbook.plans.history import compact_history
from coverbook.plans.quarantine import quarantine_deliveries
from coverbook.plans.reports import REPORT_MARTS, run_report
from coverbook.plans.sql_functions import open_warehouse
from coverbook.queries.catalog import all_queries
from coverbook.session import build_session
from coverbook.sources.dataset import Dataset
from coverbook.sources.landing import latest_deliveries, list_deliveries
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.alerts import hold_early_claims, raise_quality_alerts
from coverbook.streaming.files import load_new_files
from coverbook.streaming.loss_ratios import keep_loss_ratios
from coverbook.streaming.runner import StreamRunner
from coverbook.streaming.tables import grow_history, keep_current
from coverbook.tables import HISTORY

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
REPORTS = {report.__name__: report for report in REPORT_MARTS}
STREAMS = {
    "new_files": lambda runner, feed, book: load_new_files(runner),
    "history": lambda runner, feed, book: grow_history(runner, feed),
    "current": lambda runner, feed, book: keep_current(runner, feed, book),
    "quality_alerts": lambda runner, feed, book: raise_quality_alerts(runner),
    "early_claims": lambda runner, feed, book: hold_early_claims(runner),
    "loss_ratios": lambda runner, feed, book: keep_loss_ratios(runner, book),
}
PARAMETER_TYPES = {
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "float": float,
    "int": int,
    "str": str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to a new Parquet folder."""
    options = _build_parser().parse_args(argv)
    if options.run is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coverbook").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take waiting deliveries into the history and refresh all tables."""
    warehouse = refresh.nightly_refresh(
        spark,
        options.landing,
        options.warehouse,
        options.run_date,
        options.max_deliveries,
    )
    return refresh.table_report(warehouse).orderBy("table_name")


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clear all tables, history included, and rebuild them from the newest files."""
    warehouse = refresh.rebuild_all(
        spark, options.landing, options.warehouse, options.run_date
    )
    return refresh.table_report(warehouse).orderBy("table_name")


def _adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start a new warehouse from a dataset's histories, without copying them."""
    warehouse = Warehouse(spark, options.warehouse)
    dataset = Dataset(spark, options.dataset)
    for feed in FEEDS:
        warehouse.adopt(HISTORY[feed], dataset.history_path(feed))
    return refresh.table_report(warehouse).filter("row_count > 0").orderBy("table_name")


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store what the loads skip in the newest deliveries, and count it by file and reason."""
    warehouse = Warehouse(spark, options.warehouse)
    newest = latest_deliveries(list_deliveries(spark, options.landing))
    return quarantine_deliveries(warehouse, list(newest.values())).orderBy(
        "file_name", "reason"
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite a feed's history without versions that only repeat their predecessor."""
    history = compact_history(
        Warehouse(spark, options.warehouse), FEEDS_BY_NAME[options.feed]
    )
    return history.groupBy().count()


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders of replaced or abandoned writes, which a retention job may expire."""
    folders = Warehouse(spark, options.warehouse).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream on what has arrived in an inbox or, with --every, until it is stopped."""
    warehouse = Warehouse(spark, options.warehouse)
    feed = FEEDS_BY_NAME[options.feed]
    runner = StreamRunner(
        warehouse, options.inbox, options.every, options.files_per_batch
    )
    STREAMS[options.name](runner, feed, Book.stored_in(warehouse)).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a standard report on its stored mart."""
    report = REPORTS[options.name]
    parameters = _parse_parameters(report, options.set)
    return run_report(Warehouse(spark, options.warehouse), report, **parameters)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL on the warehouse's tables, with loss_ratio() and policy_totals() at hand."""
    open_warehouse(spark, options.warehouse)
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a dataset folder."""
    query = all_queries()[options.name]
    return query(spark, options.dataset, **_parse_parameters(query, options.set))


def _list() -> None:
    """List the ready-made jobs."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _parse_parameters(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Type ``name=value`` pairs by the function's annotations. An empty value means ``None``."""
    declared = {
        name: annotation.removesuffix(" | None")
        for name, annotation in inspect.get_annotations(function).items()
    }
    known = [
        name
        for name, kind in declared.items()
        if kind in PARAMETER_TYPES and name != "data_dir"
    ]
    parameters = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in known:
            raise SystemExit(
                f"{function.__name__} takes {known or 'no parameters'}, not {name!r}"
            )
        parameters[name] = PARAMETER_TYPES[declared[name]](value) if value else None
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    arguments = {
        "--landing": {"required": True, "help": "folder of delivered files"},
        "--warehouse": {"required": True, "help": "root folder of the tables"},
        "--dataset": {"required": True, "help": "folder of exported Parquet tables"},
        "--run-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "or today",
        },
        "--max-deliveries": {
            "type": int,
            "help": "stop after this many waiting deliveries",
        },
        "--inbox": {"required": True, "help": "folder to watch"},
        "--feed": {
            "choices": FEEDS_BY_NAME,
            "default": "claims",
            "help": "for history, current",
        },
        "--every": {"help": "time between batches, such as '5 minutes'"},
        "--files-per-batch": {
            "type": int,
            "help": "spread a backlog over several batches",
        },
        "--set": {
            "action": "append",
            "default": [],
            "help": "a parameter, as NAME=VALUE",
        },
        "--master": {"help": "Spark master; by default that of spark-submit"},
        "--output": {"help": "write the result to this new Parquet folder"},
        "--show": {"type": int, "default": 50, "help": "rows to show without --output"},
    }
    parser = argparse.ArgumentParser(prog="coverbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *names: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for name in (*names, "--master", "--output", "--show") if names else ():
            command.add_argument(name, **arguments[name])
        return command

    add(_refresh, "--landing", "--warehouse", "--run-date", "--max-deliveries")
    add(_rebuild, "--landing", "--warehouse", "--run-date")
    add(_adopt, "--dataset", "--warehouse")
    add(_quarantine, "--landing", "--warehouse")
    add(_compact, "--warehouse").add_argument("feed", choices=FEEDS_BY_NAME)
    add(_unused, "--warehouse")
    stream = add(
        _stream, "--inbox", "--warehouse", "--feed", "--every", "--files-per-batch"
    )
    stream.add_argument("name", choices=STREAMS)
    add(_report, "--warehouse", "--set").add_argument("name", choices=REPORTS)
    add(_sql, "--warehouse").add_argument("statement")
    add(_query, "--dataset", "--set").add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    add(_list)
    return parser
