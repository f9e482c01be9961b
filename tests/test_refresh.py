"""End-to-end tests from landing files to marts, covering golden data, restarts and rebuilds."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from coverbook import cli, tables
from coverbook.feeds import CLAIMS, CUSTOMERS, ENDORSEMENTS, FEEDS, PAYMENTS
from coverbook.plans.book import Book
from coverbook.plans.ledger import MEASURES
from coverbook.plans.quarantine import REJECTED_LINES
from coverbook.plans.refresh import nightly_refresh, rebuild_all, table_report
from coverbook.plans.sql_functions import (
    open_warehouse,
    register_sql_functions,
    trace_policies,
)
from coverbook.plans.totals import policy_totals
from coverbook.queries.catalog import load_reference_sql
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import (
    CURRENT,
    HISTORY,
    NIGHTLY_TABLES,
    QUALITY_LOG,
    RAW,
    RUN_RECORD,
)
from tests.compare import assert_same_rows, connect, collect_sorted
from tests.datasets import write_landing_file, table_name
from tests.golden import FIRST_NIGHT, RUN_DATE, deliver_night

ALL_TABLES = (*NIGHTLY_TABLES, RUN_RECORD)


def read_all_tables(warehouse: Warehouse) -> dict:
    return {table: collect_sorted(warehouse.read(table)) for table in ALL_TABLES}


def counts(snapshot: dict, layer: dict) -> list[int]:
    return [len(snapshot[layer[feed]]) for feed in FEEDS]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    """Run three nightly refreshes and snapshot the warehouse tables after each one."""
    base_dir = tmp_path_factory.mktemp("golden")
    snapshots = {}
    for night in (1, 2, 3):
        landing = deliver_night(base_dir / "landing", night)
        warehouse = nightly_refresh(
            spark, landing, str(base_dir / "warehouse"), RUN_DATE
        )
        snapshots[night] = read_all_tables(warehouse)
    return SimpleNamespace(landing=landing, warehouse=warehouse, after=snapshots)


@pytest.mark.parametrize(
    ("night", "history", "current", "logged"),
    [
        (1, [3, 5, 8, 6, 4], [3, 4, 6, 4, 2], [12, 14, 103, 105, 204, 302, 303]),
        (2, [6, 5, 8, 7, 4], [4, 5, 6, 5, 3], [12, 100, 103, 204, 303]),
        (3, [7, 5, 8, 7, 4], [4, 5, 6, 5, 3], [12, 100, 103, 204, 303]),
    ],
)
def test_nightly_refresh_appends_history_and_updates_quality_log(
    golden, night, history, current, logged
):
    snapshot = golden.after[night]
    assert counts(snapshot, HISTORY) == history
    assert counts(snapshot, CURRENT) == current
    assert sorted(row[1] for row in snapshot[QUALITY_LOG]) == logged


def test_reverted_and_invalid_versions_do_not_replace_current_records(golden):
    snapshot = golden.after[3]
    assert [row[1] for row in snapshot[CURRENT[CUSTOMERS]]] == [
        "Acme Two",
        "Birch",
        "Cedar",
        "Dune",
    ]
    assert snapshot[CURRENT[PAYMENTS]][0] == (
        100,
        10,
        date(2025, 2, 1),
        1000,
        datetime(2025, 7, 1, 1),
    )


def test_loss_ratio_by_type(golden):
    assert golden.after[1][tables.LOSS_RATIO_BY_TYPE] == [
        ("Auto", 1500, 75, 1575, 400, 150, 500, 1120, 455, Decimal("0.66666667")),
        ("Cyber", 0, 0, 0, 0, 80, 0, 80, -80, None),
        ("Marine", 100, -150, -50, 25, 0, 0, 25, -75, Decimal("-0.5")),
    ]


def test_monthly_mart_starts_at_first_payment_and_fills_missing_months(golden):
    mart = golden.after[1][tables.LOSS_RATIO_MONTHLY]
    assert [row[:2] for row in mart] == [
        (month, policy_type)
        for month in range(202502, 202508)
        for policy_type in ("Auto", "Cyber", "Marine")
    ]
    assert [(*row[:4], *row[-3:]) for row in mart if any(row[2:])] == [
        (202502, "Auto", 1000, 75, 150, 925, Decimal("0.13953488")),
        (202503, "Auto", 200, 0, 570, -370, Decimal("2.5")),
        (202504, "Auto", 300, 0, 0, 300, 0),
        (202505, "Cyber", 0, 0, 80, -80, None),
        (202505, "Marine", 100, -150, 25, -75, Decimal("-0.5")),
    ]


def test_quarterly_mart_contains_only_in_force_quarters(golden):
    assert [
        (row[0], *row[3:6], *row[-3:])
        for row in golden.after[1][tables.POLICY_QUARTERLY]
    ] == [
        (10, "2025Q1", 1200, 75, 550, 725, Decimal("0.43137255")),
        (10, "2025Q2", 0, 0, 0, 0, None),
        (10, "2025Q3", 0, 0, 0, 0, None),
        (11, "2025Q1", 0, 0, 570, -570, None),
        (13, "2025Q2", 0, 0, 80, -80, None),
        (13, "2025Q3", 0, 0, 0, 0, None),
    ]


def test_rerun_without_new_data_writes_nothing(spark, golden):
    slices_before = {table: golden.warehouse.slices(table) for table in ALL_TABLES}
    warehouse = nightly_refresh(spark, golden.landing, golden.warehouse.root, RUN_DATE)
    assert {table: warehouse.slices(table) for table in ALL_TABLES} == slices_before


def test_refresh_recovers_from_repeated_commit_failures(
    spark, golden, tmp_path, monkeypatch
):
    """Inject each failure after a table's files are written but before they are committed."""
    tables_to_fail = {
        HISTORY[PAYMENTS],
        RUN_RECORD,
        CURRENT[CLAIMS],
        QUALITY_LOG,
        tables.SEGMENT_MONTHLY,
    }
    original_commit = Warehouse._commit

    def failing_commit(self, table, slices, keep_others):
        # This customer delivery contains a null, so appending it twice would duplicate a version.
        if table in tables_to_fail and (
            table is not RUN_RECORD or "customers-20250702T010000" in slices
        ):
            tables_to_fail.remove(table)
            raise ConnectionError(table.name)
        original_commit(self, table, slices, keep_others)

    monkeypatch.setattr(Warehouse, "_commit", failing_commit)
    while tables_to_fail:
        with pytest.raises(ConnectionError):
            nightly_refresh(spark, golden.landing, str(tmp_path), RUN_DATE)
    assert (
        read_all_tables(nightly_refresh(spark, golden.landing, str(tmp_path), RUN_DATE))
        == golden.after[3]
    )


def test_rebuild_resets_history_and_incremental_refresh_resumes(
    spark, golden, tmp_path
):
    landing = deliver_night(tmp_path / "landing", 2)
    target = str(tmp_path / "warehouse")
    partial_warehouse = nightly_refresh(
        spark, landing, target, RUN_DATE, max_deliveries=3
    )
    assert [bool(partial_warehouse.slices(HISTORY[feed])) for feed in FEEDS] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert not partial_warehouse.slices(CURRENT[CUSTOMERS])

    deliver_night(tmp_path / "landing", 3)
    rebuilt = read_all_tables(rebuild_all(spark, landing, target, RUN_DATE))
    assert counts(rebuilt, HISTORY) == counts(golden.after[1], HISTORY)
    for table in (QUALITY_LOG, *tables.MARTS):
        assert rebuilt[table] == golden.after[1][table]

    write_landing_file(
        tmp_path / "landing", CUSTOMERS, "20250630T0100", "header\n7,Late,IL,Retail"
    )
    warehouse = nightly_refresh(spark, landing, target, RUN_DATE)
    assert collect_sorted(warehouse.read(HISTORY[CUSTOMERS]), "customer_id") == [
        (1,),
        (2,),
        (3,),
        (7,),
    ]
    assert collect_sorted(warehouse.read(RAW[CUSTOMERS])) == rebuilt[RAW[CUSTOMERS]]


def test_refresh_rejects_file_added_to_loaded_delivery(spark, tmp_path):
    landing = deliver_night(tmp_path / "landing", 1)
    target = str(tmp_path / "warehouse")
    nightly_refresh(spark, landing, target, RUN_DATE, max_deliveries=1)
    (delivery_dir,) = (tmp_path / "landing" / "feed=customers").iterdir()
    (delivery_dir / "late.csv").write_text("header\n7,Late,IL,Retail")
    with pytest.raises(ValueError, match="has grown"):
        nightly_refresh(spark, landing, target, RUN_DATE)


def test_new_session_traces_policy_across_layers(spark, golden):
    session = spark.newSession()
    slices_before = [golden.warehouse.slices(table) for table in ALL_TABLES]
    for _ in range(2):
        open_warehouse(session, golden.warehouse.root)
    traced = collect_sorted(trace_policies(session, 2025))
    assert len(traced) == 5
    assert traced[0] == (10, "Acme Two", 1, 1, 3, 0, 725, Decimal("0.43137255"))
    assert [golden.warehouse.slices(table) for table in ALL_TABLES] == slices_before


def test_feeds_without_files_produce_empty_tables(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing", CUSTOMERS, "20250701T0100", FIRST_NIGHT[CUSTOMERS]
    )
    warehouse = rebuild_all(
        spark, str(tmp_path / "landing"), str(tmp_path / "warehouse"), RUN_DATE
    )
    assert_same_rows(
        table_report(warehouse).collect(),
        [
            (
                table.name,
                3 if table.name.endswith("_customers") else 0,
                0 if table.amount else None,
            )
            for table in NIGHTLY_TABLES
        ],
    )


def test_missing_landing_directory_does_not_clear_warehouse(spark, golden, tmp_path):
    with pytest.raises(FileNotFoundError):
        rebuild_all(spark, str(tmp_path / "misspelt"), golden.warehouse.root, RUN_DATE)
    assert golden.warehouse.slices(HISTORY[CLAIMS])


@pytest.mark.parametrize(
    ("start", "end", "payments", "claims"),
    [
        (None, None, 1200, 550),
        (date(2025, 2, 1), None, 1200, 150),
        (None, date(2025, 2, 1), 1000, 400),
        (date(2025, 3, 31), date(2025, 3, 31), 200, 0),
    ],
)
def test_policy_totals_agree_between_python_and_sql(
    spark, golden, start, end, payments, claims
):
    book = Book.stored_in(golden.warehouse)
    register_sql_functions(spark, book)
    sql_totals = spark.sql(
        "SELECT *, total_claims AS claims FROM policy_totals(?, ?)", [start, end]
    )
    totals = collect_sorted(policy_totals(book, start=start, end=end))
    assert totals == collect_sorted(sql_totals, "policy_id", "premium", *MEASURES)
    assert (totals[0][0], totals[0][2], totals[0][-1]) == (10, payments, claims)


def test_cli_runs_refresh_report_sql_and_quarantine_commands(spark, golden, tmp_path):
    def run_cli(*args: str) -> list[tuple]:
        output = str(tmp_path / args[0])
        cli.main([*args, "--warehouse", golden.warehouse.root, "--output", output])
        return collect_sorted(spark.read.parquet(output))

    assert (
        len(
            run_cli("refresh", "--landing", golden.landing, "--run-date", str(RUN_DATE))
        )
        == 21
    )
    assert len(run_cli("report", "loss_ratio_for_year", "--set", "year=2025")) == 18
    assert run_cli(
        "sql",
        "SELECT count(*) FROM policy_totals_all() JOIN trn_claims USING (policy_id)",
    ) == [(6,)]
    assert run_cli("quarantine", "--landing", golden.landing) == [
        ("payments.csv", "payment_date", 1)
    ]
    assert collect_sorted(golden.warehouse.read(REJECTED_LINES)) == [
        ("payments.csv", 8, "payments", "payment_date", "106,10,not-a-date,1.00")
    ]


STEP_NAME_BY_TABLE = {
    **{CURRENT[feed]: f"current_{feed.name}" for feed in FEEDS},
    QUALITY_LOG: "quality_log",
    tables.LOSS_RATIO_BY_TYPE: "mart_loss_ratio_by_type",
    tables.LOSS_RATIO_MONTHLY: "mart_loss_ratio_monthly",
    tables.SEGMENT_MONTHLY: "mart_segment_monthly",
    tables.CUSTOMER_RISK: "mart_customer_risk",
    tables.POLICY_QUARTERLY: "mart_policy_quarterly",
}


def refresh_in_sql(data_dir: str, rebuild: bool = False) -> SimpleNamespace:
    """Run the full pipeline in DuckDB, one delivery at a time, using each step's reference SQL."""
    db, run_log = connect(data_dir), []
    for archive in ("csv_lines", "json_files"):
        db.execute(f"ALTER VIEW {archive} RENAME TO all_{archive}")
    for feed in FEEDS:
        raw, history = RAW[feed].name, HISTORY[feed].name
        archive = "json_files" if feed is ENDORSEMENTS else "csv_lines"
        feed_filter = "true" if feed is ENDORSEMENTS else f"feed = '{feed.name}'"
        db.execute(
            f"CREATE TABLE {history} AS FROM {table_name(feed, 'history')} WHERE {not rebuild}"
        )
        db.execute(
            f"CREATE OR REPLACE VIEW {table_name(feed, 'history')} AS FROM {history}"
        )
        delivery_times = sorted(
            db.sql(
                f"SELECT DISTINCT delivered_at FROM all_{archive} WHERE {feed_filter}"
            ).fetchall()
        )
        for (delivered_at,) in delivery_times[-1:] if rebuild else delivery_times:
            projection = (
                "to_json(r)::VARCHAR AS variant_col" if feed is ENDORSEMENTS else "*"
            )
            db.execute(f"""
                CREATE OR REPLACE VIEW {
                    archive
                } AS FROM all_{archive} WHERE delivered_at = '{delivered_at}';
                CREATE OR REPLACE TABLE {raw} AS {load_reference_sql(f"load_{feed.name}")};
                CREATE OR REPLACE VIEW {table_name(feed, "snapshots")} AS
                    SELECT {projection}, TIMESTAMP '{delivered_at}' AS loaded_at FROM {raw} AS r;
                CREATE OR REPLACE TABLE added AS {load_reference_sql(f"history_{feed.name}")};
                INSERT INTO {history} FROM added""")
            row_counts = (len(db.table(name)) for name in (raw, "added", history))
            run_log.append((feed.name, delivered_at, *row_counts))
    for table, step_name in STEP_NAME_BY_TABLE.items():
        db.execute(f"CREATE TABLE {table.name} AS {load_reference_sql(step_name)}")
    report = []
    for table in NIGHTLY_TABLES:
        amount_expr = f"coalesce(sum({table.amount}), 0)" if table.amount else "NULL"
        report += db.sql(
            f"SELECT '{table.name}', count(*), {amount_expr} FROM {table.name}"
        ).fetchall()
    return SimpleNamespace(db=db, record=run_log, report=report)
