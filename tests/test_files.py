"""Tests for ingesting delivered files. All malformed lines and objects here are synthetic."""

from __future__ import annotations

import csv
import io
import json
import os
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from coverbook.feeds import CLAIMS, CUSTOMERS, ENDORSEMENTS, PAYMENTS
from coverbook.plans.loads import load_latest
from coverbook.plans.quarantine import rejected_lines
from coverbook.sources.archive import restore_csv_files
from coverbook.sources.csv_files import (
    parse_csv_lines,
    read_csv_snapshot,
    read_numbered_lines,
)
from coverbook.sources.dataset import CSV_LINE_TYPES, Dataset
from coverbook.sources.json_files import parse_json_objects
from coverbook.sources.landing import list_deliveries
from coverbook.streaming.files import RECEIVED, file_report, load_new_files
from coverbook.streaming.runner import StreamRunner
from coverbook.tables import RAW, to_ddl_schema
from tests.compare import assert_same_rows, collect_sorted
from tests.datasets import write_landing_file

NIGHT = "20250701T0100"
DAY = date(2024, 2, 29)

PAYMENT_LINES = {
    "1,10,2024-02-29,1.5": (1, 10, DAY, Decimal("1.50")),
    '"+2","-010","2024-02-29","-1.005"': (2, -10, DAY, Decimal("-1.01")),
    "9223372036854775807,,NULL,999999.994": (
        2**63 - 1,
        None,
        None,
        Decimal("999999.99"),
    ),
    '"NULL","",,.5': (None, None, None, Decimal("0.50")),
    ",,,": (None, None, None, None),
    "9223372036854775808,10,2024-02-29,1": "payment_id",
    "1.0,x,x,x": "payment_id",
    "#REF,10,2024-02-29,1": "payment_id",
    "null,10,2024-02-29,1": "payment_id",
    "1, 10,2024-02-29,1": "policy_id",
    "1,١٠,2024-02-29,1": "policy_id",
    "1,10,2025-02-29,1": "payment_date",
    "1,10,2025-2-1,1": "payment_date",
    "1,10,2025-02,1": "payment_date",
    "1,10,0000-01-01,1": "payment_date",
    "1,10,2025-02-01 tbc,1": "payment_date",
    "1,10,2024-02-29,999999.995": "payment_amount",
    "1,10,2024-02-29,1e2": "payment_amount",
    '1,10,2024-02-29,"1,204.50"': "payment_amount",
    "1,10": "shape",
    "1,10,2024-02-29,1,": "shape",
    '1,10,2024-02-29,"1': "shape",
    '1,10,2024-02-29,"1"0': "shape",
    "": "shape",
}

JSON_PARSE_CASES = {
    '{"endorsement_id": "304", "endorsement_amount": 1.005}': (
        304,
        None,
        None,
        None,
        Decimal("1.01"),
    ),
    '{"endorsement_amount": 0.004999999999999999999}': (None, None, None, None, 0),
    '{"endorsement_amount": 0.00001, "policy_id": "NULL"}': (None, None, None, None, 0),
    ' {\n"endorsement_type" : " a\\"\\u00e9 "} ': (None, None, ' a"é ', None, None),
    '{"x": {"policy_id": "bad"}, "Policy_Id": 5, "endorsement_date": ""}': (None,) * 5,
    '{"endorsement_id": 9223372036854775807}': (2**63 - 1, None, None, None, None),
    '{"endorsement_id": 304.0}': "endorsement_id",
    '{"policy_id": [1]}': "policy_id",
    '{"endorsement_date": 20250101}': "endorsement_date",
    '{"endorsement_amount": 1e2}': "endorsement_amount",
    '{"endorsement_amount": true}': "endorsement_amount",
    '[{"endorsement_id": 1}]': "shape",
    '{"endorsement_id": 1} {}': "shape",
    '{"endorsement_id": 1': "shape",
    "{'endorsement_id': 1}": "shape",
    "null": "shape",
    None: "shape",
}


def collect_parse_results(parsed_df, text_column: str, feed) -> dict:
    return {
        row[text_column]: row.reason or tuple(row[column] for column in feed.columns)
        for row in parsed_df.collect()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_values_are_parsed_strictly(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    lines = session.createDataFrame([(line,) for line in PAYMENT_LINES], "line string")
    assert (
        collect_parse_results(parse_csv_lines(lines, PAYMENTS), "line", PAYMENTS)
        == PAYMENT_LINES
    )


def test_json_fields_are_parsed_strictly(spark):
    objects = spark.createDataFrame(
        [(text,) for text in JSON_PARSE_CASES], "variant_col string"
    )
    assert (
        collect_parse_results(
            parse_json_objects(objects, ENDORSEMENTS), "variant_col", ENDORSEMENTS
        )
        == JSON_PARSE_CASES
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)

    def generate_text() -> str:
        return "".join(rng.choices('"",,\\ \t#\'aé\U0001f6e0', k=rng.randint(1, 6)))

    records = [
        (n, generate_text(), "\U0001f6e0 ", generate_text()) for n in range(3000)
    ]
    records.append((-1, 'long, "name" ' * 20_000, "IL", "x"))
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([CUSTOMERS.columns, *records])
        folder = write_landing_file(
            tmp_path, CUSTOMERS, NIGHT, buffer.getvalue(), f"{quoting}.csv"
        )
    assert_same_rows(
        read_csv_snapshot(spark, str(folder), CUSTOMERS).collect(), records * 2
    )


def test_loads_only_latest_delivery_and_skips_each_file_header(warehouse, tmp_path):
    write_landing_file(tmp_path, PAYMENTS, "20250630T0100", "header\n9,1,,\n")
    write_landing_file(tmp_path, PAYMENTS, NIGHT, "1,1,,\n2,1,,\n\n2,1,,\n", "a.csv")
    write_landing_file(tmp_path, PAYMENTS, NIGHT, "3,1,,\n3,1,,\nbad\n4,1,,", "b.csv")
    write_landing_file(tmp_path, PAYMENTS, NIGHT, "", "empty.csv")
    for _ in range(2):
        loaded = load_latest(warehouse, str(tmp_path), PAYMENTS)
        assert collect_sorted(loaded, "payment_id") == [(2,), (2,), (3,), (4,)]
    assert load_latest(warehouse, str(tmp_path), CLAIMS).isEmpty()


def test_malformed_json_files_are_skipped_and_raw_objects_are_preserved(
    warehouse, tmp_path
):
    valid_object = {
        "endorsement_id": 1,
        "origin": {"desks": ["web", None], "rate": 0.125},
        "note": "é\n",
    }
    invalid_object = {"endorsement_id": "x"}
    payloads = [
        json.dumps(
            [
                valid_object,
                7,
                None,
                [{"endorsement_id": 2}],
                '{"endorsement_id": 3}',
                invalid_object,
            ]
        ),
        '[{"endorsement_id": 4}, {"endorsement_id": 5',
        '[{"endorsement_id": 6}] [{"endorsement_id": 7}]',
        '[{"endorsement_id": 8}]}',
        '{"endorsement_id": 9}',
        "[]",
        "",
    ]
    for index, payload in enumerate(payloads):
        write_landing_file(tmp_path, ENDORSEMENTS, NIGHT, payload, f"{index}.json")
    assert collect_sorted(
        load_latest(warehouse, str(tmp_path), ENDORSEMENTS), "endorsement_id"
    ) == [(1,)]
    stored = [
        json.loads(text)
        for (text,) in collect_sorted(warehouse.read(RAW[ENDORSEMENTS]))
    ]
    assert stored == [invalid_object, valid_object]


def test_json_file_with_duplicate_key_is_loaded(warehouse, tmp_path):
    payload = '[{"endorsement_id": 1}, {"endorsement_id": 2, "x": 1, "x": 2}, {"endorsement_id": 3}]'
    write_landing_file(tmp_path, ENDORSEMENTS, NIGHT, payload)
    loaded = load_latest(warehouse, str(tmp_path), ENDORSEMENTS)
    assert collect_sorted(loaded, "endorsement_id") == [(1,), (2,), (3,)]


def test_json_objects_are_stored_and_parsed_independently(warehouse, tmp_path):
    objects = [
        '{"endorsement_id":1,"x":{"policy_id":7.5,"endorsement_date":20250101,":y":[1e400,"2:"]}}',
        '{"endorsement_id":2,"x":1,"x":2.50}',
        '{"endorsement_id":4,"endorsement_amount":0.0001}',
    ]
    double_encoded = json.dumps('{"endorsement_id":3}')
    write_landing_file(
        tmp_path, ENDORSEMENTS, NIGHT, f"[{', '.join(objects)}, {double_encoded}]"
    )
    for index, suffix in enumerate([', "x": 1', ', ["end"]]', ', ["end"]', "]"]):
        write_landing_file(
            tmp_path,
            ENDORSEMENTS,
            NIGHT,
            '[{"endorsement_id": 5}]' + suffix,
            f"{index}.json",
        )
    loaded = load_latest(warehouse, str(tmp_path), ENDORSEMENTS)
    assert collect_sorted(loaded, "endorsement_id", "endorsement_amount") == [
        (1, None),
        (2, None),
        (4, 0),
    ]
    assert collect_sorted(warehouse.read(RAW[ENDORSEMENTS])) == [
        (text,) for text in objects
    ]


def test_batch_stream_and_quarantine_classify_lines_consistently(warehouse, tmp_path):
    landing = tmp_path / "landing"
    files = {
        "blank": "\n1,a,IL,x\n2,a,IL,x\n",
        "spaces": "  \n3,a,IL,x\n\n",
        "returns": 'header\r\n4,"a\rb",IL,x\r\n5,a\rb,IL,x\r\nbad\r\n',
    }
    for name, text in files.items():
        folder = write_landing_file(landing, CUSTOMERS, NIGHT, text, name)
    accepted = [(n, "a" if n < 4 else "a\rb", "IL", "x") for n in range(1, 6)]
    assert collect_sorted(load_latest(warehouse, str(landing), CUSTOMERS)) == accepted

    load_new_files(StreamRunner(warehouse, str(landing))).awaitTermination()
    assert (
        collect_sorted(warehouse.read(RECEIVED[CUSTOMERS]).drop("file_name"))
        == accepted
    )
    counts = collect_sorted(file_report(warehouse), "file_name", "accepted", "skipped")
    assert counts == [("blank", 2, 0), ("returns", 2, 1), ("spaces", 1, 1)]
    rejected = rejected_lines(read_numbered_lines(warehouse.spark, [str(folder)]))
    assert collect_sorted(rejected, "line_no", "line") == [(3, ""), (4, "bad")]


def test_restored_files_match_archived_lines(spark, small_data, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    archive = Dataset(session, small_data).csv_lines()
    restore_csv_files(archive, str(tmp_path))
    folders = [delivery.path for delivery in list_deliveries(session, str(tmp_path))]
    assert collect_sorted(read_numbered_lines(session, folders)) == collect_sorted(
        archive.drop("delivered_at")
    )


def test_large_file_is_restored_in_parts_without_data_loss(spark, tmp_path):
    lines = ["", *(f"{n},1,," for n in range(2, 26))]
    rows = [
        ("_a b.csv", n, "payments", datetime(2025, 7, 1), line)
        for n, line in enumerate(lines, 1)
    ]
    restore_csv_files(
        spark.createDataFrame(rows, to_ddl_schema(CSV_LINE_TYPES)),
        str(tmp_path),
        lines_per_part=10,
    )
    assert len(list(tmp_path.rglob("*.txt"))) == 3
    loaded = read_csv_snapshot(spark, str(tmp_path), PAYMENTS)
    assert collect_sorted(loaded, "payment_id") == [(n,) for n in range(2, 26)]


def test_overwritten_single_file_is_treated_as_new_delivery(warehouse, tmp_path):
    csv_path = tmp_path / "payments.csv"
    for day in (1, 2):
        csv_path.write_text(f"header\n{day},1,,\n")
        mtime = datetime(2025, 7, day, tzinfo=UTC).timestamp()
        os.utime(csv_path, (mtime, mtime))
        (delivery,) = list_deliveries(warehouse.spark, str(tmp_path))
        assert (delivery.feed, delivery.delivered_at) == (
            PAYMENTS,
            datetime(2025, 7, day),
        )
        assert collect_sorted(
            load_latest(warehouse, str(tmp_path), PAYMENTS), "payment_id"
        ) == [(day,)]
    lines = read_numbered_lines(warehouse.spark, [delivery.path])
    assert collect_sorted(lines, "feed", "line_no") == [
        ("payments", 1),
        ("payments", 2),
    ]
