"""Builders for small test datasets. All names, amounts and corrupted lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coverbook.feeds import CSV_FEEDS, ENDORSEMENTS, FACT_FEEDS, FEEDS, Feed
from coverbook.sources.dataset import (
    CSV_LINE_TYPES,
    JSON_FILE_TYPES,
    review_types,
    snapshot_types,
)
from coverbook.tables import HISTORY

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

ID_CARDINALITIES = {
    "customer_id": 14,
    "policy_id": 45,
    "claim_id": 70,
    "payment_id": 110,
    "endorsement_id": 40,
}
LABELS = {
    "customer_name": [
        "Acme",
        "Acme ",
        'Elm, "E"',
        "back\\slash",
        "Zoë",
        "\U0001f6e0 Co",
        "～",
    ],
    "state": ["IL", "il", "W", "\U0001f6e0é"],
    "industry": ["Retail", " Retail", "null", "Oil, Gas"],
    "policy_type": ["Auto", "auto", "Cyber "],
    "claim_status": [
        "CLOSED",
        "CLOSED",
        "OPEN",
        "PENDING",
        "DENIED",
        "OPEN\t",
        " open ",
    ],
    "endorsement_type": [
        "Coverage Increase",
        "Coverage Decrease",
        "Cancellation",
        "Other",
    ],
}
AMOUNTS = ["-500", "0", "0.01", "100", "100", "250.50", "4000", "999999.99"]
EDGE_CASE_DATES = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2099, 12, 31),
]
BAD_VALUES = [
    "n/a",
    "1e3",
    " 7",
    "2025-02-30",
    "2025-1-2",
    "1000000000000",
    "+5",
    "1.005",
    "NULL",
    "",
]

STORED_NIGHTS = [
    *(datetime(2024, 11, 30, 1) + timedelta(days=31 * month) for month in range(18)),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 6, 1),
    datetime(2026, 6, 1, 2),
    datetime(2026, 6, 9),
]
SNAPSHOT_NIGHTS = [
    datetime(2026, 6, 11, 1, 0, 0, 250000),
    datetime(2026, 6, 12),
    datetime(2026, 6, 13),
]
DELIVERY_NIGHTS = [datetime(2026, 6, 14, 0, 30), datetime(2026, 6, 15, 0, 30, 0, 500)]


def table_name(feed: Feed, suffix: str) -> str:
    return f"{feed.key.removesuffix('_id')}_{suffix}"


def write_dataset(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every dataset table as Parquet. Tables not provided are written empty."""
    schemas = {"csv_lines": CSV_LINE_TYPES, "json_files": JSON_FILE_TYPES}
    for feed in FEEDS:
        schemas[table_name(feed, "history")] = HISTORY[feed].types
        schemas[table_name(feed, "snapshots")] = snapshot_types(feed)
    schemas |= {table_name(feed, "reviews"): review_types(feed) for feed in FACT_FEEDS}
    for name, types in schemas.items():
        write_parquet(output_dir / f"{name}.parquet", types, tables.get(name, []))
    return str(output_dir)


def write_parquet(path: Path, types: dict[str, str], rows: list[tuple]) -> None:
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema), path
    )


def write_landing_file(
    landing_dir: Path,
    feed: Feed,
    delivered_at: str,
    text: str,
    file_name: str | None = None,
) -> Path:
    """Simulate an upstream delivery by writing a file to its landing partition."""
    partition_dir = landing_dir / f"feed={feed.name}" / f"delivered_at={delivered_at}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / (file_name or f"{feed.name}.{feed.file_format}")).write_bytes(
        text.encode()
    )
    return partition_dir


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many nulls, ties, foreign key changes and orphans."""
    rng = random.Random(seed)
    tables = {"csv_lines": [], "json_files": []}
    for feed in FEEDS:
        records = [
            _random_record(rng, feed) for _ in range(ID_CARDINALITIES[feed.key] * 2)
        ]
        tables[table_name(feed, "history")] = _random_history(rng, feed, records)
        records += [
            _random_record(rng, feed) for _ in range(ID_CARDINALITIES[feed.key])
        ]
        tables[table_name(feed, "snapshots")] = [
            (
                (_json_object(rng, record), loaded_at)
                if feed is ENDORSEMENTS
                else (*record, loaded_at)
            )
            for loaded_at in SNAPSHOT_NIGHTS
            for record in rng.choices(records, k=len(records) // 2)
        ]
        for delivered_at in DELIVERY_NIGHTS:
            for part in range(2):
                name = f"{feed.name} é+{delivered_at:%d}%{part}.{feed.file_format}"
                batch = rng.choices(records, k=len(records) // 3)
                if feed in CSV_FEEDS:
                    tables["csv_lines"] += [
                        (
                            name,
                            line_number,
                            feed.name,
                            delivered_at,
                            _csv_line(rng, record),
                        )
                        for line_number, record in enumerate(batch, start=1)
                    ]
                else:
                    body = (
                        "[\n"
                        + ",\n".join(_json_object(rng, record) for record in batch)
                        + "]"
                    )
                    tables["json_files"] += [
                        (name, delivered_at, body),
                        (f"cut {name}", delivered_at, body[:-9]),
                    ]
    return tables


def _random_record(rng: random.Random, feed: Feed) -> tuple:
    def generate_value(column: str, sql_type: str):
        if rng.random() < 0.06:
            return None
        if column == feed.key:
            return rng.randint(1, ID_CARDINALITIES[column])
        if column in ID_CARDINALITIES:
            hot_key = 1
            sentinel_key = 999999
            random_key = rng.randint(1, ID_CARDINALITIES[column] + 2)
            return rng.choices([hot_key, sentinel_key, random_key], [6, 1, 13])[0]
        if sql_type == "date":
            base_date = date(2024, 11, 1) + timedelta(days=rng.randrange(640))
            offset_days = {
                "claim_date": -100,
                "effective_date": -150,
                "expiration_date": 100,
            }.get(column, 0)
            return (
                rng.choice(EDGE_CASE_DATES)
                if rng.random() < 0.1
                else base_date + timedelta(days=offset_days)
            )
        return (
            rng.choice(LABELS[column])
            if column in LABELS
            else Decimal(rng.choice(AMOUNTS))
        )

    return tuple(
        generate_value(column, sql_type) for column, sql_type in feed.types.items()
    )


def _random_history(
    rng: random.Random, feed: Feed, records: list[tuple]
) -> list[tuple]:
    """Generate nightly history rows, deduplicated by key and load except for endorsements."""
    versions = [
        (*record, rng.choice(STORED_NIGHTS), f"raw_{feed.name}")
        for record in rng.choices(records, k=len(records) * 2)
    ]
    if feed is ENDORSEMENTS:
        return versions
    return list(
        {(*row[: len(feed.snapshot_key)], row[-2]): row for row in versions}.values()
    )


def _csv_line(rng: random.Random, record: tuple) -> str:
    def format_field(value) -> str:
        text = rng.choice(["", "NULL"]) if value is None else str(value)
        text = rng.choice(BAD_VALUES) if rng.random() < 0.04 else text
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if "," in text or '"' in text or rng.random() < 0.2 else text

    line = ",".join(map(format_field, record))
    malformed_lines = [
        "",
        "  ",
        f"{line},",
        line.rpartition(",")[0],
        f'"{line}',
        line.rpartition(",")[0] + ',"1',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.1 else line


def _json_object(rng: random.Random, record: tuple) -> str:
    def serialize_value(value) -> str:
        if rng.random() < 0.04:
            return json.dumps(rng.choice(BAD_VALUES))
        if isinstance(value, int | Decimal) and rng.random() < 0.7:
            return str(value)
        return "null" if value is None else json.dumps(str(value))

    fields = [
        f'"{name}": {serialize_value(value)}'
        for name, value in zip(ENDORSEMENTS.columns, record)
    ]
    fields.append('"origin": {"policy_id": 3, "desks": ["web"]}, "POLICY_ID": "x"')
    text = "{" + ", ".join(rng.sample(fields, k=rng.choice([5, 6, 6, 6]))) + "}"
    return (
        rng.choice(["7", "null", f"[{text}]", json.dumps(text)])
        if rng.random() < 0.05
        else text
    )
