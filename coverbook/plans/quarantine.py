"""Quarantine rejected records with their location and reason, so the sender can fix the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode_outer, when

from coverbook.feeds import CSV_FEEDS, ENDORSEMENTS
from coverbook.operators.relational import union_all
from coverbook.sources.csv_files import parse_csv_lines, read_numbered_lines
from coverbook.sources.json_files import (
    parse_json_objects,
    read_json_bodies,
    split_json_arrays,
)
from coverbook.sources.landing import Delivery
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import Table

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "reason": "string",
        "line": "string",
    },
)

REJECTED_OBJECTS = Table(
    "rejected_objects",
    {
        "file_name": "string",
        "position": "int",
        "reason": "string",
        "variant_col": "string",
    },
)
BROKEN_FILE_REASON = "file"


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid CSV lines with their line number and reason, excluding headers."""
    data_lines = lines.filter("line_no != 1")
    parsed = (
        parse_csv_lines(data_lines.filter(f"feed = '{f.name}'"), f) for f in CSV_FEEDS
    )
    return union_all(
        REJECTED_LINES.conform(df.filter("reason IS NOT NULL")) for df in parsed
    )


def rejected_objects(files: DataFrame) -> DataFrame:
    """Return the rejected endorsements with their 1-based ``position`` in the source file.

    A file that is not one complete JSON array produces a single row with a null position.
    """
    arrays = split_json_arrays(files.select("file_name", "body"))
    elements = arrays.filter("elements IS NULL OR size(elements) > 0").select(
        "file_name", posexplode_outer("elements").alias("index", "variant_col")
    )
    rejected = parse_json_objects(elements, ENDORSEMENTS).filter("reason IS NOT NULL")
    reason = when(isnull("index"), BROKEN_FILE_REASON).otherwise(col("reason"))
    return REJECTED_OBJECTS.conform(
        rejected.withColumns({"position": col("index") + 1, "reason": reason})
    )


def quarantine_objects(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the table of rejected JSON objects and files, and read it back."""
    warehouse.replace(REJECTED_OBJECTS, rejected_objects(files))
    return warehouse.read(REJECTED_OBJECTS)


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the table of rejected CSV lines and read it back."""
    warehouse.replace(REJECTED_LINES, rejected_lines(lines))
    return warehouse.read(REJECTED_LINES)


def quarantine_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Quarantine rejected CSV and JSON records, and return the ``count`` per file and reason."""
    spark = warehouse.spark
    if paths := [
        delivery.path for delivery in deliveries if delivery.feed in CSV_FEEDS
    ]:
        quarantine_lines(warehouse, read_numbered_lines(spark, paths))
    if paths := [
        delivery.path for delivery in deliveries if delivery.feed is ENDORSEMENTS
    ]:
        quarantine_objects(warehouse, read_json_bodies(spark, paths))
    tables = (REJECTED_LINES, REJECTED_OBJECTS)
    rejects = union_all(
        warehouse.read(table).select("file_name", "reason") for table in tables
    )
    return rejects.groupBy("file_name", "reason").count()
