"""Read a directory of exported Parquet tables: histories, pending snapshots and archived files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import Feed
from coverbook.tables import HISTORY, LOADED_AT, RAW, to_ddl_schema

CSV_LINE_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    "feed": "string",
    "delivered_at": "timestamp_ntz",
    "line": "string",
}
JSON_FILE_TYPES = {
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "body": "string",
}


def snapshot_types(feed: Feed) -> dict[str, str]:
    """Return the column types of a feed's snapshots: its raw columns plus the load timestamp."""
    return {**RAW[feed].types, **LOADED_AT}


def review_types(feed: Feed) -> dict[str, str]:
    """Return the column types of a feed's reviews. A null ``illegitimate`` means undecided."""
    return {
        feed.key: "bigint",
        "reviewed_at": "timestamp_ntz",
        "illegitimate": "boolean",
    }


class Dataset:
    """Reads ``<folder>/<table>.parquet``, either a file or a directory, with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def history_path(self, feed: Feed) -> str:
        return self._path(f"{_record_name(feed)}_history")

    def history(self, feed: Feed) -> DataFrame:
        """Read every stored version of the feed's records, e.g. ``claim_history``."""
        return self._read(self.history_path(feed), HISTORY[feed].types)

    def snapshots(self, feed: Feed) -> DataFrame:
        """Read the feed's nightly snapshots not yet in its history, e.g. ``claim_snapshots``."""
        return self._read(
            self._path(f"{_record_name(feed)}_snapshots"), snapshot_types(feed)
        )

    def reviews(self, feed: Feed) -> DataFrame:
        """Read the feed's review verdicts, e.g. ``claim_reviews``, keyed by feed and record ID."""
        verdicts = self._read(
            self._path(f"{_record_name(feed)}_reviews"), review_types(feed)
        )
        renamed = verdicts.withColumnRenamed(feed.key, "record_id")
        return renamed.selectExpr(f"'{feed.name}' AS feed", "*")

    def csv_lines(self) -> DataFrame:
        """Read the archived CSV deliveries, one row per line."""
        return self._read(self._path("csv_lines"), CSV_LINE_TYPES)

    def json_files(self) -> DataFrame:
        """Read the archived endorsement deliveries, one row per file."""
        return self._read(self._path("json_files"), JSON_FILE_TYPES)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, path: str, column_types: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl_schema(column_types)).parquet(path)


def _record_name(feed: Feed) -> str:
    return feed.key.removesuffix("_id")
