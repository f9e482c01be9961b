"""Discover nightly file deliveries in the landing directory.

A delivery is a full snapshot of one feed and may consist of any number of files::

    <landing>/feed=claims/delivered_at=20250701T003000/claims.csv

Small source systems may instead overwrite a single file per feed each day. In that case, the
file's modification time is used as the delivery time::

    <landing>/claims.csv
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    ifnull,
    lit,
    regexp_substr,
    replace,
    substring_index,
    unhex,
    url_decode,
)

from coverbook.feeds import FEEDS, Feed
from coverbook.functions import ColumnOrName
from coverbook.functions.periods import stamp_of
from coverbook.sources.filesystem import FileSystem


@dataclass(frozen=True)
class Delivery:
    """A set of files delivered together for one feed, with their total ``size`` in bytes."""

    feed: Feed
    delivered_at: datetime
    path: str
    size: int

    @property
    def night(self) -> str:
        """The slice name that this delivery is written under."""
        return stamp_of(self.delivered_at)


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[Delivery]:
    """List all deliveries in load order: oldest first, with parent feeds first on ties."""
    fs = FileSystem(spark, landing_dir)
    if not fs.exists(landing_dir):
        raise FileNotFoundError(f"the landing folder {landing_dir} does not exist")
    landing_dir = landing_dir.rstrip("/")
    deliveries = []
    for feed in FEEDS:
        partitions = fs.partitions_in(f"{landing_dir}/feed={feed.name}", "delivered_at")
        for timestamp, folder in partitions.items():
            delivered_at = datetime.fromisoformat(timestamp)
            deliveries.append(Delivery(feed, delivered_at, folder, fs.size(folder)))
        if fs.exists(path := f"{landing_dir}/{feed.name}.{feed.file_format}"):
            deliveries.append(Delivery(feed, fs.modified_at(path), path, fs.size(path)))
    return sorted(deliveries, key=lambda delivery: delivery.delivered_at)


def latest_deliveries(deliveries: Iterable[Delivery]) -> dict[Feed, Delivery]:
    """Return the latest delivery for each feed. ``deliveries`` must be in load order."""
    return {delivery.feed: delivery for delivery in deliveries}


def feed_from_path(file_path: ColumnOrName) -> Column:
    """Extract the feed name from the ``feed=`` partition or from a standalone CSV file's name."""
    dir_pattern = r"(?<=/feed=)[^/]+(?=/delivered_at=)"
    file_pattern = r"(?<=/)[^/]+(?=\.csv\z)"
    return regexp_substr(file_path, lit(f"{dir_pattern}|{file_pattern}"))


def file_name_from_path(file_path: ColumnOrName) -> Column:
    """Extract the original file name from a file's URI.

    A file restored from the archive is stored as part files under ``file_name=<name in hex>``.
    """
    hex_name = regexp_substr(file_path, lit(r"(?<=/file_name=x)[0-9A-F]*(?=/[^/]+\z)"))
    base_name = replace(substring_index(file_path, "/", -1), lit("+"), lit("%2B"))
    return ifnull(unhex(hex_name).cast("string"), url_decode(base_name))
