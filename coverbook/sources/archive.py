"""Restore archived deliveries to a landing directory for reprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    ifnull,
    lit,
    sort_array,
    struct,
    when,
)

from coverbook.feeds import CSV_FEEDS, ENDORSEMENTS, FEEDS, Feed
from coverbook.functions.periods import format_timestamp_column
from coverbook.operators.relational import union_all
from coverbook.sources.dataset import Dataset
from coverbook.sources.scratch import create_scratch_folder

LINES_PER_PART = 100_000
PLACEHOLDER_HEADER = "header"
# CRLF lets a line that itself ends in a carriage return round-trip unchanged.
LINE_END = "\r\n"
# On a mounted directory, Hadoop writes a checksum sidecar for each file, doubling the cost of many
# small files. Delivered files have no checksums either. Other file systems ignore these options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def newest_delivery(archived: DataFrame) -> DataFrame:
    """Filter one feed's archived lines or files to its latest delivery."""
    max_delivered_at = archived.agg(F.max("delivered_at")).scalar()
    return archived.filter(col("delivered_at") == max_delivered_at)


def restore_landing(
    dataset: Dataset, feeds: Sequence[Feed] = FEEDS, newest_only: bool = False
) -> str:
    """Restore the feeds' archived deliveries to a new landing directory in shared scratch space."""
    landing_dir = create_scratch_folder(dataset.spark)
    filter_deliveries = newest_delivery if newest_only else lambda archived: archived
    if csv_feeds := [feed for feed in feeds if feed in CSV_FEEDS]:
        archive = dataset.csv_lines()
        if newest_only:
            lines = union_all(
                filter_deliveries(archive.filter(f"feed = '{feed.name}'"))
                for feed in csv_feeds
            )
        else:
            lines = archive.filter(col("feed").isin([feed.name for feed in csv_feeds]))
        restore_csv_files(lines, landing_dir)
    if ENDORSEMENTS in feeds:
        restore_json_files(filter_deliveries(dataset.json_files()), landing_dir)
    return landing_dir


def restore_csv_files(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines back as CSV files, preserving line order.

    Large files are split into parts of at most ``lines_per_part`` lines to bound task memory.
    Parts without the original header line start with a placeholder header.
    """
    is_header = col("line_no") == 1
    parts = (
        lines.filter(col("feed").isin([feed.name for feed in CSV_FEEDS]))
        .groupBy(
            "feed", "delivered_at", "file_name", ceil(col("line_no") / lines_per_part)
        )
        .agg(
            F.max(when(is_header, col("line"))).alias("header"),
            collect_list(when(~is_header, struct("line_no", "line"))).alias("records"),
        )
    )
    header = ifnull("header", lit(PLACEHOLDER_HEADER))
    files = parts.select(
        "feed",
        "delivered_at",
        # Hex-encode the file name so it is a valid, distinct directory name on every file system.
        concat(lit("x"), F.hex("file_name")).alias("file_name"),
        concat_ws(LINE_END, header, sort_array("records").getField("line")).alias(
            "body"
        ),
    )
    _write_bodies(files, landing_dir)


def restore_json_files(files: DataFrame, landing_dir: str) -> None:
    """Write each archived endorsement file back with its original content."""
    feed = lit(ENDORSEMENTS.name).alias("feed")
    # Repartition: file creation dominates the cost, and a small split may hold thousands of files.
    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_name"
    )
    _write_bodies(repartitioned.select(feed, "delivered_at", "body"), landing_dir)


def _write_bodies(files: DataFrame, landing_dir: str) -> None:
    """Write each ``body`` to its own file, partitioned by the remaining columns."""
    partition_cols = [column for column in files.columns if column != "body"]
    writer = files.withColumn(
        "delivered_at", format_timestamp_column("delivered_at")
    ).write.mode("append")
    writer = writer.partitionBy(*partition_cols).options(
        maxRecordsPerFile=1, **NO_CHECKSUM_OPTIONS
    )
    writer.text(landing_dir, lineSep=LINE_END)
