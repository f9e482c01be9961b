"""Read CSV deliveries: one header line per file, positional fields, optional double quotes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, from_csv, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from coverbook.feeds import Feed
from coverbook.sources.landing import feed_from_path, file_name_from_path
from coverbook.sources.records import skip_bad_rows, text_schema, cast_fields
from coverbook.sources.scratch import materialize

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"', "lineSep": "\n"}

# Matches one quoted or unquoted field. Possessive quantifiers avoid stack overflow on long fields.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def parse_csv_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``line``, adding the feed's typed columns and a rejection ``reason``, if any.

    Lines are validated with a regex first because Spark's parser accepts unterminated quotes and
    only checks the field count when all fields are selected.
    """
    line_pattern = (
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(feed.columns) - 1}}}\z"
    )
    fields = from_csv("line", text_schema(feed), CSV_DIALECT)
    return cast_fields(lines, when(col("line").rlike(line_pattern), fields), feed)


def read_csv_snapshot(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read valid, typed records from all CSVs under ``path``. Large files are read in splits."""
    records = (
        mark_headers(read_lines(spark.read, path))
        .filter("NOT is_header")
        .select("line")
    )
    return skip_bad_rows(parse_csv_lines(records, feed)).drop("line")


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read all lines, including blanks, with path and split offset. Only LF and CRLF end a line."""
    raw_lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return raw_lines.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", line_expr
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``position`` within the input split and ``is_header`` to :func:`read_lines` output.

    A task reads its splits sequentially, so it can number their lines without the shuffle that a
    window would need. Only a hash of the split is sent to Python; the lines stay in the JVM.
    """

    @arrow_udf("long")
    def number_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, last_position = 0, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            indices = np.arange(len(batch))
            is_split_start = np.diff(split_ids, prepend=last_split_id) != 0
            positions = (
                indices
                + 1
                - np.maximum.accumulate(
                    np.where(is_split_start, indices, -last_position)
                )
            )
            last_split_id = split_ids[-1]
            last_position = positions[-1]
            yield pa.array(positions)

    position = number_lines.asNondeterministic()(
        xxhash64("file_path", "file_block_start")
    )
    numbered_lines = lines.withColumn("position", position)
    return numbered_lines.withColumn(
        "is_header", expr("file_block_start = 0 AND position = 1")
    )


def read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read all lines under ``paths``, including blanks, as file_name, line_no, feed and line."""
    # Input splits can differ between scans, so materialize the positions before reusing them.
    lines = materialize(mark_headers(read_lines(spark.read, paths)))
    split_keys = ["file_path", "file_block_start"]
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .withColumn("lines_before", running_count - col("count"))
    )
    return lines.join(offsets, split_keys).select(
        file_name_from_path("file_path").alias("file_name"),
        expr("lines_before + position AS line_no"),
        feed_from_path("file_path").alias("feed"),
        "line",
    )
