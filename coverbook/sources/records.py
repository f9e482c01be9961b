"""Cast the string fields of raw records to their declared types and flag invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from coverbook.feeds import Feed
from coverbook.functions import computed_once
from coverbook.functions.text import NULL_TOKENS, strict_cast
from coverbook.tables import to_ddl_schema


def text_schema(feed: Feed) -> str:
    """Return the feed's DDL schema with every column typed as a string."""
    return to_ddl_schema(dict.fromkeys(feed.columns, "string"))


def cast_fields(df: DataFrame, fields: Column, feed: Feed) -> DataFrame:
    """Add the feed's typed columns to ``df``, plus a rejection ``reason`` (null if valid).

    ``fields`` is a struct of the record's string fields, or null if the record cannot be parsed.
    Unparseable records get the reason ``shape``; otherwise it names the first invalid column.

    Like ``fields``, the typed values are emitted by a generator. If the casts were inlined into a
    filter on ``reason``, the generated method would be too large for the JVM to compile and would
    run six times slower.
    """
    typed_cols = []
    when_clauses = ["WHEN fields IS NULL THEN 'shape'"]
    for column, sql_type in feed.types.items():
        raw = f"fields.{column}"
        typed_cols.append(
            strict_cast(raw, sql_type, feed.max_lengths.get(column)).alias(column)
        )
        when_clauses.append(
            f"WHEN {column} IS NULL AND {raw} NOT IN {NULL_TOKENS} THEN '{column}'"
        )
    return (
        df.withColumn("fields", computed_once(fields))
        .select("*", inline(array(struct(*typed_cols))))
        .withColumn("reason", expr(f"CASE {' '.join(when_clauses)} END"))
        .drop("fields")
    )


def skip_bad_rows(typed_df: DataFrame) -> DataFrame:
    """Return the records from :func:`cast_fields` that have no rejection reason."""
    return typed_df.filter("reason IS NULL").drop("reason")
