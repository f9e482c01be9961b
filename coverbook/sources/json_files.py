"""Read JSON deliveries: each file is one array of objects, which are stored raw and cast later.

Spark's parser converts numbers through a double and can't distinguish an object from a string
containing the same JSON. To preserve them, all numbers and strings are first encoded as tagged
strings: ``7.50`` becomes ``"7.50:"`` and ``"a"`` becomes ``":a"``. Tags are stripped after parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from coverbook.feeds import Feed
from coverbook.functions import computed_once
from coverbook.sources.landing import file_name_from_path
from coverbook.sources.records import cast_fields

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def read_json_bodies(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the ``file_name`` and ``body`` of each file under ``path``.

    A file must be read to the end to detect truncation, so each file is read by a single task.
    Large deliveries must therefore be split across many files.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(file_name_from_path("_metadata.file_path"), "value").toDF(
        "file_name", "body"
    )


def split_json_arrays(files: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``elements`` as JSON text; null unless it is one valid array.

    Only whitespace and the form of escape sequences may differ from the input.
    """

    def serialize_element(element: Column) -> Column:
        quoted = btrim(to_json(array(_untag_value(element))), lit("[]"))
        return when(element.startswith(":"), quoted).otherwise(_untag_value(element))

    elements = transform(
        _parse_json_strict("body", "array<string>", '["end"]'), serialize_element
    )
    return files.withColumn("elements", computed_once(elements)).drop("body")


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """Explode the arrays under ``path`` into one row per object, stored whole in ``variant_col``.

    Malformed files and non-object array elements are skipped.
    """
    arrays = split_json_arrays(read_json_bodies(spark, path))
    elements = arrays.select(explode("elements").alias("variant_col"))
    return elements.filter(col("variant_col").startswith("{"))


def parse_json_objects(objects: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``variant_col``, adding the feed's typed columns and a rejection ``reason``, if any.

    Only top-level fields that exactly match a column name are read. Numbers may be quoted.
    """
    fields_ddl = ", ".join(f"`:{column}`: string" for column in feed.columns)
    tagged_record = _parse_json_strict(
        "variant_col", f"struct<{fields_ddl}, end: int>", '{"end":1}'
    )

    def untag_record(record: Column) -> Column:
        values = (
            _untag_value(record[f":{column}"]).alias(column) for column in feed.columns
        )
        return when(record.isNotNull(), struct(*values))

    return cast_fields(objects, transform(array(tagged_record), untag_record)[0], feed)


def _parse_json_strict(column: str, sql_type: str, sentinel: str) -> Column:
    """Tag and parse JSON text as ``sql_type``; return null unless it is exactly one such value.

    Spark ignores anything after the first value, so the text is wrapped in an array that ends with
    an untagged sentinel. Tagged input can't forge the sentinel, which is the second element only
    if the text is a single complete value.
    """
    token_pattern = (
        rf'"({STRING_CONTENT_PATTERN})"|((?>{JSON_NUMBER_PATTERN}))(?!\s*+:)'
    )
    tagged_json = regexp_replace(column, token_pattern, '"$2:$1"')
    envelope = concat(lit("["), tagged_json, lit(f",{sentinel}]"))
    parsed = from_json(envelope, f"array<{sql_type}>", STRICT_JSON_OPTIONS)
    parsed_sentinel = from_json(lit(sentinel), sql_type)
    return get(
        F.filter(array(parsed), lambda values: get(values, 1) == parsed_sentinel), 0
    )[0]


def _untag_value(value: Column) -> Column:
    """Strip tags, returning a string's content, a number's original text, or otherwise JSON."""
    tag_pattern = rf'"({JSON_NUMBER_PATTERN}):"|("):({STRING_CONTENT_PATTERN}")'
    return (
        when(value.startswith(":"), substr(value, lit(2)))
        .when(value.endswith(":"), substring_index(value, ":", 1))
        .otherwise(regexp_replace(value, tag_pattern, "$1$2$3"))
    )
