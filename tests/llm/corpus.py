"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from coverbook.llm.queries import load_reference_sql
from tests.compare import assert_matches_sql, connect

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = "key row group node kept size shard leaks copy _row _facts _fields _kept _salt".split()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame, cached in the JVM so rereads need no Python worker."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), schema
    ).cache()


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    return make_df(spark, rows, "doc_id long, text string, source string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in [*CLASHING_COLUMNS, "with.dot"]}
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def random_text(seed: int, num_words: int = 60) -> str:
    rng = Random(seed)
    syllables = "ta re mi no sul ka den or ü ñe bi lo vas chi".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \n\t", "web"),
    (None, random_text(1), "web"),
    (5, random_text(2), None),
    (5, random_text(2), None),
    (6, random_text(3, 60_000), "books"),
    (7, "😀 é 漢", ""),
]


def assert_columns_match_sql(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the result matches the reference SQL on the columns that query returns."""
    with connect(data_dir) as connection:
        columns = connection.sql(load_reference_sql(query_name)).columns
    assert_matches_sql(
        result_df.select(*columns), data_dir, load_reference_sql(query_name)
    )
