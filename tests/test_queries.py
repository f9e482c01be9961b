"""Check each built-in query's output against its reference SQL."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from coverbook.queries.catalog import SQL_DIR, all_queries, load_reference_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]

# The dirty dataset also runs with the Spark settings that affect behavior the most: broadcast
# joins disabled, so that every join is salted, and a time zone with daylight saving time.
SPARK_CONF_BY_DATASET = {
    "small_data": {},
    "dirty_data": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""

    def compare(query_name: str, dataset: str, data_dir: str) -> None:
        session = spark.newSession()
        for key, value in SPARK_CONF_BY_DATASET[dataset].items():
            session.conf.set(key, value)
        assert_matches_sql(
            QUERIES[query_name](session, data_dir),
            data_dir,
            load_reference_sql(query_name),
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(
            compare, name, dataset, request.getfixturevalue(dataset)
        )
        for name, dataset in selected_cases
        if dataset == "dirty_data" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(request, comparisons, name, data):
    request.getfixturevalue(data)
    comparisons[name, data].result()


def test_every_sql_file_belongs_to_a_query():
    assert {
        path.name.removesuffix(".sql") for path in SQL_DIR.iterdir() if path.is_file()
    } == set(QUERIES_WITH_SQL)
