"""Test reusable operators against brute-force references on data with nulls, ties and hot keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from coverbook.operators.components import connected_components
from coverbook.operators.joins import SkewAwareJoin, join_lookup
from coverbook.operators.ranking import (
    highest_first,
    rank_rows,
    running_totals,
    top_and_bottom_keys,
)
from coverbook.operators.timeseries import (
    densify_periods,
    linear_trend,
    sparse_trend_coefficients,
    active_interval_totals,
)
from coverbook.operators.versions import (
    changed_versions,
    compare_by_key,
    latest_version,
    find_superseding_versions,
    unseen_versions,
)
from coverbook.sources.scratch import stage
from tests.compare import assert_same_rows, collect_sorted

VERSIONS_SCHEMA = "id int, value string, loaded_at int"


@pytest.fixture
def skewed(shuffling_spark):
    """Return skewed child rows (1/3 with one hot key, 1/3 with null keys) and even-ID parents."""
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS parent"
    children = shuffling_spark.range(0, 90_000, 1, 8).selectExpr("id", key_expr)
    return children, shuffling_spark.range(0, 90_000, 2).selectExpr(
        "id AS parent", "-id AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    children, parents = skewed
    salted = SkewAwareJoin.measure(children, parents, "parent").join(
        children, parents, how
    )
    unsalted = children.join(parents, "parent", how).select(*salted.columns)
    fingerprint = [count("*"), F.sum(F.hash(*salted.columns))]
    assert salted.agg(*fingerprint).first() == unsalted.agg(*fingerprint).first()


def test_salted_join_distributes_hot_and_null_keys_across_partitions(skewed):
    children, parents = skewed

    def get_max_partition_size(df) -> int:
        return max(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )

    skew_join = SkewAwareJoin.measure(children, parents, "parent")
    assert collect_sorted(skew_join.hot_keys, "_hot_key") == [(None,), (2,)]
    assert get_max_partition_size(children.join(parents, "parent", "left")) > 30_000
    assert get_max_partition_size(skew_join.join(children, parents, "left")) < 18_000


def test_parents_are_broadcast_only_under_the_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    small, large = (stage(session.range(row_count)) for row_count in (100, 500_000))
    assert SkewAwareJoin.measure(large, small, "id").broadcasts
    assert not SkewAwareJoin.measure(small, large, "id").broadcasts


def test_join_lookup_is_null_safe(spark, shuffling_spark):
    for session in (spark, shuffling_spark):
        df = session.createDataFrame(
            [("a", None), (None, None), ("b", 1)] * 200, "x string, y int"
        )
        lookup = session.createDataFrame(
            [("a", None, 1), (None, None, 2)], "x string, y int, z int"
        )
        actual = Counter(collect_sorted(join_lookup(df, lookup, ["x", "y"])))
        assert actual == {
            ("a", None, 1): 200,
            (None, None, 2): 200,
            ("b", 1, None): 200,
        }


def test_latest_version_deduplicates_and_breaks_ties_by_highest_code_point(spark):
    rows = [
        (1, "z", 1),
        (1, None, 2),
        (None, "～", 1),
        (None, "\U0001f6e0", 1),
        (None, None, 1),
    ]
    latest = latest_version(spark.createDataFrame(rows * 2, VERSIONS_SCHEMA), ["id"])
    assert collect_sorted(latest) == [(None, "\U0001f6e0", 1), (1, None, 2)]


def test_detects_new_versions_with_unseen_null_safe_and_changed_rules(spark):
    history = spark.createDataFrame([(1, "A", 0), (2, None, 0)], VERSIONS_SCHEMA)
    snapshot_rows = [
        (1, "B", 1),
        (1, "A", 2),
        (1, "B", 3),
        (2, None, 1),
        (2, None, 3),
        (3, "C", 2),
        (3, "C", 3),
    ]
    candidates = spark.createDataFrame(snapshot_rows, VERSIONS_SCHEMA)
    columns = ["id", "value"]
    assert collect_sorted(
        unseen_versions(candidates, history, columns), "id", "loaded_at"
    ) == [(1, 1), (2, 1), (2, 3), (3, 2)]
    null_safe = unseen_versions(candidates, history, columns, null_safe=True)
    assert collect_sorted(null_safe, "id", "loaded_at") == [(1, 1), (3, 2)]
    changed = changed_versions(candidates, history, ["id"], columns)
    assert collect_sorted(changed, "id", "loaded_at") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (3, 2),
    ]


def test_compare_by_key_distinguishes_null_values_from_missing_rows(spark):
    old = spark.createDataFrame(
        [(1, None, None), (2, None, None), (None, "a", 1)], VERSIONS_SCHEMA
    )
    new = spark.createDataFrame(
        [(2, None, None), (3, None, None), (None, None, 1)], VERSIONS_SCHEMA
    )
    assert collect_sorted(compare_by_key(old, new, ["id"]), "id", "action") == [
        (None, "updated"),
        (1, "deleted"),
        (2, "unchanged"),
        (3, "inserted"),
    ]


def test_superseding_versions_exclude_stale_and_duplicate_rows(spark):
    current = spark.createDataFrame(
        [(1, "a", 5), (2, "a", 5), (None, "a", 5)], VERSIONS_SCHEMA
    )
    incoming = spark.createDataFrame(
        [(1, "z", 4), (2, "a", 5), (None, "b", 5), (3, "c", 1)], VERSIONS_SCHEMA
    )
    changes = find_superseding_versions(current, incoming, ["id"])
    assert collect_sorted(changes, "id", "old.value", "new.value") == [
        (None, "a", "b"),
        (3, None, "c"),
    ]


@pytest.mark.parametrize("periods", [range(3, 8), range(4, 5), range(9, 9)])
def test_densify_fills_missing_periods_for_every_key(spark, periods):
    totals = {
        ("a", 1): 9,
        ("a", 4): 1,
        ("a", 7): 2,
        ("a", 8): 9,
        (None, None): 9,
        (None, 3): 3,
        ("b", 0): 9,
    }
    df = spark.createDataFrame(
        [(*group_key, x) for group_key, x in totals.items()],
        "k string, period int, x int",
    )
    expected = [
        (k, period, totals.get((k, period), 0))
        for k in ("a", "b", None)
        for period in periods
    ]
    assert_same_rows(densify_periods(df, ["k"], ["x"], periods).collect(), expected)


def test_active_interval_totals_match_brute_force_sums(spark):
    rng = random.Random(5)
    starts = [rng.randrange(15) for _ in range(40)]
    intervals = [
        (
            rng.choice(["a", None]),
            s,
            rng.choice([None, s + 1, s + 6]),
            rng.randint(1, 9),
        )
        for s in starts
    ]
    expected = Counter()
    for key, start, end, amount in intervals:
        for period in range(start, min(end or 99, 13)):
            expected[key, period] += amount
    df = spark.createDataFrame(intervals, "k string, period int, until int, x int")
    totals = active_interval_totals(df, ["k"], ["x"], last=12).filter("x > 0")
    assert {(key, period): x for key, period, x in totals.collect()} == expected


def test_dense_and_sparse_trends_match_least_squares(spark):
    values = [0, 7, 0, 0, 30, 2]
    slope, intercept = np.polyfit(range(6), values, 1)
    rows = [("a", 10 + n, value) for n, value in enumerate(values)] + [
        ("single", 10, 1)
    ]
    series = spark.createDataFrame(rows, "k string, period int, x int")

    fitted = linear_trend(series, ["k"], "period", {"x": "x"}).select(
        "k", "period", "x_slope", "x_trend"
    )
    expected = [("a", 10 + n, slope, intercept + slope * n) for n in range(6)]
    assert_same_rows(fitted.collect(), [*expected, ("single", 10, None, None)])

    sparse = series.filter("k = 'a' AND x > 0")
    assert tuple(
        sparse.agg(*sparse_trend_coefficients("x", range(10, 16))).first()
    ) == pytest.approx((slope, intercept))
    assert tuple(
        sparse.agg(*sparse_trend_coefficients("x", range(11, 12))).first()
    ) == (None, None)


def test_top_n_rankings_sort_nulls_last_and_break_ties_by_key(spark):
    df = spark.createDataFrame(
        [("b", 2), (None, 2), ("a", 2), ("c", None), ("d", -1)], "k string, x int"
    )
    ranked = rank_rows(df, highest_first("x", ["k"]), top=4)
    assert [(row.place, row.k) for row in ranked.collect()] == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "d"),
    ]
    assert collect_sorted(top_and_bottom_keys(df, ["k"], "x", 2)) == [
        ("a",),
        ("a",),
        ("b",),
        ("d",),
    ]


def test_running_totals_accumulate_across_partition_boundaries(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = shuffling_spark.range(3000).selectExpr(
        "id % 2 AS half", "id", "if(id % 3 = 0, 5, id % 11) AS x"
    )
    ranked = running_totals(
        df, highest_first("x", ["id"]), {"place": lit(1), "sum": "x"}, ["half"]
    )
    expected = []
    for half in (0, 1):
        ordered = sorted(
            (row for row in df.collect() if row.half == half),
            key=lambda r: (-r.x, r.id),
        )
        totals = accumulate(row.x for row in ordered)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(ordered, totals), 1)
        ]
    assert_same_rows(
        ranked.select("half", "id", "x", "place", "sum").collect(), expected
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled = random.Random(2).sample(range(1000, 1100), 100)
    components = [list(range(100)), shuffled]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])]
    edges += [(2500, leaf) for leaf in range(2000, 3000)] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (5000, 5000),
    ]
    components += [range(2000, 3000), [-1, -2, -3]]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_same_rows(
        actual.collect(), [(node, min(nodes)) for nodes in components for node in nodes]
    )
