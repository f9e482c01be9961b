"""Tests for source mixing with capped water-filling and for stratified sharding."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from coverbook.llm import queries, sharding
from coverbook.llm.mixing import (
    assign_round_robin_weights,
    allocate_source_targets,
    mix_sources,
    plan_mixture,
)
from coverbook.llm.sharding import assign_shards, write_shards
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    make_documents,
    make_df,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [(10, 6.0), (100, 2.0), (390, 1.0), (500, 1.0), (0, 5.0), (0, 0.0)]
    sources_df = make_df(spark, rows, "source_size long, weight double")
    feasible, infeasible = (
        allocate_source_targets(sources_df, *args).collect()
        for args in [(1.0, 3), (9.0, 2)]
    )
    assert [row.target for row in feasible] == [30, 300, 335, 335, 0, 0]
    assert [row.target for row in infeasible] == [2 * n for n, _ in rows]


def test_each_source_is_within_half_a_document_of_its_target(shuffling_spark):
    sources = ["hot"] * 12 + ["small", None, "unweighted"]
    docs_df = make_documents(
        shuffling_spark, [(n, "w " * (n % 19), sources[n % 15]) for n in range(900)]
    )
    weights = [("hot", 2), ("small", 9), (None, 1), ("absent", 4)]
    weights = make_df(shuffling_spark, weights, "source string, weight int")
    rows = plan_mixture(docs_df, weights, budget_share=0.5, max_epochs=2.5).collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert (
            abs(
                sum(row.size * row.repeats for row in source_rows)
                - source_rows[0].target
            )
            <= 9
        )
    repeats = {
        source: {row.repeats for row in source_rows}
        for source, source_rows in rows_by_source.items()
    }
    assert repeats == {"hot": {0, 1}, "small": {2, 3}, None: {1, 2}, "unweighted": {0}}

    mixed_df = mix_sources(
        docs_df.repartition(5), weights, budget_share=0.5, max_epochs=2.5
    )
    planned_counts = Counter({row.doc_id: row.repeats for row in rows})
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_sampling_meets_targets_without_bias_against_long_documents(spark):
    sizes = [2000, 900, *range(1, 41), *range(1, 101)]
    rows = [("w " * size, f"s{source}") for source in range(60) for size in sizes]
    docs_df = make_documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    plan_df = plan_mixture(
        docs_df, assign_round_robin_weights(docs_df, [1]), budget_share=0.4
    )
    words_by_source = Counter()
    num_longest_sampled = 0
    for source, size, repeats in plan_df.select("source", "size", "repeats").collect():
        words_by_source[source] += size * repeats
        num_longest_sampled += repeats * (size == 2000)
    assert len(words_by_source) == 60 and all(
        abs(words - 0.4 * sum(sizes)) <= 4 for words in words_by_source.values()
    )
    assert 0.2 < num_longest_sampled / 60 < 0.6


def test_mixing_handles_edge_case_rows_and_preserves_schema(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs, assign_round_robin_weights(odd_docs))
    assert mixed_df.dtypes == odd_docs.dtypes
    counts = Counter(row.doc_id for row in mixed_df.collect())
    assert counts == {1: 3, 2: 3, 3: 3, None: 3, 5: 6, 6: 1, 7: 3}
    assert mix_sources(no_docs, assign_round_robin_weights(no_docs)).collect() == []


def test_mixture_targets_match_reference_sql(spark, small_data):
    mixture_df = queries.source_mixture(spark, small_data)
    assert_columns_match_sql(mixture_df, small_data, "mixture_targets")


def test_shards_are_stratified_and_independent_of_input_partitioning(
    shuffling_spark, tmp_path
):
    sources = ["hot"] * 7 + ["b", "b", None]
    docs_df = make_documents(
        shuffling_spark, [(n, "same", sources[n % 10]) for n in range(1003)]
    )
    sharded_df = assign_shards(docs_df, 8)
    rows = sharded_df.collect()
    totals = Counter(sources[n % 10] for n in range(1003))
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) in (
            list(range(125)),
            list(range(126)),
        )
        source_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / 8) < 2
            for source, total in totals.items()
        )

    write_shards(assign_shards(docs_df.repartition(7), 8), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert written_ids != sorted(written_ids)


def test_shard_report_has_one_row_per_document(spark, small_data):
    docs_df = queries.read_table(spark, small_data, "documents")
    rows = queries.shard_places(spark, small_data).join(docs_df, "doc_id").collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) == docs_df.count()
    for row in rows:
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )


def test_duplicate_rows_are_spread_across_shards(spark):
    docs_df = make_documents(spark, [(n % 200, "text") for n in range(400)])
    shards_by_doc = defaultdict(set)
    for row in assign_shards(docs_df, 8, seed=3).collect():
        shards_by_doc[row.doc_id].add(row.shard)
    assert sum(len(shards) == 2 for shards in shards_by_doc.values()) > 150


def test_hot_keys_bypass_window_without_changing_shard_assignments(
    shuffling_spark, monkeypatch
):
    rows = [(None, "mass")] * 150 + [(1, "other mass", None)] * 11
    docs_df = make_documents(
        shuffling_spark, rows + [(n % 200, "text") for n in range(300)]
    )
    columns = ["doc_id", "text", "shard", "slot"]
    expected = collect_sorted(assign_shards(docs_df, 8), *columns)
    assert len({row[2:] for row in expected}) == len(expected) == docs_df.count()

    def number_with_skew_check(df, original_fn=sharding._numbered_in_windows):
        assert df.groupBy("key").count().filter("count > 10").isEmpty()
        return original_fn(df)

    monkeypatch.setattr(sharding, "WINDOW_COPIES", 10)
    monkeypatch.setattr(sharding, "_numbered_in_windows", number_with_skew_check)
    assert (
        collect_sorted(assign_shards(docs_df.repartition(5), 8), *columns) == expected
    )


def test_edge_case_rows_get_unique_shard_slots(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 11)
    assert set(sharded_df.columns) == {*odd_docs.columns, "slot"}
    assignments = collect_sorted(sharded_df, "shard", "slot", "key")
    assert len(set(assignments)) == len(assignments) == len(EDGE_CASE_ROWS)
    assert all(0 <= shard < 11 and rest == [0, "key"] for shard, *rest in assignments)
    assert assign_shards(no_docs, 8).collect() == []
