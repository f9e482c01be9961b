"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from coverbook.llm.queries import read_table
from coverbook.sources.scratch import stage
from tests.compare import collect_sorted


def test_each_stage_consumes_previous_stage_output(spark, medium_data, monkeypatch):
    outputs = []

    def stage_spy(df):
        outputs.append(stage(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    result = corpus_pipeline.run(spark, medium_data)
    docs = read_table(spark, medium_data, "documents")
    assert [output.dtypes for output in outputs[:-1]] == [docs.dtypes] * 4
    assert result.columns == [*docs.columns, "shard", "slot"]

    docs_by_id = {row.doc_id: row for row in docs.collect()}
    non_toxic, deduped, decontaminated, mixed, sharded = (
        [r.doc_id for r in o.collect()] for o in outputs
    )
    assert (
        set(docs_by_id)
        > set(non_toxic)
        > set(deduped)
        > set(decontaminated)
        > set(mixed)
    )
    assert Counter(sharded) == Counter(mixed) and max(Counter(mixed).values()) in (2, 3)

    labels = read_table(spark, medium_data, "labels").collect()
    assert sum(
        (row.doc_id in non_toxic) == bool(row.toxic) for row in labels
    ) <= 0.03 * len(labels)
    assert len({docs_by_id[doc_id].text for doc_id in deduped}) == len(deduped)
    benchmark_items = [
        row.text for row in read_table(spark, medium_data, "benchmark").collect()
    ]
    assert not any(
        item in docs_by_id[doc_id].text
        for doc_id in decontaminated
        for item in benchmark_items
    )


def test_salted_and_broadcast_joins_produce_same_shards(
    spark, shuffling_spark, small_data
):
    salted = collect_sorted(corpus_pipeline.run(shuffling_spark, small_data))
    assert salted and salted == collect_sorted(corpus_pipeline.run(spark, small_data))


def test_edge_case_rows_pass_all_stages(spark, small_data, odd_docs):
    docs = odd_docs
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = stage(transform(spark, docs, small_data))
    assert {row.doc_id for row in docs.collect()} >= {1, 2, 3, None, 5, 7}
