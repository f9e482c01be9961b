"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``,
``labels`` and ``benchmark``. Every stage except the last preserves its input columns, regardless
of their names. Null and empty texts pass the filters, and empty input produces empty output. See
the operator docstrings for other edge cases.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from coverbook.llm.decontamination import drop_contaminated
from coverbook.llm.mixing import assign_round_robin_weights, mix_sources
from coverbook.llm.near_duplicates import drop_near_duplicates
from coverbook.llm.queries import DEFAULT_NUM_SHARDS, read_table
from coverbook.llm.sharding import assign_shards, write_shards
from coverbook.llm.toxicity import drop_toxic, train_toxicity_model
from coverbook.session import build_session
from coverbook.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data and drop documents that score 0.7 or higher."""
    training_docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by word count using round-robin weights 1, 2, 3. Rows appear 0 to 3 times."""
    return mix_sources(docs, assign_round_robin_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` so that every shard matches the source mixture."""
    return assign_shards(docs, DEFAULT_NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.tables), arguments.output)
