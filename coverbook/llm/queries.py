"""Predefined full-table corpus jobs with the signature ``job(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``. Jobs return flat reports, with digests instead of texts, for comparing runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    ifnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from coverbook.llm import personal_data, personal_rules
from coverbook.llm.chat_template import (
    format_conversations,
    read_trained_text,
    read_turns,
)
from coverbook.llm.decontamination import find_contamination
from coverbook.llm.mixing import assign_round_robin_weights, plan_mixture
from coverbook.llm.near_duplicates import near_duplicate_groups
from coverbook.llm.odd_sketches import Similarity
from coverbook.llm.page_differencing import extract_main_text
from coverbook.llm.quality import RULE_COUNT_COLUMNS, score_quality, train_quality_model
from coverbook.llm.reply_trees import as_reply_chains
from coverbook.llm.secret_scan import BASE_RULES, find_secrets
from coverbook.llm.sharding import assign_shards
from coverbook.llm.spans import format_spans, filter_spans_by_kind
from coverbook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)

DEFAULT_NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def load_reference_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, the DuckDB query for the report columns expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def _span_digests(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    return [
        *(
            size(filter_spans_by_kind(base_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return round-trip counts and digests."""
    formatted = col("formatted")
    examples = format_conversations(as_reply_chains(conversations)).select(
        col("tree_id").alias("conv_id"),
        read_turns(formatted).alias("turns"),
        read_trained_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    transcript = expr(
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    return examples.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, filter decision and quality probability."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_docs.select(
        "doc_id", *RULE_COUNT_COLUMNS, "base_failed", "kept", "probability", "tier"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document with round-robin source weights 1-3, for up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    mixture_plan = plan_mixture(docs, assign_round_robin_weights(docs))
    return mixture_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    scanned_docs = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    spans = col("secrets")
    return scanned_docs.select(
        "doc_id", *_span_digests(filter_spans_by_kind(spans, kinds), spans, kinds)
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(threshold)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing matches as ``item:start:end:edits``."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    leak_expr = "concat_ws(':', leak.item_id, leak.start, leak.end, leak.edits)"
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        f"array_join(transform(leaks, leak -> {leak_expr}), ',') AS leaks",
    )


def shard_places(
    spark: SparkSession, data_dir: str, num_shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count.

    Assignments depend on the whole corpus, so ``grown_shard`` can't be precomputed and is null.
    """
    text = ifnull("text", lit(""))
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"size": octet_length(text).cast("long") + 1, "text_crc32": crc32(text)}
    )
    return assign_shards(docs, num_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, using a tagger trained on the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    model = personal_data.train_span_model(personal_data.label_by_rules(docs))
    digests = _span_digests(
        col("rule_spans"), col("personal_spans"), personal_rules.KINDS
    )
    return personal_data.find_personal_data(docs, model).select("doc_id", *digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
