"""Mix sources to target weights by capped water-filling, upsampling or downsampling documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    ifnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coverbook.llm.frames import (
    left_join_lookup,
    hash_uniform,
    unique_column_name,
    with_struct_fields,
    with_exclusive_prefix_sum,
)
from coverbook.llm.tokens import WORD_PATTERN
from coverbook.operators.ranking import running_totals, top_per_group
from coverbook.sources.scratch import stage

# Number of longest documents per source to sample individually. The rest are selected by a cutoff.
NUM_LONGEST_DOCS = 128


def _word_count() -> Column:
    return regexp_count(ifnull("text", lit("")), lit(WORD_PATTERN)).cast("long")


def _source_join_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return struct(col("source").cast("string").alias("name"))


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    sources = stage(docs.select("source").distinct())
    ranked = running_totals(sources, [asc_nulls_last("source")], {"place": lit(1)})
    weight = get(
        lit(list(map(float, cycle))), ((col("place") - 1) % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size to each source, based on its ``source_size`` and ``weight``.

    The budget is allocated by weight. Each allocation is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed until no source exceeds its cap. Each iteration
    collects a single row of aggregates, so this scales to any number of sources.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= weight * level
        totals = sources.agg(
            count_if(is_capped).alias("clamped"),
            (
                F.sum(size) * budget_share - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped == prev_capped_count or not totals.open_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, totals.left / totals.open_weight)
        prev_capped_count = totals.clamped


def _sample_longest_docs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Sample each source's longest documents for its partial epoch.

    Adds ``longest``, a map from sampling key (``ticket``) to whether the document is selected.
    Documents are visited longest first and selected with probability words needed / words
    remaining, so shorter ones compensate for the error left by longer ones. If a choice would make
    the target unreachable, the closer outcome is used. ``rest`` is updated to the word count that
    the other documents must supply.
    """

    def sample_doc(acc: Column, doc: Column) -> Column:
        needed = acc["needed"]
        remaining = acc["left"]
        num_words = doc["n"]
        unconstrained = (num_words <= needed) & (needed <= remaining - num_words)
        is_selected = (
            when(unconstrained, doc["ticket"]).otherwise(0.5) * remaining < needed
        )
        return struct(
            when(is_selected, needed - num_words).otherwise(needed).alias("needed"),
            (remaining - num_words).alias("left"),
            array_append(acc["taken"], is_selected).alias("taken"),
        )

    longest = top_per_group(
        doc_sizes, ["key"], [desc("n"), desc("ticket")], NUM_LONGEST_DOCS
    )
    sorted_docs = sort_array(collect_list(struct("n", "ticket")), asc=False)
    initial = expr(
        "struct(rest AS needed, source_size AS left, array()::array<boolean> AS taken)"
    )
    sampled = targets.join(
        longest.groupBy("key").agg(sorted_docs.alias("longest")), "key"
    )
    sampled = sampled.withColumn("outcome", aggregate("longest", initial, sample_doc))
    selection_map = map_from_arrays("longest.ticket", "outcome.taken")
    return sampled.withColumns(
        {"longest": selection_map, "rest": col("outcome.needed")}
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and ``repeats`` to each row.

    Targets sum to ``budget_share`` of the corpus, or less if every source reaches its cap. Each
    document is included once per full epoch of its source. For the final partial epoch, the longest
    documents are sampled first, then the others are added in seeded order until the epoch is full.
    A source therefore misses its target by at most half a document, and by half a long one only if
    the shorter ones can't compensate. Only document sizes are shuffled for this; the plan is one
    row of bounded size per source.

    Null is treated as its own source. Sources without a positive weight get no allocation, and
    duplicate entries in ``weights`` are summed. Null and empty texts have size 0, and a source with
    only such texts is excluded. Duplicate rows (same id and text) each count, but are selected or
    skipped together. Existing columns with the output names are overwritten.
    """
    sample_key = hash_uniform(seed, "doc_id", "text")
    doc_sizes = docs.groupBy(
        _source_join_key().alias("key"), sample_key.alias("ticket")
    )
    doc_sizes = stage(doc_sizes.agg(F.sum(_word_count()).alias("n")))
    weight_sums = weights.groupBy(_source_join_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sizes = doc_sizes.groupBy("key").agg(F.sum("n").alias("source_size"))
    sources = sizes.join(weight_sums, "key", "left").withColumn(
        "weight", expr("greatest(weight, 0D)")
    )
    targets = allocate_source_targets(stage(sources), budget_share, max_epochs)
    epochs = floor(zeroifnull(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    targets = _sample_longest_docs(
        doc_sizes, targets.withColumns({"epochs": epochs, "rest": remainder})
    )
    plan_columns = ["source_size", "target", "epochs", "longest"]
    targets = stage(targets.select("key", "rest", *plan_columns))

    remainders = targets.select("key", "rest", "longest")
    shorter_docs = left_join_lookup(
        doc_sizes, col("key"), remainders, col("ticket")
    ).filter("longest[ticket] IS NULL")
    cumulative = with_exclusive_prefix_sum(
        shorter_docs.drop("longest"), "before", col("n"), ["ticket"], ["key"]
    )
    selected = cumulative.filter("before + n / 2 < rest")
    cutoffs = selected.groupBy("key").agg(F.max("ticket").alias("cutoff"))

    aliases = {
        name: unique_column_name(docs, name) for name in [*plan_columns, "cutoff"]
    }
    plans = stage(
        targets.drop("rest").join(cutoffs, "key", "left").withColumnsRenamed(aliases)
    )
    plan = {name: col(column) for name, column in aliases.items()}
    in_partial_epoch = ifnull(plan["longest"][sample_key], sample_key <= plan["cutoff"])
    repeats = plan["epochs"] + when(in_partial_epoch, 1).otherwise(0)
    fields = struct(
        _word_count().alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        repeats.alias("repeats"),
    )
    return with_struct_fields(
        left_join_lookup(docs, _source_join_key(), plans, sample_key), fields
    ).drop(*aliases.values())


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each input row, unchanged, as many times as :func:`plan_mixture` specifies."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    copies = explode(array_repeat(lit(True), col("repeats").cast("int")))
    return (
        plan_mixture(packed, weights, **options).select("row", copies).select("row.*")
    )
