"""Incrementally update monthly loss ratios from claim, payment and endorsement version streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from coverbook.feeds import FACT_FEEDS, POLICIES
from coverbook.functions.money import RATIO, money_sum, safe_ratio
from coverbook.functions.periods import Grain, period_of, yearmonth
from coverbook.operators.joins import prefilter_by_ids
from coverbook.operators.relational import union_all
from coverbook.operators.versions import find_superseding_versions_by_shuffle
from coverbook.plans.book import Book
from coverbook.plans.ledger import (
    LEDGER_KEY,
    LEDGER_TYPES,
    as_ledger,
    has_valid_amount,
    sum_ledger,
)
from coverbook.plans.totals import income_and_losses
from coverbook.sources.scratch import stage
from coverbook.streaming.runner import StreamRunner
from coverbook.tables import Table, money_columns, to_ddl_schema

FACT_TYPES = {**LEDGER_TYPES, "policy_type": "string"}
# The columns that determine a fact version's contribution to the ratios, given its feed.
ENTRY_TYPES = {
    c: FACT_TYPES[c] for c in ("policy_type", "fact_date", "amount", "claim_status")
}

# Each fact's current version, the batch it arrived in, and the entry it replaced.
COUNTED_FACTS = Table(
    "live_facts",
    {
        **FACT_TYPES,
        "batch": "string",
        "replaced": f"struct<{to_ddl_schema(ENTRY_TYPES)}>",
    },
    key=LEDGER_KEY,
)
# Prefilter the stored facts by ID when a batch is smaller than this fraction of them. For larger
# batches the prefilter costs more than it saves. The result is the same either way.
SMALL_BATCH_FRACTION = 1 / 4

LIVE_LOSS_RATIOS = Table(
    "live_loss_ratio_by_policy_type_yearmonth",
    {
        "yearmonth": "int",
        "policy_type": "string",
        "facts": "bigint",
        **money_columns("income", "losses"),
        "loss_ratio": RATIO,
    },
)
LOSS_RATIO_KEY = ("yearmonth", "policy_type")


def keep_loss_ratios(runner: StreamRunner, book: Book) -> StreamingQuery:
    """Update the loss ratio per month and policy type after every micro-batch.

    A superseding version retracts the previous version's contribution, even from another month or
    policy type. Versions can arrive arbitrarily late, so all facts must be retained. They are
    stored in ``COUNTED_FACTS``, which each batch scans, rather than in the streaming state, which
    is held on the executor heap by default.

    Facts are committed before ratios, both tagged with the batch name. A retried batch finds no
    superseding versions and updates the ratios only if they were not committed under its name.

    Args:
        runner: Provides the input streams and the target warehouse.
        book: Provides the policies, which are static while the stream runs.
    """
    warehouse = runner.warehouse
    policies = stage(book.select(POLICIES, ["policy_id", "policy_type"]))
    skew_join = runner.link(FACT_FEEDS, policies)

    def read_stored_facts() -> DataFrame:
        # A fact's current version always ranks highest, so superseded ones need not be removed.
        return warehouse.read_slices(COUNTED_FACTS, warehouse.slices(COUNTED_FACTS))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in warehouse.slices(LIVE_LOSS_RATIOS):
            return
        existing = read_stored_facts().select(*FACT_TYPES)
        if batch_df.count() < SMALL_BATCH_FRACTION * existing.count():
            existing = prefilter_by_ids(existing, batch_df, "record_id")
        updates = find_superseding_versions_by_shuffle(
            existing, skew_join.join(batch_df, policies), LEDGER_KEY
        )
        replaced = when(isnotnull("old"), struct(*(f"old.{c}" for c in ENTRY_TYPES)))
        metadata_cols = lit(batch_name).alias("batch"), replaced.alias("replaced")
        warehouse.patch(
            COUNTED_FACTS, updates.select(*LEDGER_KEY, "new.*", *metadata_cols)
        )

        changes = read_stored_facts().filter(col("batch") == batch_name)
        ratios = _apply_deltas(warehouse.read(LIVE_LOSS_RATIOS), changes)
        warehouse.replace(LIVE_LOSS_RATIOS, ratios, batch_name)

    versions = union_all(as_ledger(feed, runner.read(feed)) for feed in FACT_FEEDS)
    return runner.start("loss_ratios", versions.filter(has_valid_amount()), write_batch)


def _signed_totals(entries: DataFrame, sign: int) -> DataFrame:
    """Aggregate dated entries by month and policy type. A negative ``sign`` gives retractions."""
    dated = entries.filter("fact_date IS NOT NULL")
    month = yearmonth(period_of("fact_date", Grain.MONTH)).alias("yearmonth")
    totals = sum_ledger(dated, [month, "policy_type"], count("*").alias("facts"))
    signed_exprs = (
        f"{sign} * {column} AS {column}" for column in ("facts", "income", "losses")
    )
    return totals.select(*LOSS_RATIO_KEY, "facts", *income_and_losses()).selectExpr(
        *LOSS_RATIO_KEY, *signed_exprs
    )


def _apply_deltas(ratios: DataFrame, changes: DataFrame) -> DataFrame:
    """Retract replaced versions from the ratios, add new ones, and drop groups with no facts."""
    retractions = _signed_totals(changes.select("feed", "replaced.*"), -1)
    return (
        union_all([ratios.drop("loss_ratio"), retractions, _signed_totals(changes, 1)])
        .groupBy(*LOSS_RATIO_KEY)
        .agg(F.sum("facts").alias("facts"), money_sum("income"), money_sum("losses"))
        .filter("facts > 0")
        .withColumn("loss_ratio", safe_ratio("losses", "income"))
    )
