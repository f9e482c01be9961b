"""Deduplicate record versions and detect new or changed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, struct

from coverbook.operators.joins import join_null_safe, prefilter_by_ids


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, comparing ``order`` and then the other columns left to right.

    Nulls are valid keys and sort lowest. This is an aggregation, so each task partially aggregates
    its rows before the shuffle and skewed keys cost no more than others.
    """
    columns = df.columns
    sort_columns = [*order, *(c for c in columns if c not in keys and c not in order)]
    max_row = expr(f"max(struct({', '.join(sort_columns)})) AS _greatest")
    deduplicated = df.groupBy(*keys).agg(max_row)
    return deduplicated.selectExpr(
        *(c if c in keys else f"_greatest.{c}" for c in columns)
    )


def latest_version(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version per key by ``loaded_at``, breaking ties by the greatest row."""
    return deduplicate_by_key(versions, keys, ["loaded_at"])


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` using null-safe key matching."""
    return join_null_safe(target, source.select(*keys), keys, "left_anti").unionByName(
        source
    )


def compare_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff ``old`` and ``new``, returning one row per key with an ``action`` column.

    The action is inserted, updated, unchanged or deleted. Deleted keys keep their old values, and
    all others have their new ones. Both key and value comparisons are null-safe.
    """
    values_sql = f"struct({', '.join(c for c in new.columns if c not in keys)})"
    combined = old.selectExpr(*keys, f"{values_sql} AS _old").unionByName(
        new.selectExpr(*keys, f"{values_sql} AS _new"), allowMissingColumns=True
    )
    paired = combined.groupBy(*keys).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    action_sql = """
        CASE WHEN _old IS NULL THEN 'inserted'
             WHEN _new IS NULL THEN 'deleted'
             WHEN _old <=> _new THEN 'unchanged'
             ELSE 'updated' END AS action"""
    diff = paired.selectExpr(*keys, "ifnull(_new, _old) AS _row", action_sql)
    return diff.select(*keys, "_row.*", "action").select(*new.columns, "action")


def unseen_versions(
    candidates: DataFrame,
    history: DataFrame,
    columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return candidates that match no stored version or earlier candidate on all ``columns``.

    Processes any number of batches in one pass over the history, keeping the earliest
    ``loaded_at`` for each new value. Unless ``null_safe`` is set, nulls never match, so a row
    containing a null counts as new in every batch.
    """
    has_null = "false" if null_safe else " OR ".join(f"{c} IS NULL" for c in columns)
    stored = history.filter(f"NOT ({has_null})").selectExpr(*columns, "true AS _stored")
    incoming = candidates.selectExpr(
        *columns, "loaded_at", f"if({has_null}, loaded_at, NULL) AS _own_night"
    )
    first_seen = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy(*columns, "_own_night")
        .agg(F.min("loaded_at").alias("loaded_at"), F.max("_stored").alias("_stored"))
    )
    return first_seen.filter("_stored IS NULL").select(*columns, "loaded_at")


def drop_consecutive_duplicates(
    versions: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ("loaded_at",),
) -> DataFrame:
    """Drop versions whose ``columns`` match the previous version, using null-safe equality.

    A key must have at most one version per load, so the number of loads bounds the window size.
    """
    value = struct(*columns)
    previous = lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    flagged = versions.withColumn("_repeats", value.eqNullSafe(previous))
    return flagged.filter("NOT _repeats").drop("_repeats")


def changed_versions(
    candidates: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return candidates that differ from their key's previous candidate or latest stored version.

    Unlike in :func:`unseen_versions`, reverting to an older value counts as a change and a repeated
    null does not. Rows with a null key cannot be matched to a previous version and are ignored.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    stored = latest_version(
        history.filter(keys_not_null).select(*columns, "loaded_at"), keys
    )
    incoming = candidates.filter(keys_not_null).selectExpr(
        *columns, "loaded_at", "true AS _offered"
    )
    combined = stored.withColumn("_offered", lit(False)).unionByName(incoming)
    changes = drop_consecutive_duplicates(
        combined, keys, columns, order=["_offered", "loaded_at"]
    )
    return changes.filter("_offered").drop("_offered")


def find_superseding_versions(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys whose current version is superseded by an incoming one, per :func:`latest_version`.

    Each row has ``old`` (null for a new key) and ``new`` structs. The first key must be an integer
    id. ``current`` is prefiltered by the incoming ids, so it is scanned but not shuffled in full.
    """
    return find_superseding_versions_by_shuffle(
        prefilter_by_ids(current, incoming, keys[0]), incoming, keys
    )


def find_superseding_versions_by_shuffle(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`find_superseding_versions`, but shuffle all of ``current``. Keys may repeat."""
    sort_columns = [
        "loaded_at",
        *(c for c in current.columns if c not in (*keys, "loaded_at")),
    ]
    version_sql = f"struct({', '.join(sort_columns)})"
    versions = current.selectExpr(
        *keys, f"{version_sql} AS version", "true AS is_current"
    ).unionByName(
        incoming.selectExpr(*keys, f"{version_sql} AS version", "false AS is_current")
    )
    paired = versions.groupBy(*keys).agg(
        expr("max(version) FILTER (WHERE is_current) AS old"),
        expr("max(version) AS new"),
    )
    return paired.filter("NOT old <=> new")
