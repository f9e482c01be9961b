"""Select the best root-to-leaf paths of reply trees using pointer-jumping self-joins.

A tree of depth d takes log2(d) passes over ids and scores. Paths are never materialized as lists,
so each pass scales with the number of messages, regardless of fan-out or depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    nanvl,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from coverbook.operators.joins import SkewAwareJoin
from coverbook.operators.ranking import top_per_group
from coverbook.operators.relational import union_all
from coverbook.sources.scratch import stage


def _node_key(id_column: str) -> Column:
    return struct("tree_id", col(id_column).alias("id"))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    parent = when(isnotnull("parent_id"), _node_key("parent_id")).alias("above")
    nodes = messages.filter("message_id IS NOT NULL")
    nodes = nodes.select(
        _node_key("message_id").alias("node"), parent, score, "role", "text"
    )
    sort_order = [
        desc_nulls_last(column) for column in ("score", "above", "role", "text")
    ]
    return stage(top_per_group(nodes, ["node"], sort_order, 1).drop("place"))


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each path that has not reached a root with the path that starts at its endpoint.

    A completed path is retained only while another path points to it, so the extra passes needed
    by a few deep trees don't reprocess the other trees.
    """
    active_paths = paths.filter("above IS NOT NULL")
    referenced_paths = paths.join(
        active_paths.selectExpr("above AS node").distinct(), "node", "left_semi"
    )
    ancestor_paths = referenced_paths.toDF(
        "above", "further_above", "further_turns", "further_score"
    )
    extended_paths = SkewAwareJoin.measure(active_paths, paths, "above").join(
        active_paths, ancestor_paths
    )
    extended_paths = extended_paths.selectExpr(
        "node", "further_above", "turns + further_turns", "score + further_score"
    )
    return stage(referenced_paths.filter("above IS NULL").union(extended_paths))


def _traverse_to_roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the length and total score of each root-to-leaf path, and the jump tables.

    Jump table j maps each message to its ancestor 2^j levels up. The join drops paths that point
    to a missing message. When a pass resolves no path, only cyclic paths remain.
    """
    passes = [
        nodes.select("node", "above", lit(1).cast("long").alias("turns"), "score")
    ]
    jump_tables, prev_active_count = [], None
    while (active_count := passes[-1].filter("above IS NOT NULL").count()) not in (
        0,
        prev_active_count,
    ):
        jump_tables.append(
            passes[-1].filter("above IS NOT NULL").select("node", "above")
        )
        passes.append(_pointer_jump(passes[-1]))
        prev_active_count = active_count
    parents = nodes.selectExpr("above AS node").distinct()
    return (
        union_all(passes).filter("above IS NULL").join(parents, "node", "left_anti"),
        jump_tables,
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of each tree's top ``branches`` root-to-leaf paths.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (null for a root), ``role``,
    ``text`` and ``score``; other columns are ignored. Paths are ranked by mean score, then length,
    then lowest leaf id. The result has ``tree_id``, ``branch`` (1-based), ``branch_score``,
    ``position`` (0-based), ``role`` and ``text``.

    Null is a valid tree id. Null and NaN scores are treated as 0. Messages are deduplicated by id
    within each tree, keeping the greatest (score, parent, role, text). Messages with a null id, or
    that can't reach a root because of a missing parent or a cycle, are excluded.
    """
    nodes = _deduplicate_messages(messages)
    leaves, jump_tables = _traverse_to_roots(nodes)
    leaves = leaves.selectExpr(
        "node", "node.tree_id", "turns", "score / turns AS branch_score"
    )
    sort_order = [desc("branch_score"), desc("turns"), asc("node")]
    top_leaves = top_per_group(leaves, ["tree_id"], sort_order, branches)
    top_leaves = stage(
        top_leaves.selectExpr(
            "node", "place branch", "branch_score", "turns - 1 position"
        )
    )

    # Apply the longest jumps first, adding each leaf once the jump fits within its path. Each jump
    # doubles the path's known turns. A message is on at most `branches` paths, so no key is hot.
    path_nodes = top_leaves.limit(0)
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = path_nodes.unionByName(
            top_leaves.filter(shiftright("position", power) == 1)
        )
        stack_expr = f"stack(2, node, position, above, position - {1 << power}L) AS (node, position)"
        path_nodes = path_nodes.join(jump_table, "node", "left").selectExpr(
            "branch", "branch_score", stack_expr
        )
        path_nodes = path_nodes.filter("node IS NOT NULL")
    path_nodes = path_nodes.unionByName(top_leaves.filter("position = 0"))
    turns = path_nodes.join(nodes, "node")
    return turns.select(
        "node.tree_id", "branch", "branch_score", "position", "role", "text"
    )


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert flat logs (``conv_id``, ``turn``, ``role``, ``text``) to :func:`best_paths` input.

    Each row, including duplicates, becomes a reply to the previous row. Null turns sort last, and
    ties are broken by role and text.
    """
    sort_order = [asc_nulls_last(column) for column in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_order))
    messages = conversations.select(
        "conv_id", "role", "text", row_number.alias("message_id")
    )
    return messages.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )
