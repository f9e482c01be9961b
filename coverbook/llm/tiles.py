"""Find connected components of similar nodes in groups of any size, without materializing pairs.

Each group is split into chunks of bounded size, and a *tile* is one chunk or a pair of chunks. A
task compares a tile's members in memory and emits only a spanning forest. The first pass processes
single chunks, which merges a large set of near-duplicates into one component in linear time. In
groups that still have multiple components, a second pass pairs each chunk outside the largest
component with every other chunk. Every pair of nodes is thus either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from coverbook.llm.frames import left_join_lookup
from coverbook.llm.odd_sketches import LinkPredicate
from coverbook.operators.components import build_star_edges
from coverbook.sources.scratch import stage

PIECE_ROWS = 512
CHUNK_BYTES = 1 << 20
# Target number of edges per task, and the maximum Arrow batches a task holds in memory at once.
EDGES_PER_TASK = 1_000_000
BATCHES_PER_MERGE = 200

# Builds the link predicate for one tile from its members' payloads.
LinkPredicateFactory = Callable[[Sequence[bytes]], LinkPredicate]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: LinkPredicateFactory,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the connected components of linked pairs within groups, as materialized star edges.

    Args:
        members: One row per ``group`` and ``node``, with the payload size in ``bytes``.
        payloads: The binary ``payload`` of each ``node``.
        make_predicate: Builds the predicate that tests whether nodes are linked.
        known: Additional edges (``low``, ``high``) to include without comparison.
    """
    # Fraction of a chunk that a member occupies, capped so that any two members fit in one chunk.
    load = expr(f"least(greatest(bytes / {CHUNK_BYTES}, 1 / {PIECE_ROWS}), 0.5D)")
    members = members.select("group", "node", load.alias("load"))
    sizes = members.groupBy(col("group").alias("key"))
    sizes = sizes.agg(count("*").alias("n"), ceil(F.sum("load")).alias("pieces"))
    candidates = left_join_lookup(
        members, col("group"), stage(sizes.filter("n > 1").drop("n")), col("node")
    )
    candidates = stage(candidates.filter("pieces IS NOT NULL"))

    # Hash-partition large groups with two salts, so each set of chunks connects the other.
    salted = candidates.withColumn(
        "deal", explode(expr("if(pieces > 1, array(1, 2), array(1))"))
    )
    chunk_id = pmod(xxhash64("group", "deal", "node"), "pieces")
    tiles = salted.select("node", xxhash64("group", "deal", chunk_id).alias("tile"))
    star_edges = _compute_star_edges(
        _link_tiles(tiles, payloads, make_predicate), known
    )

    large_groups = candidates.filter("pieces > 1")
    if large_groups.isEmpty():
        return star_edges
    large_groups = left_join_lookup(
        large_groups,
        col("node"),
        star_edges.selectExpr("high AS key", "low"),
        col("group"),
    )
    large_groups = large_groups.withColumn("component", ifnull("low", "node"))
    plans = _plan_multi_component_groups(large_groups)
    if plans.isEmpty():
        return star_edges
    return _compute_star_edges(
        _link_tiles(
            _tiles_across_components(large_groups, plans), payloads, make_predicate
        ),
        star_edges,
    )


def _plan_multi_component_groups(members: DataFrame) -> DataFrame:
    """Find each multi-component group's largest component and count chunks in and outside it."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    plans = component_loads.groupBy(col("group").alias("key")).agg(
        expr("max(struct(load, component)).component AS core"),
        expr("ceil(max(load)) AS core_pieces"),
        expr("ceil(sum(load) - max(load)) AS rest_pieces"),
    )
    return stage(plans.filter("rest_pieces > 0"))


def _tiles_across_components(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each planned group, except within its largest component."""
    planned = left_join_lookup(members, col("group"), plans, col("node")).filter(
        "rest_pieces > 0"
    )
    in_core = expr("component = core")
    member_hash = xxhash64("group", "node")
    core_chunk_id = col("rest_pieces") + pmod(member_hash, "core_pieces")
    chunk_id = when(in_core, core_chunk_id).otherwise(pmod(member_hash, "rest_pieces"))
    num_pairs = col("rest_pieces") + when(in_core, 0).otherwise(col("core_pieces"))
    other_chunk_id = explode(sequence(lit(0), num_pairs - 1))
    paired = planned.select(
        "group", "node", chunk_id.alias("own"), other_chunk_id.alias("other")
    )
    tile_id = xxhash64("group", least("own", "other"), greatest("own", "other"))
    return paired.select("node", tile_id.alias("tile"))


def _spanning_forest(
    nodes: Sequence[int], is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Yield edges from each component's first node to the rest. Visited nodes aren't retested."""
    unvisited = np.arange(len(nodes))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            matches = is_linked(stack.pop(), unvisited)
            neighbours, unvisited = unvisited[matches].tolist(), unvisited[~matches]
            stack += neighbours
            yield from ((nodes[root], nodes[neighbour]) for neighbour in neighbours)


def _link_tiles(
    tiles: DataFrame, payloads: DataFrame, make_predicate: LinkPredicateFactory
) -> DataFrame:
    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, members in groupby(rows, itemgetter(0)):
            _, nodes, tile_payloads = zip(*members)
            yield from _spanning_forest(nodes, make_predicate(tile_payloads))

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 100_000):
            endpoints = [
                pa.array(column, pa.int64()) for column in zip(*sorted(set(edges)))
            ]
            yield pa.record_batch(endpoints, names=["low", "high"])

    with_payloads = tiles.join(payloads, "node").select("tile", "node", "payload")
    sorted_tiles = with_payloads.repartition("tile").sortWithinPartitions(
        "tile", "node"
    )
    return stage(sorted_tiles.mapInArrow(link_partition, "low long, high long"))


def _compute_star_edges(edges: DataFrame, known: DataFrame | None) -> DataFrame:
    """Compute connected components of staged edges, merging per partition first to save passes."""

    def merge_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_MERGE):
            endpoints = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(batch_group)]
            )
            nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                low_roots, high_roots = np.sort([roots[src], roots[dst]], axis=0)
                np.minimum.at(roots, high_roots, low_roots)
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            yield pa.record_batch([nodes[roots], nodes], names=["low", "high"])

    edges = edges if known is None else edges.unionByName(known)
    coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    return build_star_edges(
        coalesced.mapInArrow(merge_local_components, "low long, high long"),
        "low",
        "high",
    )
