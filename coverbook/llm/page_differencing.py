"""Extract the main text of web pages by removing lines shared with the page at the nearest URL.

Pages with similar URLs share a template. Each page is paired with its neighbour in URL order on the
same host, their lines are aligned by longest common subsequence (LCS), and the aligned lines are
removed. Diffing alone would keep adverts that vary between pages and remove paragraphs shared by
two articles, so explicit markup takes precedence (see ``html_lines``).

Near duplicates of an article share more than their template, so a consecutive run of them is
compared with the nearest pages outside the run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lead,
    length,
    lower,
    regexp_extract,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coverbook.llm.batches import decode_texts, map_texts
from coverbook.llm.frames import left_join_lookup
from coverbook.llm.html_lines import page_lines
from coverbook.sources.scratch import stage

# If less than this fraction of a page is missing from its neighbour, it is likely the same article.
MIN_UNIQUE_SHARE = 0.1
# Alignments with more cells than this are split in half first to bound memory usage.
MAX_ALIGNMENT_CELLS = 1 << 26
# Captures the host and the path (including the query) of a URL with or without a scheme.
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def _lcs_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Yield a bit vector over ``left`` for each prefix of ``right``, with 0 where the LCS grows.

    This is the bit-parallel recurrence of Crochemore et al. (2001).
    """
    positions: dict[int, list[int]] = {}
    for position, line in enumerate(left):
        positions.setdefault(line, []).append(position)
    masks = {
        line: sum(1 << p for p in idxs)
        for line, idxs in positions.items()
        if len(idxs) > 64
    }
    row = full_mask = (1 << len(left)) - 1
    yield row
    for line in right:
        matched = row & (
            masks.get(line) or sum(1 << p for p in positions.get(line, ()))
        )
        row = ((row + matched) | (row - matched)) & full_mask
        yield row


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the length of the LCS of ``right`` with each prefix of ``left``."""
    for row in _lcs_rows(left, right):
        pass
    lengths = [0]
    for bit in reversed(f"{row:0{len(left)}b}"):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    if len(left) * len(right) > MAX_ALIGNMENT_CELLS and len(right) > 1:
        # Hirschberg's split: find where the best alignment crosses the middle of `right`.
        head = right[: len(right) // 2]
        tail = right[len(right) // 2 :]
        forward = _lcs_prefix_lengths(left, head)
        backward = _lcs_prefix_lengths(left[::-1], tail[::-1])
        split = max(
            range(len(left) + 1), key=lambda idx: forward[idx] + backward[-1 - idx]
        )
        return find_lcs_indices(left[:split], head) + [
            split + p for p in find_lcs_indices(left[split:], tail)
        ]

    rows, indices = list(_lcs_rows(left, right)), []
    i, j = len(left), len(right)
    while i and j:
        if left[i - 1] == right[j - 1]:
            indices.append(i - 1)
            i, j = i - 1, j - 1
        elif rows[j] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
    return indices[::-1]


class _Overlap(NamedTuple):
    """The result of comparing a page with a reference page.

    Attributes:
        nearness: Length of the common prefix of their URL paths.
        lost: Indices of template lines: shared lines that the markup doesn't identify as content.
        repeats: Whether the page is almost entirely contained in the reference page.
        repeated: Whether the reference page is almost entirely contained in the page.
    """

    nearness: int
    lost: list[int]
    repeats: bool
    repeated: bool


def _compute_overlap(page: dict, reference: dict) -> _Overlap:
    shared_indices = find_lcs_indices(page["hashes"], reference["hashes"])
    shared_chars = sum(page["chars"][idx] for idx in shared_indices)
    page_chars = sum(page["chars"])
    reference_chars = sum(reference["chars"])
    return _Overlap(
        nearness=len(commonprefix([page["path"], reference["path"]])),
        lost=[idx for idx in shared_indices if not page["vouched"][idx]],
        repeats=page_chars - shared_chars < MIN_UNIQUE_SHARE * page_chars,
        repeated=reference_chars - shared_chars < MIN_UNIQUE_SHARE * reference_chars,
    )


def _nearest_template_lines(overlaps: Sequence[_Overlap]) -> list[int]:
    return max(overlaps, key=lambda overlap: overlap.nearness).lost if overlaps else []


def find_template_lines(page: dict, references: Sequence[dict]) -> list[int]:
    """Return the indices of template lines, using the nearest non-duplicate reference page.

    Reference pages come from outside the page's run of near duplicates. If they contain nearly all
    of the page plus articles of their own, it is treated as a short page in a large template, and
    the reference that removes the least text is used.
    """
    overlaps = [_compute_overlap(page, reference) for reference in references]
    if non_duplicates := [overlap for overlap in overlaps if not overlap.repeats]:
        return _nearest_template_lines(non_duplicates)
    candidates = [overlap.lost for overlap in overlaps if not overlap.repeated]
    return min(
        candidates, key=lambda idxs: sum(page["chars"][idx] for idx in idxs), default=[]
    )


def _compare_with_neighbours(page: dict, neighbours: Sequence[dict | None]) -> tuple:
    """Return the template line indices and the containment flags for each neighbour.

    The indices are None if a near-duplicate neighbour prevents identifying the template.
    """
    sides = [
        neighbour and _compute_overlap(page, neighbour) for neighbour in neighbours
    ]
    overlaps = [side for side in sides if side]
    is_unresolved = any(overlap.repeats for overlap in overlaps) and not all(
        page["vouched"]
    )
    template_lines = None if is_unresolved else _nearest_template_lines(overlaps)
    return template_lines, [side and (side.repeats, side.repeated) for side in sides]


def _build_page_fingerprints(parsed: DataFrame) -> DataFrame:
    """Compute line hashes and lengths per page, deduplicating pages to their lowest path."""
    fingerprint = struct(
        "path",
        transform("lines.text", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines.text", lambda line: length(line)).alias("chars"),
        col("lines.vouched").alias("vouched"),
    )
    fingerprints = parsed.where("size(lines) > 0").select(
        "host", "key", fingerprint.alias("page")
    )
    return stage(fingerprints.groupBy("host", "key").agg(F.min("page").alias("page")))


def _with_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Add the previous and next page on the same host (or null) and their sort keys (``places``).

    Pages are range-partitioned by host and path, so a large host spans many tasks. Each partition
    gets a copy of the previous partition's last page and the next partition's first page.
    """
    sort_cols = ["host", "page.path", "key"]
    # Partition boundaries are sampled, so the result must be materialized before it is reused.
    partitioned = stage(
        fingerprints.repartitionByRange(*sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    entry = struct(*sort_cols, "page")
    bounds = partitioned.groupBy("range").agg(
        F.min(entry).alias("first"), F.max(entry).alias("last")
    )
    boundary_rows = bounds.selectExpr(
        "lag(range) OVER (ORDER BY range) AS earlier",
        "lead(range) OVER (ORDER BY range) AS later",
        "first",
        "last",
    ).selectExpr("stack(2, earlier, first, later, last) AS (range, entry)")
    replicas = boundary_rows.where("range IS NOT NULL").selectExpr(
        "entry.*", "range", "true AS borrowed"
    )

    window = Window.partitionBy("range", "host").orderBy(*sort_cols[1:])

    def lag_and_lead(value: Column) -> Column:
        return array(lag(value).over(window), lead(value).over(window))

    neighbour_cols = {
        "neighbours": lag_and_lead(col("page")),
        "places": lag_and_lead(struct(*sort_cols[1:])),
    }
    pages = partitioned.unionByName(replicas.drop("path"), allowMissingColumns=True)
    return pages.withColumns(neighbour_cols).where("borrowed IS NULL")


def _compare_adjacent_pages(paired: DataFrame) -> DataFrame:
    """Return each page's sort keys, template lines (``lost``) and containment flags (``sides``)."""
    return_type = DataType.fromDDL(
        "lost array<int>, sides array<struct<repeats: boolean, repeated: boolean>>"
    )
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def compare_pages(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
        results = [
            _compare_with_neighbours(page.as_py(), adjacent.as_py())
            for page, adjacent in zip(pages, neighbours)
        ]
        return pa.array(results, arrow_type)

    result = compare_pages.asNondeterministic()("page", "neighbours").alias("result")
    results = paired.select("host", "range", "page.path", "key", "places", result)
    return stage(results.select("*", "result.*").drop("result"))


def _with_reference_page(comparisons: DataFrame, name: str, side: int) -> DataFrame:
    """Add the key of the neighbour on one side or, for a near duplicate, of the page past the run.

    That key is propagated by window functions within each range partition, and across partitions
    using one row per partition. A run of any length therefore needs neither a single task to hold
    it nor page-by-page iteration.
    """
    sort_order, nearest_agg = ((asc, F.max), (desc, F.min))[side]
    overlap = col("sides")[side]
    neighbour = col("places")[side]
    boundary = when(~overlap["repeats"] & ~overlap["repeated"], neighbour)

    range_window = Window.partitionBy("host").orderBy(sort_order("range"))
    propagated = nearest_agg("border").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = comparisons.groupBy("host", "range").agg(
        nearest_agg(boundary).alias("border")
    )
    boundaries = boundaries.select("host", "range", propagated.alias(name))

    page_window = Window.partitionBy("host", "range").orderBy(
        sort_order("path"), sort_order("key")
    )
    outside_run = coalesce(nearest_agg(boundary).over(page_window), name)
    reference = when(overlap["repeats"], outside_run).otherwise(neighbour)
    return comparisons.join(boundaries, ["host", "range"]).withColumn(
        name, reference["key"]
    )


def _diff_outside_duplicate_runs(
    comparisons: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Find template lines for pages next to a near duplicate, if a page exists outside the run."""
    with_refs = _with_reference_page(
        _with_reference_page(comparisons, "earlier", 0), "later", 1
    )
    explode_sides = "posexplode(array(earlier, later)) AS (side, partner)"
    pairs = with_refs.where("lost IS NULL").selectExpr("key AS own", explode_sides)
    pairs = stage(pairs.where("partner IS NOT NULL"))

    fingerprints = fingerprints.select("key", "page")
    lookup = fingerprints.join(
        pairs.selectExpr("partner AS key").distinct(), "key", "left_semi"
    )
    pairs = left_join_lookup(pairs, col("partner"), stage(lookup), col("own"))
    sorted_pages = sort_array(collect_list(struct("side", "page")))["page"]
    references = pairs.groupBy(col("own").alias("key")).agg(
        sorted_pages.alias("partners")
    )
    return fingerprints.join(references, "key").select(
        "key", _template_lines_column().alias("lost")
    )


def _template_lines_column() -> Column:
    @arrow_udf("array<int>")
    def diff_pages(pages: pa.Array, references: pa.Array) -> pa.Array:
        indices = [
            find_template_lines(page.as_py(), refs.as_py())
            for page, refs in zip(pages, references)
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    return diff_pages.asNondeterministic()("page", "partners")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the id, URL and main ``text`` for each row of (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace is collapsed, and the remaining lines are joined
    with a single space. Each page is parsed once; only line hashes are sorted and aligned.

    Null or empty HTML yields an empty text. Extraction relies on markup alone if a page has no
    host, is the only page on its host, or shares it only with its own exact or near duplicates.
    Ties between equally near reference pages go to the earlier one. Duplicate rows and null ids are
    processed like any other row; other columns are ignored.
    """
    return_type = "array<struct<text: string, vouched: boolean>>"
    lines = map_texts(
        "html", lambda batch: list(map(page_lines, decode_texts(batch))), return_type
    )
    parsed = pages.select(
        "page_id",
        "url",
        lower(regexp_extract("url", URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", URL_PATTERN, 2).alias("path"),
        lines.alias("lines"),
    )
    parsed = stage(parsed.withColumn("key", struct("host", xxhash64("lines"))), "zstd")

    fingerprints = _build_page_fingerprints(parsed.where("host != ''"))
    comparisons = _compare_adjacent_pages(_with_neighbours(fingerprints))
    template_lines = comparisons.select("key", "lost")
    if not comparisons.where("lost IS NULL").isEmpty():
        template_lines = template_lines.union(
            _diff_outside_duplicate_runs(comparisons, fingerprints)
        )
    template_lines = template_lines.where("size(lost) > 0")
    joined = left_join_lookup(
        parsed, col("key"), stage(template_lines), xxhash64("page_id", "url")
    )
    content_indices = (
        "array_except(transform(lines, (line, place) -> place), ifnull(lost, array()))"
    )
    text = expr(
        f"array_join(transform({content_indices}, place -> lines[place].text), ' ')"
    )
    return joined.select("page_id", "url", text.alias("text"))
