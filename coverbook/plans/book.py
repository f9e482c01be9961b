"""The book of business: current, valid customers, policies, claims, payments and endorsements."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from datetime import datetime
from functools import cache
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverbook.feeds import FACT_FEEDS, Feed
from coverbook.functions.periods import timestamp_ntz_literal
from coverbook.operators.joins import WORD_BYTES, SkewAwareJoin, get_broadcast_threshold
from coverbook.operators.relational import union_all
from coverbook.operators.versions import latest_version
from coverbook.plans.ledger import as_ledger
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import CURRENT, HISTORY


class Book:
    """The book of business, backed by the five current tables.

    Args:
        read_table: Returns a feed's table. Called lazily, at most once per feed.
    """

    TABLES = CURRENT

    def __init__(self, read_table: Callable[[Feed], DataFrame]):
        self.table = self._whole_table = cache(read_table)
        self._sizes = cache(self._measure)
        self._salted: dict[tuple[Feed, ...], SkewAwareJoin] = {}

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Self:
        """Create a book that reads each warehouse table as of its first access."""
        return cls(lambda feed: warehouse.read(cls.TABLES[feed]))

    def link(
        self, *feeds: Feed, carrying: Sequence[str] | None = None
    ) -> SkewAwareJoin:
        """Return a skew-aware join from the feeds to their shared parent.

        The parent is broadcast only if its decoded size fits the broadcast threshold. The size
        includes the ``carrying`` columns, which default to all of the parent's attributes.
        """
        parent = feeds[0].parent
        threshold = get_broadcast_threshold(self._whole_table(parent).sparkSession)
        columns = parent.attributes if carrying is None else carrying
        if (
            threshold >= 0
            and self._most_bytes(parent, [parent.key, *columns]) <= threshold
        ):
            return SkewAwareJoin(parent.key, hot_keys=None)
        if feeds not in self._salted:
            join_keys = union_all(
                self._whole_table(feed).select(parent.key) for feed in feeds
            )
            self._salted[feeds] = SkewAwareJoin.salted(join_keys, parent.key)
        return self._salted[feeds]

    def _most_bytes(self, feed: Feed, columns: Sequence[str]) -> int:
        """Return an upper bound on decoded size, assuming maximum-length inherited strings."""
        size_stats = self._sizes(feed)
        total_bytes = size_stats["rows"] * WORD_BYTES * (len(columns) + 1)
        for column in columns:
            if column in feed.types:
                total_bytes += size_stats.get(f"sum_{column}") or 0
            elif feed.parent:
                total_bytes += size_stats["rows"] * (
                    self._sizes(feed.parent).get(f"max_{column}") or 0
                )
        return total_bytes

    def _measure(self, feed: Feed) -> dict[str, int | None]:
        string_columns = [
            column for column, sql_type in feed.types.items() if sql_type == "string"
        ]
        size_exprs = (
            f"{agg}(octet_length({c})) AS {agg}_{c}"
            for c in string_columns
            for agg in ("sum", "max")
        )
        return (
            self._whole_table(feed)
            .selectExpr("count(*) AS rows", *size_exprs)
            .first()
            .asDict()
        )

    def ids(self, feed: Feed) -> DataFrame:
        """Return the feed's ids for existence checks. The result may contain duplicates."""
        return self.table(feed).select(feed.key)

    def rows(self, feed: Feed, inherited: Sequence[str] = ()) -> DataFrame:
        """Return one row per id, joined to ``inherited`` columns from its parent or grandparent."""
        return self._inherit(self.table(feed), [feed], inherited)

    def select(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` from :meth:`rows`, joining in any that are inherited."""
        return self.rows(feed, [c for c in columns if c not in feed.types]).select(
            *columns
        )

    def ledger(
        self, feeds: Sequence[Feed] = FACT_FEEDS, inherited: Sequence[str] = ()
    ) -> DataFrame:
        """Return the facts in the ledger schema, with ``inherited`` policy or customer columns."""
        return self._inherit(self.stored_facts(feeds), feeds, inherited)

    def stored_facts(self, feeds: Sequence[Feed] = FACT_FEEDS) -> DataFrame:
        """Union all rows of the fact tables in the ledger schema."""
        return union_all(as_ledger(feed, self.table(feed)) for feed in feeds)

    def _inherit(
        self, df: DataFrame, feeds: Sequence[Feed], columns: Sequence[str]
    ) -> DataFrame:
        if not columns:
            return df
        parent = feeds[0].parent
        parent_df = self.select(parent, [parent.key, *columns])
        return self.link(*feeds, carrying=columns).join(df, parent_df)


class HistoryBook(Book):
    """The book of business, derived from the five history tables.

    A version is valid if its parent is in the book and, for claims and payments, its amount is
    positive. Each id resolves to its latest valid version, so an invalid update leaves the previous
    valid version in place, and an orphan is included as soon as its parent exists.
    """

    TABLES = HISTORY

    def derived(self, transform: Callable[[Feed, DataFrame], DataFrame]) -> HistoryBook:
        """Return a copy with ``transform`` applied to each history, sharing cached join stats."""
        book = copy(self)
        book.table = cache(lambda feed: transform(feed, self.table(feed)))
        return book

    def known_before(self, cutoff: datetime) -> HistoryBook:
        """Return a point-in-time book of versions loaded before ``cutoff``, including parents."""
        before_cutoff = col("loaded_at") < timestamp_ntz_literal(cutoff)
        return self.derived(lambda _, history: history.filter(before_cutoff))

    def ids(self, feed: Feed) -> DataFrame:
        if not feed.parent:
            return super().ids(feed)
        versions = filter_positive_amounts(self.table(feed), feed).select(
            feed.key, feed.parent.key
        )
        parent_join = self.link(feed, carrying=())
        return parent_join.keep_with_parent(versions, self.ids(feed.parent)).select(
            feed.key
        )

    def orphans(self, feed: Feed, columns: Sequence[str] = ()) -> DataFrame:
        """Return the id, parent id and ``columns`` of versions whose parent is not in the book."""
        versions = self.table(feed).select(feed.key, feed.parent.key, *columns)
        return self.link(feed, carrying=()).find_orphans(
            versions, self.ids(feed.parent)
        )

    def valid_versions(self, feed: Feed, inherited: Sequence[str] = ()) -> DataFrame:
        """Return all of a feed's versions that pass the parent and amount checks."""
        return self._valid_versions([feed], inherited)[feed]

    def rows(self, feed: Feed, inherited: Sequence[str] = ()) -> DataFrame:
        pre_dedup_columns, post_dedup_columns = self._when_to_inherit([feed], inherited)
        latest = latest_version(
            self.valid_versions(feed, pre_dedup_columns), [feed.key]
        )
        return self._inherit(latest, [feed], post_dedup_columns)

    def ledger(
        self, feeds: Sequence[Feed] = FACT_FEEDS, inherited: Sequence[str] = ()
    ) -> DataFrame:
        pre_dedup_columns, post_dedup_columns = self._when_to_inherit(feeds, inherited)
        latest = union_all(
            as_ledger(feed, latest_version(versions, [feed.key]), pre_dedup_columns)
            for feed, versions in self._valid_versions(feeds, pre_dedup_columns).items()
        )
        return self._inherit(latest, feeds, post_dedup_columns)

    def _when_to_inherit(
        self, feeds: Sequence[Feed], columns: Sequence[str]
    ) -> tuple[Sequence[str], Sequence[str]]:
        """Return the parent columns to join before and after deduplication, respectively.

        If validation needs a shuffle join, adding the columns in that join avoids a second shuffle.
        If the parent is broadcast, joining afterwards keeps the shuffled rows narrow.
        """
        needs_shuffle = columns and not self.link(*feeds, carrying=columns).broadcasts
        return (columns, ()) if needs_shuffle else ((), columns)

    def _valid_versions(
        self, feeds: Sequence[Feed], inherited: Sequence[str]
    ) -> dict[Feed, DataFrame]:
        """Return the valid versions of each feed, reusing one shuffle of their shared parent."""
        versions = {
            f: filter_positive_amounts(self.table(f), f).select(*CURRENT[f].columns)
            for f in feeds
        }
        if not (parent := feeds[0].parent):
            return versions
        parent_join = self.link(*feeds, carrying=inherited)
        if inherited:
            join_fn, parent_df = parent_join.join, self.select(
                parent, [parent.key, *inherited]
            )
        else:
            join_fn, parent_df = parent_join.keep_with_parent, self.ids(parent)
        return {feed: join_fn(df, parent_df) for feed, df in versions.items()}


def filter_positive_amounts(versions: DataFrame, feed: Feed) -> DataFrame:
    """Drop versions with a null, zero or negative amount if the feed requires positive amounts."""
    return versions.filter(f"{feed.amount} > 0") if feed.positive_only else versions
