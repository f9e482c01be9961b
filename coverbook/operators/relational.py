"""Filter, union and aggregation helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverbook.functions import ColumnOrName
from coverbook.functions.money import money_sum


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_date_range(
    df: DataFrame, column: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to an inclusive date range. Null dates are kept only if neither bound is set."""
    if start is not None:
        df = df.filter(col(column) >= start)
    if end is not None:
        df = df.filter(col(column) <= end)
    return df


def roll_up(
    df: DataFrame, group_keys: Sequence[ColumnOrName], measures: Iterable[str]
) -> DataFrame:
    """Sum money columns to a coarser grain, keeping their names and skipping zero values."""
    return df.groupBy(*group_keys).agg(
        *(money_sum(name, where=f"{name} != 0") for name in measures)
    )
