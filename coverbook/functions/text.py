"""Normalization, labelling and strict casting of string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, trim, upper, when

from coverbook.functions import ColumnOrName, as_column

# Field values that represent null in source files.
NULL_TOKENS = ("", "NULL")

# The required format for each type. Spark's casts are more lenient: they would accept ' 7 ' as an
# id, '1e3' as an amount and '2025-01-02 tbc' as a date.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def get_type_pattern(sql_type: str) -> str | None:
    """Return the regex that values of a type must fully match, or ``None`` for free text."""
    return TYPE_PATTERNS.get(sql_type.partition("(")[0])


def nullify_tokens(text: ColumnOrName, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def strict_cast(
    text: ColumnOrName, sql_type: str, max_length: int | None = None
) -> Column:
    """Cast a string to ``sql_type``, returning null for null tokens and invalid values.

    A value is invalid if it is malformed, out of range or too long. Decimals are rounded HALF_UP to
    the type's scale.
    """
    text = as_column(text)
    if pattern := get_type_pattern(sql_type):
        return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(sql_type))
    text = nullify_tokens(text)
    return text if max_length is None else when(length(text) <= max_length, text)


def normalize_status(status: ColumnOrName) -> Column:
    """Uppercase a status and trim leading and trailing spaces. Other whitespace is preserved."""
    return upper(trim(status))


def concat_label(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the label ``left - right``, or null if either part is null."""
    return concat(left, lit(" - "), right)
