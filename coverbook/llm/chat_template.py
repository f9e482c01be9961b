r"""Format and parse ChatML conversations, with ``<|im_start|>role\ntext<|im_end|>\n`` per turn.

Every special token begins with ``<|``. Message text is escaped by inserting a backslash between
these two characters, in addition to any already there. This prevents text from opening or closing a
turn, is reversible, and leaves all other text unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF32_BE
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    decode,
    encode,
    ifnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from coverbook.llm.reply_trees import best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one training example for each path selected by :func:`best_paths`.

    The result has ``tree_id``, ``branch``, ``branch_score``, the ``formatted`` text and
    ``loss_spans``: the ``start`` and exclusive ``end``, as zero-based code point offsets, of each
    message from ``trained_roles``. Null roles and texts are treated as empty strings. Each example
    is one row, so a path must fit in task memory, but a whole tree need not.
    """
    role, text = (ifnull(column, lit("")) for column in ("role", "text"))
    keys = ["tree_id", "branch"]
    turns = best_paths(messages, branches).select(
        *keys,
        "branch_score",
        "position",
        role.isin(*trained_roles).alias("trained"),
        concat(lit(TURN_START), url_encode(role), lit("\n")).alias("head"),
        escape(text).alias("body"),
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("head") + length("body") + len(TURN_END)).over(window) - len(
        TURN_END
    )
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    turn = struct(
        "position",
        concat("head", "body", lit(TURN_END)).alias("piece"),
        when(col("trained"), span).alias("span"),
    )
    paths = turns.select(*keys, "branch_score", turn.alias("turn")).groupBy(
        *keys, "branch_score"
    )
    return paths.agg(sort_array(collect_list("turn")).alias("turns")).select(
        *keys,
        "branch_score",
        array_join("turns.piece", "").alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"

    def parse_turn(content: Column) -> Column:
        parts = split(content, "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``.

    Spans are sliced from UTF-32, where code point n is at byte offset 4n. In UTF-8, each span would
    require a scan from the start of the conversation, which is quadratic in the number of turns.
    """

    def concat_spans(utf32: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, end = ((4 * span[bound]).cast("int") for bound in ("start", "end"))
            # The decoder strips a leading BOM, so prepend one to preserve any in the text itself.
            span_bytes = concat(
                lit(BOM_UTF32_BE), substring(utf32, start + 1, end - start)
            )
            return unescape(decode(span_bytes, "UTF-32"))

        return array_join(transform(loss_spans, extract_span), "")

    # Wrap the conversation in a single-element array so it is encoded once, not once per span.
    return transform(array(encode(formatted, "UTF-32")), concat_spans)[0]
