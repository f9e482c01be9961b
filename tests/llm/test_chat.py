"""Tests for reply trees and the chat template. All conversation turns are synthetic."""

from collections import defaultdict
from random import Random

from pyspark.sql.functions import col

from coverbook.llm.chat_template import (
    format_conversations,
    read_trained_text,
    read_turns,
)
from coverbook.llm.queries import chat_digests, read_table
from coverbook.llm.reply_trees import as_reply_chains, best_paths
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import assert_columns_match_sql, make_df, with_clashing_columns

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
LOGS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_paths_match_brute_force(shuffling_spark):
    rng, rows, paths = Random(0), [], {}
    for tree_id, lookback in enumerate([1, 2, 60]):
        for message_id in range(21):
            parent_id = (
                rng.randrange(max(message_id - lookback, 0), message_id)
                if message_id
                else None
            )
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    "user",
                    f"m{message_id}",
                    float(rng.randrange(3)),
                )
            )
            paths[tree_id, message_id] = [
                *paths.get((tree_id, parent_id), []),
                rows[-1],
            ]
    leaves = defaultdict(list)
    for key in paths.keys() - {(row[0], row[2]) for row in rows}:
        mean_score = sum(row[5] for row in paths[key]) / len(paths[key])
        leaves[key[0]].append((-mean_score, -len(paths[key]), key))
    expected = [
        (tree_id, branch, position, row[4])
        for tree_id in leaves
        for branch, (_, _, key) in enumerate(sorted(leaves[tree_id])[:3], 1)
        for position, row in enumerate(paths[key])
    ]
    result_df = best_paths(make_df(shuffling_spark, rows, MESSAGES_SCHEMA), branches=3)
    assert collect_sorted(
        result_df, "tree_id", "branch", "position", "text"
    ) == sort_rows(expected)


def test_formatting_handles_nulls_duplicates_orphans_and_cycles(spark):
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "worse copy", 1.0),
        (None, 2, 1, "assistant", "chosen", 2.0),
        (None, 3, 1, "assistant", "tied, with a higher id", 2.0),
        (None, 4, 1, "assistant", "not a number", float("nan")),
        (None, None, 1, "assistant", "no id", 9.0),
        (None, 5, 99, "assistant", "no parent", 9.0),
        (1, 1, 2, "user", "in a cycle", 0.0),
        (1, 2, 1, "user", "in a cycle", 0.0),
        (1, 3, 2, "user", "below a cycle", 0.0),
    ]
    (example,) = format_conversations(
        with_clashing_columns(make_df(spark, rows, MESSAGES_SCHEMA))
    ).collect()
    expected_turns = [
        "<|im_start|>\n<|im_end|>\n",
        "<|im_start|>assistant\nchosen<|im_end|>\n",
    ]
    assert example.formatted == "".join(expected_turns)
    assert [example.formatted[start:end] for start, end in example.loss_spans] == [
        "chosen"
    ]
    assert (example.tree_id, example.branch, example.branch_score) == (None, 1, 1.0)


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "%",
        "+",
        "$1",
        "😀",
        " ",
    ]
    fragments.append("\N{BYTE ORDER MARK}")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)]
    roles = ["assistant" if rng.random() < 0.6 else rng.choice(texts) for _ in texts]
    texts[5] = "long <|" * 100_000
    rows = [(i // 4, i, *turn) for i, turn in enumerate(zip(roles, texts))]
    examples_df = format_conversations(
        as_reply_chains(make_df(spark, rows, LOGS_SCHEMA))
    )
    text_col = col("formatted")
    parsed = examples_df.select(
        "tree_id",
        text_col,
        read_turns(text_col),
        read_trained_text(text_col, "loss_spans"),
    )
    parsed = parsed.collect()
    assert len(parsed) == 100
    for tree_id, formatted, turns, trained_text in parsed:
        expected_turns = [row[2:] for row in rows if row[0] == tree_id]
        assert [tuple(turn) for turn in turns] == expected_turns
        assert trained_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert formatted.count("<|") == 2 * len(expected_turns)


def test_reads_loss_mask_of_very_long_conversation(spark):
    num_turns = 100_000
    example_df = spark.range(num_turns, num_turns + 1).selectExpr(
        "repeat('é asks 😀 and is told|', int(id)) AS formatted",
        "transform(sequence(1, id), n -> struct(21 * n - 5 AS start, 21 * n AS end)) AS spans",
    )
    (trained_text,) = example_df.select(
        read_trained_text(col("formatted"), col("spans"))
    ).first()
    assert trained_text == "told|" * num_turns


def test_tied_null_and_duplicate_turns_match_reference_sql(spark, tmp_path):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 3, "assistant", "twice")] * 2
    logs_df = make_df(spark, rows, LOGS_SCHEMA)
    logs_df.write.parquet(str(tmp_path / "conversations.parquet"))
    assert_columns_match_sql(chat_digests(logs_df), tmp_path, "chat_digests")


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_df(spark, [], LOGS_SCHEMA)).collect() == []


def test_chat_digests_match_reference_sql(spark, small_data):
    digests_df = chat_digests(read_table(spark, small_data, "conversations"))
    assert_columns_match_sql(digests_df, small_data, "chat_digests")
