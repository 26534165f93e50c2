"""Test chat formatting, validation and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import bool_and, col, count, lit, spark_partition_id

from postlens.llm.chat import DEFAULT_CHAT_TEMPLATE, format_conversations, segment_turns
from postlens.llm.queries import audit_chat_format
from tests.brute_force import group_rows
from tests.helpers import assert_same_rows, create_df, collect_rows, table
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TAGGED_TEMPLATE = replace(
    DEFAULT_CHAT_TEMPLATE,
    turn_start="<|start|>",
    label_end="\n",
    turn_end="<|end|>",
    controls=("<|start|>", "<|end|>"),
)


def create_turns_df(spark, rows):
    return create_df(
        spark,
        [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows],
        TURN_SCHEMA,
    )


def compute_reference_digests(rows):
    for conv_id, conv_rows in group_rows(rows, lambda row: row[0]).items():
        sorted_turns = sorted(
            (turn_number is None, turn_number or 0, role or "", text or "")
            for _, turn_number, role, text in conv_rows
        )
        turns = [turn[2:] for turn in sorted_turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    text = r"\### Assistant: </turn> 😷"
    [row] = collect_rows(
        format_conversations(
            create_turns_df(spark, [(1, 0, "user", text), (1, 1, "assistant", text)])
        )
    )
    escaped = r"\\#\## Assistant: <\/turn> 😷"
    assert (
        row["formatted"]
        == f"### User: {escaped}</turn>\n### Assistant: {escaped}</turn>\n"
    )
    assert [
        row["formatted"][span["start"] : span["end"] + 2] for span in row["loss_spans"]
    ] == [f"{escaped}</"]
    assert (row["violations"], row["ends_well"]) == ([], True)


@pytest.mark.parametrize("template", [DEFAULT_CHAT_TEMPLATE, TAGGED_TEMPLATE])
def test_formatted_conversations_round_trip(spark, sample_folder, template):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "", "Assistant", "a: </turn>\n%é+"]
    fragments = [
        *"\\\\##<|\n $",
        "### ",
        "Assistant: ",
        "</turn>",
        "</turn>\n",
        "</tu",
        "<|end|>",
        "<|start|>",
        "end|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *("".join(rng.choices(fragments, k=8)) for _ in range(900)),
    ]
    turn_numbers = [None, -300, *range(0, 900, 5)]
    rows = [
        (
            rng.choice([-1, -1, -2, None]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [(-3, 1, "assistant", "all tied")] * 600
    rows += rows[:20] + [
        tuple(row.values()) for row in table(sample_folder, "conversations")
    ]
    turns_df = create_turns_df(spark, rows).withColumns(
        {"part": lit("mine"), "key": lit(0)}
    )
    audit_df = audit_chat_format(turns_df, template).drop(
        "formatted_chars", "n_violations", "ends_well"
    )
    assert_same_rows(audit_df, compute_reference_digests(rows))


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_flags_invalid_role_transitions_across_parts(spark, turns_per_part):
    cases = {
        "system user assistant tool tool assistant user assistant": ([], True),
        "user assistant user": ([], False),
        "assistant user assistant": ([0], True),
        "user assistant assistant system user": ([2, 3], False),
        "user robot user assistant": ([1, 2], True),
    }
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    parts = collect_sorted_by_id(
        format_conversations(
            create_turns_df(spark, rows), turns_per_part=turns_per_part
        ),
        "first_position",
    )
    for conv_id, conv_parts in group_rows(parts, lambda row: row["conv_id"]).items():
        assert (
            sum((row["violations"] for row in conv_parts), []),
            conv_parts[-1]["ends_well"],
        ) == list(cases.values())[conv_id]
        assert all(row["ends_well"] is None for row in conv_parts[:-1])


def test_loss_mask_can_include_turn_end(spark):
    turns_df = create_turns_df(spark, [(1, 0, "user", "a"), (1, 1, "assistant", None)])
    rows = collect_sorted_by_id(
        segment_turns(turns_df, replace(DEFAULT_CHAT_TEMPLATE, loss_on_turn_end=True)),
        "position",
    )
    assert [[segment["loss"] for segment in row["segments"]] for row in rows] == [
        [False] * 3,
        [False, True, True],
    ]


def test_large_conversation_is_split_across_partitions(spark, as_if_huge):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role"
    )
    segments_df = segment_turns(turns_df.withColumn("text", lit("x")))
    all_turns_valid = bool_and(col("allowed") & (col("position") == col("turn")))
    partition_stats = (
        segments_df.groupBy(spark_partition_id())
        .agg(count("*"), all_turns_valid)
        .collect()
    )
    assert all(
        row_count < 10_000 and is_valid for _, row_count, is_valid in partition_stats
    )


def test_tied_turns_respect_part_size_limit(spark):
    formatted_df = format_conversations(
        create_turns_df(spark, [(1, None, "assistant", "x")] * 10), turns_per_part=4
    )
    assert [
        len(row["loss_spans"])
        for row in collect_sorted_by_id(formatted_df, "first_position")
    ] == [4, 4, 2]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(audit_chat_format(create_turns_df(spark, []))) == []


@pytest.mark.parametrize(
    "change",
    [
        {"turn_end": "\n"},
        {"turn_end": "###"},
        {"first": ("robot",)},
        {"controls": ("<",)},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_CHAT_TEMPLATE, **change)
