"""Format conversations as training text with a loss mask, using a declarative chat template.

The template is a finite-state machine whose state is the role of the previous turn. That state can be
determined without replaying earlier turns, so conversations are processed in parts. This handles skew:
even a conversation with a third of all rows is spread over many tasks.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

TURNS_PER_PART = 256
_SEGMENT_SCHEMA = "struct<kind: string, text: string, loss: boolean>"


class Role(NamedTuple):
    """A template state: its header label, the roles that may follow it, and whether it contributes to the loss."""

    label: str
    followed_by: tuple[str, ...]
    loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, the role's label, `label_end`, the text and `turn_end`.

    Text is escaped by inserting a backslash before every backslash and before the second character of
    each string in `controls`. This leaves no control strings in the text and is reversible.
    A role that the template does not define is labelled with `?` followed by its URL-encoded name.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    turn_start: str = "### "
    label_end: str = ": "
    turn_end: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        labels = [role.label for role in self.roles.values()]
        referenced_roles = {
            *self.first,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if not self.first or not referenced_roles <= self.roles.keys():
            raise ValueError(
                "A template needs a first role, and must define every role that it names."
            )
        if len(set(labels)) < len(labels) or not all(
            re.fullmatch(r"\w+", label, re.ASCII) for label in labels
        ):
            raise ValueError(
                "Labels must be distinct words of ASCII letters, digits and underscores."
            )
        if not re.match(r"[^\w.*%+-]", self.label_end):
            raise ValueError("label_end must not start like a label.")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )
        has_self_overlap = any(
            self.turn_end.startswith(self.turn_end[offset:])
            for offset in range(1, len(self.turn_end))
        )
        if has_self_overlap or not any(
            control in self.turn_end for control in self.controls
        ):
            raise ValueError(
                "turn_end must hold a control string, and must not end the way it starts."
            )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from `state` to `role` is valid. `state` is null for the first turn."""
        allowed = when(state.isNull(), role.isin(*self.first))
        for name, role_spec in self.roles.items():
            allowed = allowed.when(state == name, role.isin(*role_spec.followed_by))
        return allowed.otherwise(False)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        second_char_patterns = (
            f"(?<={re.escape(control[0])}){re.escape(control[1])}(?={re.escape(control[2:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *second_char_patterns]), r"\\$0")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore text that was escaped with `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_CHAT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System", followed_by=("user",)),
        "user": Role("User", followed_by=("assistant",)),
        "assistant": Role(
            "Assistant", followed_by=("user", "tool"), loss=True, may_end=True
        ),
        "tool": Role("Tool", followed_by=("assistant", "tool")),
    },
    first=("system", "user"),
)


def segment_turns(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_CHAT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate each turn and render it as `segments`, given rows of `conv_id`, `turn`, `role` and `text`.

    The segments are the header, the escaped text and the end-of-turn marker, each with a `loss` flag.
    `position` is the zero-based turn index, `allowed` indicates whether the role transition is valid, and
    `ends_well` is set only on the last turn. Each part spans `turns_per_part` turn numbers.

    No turns are dropped: an out-of-order turn is flagged, and validation continues from its role. A null
    text or role is treated as an empty string. Rows are ordered by turn (nulls last), then role, then text;
    duplicate rows count as separate turns. Rows with a null ID form one conversation. Other columns are ignored.
    """
    return (
        _validate_turns(turns, template, turns_per_part)
        .select("key.conv_id", "*")
        .drop("key", "number")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_CHAT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the `formatted` text of each `conv_id`, with `loss_spans` as end-exclusive code point ranges.

    Each row holds at most `turns_per_part` turns, so a long conversation spans several rows, to be ordered by
    `first_position`. `violations` lists the positions of out-of-order turns, and `ends_well` is set on
    the last row. Nulls, duplicates and invalid turns are handled as in `segment_turns`. Text is never
    truncated, and empty input yields an empty DataFrame.
    """
    # Tied turn numbers can make a part arbitrarily large, so a second grouping key caps the group size.
    chunk_id = expr(f"(number - 1) div {turns_per_part}").alias("portion")
    grouped_df = (
        _validate_turns(turns, template, turns_per_part)
        .groupBy("key", chunk_id)
        .agg(
            F.min("position").alias("first_position"),
            flatten(
                sort_array(collect_list(struct("position", "segments")))["segments"]
            ).alias("segments"),
            sort_array(collect_list(when(~col("allowed"), col("position")))).alias(
                "violations"
            ),
            bool_and("ends_well").alias("ends_well"),
        )
    )
    formatted = array_join("segments.text", "")
    spans = _compute_loss_spans(col("segments"))
    metadata_cols = "first_position", "violations", "ends_well"
    return grouped_df.select(
        "key.conv_id",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
        *metadata_cols,
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> Column:
    """Parse formatted text into an array with the `role` and original `text` of each turn."""
    header_pattern = rf"^{re.escape(template.turn_start)}(\??[\w.*%+-]*){re.escape(template.label_end)}"
    roles_by_label = {role.label: name for name, role in template.roles.items()}

    def parse_turn(turn: Column) -> Column:
        label = regexp_extract(turn, header_pattern, 1)
        role = coalesce(
            _look_up(roles_by_label, label), url_decode(substr(label, lit(2)))
        )
        return struct(
            role.alias("role"),
            template.unescape(regexp_replace(turn, header_pattern, "")).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )


def _validate_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Validate role transitions and build the segments of each turn.

    The texts are shuffled only once because the join, the window and any later grouping all partition by `key`.
    """
    key = struct(
        "conv_id",
        coalesce(expr(f"turn div {turns_per_part}"), lit(2**63 - 1)).alias("part"),
    )
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    keyed_df = turns.select(key.alias("key"), "turn", *filled_cols)

    parts_df = keyed_df.groupBy("key").agg(
        count("*").alias("size"), F.max(struct("turn", "role"))["role"].alias("exit")
    )
    conversation_window = Window.partitionBy("key.conv_id").orderBy("key.part")
    part_states_df = parts_df.select(
        "key",
        lag("exit").over(conversation_window).alias("entry"),
        (F.sum("size").over(conversation_window) - col("size")).alias("before"),
        when(lead("size").over(conversation_window).isNull(), col("size")).alias(
            "last_number"
        ),
    )

    part_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    role = col("role")
    row_number = F.row_number().over(part_window)
    may_end = role.isin(
        [name for name, role_spec in template.roles.items() if role_spec.may_end]
    )
    return keyed_df.join(part_states_df.hint("merge"), "key").select(
        "key",
        row_number.alias("number"),
        "turn",
        "role",
        (col("before") + row_number - 1).alias("position"),
        template.allows(coalesce(lag(role).over(part_window), "entry"), role).alias(
            "allowed"
        ),
        when(row_number == col("last_number"), may_end).alias("ends_well"),
        _build_segments(template, role, col("text")).alias("segments"),
    )


def _build_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    labels = {name: role_spec.label for name, role_spec in template.roles.items()}
    label = coalesce(_look_up(labels, role), concat(lit("?"), url_encode(role)))
    has_loss = role.isin(
        [name for name, role_spec in template.roles.items() if role_spec.loss]
    )
    segments = {
        "header": (
            concat(lit(template.turn_start), label, lit(template.label_end)),
            lit(False),
        ),
        "text": (template.escape(text), has_loss),
        "end": (lit(template.turn_end), has_loss & lit(template.loss_on_turn_end)),
    }
    return array(
        *(
            struct(lit(kind), *content).cast(_SEGMENT_SCHEMA)
            for kind, content in segments.items()
        )
    )


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        extended_spans = array_append(
            acc["spans"], struct(acc["end"].alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("end"),
            when(segment["loss"], extended_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    initial_value = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(segments, initial_value, add_segment)["spans"]


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
