"""Detect and redact secrets, including multi-part credentials that are only recognisable in context.

Some patterns identify a secret on their own. Others, such as 40 random characters, a user name or a
short password, are common in harmless text and are only sensitive near the rest of a credential. Each
candidate therefore has a part type (identifier, secret or endpoint), and a weak candidate is reported
only if an interval join finds a complementary part nearby in the same scope.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from postlens.llm.batches import map_slices, to_valid_utf8
from postlens.operators.frames import with_column_computed_once

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_TYPES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}
MAX_LINK_DISTANCE = 300

# A scope is a paragraph, a [section] of a config file or one document of a YAML stream.
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n|---)")
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "linked": pa.bool_(),
        "value_start": pa.int32(),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, linked: boolean, value_start: int>>"


class DetectionRule(NamedTuple):
    """A rule for one kind of candidate. The last group of `pattern` captures the value, which must pass `accepts`.

    The reported span covers the value, or the whole match if `with_key` is set.
    Patterns must also be compatible with RE2, which is used to prefilter the texts.
    """

    kind: str
    part: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    weak: bool = True
    with_key: bool = False


def _is_high_entropy(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return (
        len(value) <= 128
        and entropy >= 4
        and value not in (value.lower(), value.upper())
    )


def _is_literal(value: str) -> bool:
    return value[0] not in "$<{%*" and value.lower() not in (
        "none",
        "null",
        "true",
        "false",
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PASSWORD_KEYS = "pass(?:word|wd|phrase)?|pwd|secret"
_USER_KEYS = (
    "user(?:_?name)?|login|uid|(?:client|account|app|key|access)_?(?:id|sid|name)"
)
_HOST_KEYS = "host(?:name)?|server|endpoint|(?:base|api|database|db)_?ur[il]"
_SERVICE_SCHEMES = "postgres(?:ql)?|mysql|mariadb|mongodb(?:[+]srv)?|rediss?|amqps?|s?ftp|ldaps?|smtps?|ssh|sqlserver"

RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
        weak=False,
        with_key=True,
    ),
    DetectionRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", weak=False),
    DetectionRule("hex", SECRET, r"([0-9a-f]{24,})", weak=False),
    DetectionRule(
        "random_key", SECRET, r"([A-Za-z0-9+/_-]{32,}={0,2})", _is_high_entropy
    ),
    DetectionRule(
        "password",
        SECRET,
        rf"""(?i)(?:\b|_)(?:{_PASSWORD_KEYS}){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        _is_literal,
    ),
    DetectionRule("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", _is_literal),
    DetectionRule("session_access", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b"),
    DetectionRule(
        "user",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:{_USER_KEYS}){_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
        _is_literal,
    ),
    DetectionRule("url_user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", _is_literal),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:{_HOST_KEYS}){_ASSIGNMENT_PATTERN}(?:https?://)?([\w-]+(?:\.[\w-]+)+(?::\d+)?)",
    ),
    DetectionRule(
        "service",
        ENDPOINT,
        rf"\b(?:{_SERVICE_SCHEMES})://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in RULES if not rule.weak)


class _Candidate(NamedTuple):
    start: int
    rule: int
    end: int
    span_start: int


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    linked: bool
    value_start: int


def find_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `secrets` column with the spans found in the full `text`, sorted by start and then by `RULES` order.

    A span has a `kind`, a `start` and an exclusive `end` in code points. It is `linked` if a
    non-overlapping complementary part is within `max_distance` characters in the same scope. Matches of
    one kind are leftmost and never overlap; spans of different kinds may. `HIGH_CONFIDENCE_KINDS` are
    always reported, other kinds only if linked. An `assign` span starts at its key, such as `token`.
    Linking and redaction use the value, which begins at `value_start`; for other kinds this equals `start`.

    Null and empty texts have no spans. Linking uses binary search, so it scales to long texts with many
    candidates. All rows, including duplicates, are preserved without a shuffle. An existing `secrets`
    column is replaced, and empty input produces empty output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan_texts(texts, max_distance)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return with_column_computed_once(
        docs, "secrets", map_slices(to_valid_utf8("text"), lambda: scan, _SPANS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "<SECRET>",
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace the values reported by `find_secrets` with `placeholder`, merging overlapping values.

    Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in _scan_texts(texts, max_distance).items():
            text, segments, cursor = texts[row].as_py(), [], 0
            for start, end in sorted((span.value_start, span.end) for span in spans):
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted[row] = placeholder.join([*segments, text[cursor:]])
        return pa.array(redacted, pa.string())

    return with_column_computed_once(
        docs,
        "text",
        coalesce(map_slices(to_valid_utf8("text"), lambda: redact, "string"), "text"),
    )


def _scan_texts(texts: pa.Array, max_distance: int) -> dict[int, list[_Span]]:
    """Return the spans, keyed by row index, for each text that matches a rule's pattern."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in RULES)
    matched_rows = pc.indices_nonzero(pc.match_substring_regex(texts, combined_pattern))
    matched_texts = texts.take(matched_rows)
    rule_masks = zip(
        *(
            pc.match_substring_regex(matched_texts, rule.pattern).to_pylist()
            for rule in RULES
        )
    )
    return {
        row: _link_candidates(text, _find_candidates(text, rule_mask), max_distance)
        for row, text, rule_mask in zip(
            matched_rows.to_pylist(), matched_texts.to_pylist(), rule_masks
        )
    }


def _find_candidates(text: str, rule_mask: tuple[bool, ...]) -> list[_Candidate]:
    return sorted(
        _Candidate(
            start=match.start(match.lastindex),
            rule=rule_index,
            end=match.end(match.lastindex),
            span_start=match.start(0 if rule.with_key else match.lastindex),
        )
        for rule_index, rule in enumerate(RULES)
        if rule_mask[rule_index]
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.accepts(match[match.lastindex])
    )


def _link_candidates(
    text: str, candidates: list[_Candidate], max_distance: int
) -> list[_Span]:
    """Interval-join each candidate to nearby complementary parts and return the linked or high-confidence spans."""
    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BREAK.finditer(text)),
        len(text) + 1,
    ]
    starts, ends = {}, {}
    for part, complement_types in COMPLEMENTARY_TYPES.items():
        complements = [
            candidate
            for candidate in candidates
            if RULES[candidate.rule].part in complement_types
        ]
        starts[part], ends[part] = [c.start for c in complements], sorted(
            c.end for c in complements
        )
    spans = []
    for start, rule_index, end, span_start in sorted(
        candidates, key=lambda c: (c.span_start, c.rule)
    ):
        rule = RULES[rule_index]
        scope = bisect_right(scope_bounds, start)
        linked_before = _any_in_range(
            ends[rule.part], max(start - max_distance, scope_bounds[scope - 1]), start
        )
        linked_after = _any_in_range(
            starts[rule.part], end, min(end + max_distance, scope_bounds[scope] - 1)
        )
        if linked_before or linked_after or not rule.weak:
            spans.append(
                _Span(rule.kind, span_start, end, linked_before or linked_after, start)
            )
    return spans


def _any_in_range(positions: list[int], lower: int, upper: int) -> bool:
    return bisect_left(positions, lower) < bisect_right(positions, upper)
