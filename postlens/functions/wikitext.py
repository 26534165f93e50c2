"""Plain-text extraction and tokenisation for wiki markup."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

# Unclosed markup captures the rest of the page in group 1, which the replacement restores. Otherwise
# every subsequent opening tag would rescan to the end of the page.
_COMMENT_PATTERN = r"(?s)<!--.*?-->|(<!--.*)"
_FOOTNOTE_PATTERN = r"(?s)<ref.*?</ref>|(<ref.*)"
_EMPTY_FOOTNOTE_PATTERN = r"<ref[^<>]*/>"
_INNERMOST_TEMPLATE_PATTERN = r"\{\{[^{}]*+\}\}"
_TAG_PATTERN = r"</?[A-Za-z][^<>]*+>"
_EXTERNAL_URL_PATTERN = r"\[http[^ \]]*+"
_LINK_PATTERN = r"\[\[(?:[^\[\]]*\|)?([^\[\]|]*+)\]\]"


def strip_markup(markup: Column | str) -> Column:
    """Remove comments, footnotes, templates and tags from a page, and replace links with their labels."""
    text = coalesce(markup, lit(""))
    for pattern, replacement in (
        (_COMMENT_PATTERN, "$1"),
        (_EMPTY_FOOTNOTE_PATTERN, ""),
        (_FOOTNOTE_PATTERN, "$1"),
    ):
        text = regexp_replace(text, pattern, replacement)
    text = _strip_templates(text)
    for pattern in (_TAG_PATTERN, _EXTERNAL_URL_PATTERN):
        text = regexp_replace(text, pattern, "")
    return regexp_replace(text, _LINK_PATTERN, "$1")


def extract_alphabetic_words(text: Column, min_length: int, max_length: int) -> Column:
    """Extract lowercased alphabetic tokens of `min_length` to `max_length` characters, inclusive."""
    words = regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)
    return F.filter(words, lambda word: length(word) <= max_length)


def _strip_templates(text: Column) -> Column:
    """Remove nested templates, innermost first, until a pass leaves the text unchanged.

    A column expression cannot break out of a loop, so passes run in exponentially growing rounds, enough
    for any nesting depth that fits in a string. A page that has converged skips the remaining rounds.
    """

    def update_unless_converged(state: Column, next_state: Column) -> Column:
        return when(
            octet_length(state["text"]) == state["earlier_size"], state
        ).otherwise(next_state)

    def strip_innermost(state: Column, _: Column) -> Column:
        stripped = regexp_replace(state["text"], _INNERMOST_TEMPLATE_PATTERN, "")
        return update_unless_converged(
            state,
            struct(
                stripped.alias("text"),
                octet_length(state["text"]).alias("earlier_size"),
            ),
        )

    def run_round(state: Column, num_passes: Column) -> Column:
        return update_unless_converged(
            state, aggregate(array_repeat(lit(0), num_passes), state, strip_innermost)
        )

    initial_state = struct(text.alias("text"), lit(-1).alias("earlier_size"))
    return aggregate(lit([3 * 8**i for i in range(10)]), initial_state, run_round)[
        "text"
    ]
