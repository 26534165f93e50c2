"""Predicates and tokenisation for post text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Java's \w and \s only match ASCII, so use explicit Unicode character classes.
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"

TOKEN_PATTERN = rf"{WORD_CHAR_PATTERN}+-?{WORD_CHAR_PATTERN}*"
LINK_OR_MENTION_PATTERN = rf"(?:https?://|@)[^{_WHITESPACE_CHARS}]+"
MENTION_PATTERN = rf"@({WORD_CHAR_PATTERN}+)"
PSEUDONYM_MENTION_PATTERN = rf"@([0-9a-f]{{24}})(?!{WORD_CHAR_PATTERN})"
RETWEET_MARKER_PATTERN = rf"\A[{_WHITESPACE_CHARS}]*[Rr][Tt](?!{WORD_CHAR_PATTERN})"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def tokens(text: Column | str) -> Column:
    """Tokenise text into lowercase words, in order, excluding links and mentions; null yields an empty array."""
    lowercased = lower(null_to_empty(text))
    # Most posts have no links or mentions, and a substring check is much cheaper than the regex.
    may_have_link_or_mention = contains(text, lit("@")) | contains(text, lit("://"))
    cleaned = when(
        may_have_link_or_mention,
        regexp_replace(lowercased, LINK_OR_MENTION_PATTERN, " "),
    ).otherwise(lowercased)
    return regexp_extract_all(cleaned, lit(TOKEN_PATTERN), 0)


def join_words(words: Column | str) -> Column:
    """Join an array of words into a space-separated string."""
    return array_join(words, " ")


def extract_mentions(text: Column | str) -> Column:
    """Extract the name from each @mention, preserving case."""
    return regexp_extract_all(text, lit(MENTION_PATTERN), 1)


def extract_mentioned_pseudonyms(text: Column | str) -> Column:
    """Extract the pseudonym from each @mention in a stored text."""
    return regexp_extract_all(text, lit(PSEUDONYM_MENTION_PATTERN), 1)


def strip_mention_names(text: Column | str) -> Column:
    """Replace each @mention with a bare '@'."""
    return regexp_replace(text, MENTION_PATTERN, "@")


def contains_rt(text: Column) -> Column:
    """Check for the case-insensitive substring 'rt'. This matches retweets, but also words like 'sport'."""
    return text.rlike("[Rr][Tt]")


def starts_with_rt(text: Column) -> Column:
    """Check whether the first word is the retweet marker."""
    return text.rlike(RETWEET_MARKER_PATTERN)


def contains_link(text: Column) -> Column:
    """Check for the case-sensitive substring 'http'."""
    return text.contains("http")
