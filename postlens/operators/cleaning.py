"""Filter out posts that say nothing about their author (retweets, links) and preprocess the rest for analysis."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, struct, when

from postlens.functions import text
from postlens.functions.locales import DUTCH
from postlens.functions.messages import empty_results
from postlens.operators.ingest import filter_by_language, pseudonymise

RETWEET_RULES = {"substring": text.contains_rt, "marker": text.starts_with_rt}
LINK_RULES = ("drop", "keep")


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering out retweets and posts with links.

    `retweets="substring"` drops every text that contains 'rt', including 'sport' and 'koorts';
    `retweets="marker"` drops only texts that start with the word RT.
    """

    retweets: Literal["substring", "marker"] = "substring"
    links: Literal["drop", "keep"] = "drop"

    def __post_init__(self) -> None:
        if self.retweets not in RETWEET_RULES or self.links not in LINK_RULES:
            raise ValueError(f"Unknown cleaning rule in {self}.")

    def drops_as_retweet(self, body: Column) -> Column:
        """Return whether the retweet rule drops the text."""
        return RETWEET_RULES[self.retweets](body)

    def drops_for_link(self, body: Column) -> Column:
        """Return whether the link rule drops the text."""
        return text.contains_link(body) if self.links == "drop" else lit(False)

    def keeps(self, body: Column) -> Column:
        """Return whether the text passes both rules."""
        return ~self.drops_as_retweet(body) & ~self.drops_for_link(body)

    def keeps_once_pseudonymised(self, body: Column | str) -> Column:
        """Return whether the raw text will pass both rules after its mentions are pseudonymised.

        Pseudonyms contain none of the letters the rules match on, so stripping the names is
        equivalent and avoids hashing. Names are stripped only if the raw text fails the rules.
        """
        non_null_body = text.null_to_empty(body)
        return when(self.keeps(non_null_body), True).otherwise(
            self.keeps(text.strip_mention_names(non_null_body))
        )


STRICT = CleaningRules()
LENIENT = CleaningRules(retweets="marker", links="keep")


def clean(messages: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Drop messages that have no metadata or fail the rules, and replace null text with an empty string."""
    filled = messages.withColumn("message", text.null_to_empty("message"))
    return filled.filter(col("metadata").isNotNull() & rules.keeps(col("message")))


def filter_raw_messages(
    messages: DataFrame, language: str = DUTCH, rules: CleaningRules = STRICT
) -> DataFrame:
    """Return the raw messages that would pass the filters in `ingest` followed by `clean`."""
    return filter_by_language(messages, language).filter(
        rules.keeps_once_pseudonymised("message")
    )


def tokenise(messages: DataFrame) -> DataFrame:
    """Lowercase the text and store its tokens in `metadata.message_words`."""
    return _lowercase_text(split_words(messages))


def split_words(messages: DataFrame) -> DataFrame:
    """Store the text's tokens in `metadata.message_words`, even when `metadata` is null."""
    fields = [
        f"metadata.{name}"
        for name in messages.schema["metadata"].dataType.names
        if name != "message_words"
    ]
    return messages.withColumn(
        "metadata", struct(*fields, text.tokens("message").alias("message_words"))
    )


def preprocess_messages(
    messages: DataFrame,
    secret: str,
    language: str = DUTCH,
    rules: CleaningRules = STRICT,
) -> DataFrame:
    """Apply the equivalent of `ingest`, `clean` and `tokenise` to raw messages.

    Cleaning and tokenisation do not depend on the pseudonyms, so hashing runs last. It then covers
    only the filtered rows, and Spark can run it in the same Arrow pass as topic scoring.
    """
    filtered = split_words(filter_raw_messages(messages, language, rules))
    return _lowercase_text(pseudonymise(filtered, secret)).withColumn(
        "reports", empty_results()
    )


def _lowercase_text(messages: DataFrame) -> DataFrame:
    return messages.withColumn("message", lower(text.null_to_empty("message")))
