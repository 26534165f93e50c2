"""Shared ingestion step for all importers: filter by language and pseudonymise names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from postlens.functions.locales import DUTCH
from postlens.functions.messages import empty_results
from postlens.functions.pseudonyms import pseudonym, pseudonymise_mentions
from postlens.operators.frames import union_all


def ingest(messages: DataFrame, secret: str, language: str = DUTCH) -> DataFrame:
    """Filter imported messages by language, pseudonymise them and initialise `reports` to an empty array."""
    return pseudonymise(filter_by_language(messages, language), secret).withColumn(
        "reports", empty_results()
    )


def matches_language(locale: Column, language: str = DUTCH) -> Column:
    """Return whether the locale contains the language code (case-sensitive). Null locales do not match."""
    return locale.isNotNull() & locale.contains(language)


def filter_by_language(messages: DataFrame, language: str = DUTCH) -> DataFrame:
    """Return the messages whose locale matches `language`."""
    return messages.filter(matches_language(col("metadata.lang"), language))


def pseudonymise(messages: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise the author and all mentions. The URL is kept, so the output is not anonymous."""
    return messages.withColumns(
        {
            "author": pseudonym("author", secret),
            "message": pseudonymise_mentions("message", secret),
        }
    )


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union message sources, keeping duplicates, and redefine `arrival` to sort by source first.

    The type of `arrival` may differ between sources. Columns missing from a source are null.
    """
    tagged_sources = [
        source.withColumn(
            "arrival",
            struct(lit(index).alias("source"), col("arrival").alias(f"in_{index}")),
        )
        for index, source in enumerate(sources)
    ]
    return union_all(tagged_sources)
