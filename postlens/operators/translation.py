"""Word-for-word translation with a user-supplied glossary, so an English lexicon can score other languages.

This is a dictionary lookup that preserves word order, which is sufficient for lexicon-based sentiment analysis.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from postlens.functions.locales import DUTCH, ENGLISH, LOCALES
from postlens.functions.text import tokens
from postlens.operators.word_lists import WordLookup


def translate_to_english(
    messages: DataFrame, glossary: DataFrame, language: str = DUTCH
) -> DataFrame:
    """Translate tokenised messages from `language` to English using a glossary of `lang`, `word` and `english`.

    Each word is replaced by the tokens of its translation, which are not translated again. Words whose
    translation is missing or has no tokens are left unchanged, which suits names and loanwords. Adds
    `n_words` (original word count), `translated_words` (number translated) and `untranslated` (the other words).
    """
    tokenised_glossary = glossary.filter(col("lang") == language).select(
        "lang", "word", tokens("english").alias("english")
    )
    words = coalesce("metadata.message_words", array())
    matched = WordLookup(tokenised_glossary.filter(size("english") > 0)).with_matches(
        messages, lit(language), words
    )

    def untranslated_span_before(match_index: Column) -> Column:
        start = coalesce(get("matches", match_index - 1)["place"] + 1, lit(0))
        return F.slice(
            words,
            start + 1,
            coalesce(get("matches", match_index)["place"], size(words)) - start,
        )

    with_spans = matched.withColumn(
        "left", transform(sequence(lit(0), size("matches")), untranslated_span_before)
    )
    segments = zip_with(
        "left",
        "matches",
        lambda span, match: concat(span, coalesce(match["english"], array())),
    )
    english_metadata = col("metadata").withField("lang", lit(LOCALES[ENGLISH]))
    metadata = english_metadata.withField("message_words", flatten(segments))
    counts = {
        "n_words": size(words).cast("bigint"),
        "translated_words": size("matches").cast("bigint"),
    }
    output_columns = {"metadata": metadata, **counts, "untranslated": flatten("left")}
    return with_spans.withColumns(output_columns).drop("matches", "left")


def count_untranslated_words(translated: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `word` that `translate_to_english` left unchanged, to find glossary gaps."""
    words = translated.select(explode("untranslated").alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))
