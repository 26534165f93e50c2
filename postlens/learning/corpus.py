"""Training corpus preparation: tokenised articles, vocabulary, dictionary and TF-IDF weights."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    log2,
    size,
    sqrt,
)

from postlens.functions.wikitext import extract_alphabetic_words, strip_markup
from postlens.operators.frames import with_column_computed_once
from postlens.operators.joins import lookup_join
from postlens.operators.ordering import number_rows

ARTICLE_NAMESPACE = 0
# Minimum number of occurrences for a word to get a vector.
MIN_OCCURRENCES = 10


def articles(
    pages: DataFrame,
    min_words: int = 50,
    min_word_length: int = 2,
    max_word_length: int = 15,
) -> DataFrame:
    """Return the `id`, `title` and `words` of each article, excluding redirects and stubs."""
    candidates = pages.filter(
        (col("ns") == ARTICLE_NAMESPACE) & col("redirect").isNull()
    )
    tokenised = with_column_computed_once(
        candidates,
        "words",
        extract_alphabetic_words(
            strip_markup("revision.text"), min_word_length, max_word_length
        ),
    )
    return tokenised.filter(size("words") >= min_words).select("id", "title", "words")


def vocabulary(texts: DataFrame, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Count the `occurrences` of each `word` in the `words` column, dropping words below `min_occurrences`."""
    tokens = texts.select(explode_outer("words").alias("word"))
    counts = tokens.groupBy("word").agg(count("word").alias("occurrences"))
    return counts.filter(col("occurrences") >= max(min_occurrences, 1))


def dictionary(
    corpus: DataFrame,
    min_articles: int = 20,
    max_article_fraction: Fraction = Fraction(1, 10),
    max_size: int = 100_000,
) -> DataFrame:
    """Return the top `max_size` words by document frequency, within the given bounds, with a zero-based `word_id`."""
    doc_frequencies = (
        corpus.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    filtered = doc_frequencies.filter(
        col("count").between(min_articles, int(corpus.count() * max_article_fraction))
    )
    ranked = number_rows(filtered, [desc("count"), "word"], "word_id")
    return ranked.filter(col("word_id") < max_size).select(
        "word", "word_id", col("count").alias("articles")
    )


def tfidf(corpus: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Compute the term count and L2-normalised TF-IDF weight of each `dictionary` word per article."""
    idf = log2(corpus.count() / col("articles")).alias("rarity")
    all_tokens = corpus.select("id", explode("words").alias("word"))
    tokens = lookup_join(
        all_tokens, dictionary_df.select("word", "word_id", idf), "word"
    )
    # Repartition by article so that the aggregation and the window share a single shuffle.
    counts = (
        tokens.repartition("id")
        .groupBy("id", "word", "word_id", "rarity")
        .agg(count("*").alias("occurrences"))
    )
    raw_weight = col("occurrences") * col("rarity")
    norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("id")))
    return counts.select(
        "id", "word", "word_id", "occurrences", (raw_weight / norm).alias("weight")
    )
