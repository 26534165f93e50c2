"""Queries that run the pipeline stages on raw messages, individually and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from postlens.analytics import intake, sketches
from postlens.functions import text
from postlens.functions.messages import select_metadata_fields
from postlens.operators import cleaning, search, translation
from postlens.operators.analysers import Chain, load_analysers
from postlens.operators.ingest import ingest, filter_by_language
from postlens.operators.joins import lookup_join
from postlens.operators.merge import has_url, results_by_report
from postlens.operators.reports import NLP, WORDVEC, analyser_name
from postlens.operators.sentiment import SentimentAnalyser
from postlens.operators.stages import apply_rule, keep_tagged
from postlens.queries.common import DEMO_SECRET, create_temp_store, build_topic_analyser
from postlens.session import materialise, new_temp_path
from postlens.sinks.versioned import VersionedTable
from postlens.sources.tables import read_table


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Dutch messages with authors and mentions pseudonymised."""
    return ingest(_read_incoming_messages(spark, folder), DEMO_SECRET).select(
        "arrival", "metadata.url", "author", "message"
    )


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that have metadata and whose text contains neither 'rt' nor 'http'."""
    return cleaning.clean(read_table(spark, folder, "incoming_messages")).select(
        "arrival", "metadata.url", "message"
    )


def clean_by_retweet_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Drop retweets by their leading 'RT' marker rather than by substring, and tokenise the remaining messages."""
    cleaned = cleaning.clean(_read_incoming_messages(spark, folder), cleaning.LENIENT)
    return cleaned.select(
        "arrival",
        "metadata.url",
        text.join_words(text.tokens("message")).alias("words"),
    )


def tokenize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase and tokenise every message."""
    tokenised = cleaning.tokenise(_read_incoming_messages(spark, folder)).select(
        "arrival", "message", "metadata.message_words"
    )
    words = col("message_words")
    return tokenised.select(
        "arrival",
        "message",
        text.join_words(words).alias("words"),
        size(words).cast("bigint").alias("n_words"),
    )


def custom_stage_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract hashtags with a custom Python rule, keeping only the posts that have at least one."""
    messages = _read_incoming_messages(spark, folder).select(
        "arrival", "message", select_metadata_fields("url")
    )
    return apply_rule(messages, keep_tagged, adds={"hashtags": "array<string>"}).select(
        "arrival",
        "metadata.url",
        text.join_words("hashtags").alias("hashtags"),
        size("hashtags").cast("bigint").alias("n_hashtags"),
    )


def topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every message against every active topic."""
    messages = _read_incoming_messages(spark, folder).select(
        "arrival", "message", select_metadata_fields("type")
    )
    scores = build_topic_analyser(spark, folder).scores(cleaning.split_words(messages))
    return scores.select(
        "arrival",
        "report_id",
        "score",
        text.join_words("scored_words").alias("scored_words"),
    )


def sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each message's polarity and subjectivity using the lexicon for its language."""
    return _build_sentiment_analyser(spark, folder).scores(
        cleaning.split_words(_read_incoming_messages(spark, folder))
    )


def translated_sentiment(
    spark: SparkSession, folder: str, untranslated: str | None = None
) -> DataFrame:
    """Translate Dutch messages to English with the glossary and score their sentiment.

    Counts of the words missing from the glossary are written to the `untranslated` path.
    """
    dutch = cleaning.split_words(
        filter_by_language(_read_incoming_messages(spark, folder))
    )
    pruned = dutch.select("arrival", select_metadata_fields("lang", "message_words"))
    english = materialise(
        translation.translate_to_english(pruned, read_table(spark, folder, "glossary")),
        "english",
    )
    untranslated_table = VersionedTable(
        spark, untranslated or new_temp_path(spark, "untranslated")
    )
    untranslated_table.replace(translation.count_untranslated_words(english))
    analyser = _build_sentiment_analyser(spark, folder)
    translation_cols = ["english", "n_words", "translated_words"]
    with_text = english.withColumn("english", text.join_words("metadata.message_words"))
    scores = analyser.scores(with_text, ["arrival", *translation_cols])
    is_sentiment_report = col("report_id").isin(analyser.rated_ids())
    masked_cols = (
        when(is_sentiment_report, col(name)).alias(name) for name in translation_cols
    )
    return scores.select(
        "arrival", "report_id", *masked_cols, "polarity", "subjectivity"
    )


def analyser_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Run both analysers on each clean Dutch post, upsert by URL, and return the results per URL and report."""
    reports = read_table(spark, folder, "report_defs")
    models = (
        read_table(spark, folder, "word_vectors"),
        read_table(spark, folder, "sentiment_lexicon"),
    )
    pipeline = Chain(DEMO_SECRET, load_analysers([NLP, WORDVEC], reports, *models))
    store = create_temp_store(spark)
    store.upsert(pipeline(_read_incoming_messages(spark, folder).filter(has_url())))
    analysers = reports.select(
        col("_id").alias("report_id"), analyser_name().alias("analyser")
    )
    return lookup_join(results_by_report(store.read()), analysers, "report_id").select(
        "url", "report_id", "analyser", "entries", "score", "polarity", "subjectivity"
    )


def top_posts_for_topic(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the `k` highest-scoring posts per topic, computed directly from the raw messages."""
    top_posts = search.top_posts(
        _read_incoming_messages(spark, folder), build_topic_analyser(spark, folder), k
    )
    return top_posts.withColumn("scored_words", text.join_words("scored_words"))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages dropped at each stage and those that reach the store, per importer and day."""
    return intake.cleaning_funnel(read_table(spark, folder, "incoming_messages"))


def retweet_rule_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that cause the substring retweet filter to drop original posts (false positives)."""
    incoming = read_table(spark, folder, "incoming_messages")
    return intake.retweet_rule_false_positives(
        incoming, read_table(spark, folder, "report_defs")
    )


def approx_frequent_words(
    spark: SparkSession, folder: str, one_in: int = 2000
) -> DataFrame:
    """Estimate the most frequent words in Dutch posts and flag those in the word model's vocabulary."""
    texts = filter_by_language(_read_incoming_messages(spark, folder)).select(
        text.tokens("message").alias("words")
    )
    vocabulary = read_table(spark, folder, "word_vectors").select(
        "word", lit(True).alias("known")
    )
    return (
        sketches.frequent_words(texts, one_in)
        .join(vocabulary, "word", "left")
        .fillna(False, "known")
    )


def _read_incoming_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incoming_messages", spread=True)


def _build_sentiment_analyser(spark: SparkSession, folder: str) -> SentimentAnalyser:
    return SentimentAnalyser(
        read_table(spark, folder, "report_defs"),
        read_table(spark, folder, "sentiment_lexicon"),
    )
