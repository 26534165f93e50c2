"""Queries that build, train and explore word embedding models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from postlens.functions.text import join_words
from postlens.learning import corpus, seeds
from postlens.learning.embeddings import Training
from postlens.learning.features import directions
from postlens.learning.neighbours import nearest_neighbours
from postlens.operators.cleaning import LENIENT
from postlens.operators.search import deduplicate_posts
from postlens.operators.topics import TopicAnalyser
from postlens.plans.training import WikiCorpus, load_model, train_model
from postlens.queries.common import build_topic_analyser
from postlens.session import checkpoint, new_temp_path
from postlens.sources.tables import read_table


def wiki_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned tokens of each wiki article."""
    return _build_wiki_corpus(spark, folder).articles.select(
        "id",
        "title",
        size("words").cast("bigint").alias("n_words"),
        join_words("words").alias("words"),
    )


def vocabulary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of the words that meet the minimum corpus frequency for an embedding."""
    return corpus.vocabulary(
        corpus.articles(read_table(spark, folder, "wiki_pages", spread=True))
    )


def corpus_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return word IDs and document frequencies, excluding rare and very common words."""
    return _build_wiki_corpus(spark, folder).dictionary()


def wiki_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return term counts and normalised TF-IDF weights of the dictionary words in each article."""
    return _build_wiki_corpus(spark, folder).weights()


def train_post_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Train word vectors on the deduplicated Dutch posts."""
    posts_df = deduplicate_posts(
        read_table(spark, folder, "incoming_messages", spread=True), LENIENT
    )
    corpus_df = checkpoint(
        posts_df.select(col("metadata.message_words").alias("words"))
    )
    return train_model(corpus_df, new_temp_path(spark, "model"))


def wiki_skip_gram_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Train skip-gram word vectors on the wiki corpus, for comparison with the default method."""
    return train_model(
        _build_wiki_corpus(spark, folder).articles,
        new_temp_path(spark, "model"),
        Training(method="skip-gram"),
    )


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the wiki corpus and use it to compute topic scores for the stored messages."""
    model_path = new_temp_path(spark, "model")
    train_model(_build_wiki_corpus(spark, folder).articles, model_path)
    analyser = TopicAnalyser(
        read_table(spark, folder, "report_defs"), load_model(spark, model_path)
    )
    return analyser.scores(
        read_table(spark, folder, "stored_messages", spread=True)
    ).select(
        col("_id").alias("message_id"),
        "report_id",
        "score",
        join_words("scored_words").alias("scored_words"),
    )


def seed_suggestions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Suggest additional seed words for each active report."""
    analyser = build_topic_analyser(spark, folder)
    return seeds.suggest_seeds(analyser.topics, analyser.model, k)


def seed_set_growth(
    spark: SparkSession, folder: str, min_cosine: float = 0.6
) -> DataFrame:
    """Expand each report's seeds to all words reachable through neighbours with high cosine similarity."""
    analyser = build_topic_analyser(spark, folder)
    return seeds.expand_seeds(analyser.topics, analyser.model, min_cosine)


def approx_word_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each word in the model."""
    return nearest_neighbours(
        directions(read_table(spark, folder, "word_vectors", spread=True)), "word", k
    )


def _build_wiki_corpus(spark: SparkSession, folder: str) -> WikiCorpus:
    return WikiCorpus(
        read_table(spark, folder, "wiki_pages", spread=True),
        new_temp_path(spark, "encyclopedia"),
    )
