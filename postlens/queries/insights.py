"""Analytical queries on topics, authors and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.analytics import audits, authors, mentions, places, sketches, trends
from postlens.learning.labels import illness_labels
from postlens.operators.reports import ILLNESS_REPORT
from postlens.queries.common import DEMO_SECRET, build_topic_analyser
from postlens.session import materialise
from postlens.sources.tables import read_table


def daily_topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count matching posts and distinct authors per topic and day."""
    return trends.daily_trend(_read_stored_messages(spark, folder))


def topic_outbreak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the days on which a topic's hit rate is significantly above its trailing 14-day baseline."""
    return trends.outbreak_alerts(daily_topic_trend(spark, folder))


def topic_sentiment_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weekly sentiment of posts that match each topic with that of the other posts."""
    return trends.weekly_mood(_read_stored_messages(spark, folder))


def topic_driver_words(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Return the top `k` words per report, ranked by lift in its hits relative to its other messages."""
    return trends.distinctive_words(
        read_table(spark, folder, "stored_messages", spread=True), k
    )


def report_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the score correlation for each pair of reports."""
    return trends.report_correlation(_read_stored_messages(spark, folder))


def author_topic_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity per author and topic, and flag each author's main topic."""
    return authors.topic_profiles(_read_stored_messages(spark, folder))


def author_topic_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each author's posts on a topic into episodes, so that one illness is counted once."""
    return authors.topic_episodes(_read_stored_messages(spark, folder))


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and conflicting results per report, including deleted reports."""
    return audits.report_coverage(
        _read_stored_messages(spark, folder), read_table(spark, folder, "report_defs")
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of tokens in the word model's vocabulary, per week and importer."""
    return audits.vocabulary_coverage(
        _read_stored_messages(spark, folder), read_table(spark, folder, "word_vectors")
    )


def threshold_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the illness score against manual labels, at thresholds from 5% to 95%."""
    report = (
        read_table(spark, folder, "report_defs")
        .filter(col("name") == ILLNESS_REPORT["name"])
        .first()
    )
    labels = materialise(
        illness_labels(read_table(spark, folder, "annotations")), "labels"
    )
    report_id = report["_id"] if report else None
    return audits.threshold_evaluation(
        _read_stored_messages(spark, folder), labels, report_id, range(5, 100, 5)
    )


def approx_topic_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct authors per topic, weekly and overall."""
    return sketches.topic_authors(_read_stored_messages(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each report's score percentiles, for use in choosing thresholds."""
    return sketches.score_percentiles(
        _read_stored_messages(spark, folder), (10, 25, 50, 75, 90, 95, 99)
    )


def mention_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directed edges of the mention graph, with message counts and a flag for mutual mentions."""
    return mentions.mention_graph(_read_stored_messages(spark, folder))


def mention_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group authors into the connected components of the mutual-mention graph."""
    return mentions.mutual_mention_components(_read_stored_messages(spark, folder))


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's influence score in the mention graph."""
    return mentions.influence_scores(_read_stored_messages(spark, folder))


def regional_topic_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate topic scores by week and quarter-degree grid cell."""
    return places.topic_grid(
        read_table(spark, folder, "live_statuses"), build_topic_analyser(spark, folder)
    )


def home_location_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each author's home location from their own geotags, falling back to their contacts' locations."""
    return places.infer_home_cells(
        read_table(spark, folder, "live_statuses"), DEMO_SECRET
    )


def _read_stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_messages")
