"""Topic scoring by cosine similarity between the word vectors of a message and a report's seed words."""

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, size, when, zip_with

from postlens.functions.matrices import cosines, unit_rows
from postlens.functions.messages import COMMENT, append_results, result
from postlens.operators.reports import WORDVEC, collect_enabled_reports
from postlens.operators.word_model import WordModel

log = logging.getLogger(__name__)

# The similarity of a message with n in-vocabulary words is weighted by 15n / (15n + 1), and halved for comments.
LENGTH_DAMPING = 15
COMMENT_WEIGHT = 0.5
# Minimum score for a message to count as a *hit*, i.e. a match for the topic.
HIT_SCORE = 0.4


class Topic(NamedTuple):
    """An enabled word-vector report with at least one seed word in the model's vocabulary."""

    report_id: str
    name: str
    seeds: list[str]
    direction: np.ndarray


def get_active_topics(
    reports: DataFrame, model: WordModel, strict: bool = False
) -> list[Topic]:
    """Return the topics that can be scored.

    Out-of-vocabulary seeds and skipped reports are logged as warnings, or raise ValueError if `strict` is set.
    """
    enabled_reports = collect_enabled_reports(reports, WORDVEC)
    vectors = model.lookup(
        word for report in enabled_reports for word in report.parameters or ()
    )
    topics, issues = [], []
    for report in enabled_reports:
        words = [word for word in report.parameters or () if word is not None]
        if unknown_seeds := sorted(set(words) - vectors.keys()):
            issues.append(
                f"Report {report.name!r} has seeds without a vector: {', '.join(unknown_seeds)}."
            )
        if seeds := [word for word in words if word in vectors]:
            topic_vector = unit_rows([sum(vectors[seed] for seed in seeds)])[0]
            topics.append(Topic(report["_id"], report.name, seeds, topic_vector))
        else:
            issues.append(f"Report {report.name!r} is skipped: it has no known seed.")
    if strict and issues:
        raise ValueError(" ".join(issues))
    for issue in issues:
        log.warning(issue)
    return topics


class TopicAnalyser:
    """Scores tokenised messages for every active topic, using the reports and model as of construction."""

    def __init__(
        self,
        reports: DataFrame,
        model: WordModel,
        damping: float = LENGTH_DAMPING,
        comment_weight: float = COMMENT_WEIGHT,
        strict: bool = False,
    ) -> None:
        self.model = model
        self.topics = get_active_topics(reports, model, strict)
        self.damping = damping
        self.comment_weight = comment_weight

    def __call__(self, messages: DataFrame) -> DataFrame:
        """Append one result per topic to the `reports` column. Messages are unchanged if there are no topics."""
        scored = self.with_results(messages, "_results")
        return scored.withColumn("reports", append_results(col("_results"))).drop(
            "_results"
        )

    def report_ids(self) -> Column:
        """Return the report IDs of the active topics as an array column."""
        return lit([topic.report_id for topic in self.topics]).cast("array<string>")

    def with_results(
        self, messages: DataFrame, output_column: str, words: Column | None = None
    ) -> DataFrame:
        """Add `output_column`, an array with one result per topic. `words` overrides the tokens to score."""
        results = zip_with(
            self.report_ids(),
            "_cosines",
            lambda report_id, cosine: result(
                report_id, cosine * col("_weight"), col("scored_words")
            ),
        )
        return (
            self._measure(messages, words)
            .withColumn(output_column, results)
            .drop("_cosines", "_weight", "scored_words")
        )

    def scores(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and topic, with `report_id`, `score` and `scored_words` added."""
        topic_scores = arrays_zip(
            self.report_ids().alias("report_id"), col("_cosines").alias("score")
        )
        exploded = self._measure(messages).select("*", inline(topic_scores))
        return exploded.withColumn("score", col("score") * col("_weight")).drop(
            "_cosines", "_weight"
        )

    def _measure(self, messages: DataFrame, words: Column | None = None) -> DataFrame:
        words = col("metadata.message_words") if words is None else words
        topic_vectors = np.array([topic.direction for topic in self.topics])
        with_cosines = self.model.with_sums(
            messages, words, partial(cosines, directions=topic_vectors)
        )
        scaled_word_count = size("known_words") * float(self.damping)
        type_weight = when(
            col("metadata.type") == COMMENT, self.comment_weight
        ).otherwise(1.0)
        weighted = with_cosines.withColumn(
            "_weight", scaled_word_count / (scaled_word_count + 1) * type_weight
        )
        return weighted.withColumnsRenamed(
            {"known_words": "scored_words", "vector": "_cosines"}
        )
