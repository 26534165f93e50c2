"""Lexicon-based sentiment analysis using per-language terms, intensifiers and negators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from postlens import schemas
from postlens.functions.locales import locale_to_language
from postlens.functions.messages import append_results, result
from postlens.operators.reports import NLP, collect_enabled_reports
from postlens.operators.word_lists import WordLookup

SENTIMENT_MODE = "sentiment"
# A negator inverts and halves the polarity, because 'not good' is milder than 'bad'.
NEGATION = -0.5


class SentimentAnalyser:
    """Computes the polarity and subjectivity of tokenised messages for every enabled `nlp` report.

    Each lexicon term contributes a polarity and a subjectivity. An intensifier directly before the term
    scales both, and a negator directly before the term or its intensifier inverts the polarity. A message
    is scored with the mean of each metric, or 0 if no term matches.
    Reports whose mode is not 'sentiment' get a result without metrics.
    """

    def __init__(self, reports: DataFrame, lexicon: DataFrame) -> None:
        self.reports = collect_enabled_reports(reports, NLP)
        self.lexicon = WordLookup(lexicon)

    def __call__(self, messages: DataFrame) -> DataFrame:
        """Append one result per report to the `reports` column."""
        scored = self._rate(messages)
        return scored.withColumn("reports", append_results(self._results())).select(
            messages.columns
        )

    def scores(
        self, messages: DataFrame, keep_columns: Sequence[str] = ("arrival",)
    ) -> DataFrame:
        """Return one row per message and report, with `keep_columns`, `report_id`, `polarity` and `subjectivity`."""
        exploded = self._rate(messages).select(*keep_columns, inline(self._results()))
        return exploded.select(
            *keep_columns, col("id").alias("report_id"), "polarity", "subjectivity"
        )

    def rated_ids(self) -> list[str]:
        """Return the IDs of the reports whose results include sentiment metrics."""
        return [
            report["_id"] for report in self.reports if report.mode == SENTIMENT_MODE
        ]

    def _rate(self, messages: DataFrame) -> DataFrame:
        matched = self.lexicon.with_matches(
            messages, locale_to_language("metadata.lang"), col("metadata.message_words")
        )
        with_terms = matched.withColumn("terms", _term_contributions())
        return with_terms.withColumns(
            {
                "_polarity": _mean_contribution("polarity"),
                "_subjectivity": _mean_contribution("subjectivity"),
            }
        )

    def _results(self) -> Column:
        metrics = {"polarity": col("_polarity"), "subjectivity": col("_subjectivity")}
        results = [
            result(
                lit(report["_id"]), **(metrics if report.mode == SENTIMENT_MODE else {})
            )
            for report in self.reports
        ]
        return array(*results).cast(schemas.RESULTS)


def _term_contributions() -> Column:
    """Return the polarity and subjectivity of each term in `matches`, adjusted for intensifiers and negators."""

    def preceded_by(role: str, offset: int) -> str:
        return f"(get(matches, i - {offset}).role = '{role}' AND get(matches, i - {offset}).place = word.place - {offset})"

    is_intensified = preceded_by("intensifier", 1)
    is_negated = f"{preceded_by('negator', 1)} OR ({is_intensified} AND {preceded_by('negator', 2)})"
    intensity = f"if({is_intensified}, coalesce(get(matches, i - 1).intensity, 1), 1)"
    polarity = f"greatest(-1, least(1, coalesce(word.polarity, 0) * {intensity})) * if({is_negated}, {NEGATION}D, 1)"
    subjectivity = (
        f"greatest(0, least(1, coalesce(word.subjectivity, 0) * {intensity}))"
    )
    contribution = f"if(word.role = 'term', struct({polarity} AS polarity, {subjectivity} AS subjectivity), NULL)"
    return expr(f"array_compact(transform(matches, (word, i) -> {contribution}))")


def _mean_contribution(metric: str) -> Column:
    """Average `metric` over `terms`, summing in token order so duplicate messages get exactly the same value."""
    return expr(
        f"aggregate(terms.{metric}, 0D, (total, value) -> total + value) / greatest(size(terms), 1)"
    )
