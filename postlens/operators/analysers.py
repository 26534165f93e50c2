"""Load the enabled analysers and apply them to messages."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from postlens.functions.locales import DUTCH
from postlens.operators.cleaning import (
    STRICT,
    CleaningRules,
    clean,
    preprocess_messages,
    tokenise,
)
from postlens.operators.reports import NLP, WORDVEC
from postlens.operators.sentiment import SentimentAnalyser
from postlens.operators.topics import TopicAnalyser
from postlens.operators.word_model import WordModel

# An analyser appends results to the `reports` of tokenised messages, or sets their `predictions`.
Analyser = Callable[[DataFrame], DataFrame]


def load_analysers(
    enabled: Iterable[str],
    reports: DataFrame,
    vectors: DataFrame | None = None,
    lexicon: DataFrame | None = None,
) -> list[Analyser]:
    """Create built-in analysers by name. 'wordvec' requires word vectors and 'nlp' a sentiment lexicon."""
    analysers: list[Analyser] = []
    for name in dict.fromkeys(enabled):
        if name == WORDVEC and vectors is not None:
            analysers.append(TopicAnalyser(reports, WordModel(vectors)))
        elif name == NLP and lexicon is not None:
            analysers.append(SentimentAnalyser(reports, lexicon))
        else:
            raise ValueError(
                f"Cannot run {name!r}: use {WORDVEC!r} with word vectors or {NLP!r} with a lexicon."
            )
    return analysers


def apply_analysers(messages: DataFrame, analysers: Iterable[Analyser]) -> DataFrame:
    """Apply the analysers in sequence. They only append results, so the input does not need to be copied."""
    for analyser in analysers:
        messages = analyser(messages)
    return messages


@dataclass(frozen=True)
class Chain:
    """The processing stages applied to messages between import and storage."""

    secret: str = field(repr=False)
    analysers: Sequence[Analyser]
    language: str = DUTCH
    rules: CleaningRules = STRICT

    def __call__(self, messages: DataFrame) -> DataFrame:
        """Filter raw messages by language, then pseudonymise, clean, tokenise and analyse them."""
        return apply_analysers(
            preprocess_messages(messages, self.secret, self.language, self.rules),
            self.analysers,
        )

    def after_ingest(self, messages: DataFrame) -> DataFrame:
        """Clean, tokenise and analyse messages that an importer has already pseudonymised."""
        return apply_analysers(tokenise(clean(messages, self.rules)), self.analysers)
