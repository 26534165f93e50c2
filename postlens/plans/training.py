"""Train and save a word embedding model from a Wikipedia dump."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.learning import corpus
from postlens.learning.embeddings import (
    DEFAULT_TRAINING_CONFIG,
    Training,
    train_vectors,
)
from postlens.operators.word_model import WordModel
from postlens.sinks.versioned import VersionedTable, read_current
from postlens.sources.files import Source
from postlens.sources.wiki import read_pages

_WEIGHTED_WORD_SCHEMA = (
    "id bigint, word string, word_id bigint, occurrences bigint, weight double"
)


class WikiCorpus:
    """Corpus tables derived from a set of wiki pages and stored under `folder`.

    Each table is built lazily on first access. Fully written tables are reused after a restart.
    """

    def __init__(self, pages: DataFrame, folder: str) -> None:
        self.pages = pages
        self.folder = folder

    @cached_property
    def articles(self) -> DataFrame:
        """The tokenised articles, with one token list per article."""
        return self._built_once(
            "corpus", schemas.ARTICLE, lambda: corpus.articles(self.pages)
        )

    def dictionary(self) -> DataFrame:
        """Return the pruned dictionary."""
        return self._built_once(
            "dictionary",
            schemas.DICTIONARY_WORD,
            lambda: corpus.dictionary(self.articles),
        )

    def weights(self) -> DataFrame:
        """Return the term counts and TF-IDF weights of the dictionary words in each article."""
        return self._built_once(
            "tfidf",
            _WEIGHTED_WORD_SCHEMA,
            lambda: corpus.tfidf(self.articles, self.dictionary()),
        )

    def _built_once(
        self, name: str, schema: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        table = VersionedTable(self.pages.sparkSession, f"{self.folder}/{name}", schema)
        if not table.exists():
            table.replace(build())
        return table.read()


def train_model_from_dump(
    spark: SparkSession,
    dump: Source,
    folder: str,
    config: Training = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Write a dump's corpus and dictionary, then train word vectors, save them to `<folder>/model` and return them."""
    wiki_corpus = WikiCorpus(read_pages(spark, dump), folder)
    wiki_corpus.dictionary()
    return train_model(wiki_corpus.articles, f"{folder}/model", config)


def train_model(
    texts: DataFrame, path: str, config: Training = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Train on the token lists in column `words`, save the vectors for `load_model`, and return them."""
    return VersionedTable(texts.sparkSession, path).replace(
        train_vectors(texts, config)
    )


def load_model(spark: SparkSession, path: str) -> WordModel:
    """Load a saved model, or any Parquet table with `word` and `vector` columns."""
    return WordModel(read_current(spark, path, schemas.WORD_VECTOR))
