"""Input loaders and output projections shared by the queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.operators.analysers import Chain
from postlens.operators.merge import results_by_report
from postlens.operators.topics import TopicAnalyser
from postlens.operators.word_model import WordModel
from postlens.session import new_temp_path
from postlens.sinks.store import MessageStore
from postlens.sources.tables import read_table

# This secret is public and only meant for the predefined queries. Production imports must supply their own.
DEMO_SECRET = "fixture-key"


def load_word_model(spark: SparkSession, folder: str) -> WordModel:
    """Load the word vectors saved in `folder`."""
    return WordModel(read_table(spark, folder, "word_vectors"))


def build_topic_analyser(spark: SparkSession, folder: str) -> TopicAnalyser:
    """Build a topic analyser for the active reports in `folder`."""
    return TopicAnalyser(
        read_table(spark, folder, "report_defs"), load_word_model(spark, folder)
    )


def build_topic_pipeline(spark: SparkSession, folder: str) -> Chain:
    """Build the full pipeline from raw messages to topic scores."""
    return Chain(DEMO_SECRET, [build_topic_analyser(spark, folder)])


def create_temp_store(spark: SparkSession) -> MessageStore:
    """Create an empty message store at a temporary path on shared storage."""
    return MessageStore(spark, new_temp_path(spark, "store"))


def store_summary(store: MessageStore) -> DataFrame:
    """Return one row per stored URL and report, with the message, entry count and highest score."""
    return results_by_report(store.read(), ["score"]).withColumnRenamed(
        "score", "best_score"
    )


def flat_message_columns() -> list[Column | str]:
    """Return the columns that flatten an imported message."""
    posted_at = col("metadata.date").alias("posted_at")
    metadata_cols = [
        f"metadata.{name}" for name in ("type", "source", "source_import", "lang")
    ]
    return ["metadata.url", posted_at, "author", "message", *metadata_cols]
