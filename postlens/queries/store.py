"""Queries that maintain or search the message store and the report table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, from_json, inline, size

from postlens.functions import variants
from postlens.functions.messages import select_metadata_fields, result_count
from postlens.functions.text import join_words
from postlens.operators import reports, rescoring, search
from postlens.operators.ingest import union_sources
from postlens.operators.merge import with_arrival_from_id
from postlens.operators.word_model import with_mean_vectors
from postlens.plans import maintenance
from postlens.queries.common import (
    create_temp_store,
    store_summary,
    build_topic_analyser,
    load_word_model,
)
from postlens.session import new_temp_path
from postlens.sinks.dumps import write_dump
from postlens.sources.dumps import read_dump
from postlens.sources.tables import read_table

EXAMS_REPORT = {
    "name": "Examens",
    "enabled": True,
    "type": reports.WORDVEC,
    "parameters": ["school", "examen"],
}
WEEK_START = datetime(2018, 1, 8, tzinfo=UTC)
WEEK_END = datetime(2018, 1, 15, tzinfo=UTC)


def initialize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the illness and exams reports and return the report table; `kept_id` is null for inserted rows."""
    existing_df = read_table(spark, folder, "report_defs")
    upserted_df = maintenance.initialize_reports(
        spark, new_temp_path(spark, "reports"), [EXAMS_REPORT], existing_df
    )
    return upserted_df.join(
        existing_df.select("_id", col("_id").alias("kept_id")), "_id", "left"
    ).select(
        "name",
        "kept_id",
        "enabled",
        "type",
        "mode",
        array_join("parameters", "|").alias("seeds"),
    )


def check_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's analyser, whether its definition is valid and whether its seeds are in the vocabulary."""
    return reports.check_reports(
        read_table(spark, folder, "report_defs"),
        read_table(spark, folder, "word_vectors"),
    )


def message_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the queued deliveries into the stored messages and return a summary of the store."""
    store = create_temp_store(spark)
    store.upsert(
        union_sources(
            with_arrival_from_id(_read_stored_messages(spark, folder, spread=True)),
            read_table(spark, folder, "save_queue"),
        )
    )
    return store_summary(store)


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store, deduplicating by URL, and return statistics for each day partition."""
    return maintenance.compact(
        create_temp_store(spark), _read_stored_messages(spark, folder)
    )


def export_store_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store as Extended JSON lines, read them back and extract the values from their type wrappers."""
    path = new_temp_path(spark, "dump")
    write_dump(_read_stored_messages(spark, folder, spread=True), path)
    dump_schema = (
        "_id struct<`$oid` string>, message string, reports array<struct<id string>>, "
        "metadata struct<date struct<`$date` bigint>, url variant>"
    )
    url = col("metadata.url")
    return (
        read_dump(spark, path)
        .select("line", inline(array(from_json("line", dump_schema))))
        .select(
            col("_id.$oid").alias("message_id"),
            "line",
            col("metadata.date.$date").alias("date_ms"),
            variants.as_string(variants.get_field(url, "$numberLong")).alias(
                "number_url"
            ),
            variants.as_string(url).alias("link_url"),
            "message",
            result_count().alias("entries"),
        )
    )


def top_messages(
    spark: SparkSession, folder: str, k: int = 100, min_score: float = 0.2
) -> DataFrame:
    """Return the `k` highest-scoring stored messages for each report."""
    return search.top_messages(
        _read_stored_messages(spark, folder),
        read_table(spark, folder, "report_defs"),
        k,
        min_score,
    )


def messages_between(
    spark: SparkSession,
    folder: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Return the stored messages in a date range, numbered in date order."""
    projected_df = _read_stored_messages(spark, folder).select(
        "_id", "author", "message", select_metadata_fields("date", "url")
    )
    in_range_df = search.messages_between(projected_df, start, end)
    posted_at = col("metadata.date").alias("posted_at")
    return in_range_df.select(
        "seq_no",
        col("_id").alias("message_id"),
        posted_at,
        "metadata.url",
        "author",
        "message",
    )


def lookup_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored messages whose URL appears in the annotations table."""
    return search.lookup_by_url(
        _read_stored_messages(spark, folder), read_table(spark, folder, "annotations")
    ).select(
        col("_id").alias("message_id"),
        "metadata.url",
        col("metadata.date").alias("posted_at"),
        "author",
        "message",
        result_count().alias("entries"),
    )


def message_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean word vector of each stored message."""
    return with_mean_vectors(
        _read_stored_messages(spark, folder, spread=True),
        load_word_model(spark, folder),
    ).select(
        col("_id").alias("message_id"),
        join_words("known_words").alias("scored_words"),
        size("known_words").cast("bigint").alias("n_known"),
        "vector",
    )


def rescore_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the whole store with the current word model and report what was added to each message."""
    return maintenance.rescore(
        create_temp_store(spark),
        build_topic_analyser(spark, folder),
        _read_stored_messages(spark, folder, spread=True),
    )


def backfill_missing_results(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the stored messages' missing results for active reports and return the added results."""
    stored_df = _read_stored_messages(spark, folder, spread=True)
    return maintenance.fill_missing(
        create_temp_store(spark), build_topic_analyser(spark, folder), stored_df
    ).select(
        "message_id",
        col("id").alias("report_id"),
        "score",
        join_words("scored_words").alias("scored_words"),
    )


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current word model's scores with the stored scores for each report."""
    return rescoring.compute_model_drift(
        _read_stored_messages(spark, folder, spread=True),
        build_topic_analyser(spark, folder),
    )


def _read_stored_messages(
    spark: SparkSession, folder: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, folder, "stored_messages", spread)
