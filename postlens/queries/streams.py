"""Queries that run a streaming job until all available input is processed, then return its output.

Each accepts an optional `stream` of its source table's rows, in micro-batches of any size. By default it streams
the table in the data folder as a single micro-batch, because the files are not guaranteed to be in arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.functions.numbers import max_finite
from postlens.operators.analysers import Chain
from postlens.plans import deployment
from postlens.queries.common import (
    DEMO_SECRET,
    flat_message_columns,
    create_temp_store,
    store_summary,
    build_topic_analyser,
    build_topic_pipeline,
)
from postlens.session import new_temp_path
from postlens.sources.tables import read_table, stream_table
from postlens.streaming import imports, monitors, saver
from postlens.streaming.feed import WRITE_BATCH_SIZE


def live_import_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Import the region's Dutch live posts as pseudonymised messages."""
    output_path = new_temp_path(spark, "live-import")
    imports.start_live_import(
        stream or stream_table(spark, folder, "live_statuses"), output_path, DEMO_SECRET
    ).awaitTermination()
    return imports.read_live_import(spark, output_path).select(
        "arrival.received_at", *flat_message_columns()
    )


def live_stream_to_store(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Stream the live feed into the store and return a summary of the store."""
    store = create_temp_store(spark)
    statuses_df = stream or stream_table(spark, folder, "live_statuses", spread=True)
    saver.start_live_stream(
        statuses_df, store, build_topic_pipeline(spark, folder)
    ).awaitTermination()
    return store_summary(store)


def raw_feed_all_analysers_stream(
    spark: SparkSession,
    folder: str,
    stream: DataFrame | None = None,
    analysers: Sequence[str] = deployment.ANALYSERS,
) -> DataFrame:
    """Return each stored live post's top topic score, polarity, predicted location and predicted author age."""
    table_names = (
        "report_defs",
        "word_vectors",
        "sentiment_lexicon",
        "live_statuses",
        "stored_messages",
        "annotations",
    )
    reports_df, vectors_df, lexicon_df, history_df, stored_df, annotations_df = (
        read_table(spark, folder, name) for name in table_names
    )
    store = create_temp_store(spark)
    models_path = new_temp_path(spark, "models")
    deployment.train_predictors(
        models_path, history_df, stored_df, annotations_df, vectors_df
    )
    pipeline = Chain(
        DEMO_SECRET,
        deployment.load_all_analysers(
            analysers, reports_df, vectors_df, lexicon_df, models_path
        ),
    )
    statuses_df = stream or stream_table(spark, folder, "live_statuses", spread=True)
    saver.start_live_stream(statuses_df, store, pipeline).awaitTermination()
    return store.read().select(
        "metadata.url",
        "author",
        col("metadata.date").alias("posted_at"),
        max_finite("reports.score").alias("top_score"),
        max_finite("reports.polarity").alias("polarity"),
        "predictions.lon",
        "predictions.lat",
        col("predictions.age").alias("predicted_age"),
    )


def queue_to_store_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Run all pipeline stages on the incoming messages and return a summary of the store."""
    store = create_temp_store(spark)
    messages_df = stream or stream_table(
        spark, folder, "incoming_messages", spread=True
    )
    saver.start_queue_stream(
        messages_df, store, build_topic_pipeline(spark, folder)
    ).awaitTermination()
    return store_summary(store)


def saver_stream_upsert(
    spark: SparkSession,
    folder: str,
    stream: DataFrame | None = None,
    batch_size: int = WRITE_BATCH_SIZE,
) -> DataFrame:
    """Upsert the stream of analyser deliveries into the stored messages and return a summary of the store."""
    store = create_temp_store(spark)
    existing_df = read_table(spark, folder, "stored_messages", spread=True)
    deliveries_df = stream or _stream_deliveries(spark, folder)
    saver.start_delivery_stream(
        deliveries_df, store, existing_df, batch_size=batch_size
    ).awaitTermination()
    return store_summary(store)


def saver_write_log_stream(
    spark: SparkSession,
    folder: str,
    stream: DataFrame | None = None,
    batch_size: int = WRITE_BATCH_SIZE,
) -> DataFrame:
    """Return the write log of what each batch of deliveries inserted, updated or left unchanged in the store."""
    store = create_temp_store(spark)
    existing_df = read_table(spark, folder, "stored_messages", spread=True)
    deliveries_df = stream or _stream_deliveries(spark, folder)
    saver.start_delivery_stream(
        deliveries_df, store, existing_df, batch_size=batch_size, logged=True
    ).awaitTermination()
    return saver.read_write_log(store)


def hourly_topic_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Aggregate post count, hit count and mean score by topic and event-time hour, including late posts."""
    job = monitors.HourlyTopicsJob(
        spark, new_temp_path(spark, "hours"), build_topic_analyser(spark, folder)
    )
    return job.drain(
        stream or stream_table(spark, folder, "incoming_messages", spread=True)
    )


def author_profile_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Return each author's topic profile after processing all deliveries, redeliveries and revisions."""
    return monitors.AuthorProfiles(spark, new_temp_path(spark, "profiles")).drain(
        stream or _stream_deliveries(spark, folder)
    )


def top_messages_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None, k: int = 20
) -> DataFrame:
    """Return the `k` highest-scoring delivered posts for each report."""
    return monitors.TopPosts(spark, new_temp_path(spark, "top-posts"), k).drain(
        stream or _stream_deliveries(spark, folder)
    )


def analysis_pairing_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Track which of the topic and sentiment analysers have produced a result for each delivered post."""
    return monitors.AnalysisPairing(spark, new_temp_path(spark, "pairing")).drain(
        stream or _stream_deliveries(spark, folder)
    )


def latest_feed_stream(
    spark: SparkSession, folder: str, stream: DataFrame | None = None
) -> DataFrame:
    """Return the latest delivery in each write batch."""
    return monitors.LatestFeed(spark, new_temp_path(spark, "feed")).drain(
        stream or _stream_deliveries(spark, folder)
    )


def _stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "save_queue")
