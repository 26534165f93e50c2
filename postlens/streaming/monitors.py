"""Streaming jobs that maintain dashboard tables. Each micro-batch writes only its changes."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from postlens.functions import text
from postlens.functions.messages import result_count
from postlens.functions.numbers import max_finite
from postlens.functions.times import utc_hour
from postlens.operators.cleaning import filter_raw_messages
from postlens.operators.frames import union_all
from postlens.operators.merge import has_url
from postlens.operators.ordering import top_per_group
from postlens.operators.results import explode_best_scores, with_best_scores
from postlens.operators.topics import HIT_SCORE, TopicAnalyser
from postlens.sinks.versioned import VersionedTable, latest_per_key, sum_per_key
from postlens.streaming.feed import WRITE_BATCH_SIZE, SampledFeed
from postlens.streaming.job import StreamJob, consume_replayed_batch


class AnalysisPairing(StreamJob):
    """Tracks which analyser results have arrived and which are pending for each URL in a delivery stream."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "url string, deliveries bigint, topic_arrival bigint, sentiment_arrival bigint, "
            "top_score double, polarity double, status string"
        )
        self.posts = VersionedTable(
            spark, f"{self.folder}/posts", schema, latest_per_key("url")
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        metric_cols = [
            max_finite(f"reports.{name}").alias(name) for name in ("score", "polarity")
        ]
        metrics_df = stream.filter(has_url()).select(
            "metadata.url", "arrival", *metric_cols
        )

        def first_arrival_with(metric: str) -> Column:
            return F.min(when(col(metric).isNotNull(), col("arrival")))

        posts_df = metrics_df.groupBy("url").agg(
            count("*").alias("deliveries"),
            first_arrival_with("score").alias("topic_arrival"),
            first_arrival_with("polarity").alias("sentiment_arrival"),
            F.max("score").alias("top_score"),
            F.max("polarity").alias("polarity"),
        )
        has_topic = col("top_score").isNotNull()
        has_sentiment = col("polarity").isNotNull()
        status = (
            when(has_topic & has_sentiment, "complete")
            .when(has_topic, "topic_only")
            .when(has_sentiment, "sentiment_only")
        )
        return posts_df.withColumn("status", status.otherwise("none"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.posts.version() >= batch_id:
            consume_replayed_batch(batch)
        else:
            self.posts.append(batch, batch_id)

    def read(self) -> DataFrame:
        return self.posts.read()


class HourlyTopicsJob(StreamJob):
    """Aggregates raw messages into post count, hit count and mean score per topic and posting hour.

    Messages are deduplicated by URL, keeping the first. The only streaming state is a count per URL.
    Micro-batches must be in arrival order.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, analyser: TopicAnalyser
    ) -> None:
        super().__init__(spark, folder)
        self.analyser = analyser
        schema = "report_id string, hour_start timestamp, posts bigint, hits bigint, score_sum double"
        self.hours = VersionedTable(
            spark,
            f"{self.folder}/hours",
            schema,
            sum_per_key("report_id", "hour_start"),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        # `dropDuplicates` would shuffle every duplicate and keep an arbitrary one within a micro-batch. Instead,
        # messages bypass the state store and are unioned with a running count per URL.
        filtered_df = filter_raw_messages(stream).filter(has_url())
        post = struct("metadata.date", "metadata.type", "message")
        posts_df = filtered_df.select("metadata.url", "arrival", post.alias("post"))
        return union_all(
            [posts_df, posts_df.groupBy("url").agg(count("*").alias("so_far"))]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.hours.version() >= batch_id:
            consume_replayed_batch(batch)
        else:
            self.hours.append(self._increments(batch), batch_id)

    def read(self) -> DataFrame:
        return (
            self.hours.read()
            .withColumn("mean_score", col("score_sum") / col("posts"))
            .drop("score_sum")
        )

    def _increments(self, batch: DataFrame) -> DataFrame:
        is_new = (count("arrival") == F.max("so_far")).alias("is_new")
        deduplicated_df = batch.groupBy("url").agg(
            min_by("post", "arrival").alias("post"), is_new
        )
        metadata = struct(
            "post.date", "post.type", text.tokens("post.message").alias("message_words")
        )
        new_posts_df = deduplicated_df.filter("is_new AND post.date IS NOT NULL")
        scores_df = self.analyser.scores(
            new_posts_df.select(metadata.alias("metadata"))
        )
        return scores_df.groupBy(
            "report_id", utc_hour("metadata.date").alias("hour_start")
        ).agg(
            count("*").alias("posts"),
            count_if(col("score") >= HIT_SCORE).alias("hits"),
            F.sum("score").alias("score_sum"),
        )


class AuthorProfiles(StreamJob):
    """Aggregates deliveries into post count, hit count, mean score and max score per author and report.

    A post is attributed to the author of its first delivery, and a higher score replaces its previous score.
    Spark's state store holds each post's author and its best scores from each micro-batch, so a
    micro-batch only touches the posts it contains. Micro-batches must be in arrival order.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "author string, report_id string, posts bigint, hits bigint, score_sum double, max_score double"
        merge_fn = sum_per_key("author", "report_id", largest=("max_score",))
        self.profiles = VersionedTable(
            spark, f"{self.folder}/profiles", schema, merge_fn
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        best_scores_df = with_best_scores(
            stream.filter(has_url()), "metadata.url", "arrival", "author"
        )
        scores_df = best_scores_df.select(
            "url", "author", "arrival", inline_outer("best")
        )
        deduplicated_df = scores_df.mapInArrow(
            _deduplicate_deliveries, f"{scores_df.schema.toDDL()}, batch_id bigint"
        )
        result = struct(col("report_id").alias("id"), "score", "batch_id")
        return deduplicated_df.groupBy("url").agg(
            min_by("author", struct("batch_id", "arrival")).alias("author"),
            collect_set(when(isnotnull("report_id"), result)).alias("reports"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.profiles.version() >= batch_id:
            consume_replayed_batch(batch)
        else:
            self.profiles.append(
                self._increments(_get_score_increases(batch, batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        mean_score = (col("score_sum") / col("posts")).alias("mean_score")
        return self.profiles.read().select(
            "author", "report_id", "posts", "hits", mean_score, "max_score"
        )

    @staticmethod
    def _increments(score_increases_df: DataFrame) -> DataFrame:
        old_score, new_score = col("old"), col("new")
        return score_increases_df.groupBy("author", "report_id").agg(
            count_if(old_score.isNull()).alias("posts"),
            (count_if(new_score >= HIT_SCORE) - count_if(old_score >= HIT_SCORE)).alias(
                "hits"
            ),
            F.sum(new_score - coalesce(old_score, lit(0.0))).alias("score_sum"),
            F.max(new_score).alias("max_score"),
        )


def _deduplicate_deliveries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first author and best score per URL and report in each Arrow batch, and add the stream's `batch_id`.

    This limits state growth for a repeatedly delivered URL, even if every duplicate has a different author or score.
    """
    batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    first_author = ("author", "first", pc.ScalarAggregateOptions(skip_nulls=False))
    for batch in batches:
        groups = (
            pa.table(batch)
            .sort_by("arrival")
            .group_by(["url", "report_id"], use_threads=False)
        )
        aggregated = groups.aggregate(
            [first_author, ("arrival", "min"), ("score", "max")]
        )
        column_mapping = {
            "author_first": "author",
            "arrival_min": "arrival",
            "score_max": "score",
        }
        aggregated = aggregated.rename_columns(column_mapping).select(
            batch.schema.names
        )
        yield from aggregated.append_column(
            "batch_id", pa.repeat(batch_id, len(aggregated))
        ).to_batches()


def _get_score_increases(post_state_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the `old` and `new` value of each best score that first appeared or increased in this micro-batch."""
    previous_results = F.filter(
        "reports", lambda result: result["batch_id"] < batch_id
    ).alias("earlier")
    best_scores_df = explode_best_scores(
        post_state_df.filter(isnotnull("author")), "author", previous_results
    )
    old_score = array_max(
        F.filter("earlier", lambda result: result["id"] == col("report_id"))["score"]
    )
    changes_df = best_scores_df.select(
        "author", "report_id", old_score.alias("old"), col("score").alias("new")
    )
    return changes_df.filter("old IS DISTINCT FROM new")


class TopPosts(StreamJob):
    """Maintains the top `k` posts by score for each report in a delivery stream.

    A post's score never decreases, so the published rankings are the only state required.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 20) -> None:
        super().__init__(spark, folder)
        self.k = k
        schema = "report_id string, rank_no int, url string, score double"
        self.lists = VersionedTable(spark, f"{self.folder}/lists", schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        return explode_best_scores(stream.filter(has_url()), "metadata.url").drop("hit")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        candidates_df = batch.unionByName(self.lists.read().drop("rank_no"))
        best_scores_df = candidates_df.groupBy("report_id", "url").agg(
            F.max("score").alias("score")
        )
        self.lists.replace(
            top_per_group(best_scores_df, "report_id", [desc("score"), "url"], self.k)
        )

    def read(self) -> DataFrame:
        return self.lists.read()


class LatestFeed(StreamJob):
    """Publishes a `SampledFeed` of deliveries without writing to a message store."""

    def __init__(
        self, spark: SparkSession, folder: str, size: int = WRITE_BATCH_SIZE
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            "batch_no bigint, deliveries bigint, arrival bigint, "
            "url string, author string, message string, entries bigint"
        )
        self.feed = SampledFeed(spark, f"{self.folder}/feed", size, schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "arrival",
            "metadata.url",
            "author",
            "message",
            result_count().alias("entries"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.feed.publish(batch, batch_id)

    def read(self) -> DataFrame:
        return self.feed.read()
