"""Per-author topic analytics. Rows are pre-aggregated before shuffling to avoid skew from prolific authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lag,
    row_number,
    unix_micros,
    when,
)

from postlens.functions.times import SECONDS_PER_HOUR, period_index
from postlens.operators.results import explode_best_scores


def topic_profiles(messages: DataFrame) -> DataFrame:
    """Aggregate scores and hits per author and report; `is_main` flags the author's report with the most hits."""
    scores = explode_best_scores(
        messages.filter(col("author").isNotNull()), "author", "metadata.date"
    )
    profiles = scores.groupBy("author", "report_id").agg(
        count("*").alias("messages"),
        count_if("hit").alias("hits"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.max(when(col("hit"), col("date"))).alias("last_hit"),
    )
    rank_window = Window.partitionBy("author").orderBy(desc("hits"), "report_id")
    return profiles.withColumn(
        "is_main", (row_number().over(rank_window) == 1) & (col("hits") > 0)
    )


def topic_episodes(messages: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Sessionize each author's hits per topic, starting a new episode after a gap of more than `gap_hours`.

    Hits in the same `gap_hours` time bucket always belong to the same episode. They are pre-aggregated,
    so the window processes one row per bucket regardless of how much an author posts.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    valid_messages = messages.filter(
        col("author").isNotNull() & col("metadata.date").isNotNull()
    )
    hits = explode_best_scores(valid_messages, "author", "metadata.date").filter("hit")
    buckets = hits.groupBy(
        "author", "report_id", period_index("date", gap_seconds)
    ).agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        count("*").alias("hits"),
        F.max("score").alias("peak"),
    )
    time_window = Window.partitionBy("author", "report_id").orderBy("first")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(time_window))
    with_gap_flag = buckets.withColumn(
        "after_pause", idle_micros > gap_seconds * 1_000_000
    )
    return (
        with_gap_flag.withColumn("episode", count_if("after_pause").over(time_window))
        .groupBy("author", "report_id", "episode")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("hits").alias("hits"),
            F.max("peak").alias("peak_score"),
        )
        .drop("episode")
    )
