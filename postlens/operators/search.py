"""Query messages by score, date or key."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, map_from_arrays

from postlens.functions.messages import select_metadata_fields
from postlens.operators.cleaning import (
    STRICT,
    CleaningRules,
    filter_raw_messages,
    split_words,
)
from postlens.operators.joins import fits_broadcast, lookup_join
from postlens.operators.merge import has_url
from postlens.operators.ordering import first_per_key, number_rows, top_per_group
from postlens.operators.results import explode_best_scores
from postlens.operators.topics import TopicAnalyser
from postlens.session import materialise

# Round scores to this many decimals before ranking, so floating-point noise cannot change the order.
RANKING_DECIMALS = 9


def top_messages(
    stored_messages: DataFrame, reports: DataFrame, k: int, min_score: float
) -> DataFrame:
    """Return the top `k` messages scoring at least `min_score` per defined report, breaking ties by URL, then ID."""
    scores = explode_best_scores(
        stored_messages, col("_id").alias("message_id"), "metadata.url", "message"
    )
    sort_order = [desc("score"), asc_nulls_last("url"), "message_id"]
    top_k = top_per_group(
        scores.filter(col("score") >= min_score), "report_id", sort_order, k
    )
    report_names = reports.select(
        col("_id").alias("report_id"), col("name").alias("report_name")
    )
    return top_k.join(report_names, "report_id").select(
        "report_id", "report_name", "rank_no", "message_id", "url", "message", "score"
    )


def top_records(
    records: DataFrame, reports: DataFrame, k: int, min_score: float
) -> DataFrame:
    """Return the top `k` records scoring at least `min_score` per defined report, with `rank_no` and `score`.

    Scores that are equal after rounding are ordered by URL.
    """
    scores = explode_best_scores(
        records, select_metadata_fields("url", "date"), "author", "message"
    ).filter(col("score") >= min_score)
    top_k = top_per_group(
        scores,
        "report_id",
        [F.round("score", RANKING_DECIMALS).desc(), "metadata.url"],
        k,
    )
    return lookup_join(
        top_k, reports.select(col("_id").alias("report_id")), "report_id", "semi"
    )


def deduplicate_posts(
    raw_messages: DataFrame, rules: CleaningRules = STRICT
) -> DataFrame:
    """Return the first raw message per URL that passes filtering and cleaning, with its tokens in `metadata`."""
    valid_messages = filter_raw_messages(raw_messages, rules=rules).filter(has_url())
    projected = valid_messages.select(
        "arrival", "message", select_metadata_fields("url", "type")
    )
    return split_words(first_per_key(projected, "metadata.url", "arrival"))


def top_posts(raw_messages: DataFrame, analyser: TopicAnalyser, k: int) -> DataFrame:
    """Return the top `k` posts per topic, computed directly from raw messages without a store."""
    scores = analyser.scores(deduplicate_posts(raw_messages)).select(
        "report_id", "metadata.url", "score", "scored_words"
    )
    top_k = top_per_group(
        scores, "report_id", [F.round("score", RANKING_DECIMALS).desc(), "url"], k
    )
    topic_names = lit([topic.name for topic in analyser.topics]).cast("array<string>")
    report_name = map_from_arrays(analyser.report_ids(), topic_names)[col("report_id")]
    return top_k.select(
        "report_id",
        report_name.alias("report_name"),
        "rank_no",
        "url",
        "score",
        "scored_words",
    )


def messages_between(
    stored_messages: DataFrame, start: datetime, end: datetime, tiebreaker: str = "_id"
) -> DataFrame:
    """Return the messages posted in [`start`, `end`), numbered in `seq_no` by date and `tiebreaker`.

    Naive datetimes are treated as UTC. If the store is partitioned by day, only matching partitions are read.
    """
    start, end = (
        bound.astimezone(UTC) if bound.tzinfo else bound.replace(tzinfo=UTC)
        for bound in (start, end)
    )
    if "post_day" in stored_messages.columns:
        stored_messages = stored_messages.filter(
            col("post_day").between(start.date(), end.date())
        )
    posted_at = col("metadata.date")
    return number_rows(
        stored_messages.filter((posted_at >= start) & (posted_at < end)),
        ["metadata.date", tiebreaker],
        "seq_no",
        1,
    )


def lookup_by_url(
    stored_messages: DataFrame, keys: DataFrame, max_keys: int | None = None
) -> DataFrame:
    """Return the stored messages whose URL appears in the `url` column of `keys`, which may be of any size.

    `max_keys` is an optional upper bound on the number of keys. If that many can be broadcast, counting is skipped.
    """
    keyed_messages = stored_messages.filter(has_url()).withColumn(
        "url", col("metadata.url")
    )
    size_hint = (
        max_keys if max_keys is not None and fits_broadcast(keys, max_keys) else None
    )
    return lookup_join(
        keyed_messages,
        materialise(keys.select("url").distinct(), "urls"),
        "url",
        "semi",
        size_hint,
    ).drop("url")
