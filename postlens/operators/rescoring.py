"""Rescore stored messages. Results are append-only: existing ones are never changed or removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    size,
    struct,
    transform,
    when,
)

from postlens.functions.messages import (
    append_results,
    empty_results,
    select_metadata_fields,
)
from postlens.functions.numbers import max_finite
from postlens.operators.results import project_results
from postlens.operators.topics import HIT_SCORE, TopicAnalyser


def rescore(stored: DataFrame, analyser: TopicAnalyser) -> DataFrame:
    """Recompute each message's results and add those not already stored as `new_results`.

    Also adds a `changes` column that lists, per report, the new and old score, whether the result
    is new, and the resulting number of entries.
    """
    scored = analyser.with_results(
        stored.withColumn("reports", append_results(empty_results())), "fresh"
    )

    def is_new(result: Column) -> Column:
        return ~exists("reports", lambda old: old.eqNullSafe(result))

    def summarise_change(result: Column) -> Column:
        previous_results = F.filter("reports", lambda old: old["id"] == result["id"])
        return struct(
            result["id"].alias("report_id"),
            result["score"].alias("new_score"),
            max_finite(previous_results["score"]).alias("old_score"),
            is_new(result).alias("added"),
            (size(previous_results) + is_new(result).cast("bigint")).alias("entries"),
        )

    new_columns = {
        "changes": transform("fresh", summarise_change),
        "new_results": F.filter("fresh", is_new),
    }
    return scored.withColumns(new_columns).drop("fresh")


def backfill_missing_results(stored: DataFrame, analyser: TopicAnalyser) -> DataFrame:
    """Add results for the reports each message is missing, as both `new_results` and `changes`.

    The word lookup is skipped for messages that already have a result for every report.
    """
    existing_ids = coalesce("reports.id", array())
    missing_ids = array_except(analyser.report_ids(), existing_ids)
    words = when(size("missing") > 0, col("metadata.message_words"))
    scored = analyser.with_results(
        stored.withColumn("missing", missing_ids), "changes", words
    )
    backfilled = scored.withColumn(
        "changes",
        F.filter("changes", lambda result: array_contains("missing", result["id"])),
    )
    return backfilled.withColumn("new_results", col("changes")).drop("missing")


def compute_model_drift(
    stored: DataFrame, analyser: TopicAnalyser, hit_score: float = HIT_SCORE
) -> DataFrame:
    """Compare the analyser's scores with the stored scores per report, and count the hits gained and lost."""
    projected = stored.select(
        select_metadata_fields("type", "message_words"),
        project_results("score").alias("earlier"),
    )
    scores = analyser.scores(projected)
    previous_results = F.filter(
        "earlier", lambda result: result["report_id"] == col("report_id")
    )
    score_pairs = scores.select(
        "report_id", "score", max_finite(previous_results["score"]).alias("old")
    )
    old_score = col("old")
    new_score = col("score")
    return (
        score_pairs.filter(old_score.isNotNull())
        .groupBy("report_id")
        .agg(
            count("*").alias("messages"),
            avg(old_score).alias("mean_old"),
            avg(new_score).alias("mean_new"),
            avg(F.abs(new_score - old_score)).alias("mean_change"),
            count_if((old_score < hit_score) & (new_score >= hit_score)).alias(
                "gained"
            ),
            count_if((old_score >= hit_score) & (new_score < hit_score)).alias("lost"),
        )
    )
