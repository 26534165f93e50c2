"""Coverage and accuracy audits of the stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from postlens.functions.numbers import is_finite
from postlens.functions.times import utc_week
from postlens.operators.frames import from_records
from postlens.operators.joins import lookup_join
from postlens.operators.results import explode_best_scores, group_results_by_report


def report_coverage(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Count messages with a result, without one, and with conflicting scores, per defined or referenced report id."""
    finite_scores = F.filter("results.score", is_finite).alias("scores")
    has_conflict = array_min("scores") < array_max("scores")
    result_counts = (
        group_results_by_report(messages, ["score"])
        .select("report_id", finite_scores)
        .dropna(subset="report_id")
        .groupBy("report_id")
        .agg(count("*").alias("covered"), count_if(has_conflict).alias("conflicting"))
    )
    definitions = reports.select(
        col("_id").alias("report_id"), col("name").alias("report_name"), "enabled"
    )
    status = (
        when(col("report_name").isNull(), "undefined")
        .when(col("enabled"), "enabled")
        .otherwise("disabled")
    )
    missing = messages.count() - col("covered")
    return (
        result_counts.join(definitions, "report_id", "full")
        .fillna(0, ["covered", "conflicting"])
        .select(
            "report_id",
            "report_name",
            status.alias("status"),
            "covered",
            missing.alias("missing"),
            "conflicting",
        )
    )


def vocabulary_coverage(messages: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count in-vocabulary tokens, distinct out-of-vocabulary words and unscorable messages per week and importer."""
    group_keys = ["week_start", "source_import"]
    tokens = messages.select(
        utc_week("metadata.date").alias("week_start"),
        "metadata.source_import",
        "_id",
        posexplode_outer("metadata.message_words").alias("place", "word"),
    )
    joined = lookup_join(
        tokens, vectors.select("word", lit(True).alias("known")), "word", "left"
    )
    # Group known tokens by message and unknown tokens by word, so both distinct counts share one shuffle.
    is_known = col("known").isNotNull()
    distinct_key = when(is_known, col("_id")).otherwise(col("word"))
    partial_counts = joined.groupBy(
        *group_keys, "known", distinct_key.alias("item")
    ).agg(
        count("word").alias("tokens"),
        count_if(coalesce("place", lit(0)) == 0).alias("messages"),
    )
    totals = partial_counts.groupBy(*group_keys).agg(
        F.sum("messages").alias("messages"),
        (F.sum("messages") - count_if(is_known)).alias("unscorable"),
        F.sum("tokens").alias("tokens"),
        F.sum(when(is_known, col("tokens")).otherwise(0)).alias("known_tokens"),
        count_if(~is_known & col("item").isNotNull()).alias("unknown_words"),
    )
    return totals.withColumn("coverage", try_divide("known_tokens", "tokens"))


def threshold_evaluation(
    messages: DataFrame,
    labels: DataFrame,
    report_id: str | None,
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of one report's scores against `labels`, per threshold."""
    thresholds = lit(list(threshold_pcts))
    scores = explode_best_scores(messages, "metadata.url").filter(
        col("report_id") == lit(report_id)
    )
    max_threshold_met = array_max(
        F.filter(thresholds, lambda pct: col("score") >= pct / 100)
    )
    histogram = (
        lookup_join(scores, labels, "url")
        .groupBy("label", max_threshold_met.alias("reached"))
        .count()
    )
    # Add an all-null row so every threshold appears in the output, even if no messages are labelled.
    padded = histogram.union(
        from_records(
            messages.sparkSession, [{}], "label boolean, reached int, count bigint"
        )
    )
    per_threshold = padded.withColumn("threshold_pct", explode(thresholds))
    predicted_positive = "coalesce(reached >= threshold_pct, false)"
    conditions = {
        "true_pos": f"label AND {predicted_positive}",
        "false_pos": f"NOT label AND {predicted_positive}",
        "false_neg": f"label AND NOT {predicted_positive}",
        "true_neg": f"NOT label AND NOT {predicted_positive}",
    }
    counts = [
        expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    rates = {
        "precision_rate": expr("try_divide(true_pos, true_pos + false_pos)"),
        "recall_rate": expr("try_divide(true_pos, true_pos + false_neg)"),
    }
    return per_threshold.groupBy("threshold_pct").agg(*counts).withColumns(rates)
