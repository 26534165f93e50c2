"""Project, group and flatten the results nested in stored messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode_outer,
    expr,
    get,
    inline_outer,
    sort_array,
)

from postlens.functions.numbers import is_finite
from postlens.operators.topics import HIT_SCORE


def project_results(*measures: str) -> Column:
    """Project a message's results to `report_id` and the given measures, so the scan can prune other fields."""
    fields = [col(f"reports.{name}").alias(name) for name in measures]
    return arrays_zip(col("reports.id").alias("report_id"), *fields)


def group_results_by_report(
    messages: DataFrame, measures: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Return one row per message and `report_id`, with `keep_cols` and that report's `results` from `project_results`.

    A message without results yields one row with null `report_id` and `results`. Each array is grouped
    by sorting it within the row, which avoids a shuffle.
    """
    is_group_end = (
        "i = size(sorted) - 1 OR NOT result.report_id <=> sorted[i + 1].report_id"
    )
    group_ends = f"array_compact(transform(sorted, (result, i) -> if({is_group_end}, i + 1, NULL)))"
    group_start = "coalesce(get(ends, i - 1), 0)"
    groups = f"transform(ends, (last, i) -> slice(sorted, {group_start} + 1, last - {group_start}))"
    return (
        messages.select(
            *keep_cols, sort_array(project_results(*measures)).alias("sorted")
        )
        .withColumn("ends", expr(group_ends))
        .withColumn("results", explode_outer(expr(groups)))
        .withColumn("report_id", expr("results[0].report_id"))
        .drop("sorted", "ends")
    )


def with_best_scores(messages: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select `keep_cols` and `best`, an array of each `report_id` and its maximum finite `score`, sorted by id.

    Rescoring can leave a message with several results for one report. They are deduplicated within
    the row, which avoids a shuffle.
    """
    valid_results = F.filter(
        project_results("score"),
        lambda result: result["report_id"].isNotNull() & is_finite(result["score"]),
    )
    with_sorted_results = messages.select(
        *keep_cols, sort_array(valid_results).alias("best")
    )
    last_per_id = F.filter(
        "best",
        lambda result, index: ~result["report_id"].eqNullSafe(
            get("best", index + 1)["report_id"]
        ),
    )
    return with_sorted_results.withColumn("best", last_per_id)


def explode_best_scores(
    messages: DataFrame, *keep_cols: Column | str, hit_score: float = HIT_SCORE
) -> DataFrame:
    """Return one row per message and scored report, with `keep_cols`, `report_id`, `score` and `hit`."""
    # With a plain `inline`, Spark would evaluate the array a second time to check that it is not empty.
    exploded = (
        with_best_scores(messages, *keep_cols)
        .select("*", inline_outer("best"))
        .drop("best")
    )
    return exploded.filter(col("report_id").isNotNull()).withColumn(
        "hit", col("score") >= hit_score
    )
