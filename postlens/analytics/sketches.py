"""Single-pass approximate aggregations for very large inputs. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from postlens.functions.times import utc_week
from postlens.operators.results import explode_best_scores

# 2**14 HyperLogLog registers have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total item count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 256


def topic_authors(messages: DataFrame) -> DataFrame:
    """Count hits and approximate distinct authors per report, for each week and overall (`period` = 'all')."""
    valid_messages = messages.filter(
        col("author").isNotNull() & col("metadata.date").isNotNull()
    )
    hits = explode_best_scores(
        valid_messages, "author", utc_week("metadata.date").alias("week")
    ).filter("hit")
    # Hash the author names because the HLL sketch ignores empty strings.
    weekly_sketches = hits.groupBy("report_id", "week").agg(
        count("*").alias("hits"),
        hll_sketch_agg(xxhash64("author"), _REGISTER_BITS).alias("sketch"),
    )
    periods = weekly_sketches.withColumn(
        "period", explode(array(col("week").cast("string"), lit("all")))
    )
    return periods.groupBy("report_id", "period").agg(
        F.sum("hits").alias("hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
    )


def score_percentiles(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate score percentiles, with one row per report and percentile (`pct`)."""
    estimates = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    per_report = (
        explode_best_scores(messages)
        .groupBy("report_id")
        .agg(count("*").alias("messages"), estimates.alias("score"))
    )
    exploded = per_report.select(
        "report_id",
        "messages",
        inline(arrays_zip(lit(list(percentiles)).alias("pct"), "score")),
    )
    return exploded.select("report_id", "pct", "messages", "score")


def frequent_words(texts: DataFrame, one_in: int) -> DataFrame:
    """Find the heavy hitters in the `words` array column: all words that make up at least 1 / `one_in` of the tokens.

    Words below half that threshold are never returned. `occurrences` never underestimates the true
    count, and overestimates it by less than half the threshold.
    """
    num_counters = 2 ** math.ceil(math.log2(2 * one_in * _FREQUENT_ITEMS_ERROR))
    bucket = (spark_partition_id() % _MERGE_TASKS).alias("share")
    tokens = texts.select(bucket, explode_outer("words").alias("word"))
    partial_sketches = (
        tokens.dropna()
        .groupBy("share")
        .agg(
            count("*").alias("tokens"),
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        )
    )
    # Combining zero sketches fails, so group by a constant, which yields no rows for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("tokens").alias("tokens"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    candidates = merged.select(
        "tokens", inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    )
    frequent = candidates.filter(col("count") * one_in >= col("tokens"))
    return frequent.select(col("item").alias("word"), col("count").alias("occurrences"))
