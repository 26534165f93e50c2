"""Topic trends over time and correlations between topics, computed from the results of stored messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode_outer,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from postlens.functions.numbers import max_finite
from postlens.functions.times import utc_day, utc_week
from postlens.operators.ordering import top_per_group
from postlens.operators.results import explode_best_scores, with_best_scores
from postlens.operators.topics import HIT_SCORE
from postlens.session import checkpoint


def daily_trend(messages: DataFrame) -> DataFrame:
    """Aggregate scored messages, hits, hit rate, mean score and distinct authors with a hit, per report and day."""
    scores = explode_best_scores(
        _filter_dated_messages(messages),
        "author",
        utc_day("metadata.date").alias("post_day"),
    )
    return scores.groupBy("report_id", "post_day").agg(
        count("*").alias("messages"),
        count_if("hit").alias("hits"),
        (count_if("hit") / count("*")).alias("hit_share"),
        avg("score").alias("mean_score"),
        count_distinct(when(col("hit"), col("author"))).alias("hit_authors"),
    )


def outbreak_alerts(
    trend: DataFrame, baseline_days: int = 14, min_days: int = 7, min_z: float = 3.0
) -> DataFrame:
    """Flag days in a `daily_trend` result whose hit rate is at least `min_z` standard errors above the baseline.

    The baseline is the hit rate over the preceding `baseline_days`. The z-score is null if fewer than
    `min_days` of those days have data, or if the baseline rate is 0 or 1.
    """
    baseline_window = (
        Window.partitionBy("report_id")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = trend.select(
        "report_id",
        "post_day",
        "messages",
        "hits",
        count("*").over(baseline_window).alias("base_days"),
        *(
            coalesce(F.sum(name).over(baseline_window), lit(0)).alias(f"base_{name}")
            for name in ("messages", "hits")
        ),
    )
    # Cast to double because products of counts overflow 64-bit integers on large datasets.
    messages, hits, base_messages, base_hits = (
        col(name).cast("double")
        for name in ("messages", "hits", "base_messages", "base_hits")
    )
    excess = hits * base_messages - messages * base_hits
    z_score = try_divide(
        excess, sqrt(messages * base_hits * (base_messages - base_hits))
    )
    with_z_score = with_baseline.withColumn(
        "z_score", when(col("base_days") >= min_days, z_score)
    )
    return with_z_score.withColumn(
        "alert", coalesce(col("z_score") >= min_z, lit(False))
    )


def weekly_mood(messages: DataFrame) -> DataFrame:
    """Compute the mean mood (a message's maximum polarity) of hits and non-hits per report and week."""
    mood, is_hit = col("mood"), col("hit")
    week = utc_week("metadata.date").alias("week_start")
    scores = explode_best_scores(
        _filter_dated_messages(messages),
        week,
        max_finite("reports.polarity").alias("mood"),
    )
    return (
        scores.filter(mood.isNotNull())
        .groupBy("report_id", "week_start")
        .agg(
            count_if(is_hit).alias("hits"),
            count_if(~is_hit).alias("others"),
            avg(when(is_hit, mood)).alias("hit_mood"),
            avg(when(~is_hit, mood)).alias("other_mood"),
            count_if(is_hit & (mood < 0)).alias("negative_hits"),
        )
    )


def distinctive_words(messages: DataFrame, k: int, min_hits: int = 3) -> DataFrame:
    """Return each report's top `k` words, ranked by smoothed lift in hits versus non-hits."""
    # Add a null sentinel word to every message so the same pass also computes each report's message totals.
    words = array_union(array(lit(None)), coalesce("metadata.message_words", array()))
    counts = checkpoint(
        explode_best_scores(messages, words.alias("words"))
        .select("report_id", "hit", explode_outer("words").alias("word"))
        .groupBy("report_id", "word")
        .agg(count_if("hit").alias("in_hits"), count_if(~col("hit")).alias("in_others"))
        .filter(col("in_hits") >= min_hits)
    )
    in_hits = col("in_hits")
    in_others = col("in_others")
    totals = counts.filter(col("word").isNull()).select(
        "report_id", in_hits.alias("hits"), in_others.alias("others")
    )
    top_words = top_per_group(
        counts.dropna(),
        "report_id",
        [((in_hits + 1) / (in_others + 1)).desc(), "word"],
        k,
    )
    lift = ((in_hits + 1) / (col("hits") + 2)) / ((in_others + 1) / (col("others") + 2))
    with_lift = top_words.join(totals, "report_id").withColumn("lift", lift)
    return with_lift.select(
        "report_id", "rank_no", "word", "in_hits", "in_others", "lift"
    )


def report_correlation(messages: DataFrame, hit_score: float = HIT_SCORE) -> DataFrame:
    """Compute shared hits and the Pearson correlation for each pair of reports that scored the same messages.

    Pairs are generated from each message's small score array and partially aggregated before the shuffle.
    """
    exploded = with_best_scores(messages).select(
        "best", posexplode_outer("best").alias("place", "a")
    )
    pairs = exploded.select(
        "a", explode(F.slice("best", col("place") + 2, size("best"))).alias("b")
    )
    a, b = col("a.score"), col("b.score")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return pairs.groupBy(
        col("a.report_id").alias("report_a"), col("b.report_id").alias("report_b")
    ).agg(
        count("*").alias("messages"),
        count_if(least(a, b) >= hit_score).alias("both_hits"),
        count_if(greatest(a, b) >= hit_score).alias("either_hits"),
        when(
            has_variance, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        ).alias("correlation"),
    )


def _filter_dated_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(col("metadata.date").isNotNull())
