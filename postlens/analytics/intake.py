"""Ingestion metrics: input volumes, source overlap and cleaning outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from postlens.functions import text
from postlens.functions.locales import language_to_locale
from postlens.functions.times import from_epoch_millis, parse_plain_timestamp, utc_day
from postlens.operators.cleaning import LENIENT, STRICT, CleaningRules, clean
from postlens.operators.frames import with_column_computed_once
from postlens.operators.ingest import matches_language, filter_by_language
from postlens.sources import archives, exports

_DROP_REASONS = ("no_metadata", "not_dutch", "retweet", "link", "no_url")


def file_manifest(export_rows: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Summarise each input file: whether its importer selects it, its record counts and the imported date range."""

    def summarise_files(
        records: DataFrame, kind: str, marker: str, is_valid: Column, posted_at: Column
    ) -> DataFrame:
        has_marker = col("file_name").contains(marker)
        flagged = records.select(
            "file_name",
            (has_marker & is_valid).alias("imported"),
            posted_at.alias("posted"),
        )
        imported_post_time = when(col("imported"), col("posted"))
        return flagged.groupBy(
            lit(kind).alias("kind"), "file_name", has_marker.alias("picked_up")
        ).agg(
            F.count("*").alias("records"),
            count_if("imported").alias("imported"),
            F.min(imported_post_time).alias("first_posted"),
            F.max(imported_post_time).alias("last_posted"),
        )

    has_text = col("bericht_tekst") != ""
    export_stats = summarise_files(
        export_rows,
        "export",
        exports.FILE_MARKER,
        has_text,
        parse_plain_timestamp(col("datum")),
    )
    posts = archives.parse_posts(archive_lines)
    is_accepted = col("reason").isNull() & matches_language(
        language_to_locale("post.lang")
    )
    posted_at = from_epoch_millis(col("post.timestamp_ms"))
    return export_stats.unionByName(
        summarise_files(posts, "archive", archives.FILE_MARKER, is_accepted, posted_at)
    )


def locale_distribution(archive_lines: DataFrame) -> DataFrame:
    """Count lines and distinct posts per day and locale, and flag locales that pass the language filter."""
    posts = archives.filter_accepted(archives.parse_posts(archive_lines))
    day = utc_day(from_epoch_millis(col("post.timestamp_ms")))
    return (
        posts.groupBy(
            day.alias("post_day"), language_to_locale("post.lang").alias("locale")
        )
        .agg(F.count("*").alias("lines"), count_distinct("post.id").alias("posts"))
        .withColumn("admitted", matches_language(col("locale")))
    )


def source_overlap(
    export_rows: DataFrame, archive_lines: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count records per source for post ids found in at least two sources. Export ids are parsed from the URL."""
    posts = archives.filter_accepted(archives.parse_posts(archive_lines))
    post_ids = (
        export_rows.select(
            exports.extract_post_id("url").alias("post_id"),
            lit("export").alias("source"),
        )
        .union(posts.select("post.id", lit("archive")))
        .union(statuses.select("id", lit("live")))
    )
    counts = {
        f"{source}_records": count_if(col("source") == source)
        for source in ("export", "archive", "live")
    }
    per_post = (
        post_ids.dropna()
        .groupBy("post_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return per_post.filter(sum((col(name) > 0).cast("int") for name in counts) >= 2)


def cleaning_funnel(
    raw_messages: DataFrame, rules: CleaningRules = STRICT
) -> DataFrame:
    """Count the raw messages dropped by each filter, deduplicated by URL, or saved, per importer and day."""
    body = text.strip_mention_names(text.null_to_empty("message"))
    outcome = (
        when(col("metadata").isNull(), "no_metadata")
        .when(~matches_language(col("metadata.lang")), "not_dutch")
        .when(rules.drops_as_retweet(body), "retweet")
        .when(rules.drops_for_link(body), "link")
        .when(col("metadata.url").isNull(), "no_url")
        .otherwise("passed")
    )
    post_day = utc_day("metadata.date").alias("post_day")
    outcomes = raw_messages.select(
        "arrival",
        "metadata.url",
        "metadata.source_import",
        post_day,
        outcome.alias("outcome"),
    )
    # Pre-aggregate duplicates so each URL's window partition has at most a few rows per importer and day.
    passed_url = when(col("outcome") == "passed", col("url")).alias("url")
    partial_counts = outcomes.groupBy(
        "source_import", "post_day", "outcome", passed_url
    ).agg(F.count("*").alias("messages"), F.min("arrival").alias("arrival"))
    is_saved = isnotnull("url") & (
        col("arrival") == F.min("arrival").over(Window.partitionBy("url"))
    )

    def count_outcome(name: str) -> Column:
        return expr(f"sum(if(outcome = '{name}', messages, 0))")

    return (
        partial_counts.withColumn("is_saved", is_saved)
        .groupBy("source_import", "post_day")
        .agg(
            F.sum("messages").alias("received"),
            *(count_outcome(reason).alias(reason) for reason in _DROP_REASONS),
            (count_outcome("passed") - count_if("is_saved")).alias("repeated"),
            count_if("is_saved").alias("saved"),
        )
    )


def retweet_rule_false_positives(
    raw_messages: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count the non-retweets dropped by the substring rule, per word containing 'rt'."""
    false_positives = clean(filter_by_language(raw_messages), LENIENT).filter(
        text.contains_rt(col("message"))
    )
    rt_words = array_distinct(
        F.filter(text.tokens("message"), lambda word: word.contains("rt"))
    )
    drop_counts = (
        with_column_computed_once(false_positives, "culprits", rt_words)
        .select(
            explode("culprits").alias("word"), (size("culprits") == 1).alias("alone")
        )
        .groupBy("word")
        .agg(F.count("*").alias("messages"), count_if("alone").alias("sole_cause"))
    )
    seed_words = reports.filter("enabled").select(
        explode("parameters").alias("word"), lit(True).alias("is_seed")
    )
    return drop_counts.join(seed_words.distinct(), "word", "left").fillna(
        False, "is_seed"
    )
