"""Reader for gzip archives with one JSON post per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    is_variant_null,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from postlens.functions import variants
from postlens.functions.locales import language_to_locale
from postlens.functions.messages import POST, metadata
from postlens.functions.times import from_epoch_millis
from postlens.operators.frames import with_column_computed_once
from postlens.sources import files
from postlens.sources.json_lines import with_parsed_json

IMPORTER = "twinl"
FILE_MARKER = ".gz"

_POST_SCHEMA = "id variant, text variant, user struct<name variant>, lang variant, timestamp_ms variant"


def read_archives(
    spark: SparkSession, source: files.Source, step: int = 1
) -> DataFrame:
    """Read every `step`-th archive line through `parse_posts`, adding `file_name`, `folder` and a zero-based `line_no`.

    The raw `line` is kept only for rejected lines.
    """

    def read_lines(paths: list[str]) -> DataFrame:
        lines_df = spark.read.text([files.escape_glob(path) for path in paths])
        return lines_df.select(
            *files.record_origin_columns(), col("value").alias("line")
        )

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return parse_posts(lines_df).withColumn(
            "line", when(isnotnull("reason"), col("line"))
        )

    # Spark infers the codec from the file extension, which fails for a name like 'posts.gz.1'.
    archives = files.ensure_readable(
        spark, files.find_files(spark, source, FILE_MARKER), FILE_MARKER
    )
    return files.read_numbered(
        spark, archives, read_lines, "line string", "line_no", step, parse_lines
    )


def parse_posts(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a `post` struct and add the first rejection `reason`, which is null for a valid line.

    The reason is 'malformed' or the name of the field that is missing or of the wrong type. Text and
    user name may be null.
    """
    text = col("json.text")
    user_name = col("json.user.name")
    millis = col("json.timestamp_ms")
    millis_text = coalesce(variants.as_string(millis), variants.as_digits(millis))
    post = struct(
        variants.as_long(col("json.id")).alias("id"),
        variants.as_string(text).alias("text"),
        variants.as_string(user_name).alias("user"),
        variants.as_string(col("json.lang")).alias("lang"),
        regexp_extract(millis_text, r"\A[0-9]{1,14}\z", 0)
        .try_cast("bigint")
        .alias("timestamp_ms"),
    )
    reason = (
        when(col("json").isNull(), "malformed")
        .when(col("post.text").isNull() & ~is_variant_null(text), "text")
        .when(col("post.user").isNull() & ~is_variant_null(user_name), "user")
        .when(col("post.timestamp_ms").isNull(), "timestamp_ms")
        .when(col("post.id").isNull(), "id")
        .when(col("post.lang").isNull(), "lang")
    )
    parsed_df = with_column_computed_once(
        with_parsed_json(lines_df, _POST_SCHEMA), "post", post
    )
    return parsed_df.withColumn("reason", reason).drop("json")


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(col("reason").isNull())


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def to_raw_messages(parsed_df: DataFrame) -> DataFrame:
    """Convert the accepted lines to raw messages, keyed by the post id."""
    date = from_epoch_millis(col("post.timestamp_ms"))
    return filter_accepted(parsed_df).select(
        files.record_arrival_key("line_no"),
        col("post.text").alias("message"),
        col("post.user").alias("author"),
        metadata(
            date, col("post.id"), lit(POST), IMPORTER, language_to_locale("post.lang")
        ),
    )
