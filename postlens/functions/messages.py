"""Column expressions for building message fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    lit,
    sha2,
    struct,
    substring,
)

from postlens import schemas

NETWORK = "twitter"
POST, COMMENT = "post", "comment"
MEASURES = ("score", "polarity", "subjectivity")


def metadata(
    date: Column, url: Column, message_type: Column, importer: str, locale: Column
) -> Column:
    """Build the `metadata` struct for a newly imported message."""
    return struct(
        date.alias("date"),
        url.cast("string").alias("url"),
        message_type.alias("type"),
        lit(NETWORK).alias("source"),
        lit(importer).alias("source_import"),
        locale.alias("lang"),
    ).alias("metadata")


def select_metadata_fields(*fields: str) -> Column:
    """Prune `metadata` to the given fields to avoid reading or shuffling the others."""
    return struct(*(f"metadata.{name}" for name in fields)).alias("metadata")


def result(
    report_id: Column,
    score: Column | None = None,
    scored_words: Column | None = None,
    polarity: Column | None = None,
    subjectivity: Column | None = None,
) -> Column:
    """Build one element of the `reports` array; measures that the analysis does not use are null."""
    fields = (report_id, score, scored_words, polarity, subjectivity)
    return struct(*(lit(field) for field in fields)).cast(schemas.RESULT)


def empty_results() -> Column:
    """Return an empty `reports` array."""
    return array().cast(schemas.RESULTS)


def append_results(results: Column) -> Column:
    """Append results to the message's `reports`, treating a null `reports` as empty."""
    return concat(coalesce("reports", empty_results()), results)


def deterministic_id(key: Column | str) -> Column:
    """Hash the key to a 24-character hex ID that is stable across reruns."""
    return substring(sha2(key, 256), 1, 24)


def result_count() -> Column:
    """Return the size of `reports`, or 0 if it is null."""
    return coalesce(array_size("reports.id"), lit(0)).cast("bigint")
