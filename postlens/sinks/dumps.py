"""Export stored messages as Extended JSON lines for a document database or dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    struct,
    to_json,
    to_variant_object,
    transform,
    unix_millis,
    when,
)

from postlens.functions.messages import MEASURES
from postlens.functions.numbers import is_finite


def to_dump_lines(stored_df: DataFrame) -> DataFrame:
    """Serialise each message to a JSON `line`.

    IDs, dates and numeric URLs get Extended JSON type wrappers. Non-finite result values become null.
    """
    date = col("metadata.date")
    url = col("metadata.url")
    is_post_id = url.rlike(r"\A[1-9][0-9]*\z") & url.try_cast("bigint").isNotNull()
    wrapped_url = when(
        is_post_id, to_variant_object(_wrap_extended_json("$numberLong", url))
    ).otherwise(url.cast("variant"))
    metadata = (
        col("metadata")
        .withField(
            "date",
            when(date.isNotNull(), _wrap_extended_json("$date", unix_millis(date))),
        )
        .withField("url", wrapped_url)
    )
    document = struct(
        _wrap_extended_json("$oid", col("_id")).alias("_id"),
        "message",
        "author",
        metadata.alias("metadata"),
        transform("reports", _nullify_non_finite).alias("reports"),
    )
    return stored_df.select(to_json(document).alias("line"))


def write_dump(stored_df: DataFrame, path: str) -> None:
    """Write the messages as UTF-8 text files to a new directory."""
    to_dump_lines(stored_df).write.text(path)


def _wrap_extended_json(type_key: str, value: Column) -> Column:
    return struct(value.alias(type_key))


def _nullify_non_finite(result: Column) -> Column:
    cleaned = result
    for measure in MEASURES:
        cleaned = cleaned.withField(
            measure, when(is_finite(result[measure]), result[measure])
        )
    return cleaned
