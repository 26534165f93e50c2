"""Deduplicate messages by URL, keeping the earliest message and the distinct union of all results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    equal_null,
    flatten,
    get,
    isnotnull,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from postlens.functions.messages import MEASURES, deterministic_id, result
from postlens.functions.numbers import max_finite
from postlens.operators.results import group_results_by_report


def has_url() -> Column:
    """Return whether a message has a URL, which is the merge key."""
    return isnotnull("metadata.url")


def with_arrival_from_id(stored: DataFrame) -> DataFrame:
    """Set `arrival` to `_id` so that stored messages can be merged in id order."""
    return stored.withColumn("arrival", col("_id"))


def merge_by_url(messages: DataFrame, also_first: Sequence[str] = ()) -> DataFrame:
    """Merge messages into one record per URL. Messages without a URL remain separate records.

    The message with the lowest `arrival` supplies the text, author, metadata, the columns in `also_first`
    and `_id`, if it has one. The results of all messages are combined, deduplicated and sorted.

    The merge is idempotent and scales to any input size. Redeliveries are dropped before the shuffle,
    so the cost of a repeatedly delivered URL is bounded by the size of its merged record.
    """
    if "_id" not in messages.columns:
        messages = messages.withColumn("_id", lit(None).cast("string"))
    message = struct("_id", "message", "author", "metadata", *also_first)
    fallback_key = when(
        ~has_url(), sha2(to_json(struct("arrival", message, "reports")), 256)
    )
    merged = messages.groupBy("metadata.url", fallback_key).agg(
        min_by(message, "arrival").alias("first"),
        sort_array(flatten(collect_set("reports"))).alias("results"),
    )
    # Drop adjacent duplicates (`array_distinct` is quadratic). Nulls sort first, match the null at index -1 and are dropped too.
    distinct_results = F.filter(
        "results", lambda entry, index: ~equal_null(entry, get("results", index - 1))
    )
    return merged.select(
        coalesce("first._id", deterministic_id("url")).alias("_id"),
        *(f"first.{name}" for name in ("message", "author", "metadata")),
        transform(distinct_results, _normalise_negative_zero).alias("reports"),
        *(f"first.{name}" for name in also_first),
    )


def results_by_report(
    records: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per merged record and report id, with its `entries` count and maximum finite `measures`.

    A record without results yields one row with a null `report_id` and zero entries. No shuffle is needed.
    """
    posted_at = col("metadata.date").alias("posted_at")
    grouped = group_results_by_report(
        records,
        measures,
        "metadata.url",
        "author",
        "message",
        posted_at,
        "metadata.source_import",
    )
    return grouped.select(
        *("url", "report_id", "author", "message", "posted_at", "source_import"),
        coalesce(array_size("results"), lit(0)).cast("bigint").alias("entries"),
        *(max_finite(f"results.{name}").alias(name) for name in measures),
    )


def _normalise_negative_zero(entry: Column) -> Column:
    """Convert -0.0 to 0.0. They compare equal, so which one a merge keeps would otherwise depend on partitioning."""
    return result(
        entry["id"],
        scored_words=entry["scored_words"],
        **{name: entry[name] + 0.0 for name in MEASURES},
    )
