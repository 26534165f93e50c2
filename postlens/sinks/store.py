"""The message store: one nested record per URL, holding the message's tokens and all analysis results."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    lpad,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from postlens import schemas
from postlens.functions.messages import select_metadata_fields
from postlens.functions.times import utc_day
from postlens.operators.frames import union_all
from postlens.operators.joins import fits_broadcast
from postlens.operators.merge import has_url, merge_by_url
from postlens.operators.search import lookup_by_url
from postlens.sinks.quarantine import quarantine_table
from postlens.sinks.versioned import VERSION, VersionedTable
from postlens.sources import files

# `origin` is a record's ordering key: the writer epoch (`turn`) and the message's position within it (`place`).
_RECORD_SCHEMA = f"{schemas.STORED_MESSAGE}, predictions {schemas.PREDICTIONS}, origin struct<turn bigint, place string>"
_KEYLESS_SCHEMA = f"arrival string, {schemas.STORED_MESSAGE}"


class MessageStore:
    """A merge-on-read message store in a dedicated directory.

    An upsert only appends its own batch, regardless of the store's size, and `read` merges the recent batches
    with the base segment. Each record carries its ordering key, so the merge is commutative and associative.
    As a result, replaying a batch is idempotent, and imports and maintenance can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.records = VersionedTable(
            spark, f"{self.path}/messages", _RECORD_SCHEMA, _merge_versions
        )
        self.keyless = quarantine_table(
            spark, self.path, "without_url", _KEYLESS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return one record per URL, with a `post_day` column to filter on once the store is partitioned by day."""
        return self._merged().drop("origin")

    def results_for(self, keys_df: DataFrame, max_keys: int | None = None) -> DataFrame:
        """Return `url` and `reports` for the records `lookup_by_url` matches to `keys_df`, scanning the store once."""
        segments = self.records.segments()
        matched_df = lookup_by_url(
            self.records.read_segments(segments), keys_df, max_keys
        )
        if len(segments) > 1:
            # Spark cannot prune columns through the merge, so replace the unused ones with nulls.
            null_columns = dict.fromkeys(
                ("_id", "message", "author", "predictions", "origin"), lit(None)
            )
            matched_df = _merge_versions(
                matched_df.select(
                    select_metadata_fields("url"), "reports", VERSION
                ).withColumns(null_columns)
            )
        return matched_df.select("metadata.url", "reports")

    def upsert(self, messages_df: DataFrame, stream: str | None = None) -> None:
        """Upsert analysed messages in a single pass over the input, quarantining those without a URL.

        The messages are ordered after all stored records, and by `arrival` within the batch. Batches from the same
        named `stream` are also ordered by `arrival` across batches, until another writer starts a new epoch.
        """
        epoch = self._take_turn(stream)
        # Rescanning cached input is cheaper than reading back the segment written from it.
        keyless = (
            self._admit(messages_df.filter(~has_url()), stream, epoch)
            if messages_df.is_cached
            else None
        )
        self.records.append(
            self._admit(messages_df, stream, epoch),
            check=partial(self._set_aside, keyless=keyless),
        )

    def compact(
        self,
        check: Callable[[DataFrame, DataFrame], None],
        additional_df: DataFrame | None = None,
    ) -> None:
        """Rewrite the store as one segment partitioned by day, merging in any messages from `additional_df`.

        `check` is called with the source rows and the written rows before the commit. Concurrent upserts are
        preserved on top of the compacted segment.
        """

        def before_commit(written_df: DataFrame) -> None:
            check(source_df, written_df.filter(has_url()))
            self._set_aside(written_df)

        version = self.records.version()
        source_df = records_df = self._merged()
        if additional_df is not None:
            source_df = union_all(
                [
                    df.select("metadata")
                    for df in (records_df, additional_df.filter(has_url()))
                ]
            )
            new_records_df = self._admit(additional_df, None, self._take_turn(None))
            records_df = (
                new_records_df
                if version < 0
                else _merge_records(
                    union_all([records_df, new_records_df]), col("origin")
                )
            )
        # Unlike a repartition, a rebalance splits a skewed day partition that is too large for one task.
        partitioned_df = (
            _with_post_day(records_df)
            .hint("rebalance", "post_day")
            .sortWithinPartitions("post_day", "metadata.url")
        )
        self.records.replace(partitioned_df, "post_day", version, before_commit)

    def _merged(self) -> DataFrame:
        segments = self.records.segments()
        base_df = self.records.read_segments(segments[:1]).filter(has_url())
        if len(segments) < 2:
            return base_df.drop(VERSION)
        recent_df = self.records.read_segments(segments[1:])
        segment_sizes = [
            files.content_size(self.spark, segment.path)[1] for segment in segments
        ]
        # Avoiding a shuffle of the base segment costs extra scans, which only pays off if it is most of the store.
        if sum(segment_sizes[1:]) > segment_sizes[0] or not fits_broadcast(recent_df):
            return _merge_versions(union_all([base_df, recent_df]))
        # URLs are unique within a segment, so while the recent batches are small, only shuffle the affected records.
        recent_urls_df = broadcast(
            recent_df.select(col("metadata.url").alias("recent_url"))
        )
        join_condition = col("metadata.url") == col("recent_url")
        changed_df = _merge_versions(
            union_all([base_df.join(recent_urls_df, join_condition, "semi"), recent_df])
        )
        return (
            base_df.join(recent_urls_df, join_condition, "anti")
            .drop(VERSION)
            .unionByName(changed_df)
        )

    @staticmethod
    def _admit(messages_df: DataFrame, stream: str | None, epoch: int) -> DataFrame:
        """Add `origin` to a batch of messages and merge them by URL.

        Messages without a URL keep their `arrival` in `origin.place`, for use in the quarantine table.
        """
        stream_position = (
            _to_sort_key(col("arrival"), messages_df.schema["arrival"].dataType)
            if stream
            else None
        )
        position = when(has_url(), stream_position).otherwise(
            col("arrival").cast("string")
        )
        origin = struct(
            lit(epoch).cast("bigint").alias("turn"), position.alias("place")
        )
        if "predictions" not in messages_df.columns:
            messages_df = messages_df.withColumn(
                "predictions", lit(None).cast(schemas.PREDICTIONS)
            )
        return _merge_records(messages_df.withColumn("origin", origin), col("arrival"))

    def _take_turn(self, stream: str | None) -> int:
        """Return the current writer epoch if this stream was the last writer; otherwise allocate a higher one."""
        marker_path = f"{self.path}/last-writer"
        epoch, _, last_writer = files.read_small_file(
            self.spark, marker_path
        ).partition(" ")
        if last_writer != stream:
            epoch = max(time.time_ns() // 1000, int(epoch or 0) + 1)
            files.write_small_file(self.spark, marker_path, f"{epoch} {stream or ''}")
        return int(epoch)

    def _set_aside(
        self, written_df: DataFrame, keyless: DataFrame | None = None
    ) -> None:
        """Quarantine the rows of `written_df` without a URL. Pass them as `keyless` if they are already available."""
        missing_url_df = written_df.filter(~has_url())
        # Unlike `isEmpty`, `take(1)` stops at the first file that contains a matching row.
        if missing_url_df.select("metadata.url").take(1):
            keyless = missing_url_df if keyless is None else keyless
            self.keyless.append(
                keyless.selectExpr(
                    "origin.place AS arrival",
                    *StructType.fromDDL(_KEYLESS_SCHEMA).names[1:],
                )
            )


def _merge_records(records_df: DataFrame, order_by: Column) -> DataFrame:
    return merge_by_url(
        records_df.withColumn("arrival", order_by), also_first=["predictions", "origin"]
    )


def _merge_versions(rows: DataFrame) -> DataFrame:
    """Merge record versions by URL, dropping rows without one, as those were quarantined before the commit."""
    merged_df = _merge_records(rows.filter(has_url()), struct("origin", VERSION))
    return _with_post_day(merged_df) if "post_day" in rows.columns else merged_df


def _with_post_day(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("post_day", utc_day("metadata.date"))


def _to_sort_key(value: Column, data_type: DataType) -> Column:
    """Encode `value` as an order-preserving string, so one column can hold the `arrival` values of any stream."""
    match data_type:
        case StructType():
            return concat_ws(
                "\0",
                *(
                    _to_sort_key(value[field.name], field.dataType)
                    for field in data_type
                ),
            )
        case TimestampType() | IntegralType():
            long_value = (
                unix_micros(value)
                if isinstance(data_type, TimestampType)
                else value.cast("bigint")
            )
            return coalesce(
                lpad(F.hex(long_value.bitwiseXOR(-(2**63))), 16, "0"), lit("")
            )
        case StringType():
            return coalesce(value, lit(""))
    raise ValueError(
        f"A stream's arrival must be made of integers, times and texts, not of {data_type.simpleString()}."
    )
