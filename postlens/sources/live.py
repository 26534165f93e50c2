"""Statuses of the live feed. Everything except `deduplicate_statuses` and `with_line_order` also supports streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from postlens import schemas
from postlens.functions.geo import NETHERLANDS, Region, is_point
from postlens.functions.locales import DUTCH, language_to_locale
from postlens.functions.messages import POST, metadata
from postlens.functions.times import parse_feed_timestamp
from postlens.operators.ordering import first_per_key
from postlens.sources.tables import read_stream

IMPORTER = "live_twitter"

_POINT_FIELD = "coordinates.coordinates"
_PLACE_FIELD = "place.bounding_box.coordinates"


def stream_raw_statuses(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of JSON Lines statuses in the feed's raw format, which has the author in `user`.

    A missing `received_at` defaults to the file's modification time. Recorded statuses, which have
    that field and an `author`, are also supported.
    """
    raw_df = read_stream(
        spark,
        input_path,
        f"{schemas.LIVE_STATUS}, user {schemas.ACCOUNT}",
        "json",
        files_per_batch,
    )
    derived_columns = {
        "author": coalesce(raw_df["user"], "author"),
        "received_at": coalesce("received_at", "_metadata.file_modification_time"),
        "block": struct("_metadata.file_path", "_metadata.file_block_start"),
    }
    return raw_df.withColumns(derived_columns).drop("user")


def with_line_order(statuses_df: DataFrame) -> DataFrame:
    """Add a `line` sort key to an unshuffled batch of raw statuses, to break ties on `received_at`."""
    if "block" not in statuses_df.columns:
        return statuses_df
    return statuses_df.withColumn(
        "line", struct("block", monotonically_increasing_id().alias("no"))
    )


def filter_by_region(statuses_df: DataFrame, region: Region = NETHERLANDS) -> DataFrame:
    """Keep the statuses whose point lies in the region or, if they have no point, whose place intersects it."""
    point = col(_POINT_FIELD)
    return statuses_df.filter(
        when(is_point(point), region.contains(point)).otherwise(
            region.touches(col(_PLACE_FIELD))
        )
    )


def coordinate_columns(region: Region = NETHERLANDS) -> list[Column]:
    """Return the `lon` and `lat` columns; both are null unless the status has a point in the region."""
    point = col(_POINT_FIELD)
    is_in_region = is_point(point) & region.contains(point)
    return [
        when(is_in_region, get(point, axis)).alias(name)
        for axis, name in enumerate(("lon", "lat"))
    ]


def deduplicate_statuses(statuses_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by `id`, keeping the earliest received status; return `id` and the given `columns`."""
    return first_per_key(
        statuses_df.select("id", "received_at", *columns), "id", "received_at"
    ).drop("received_at")


def statuses_to_messages(
    statuses_df: DataFrame, region: Region = NETHERLANDS, language: str = DUTCH
) -> DataFrame:
    """Convert the region's statuses whose `lang` exactly matches `language` to raw messages, keyed by the post id."""
    return filter_by_region(statuses_df.filter(col("lang") == language), region).select(
        struct("received_at", "line" if "line" in statuses_df.columns else "id").alias(
            "arrival"
        ),
        col("text").alias("message"),
        col("author.name").alias("author"),
        metadata(
            parse_feed_timestamp("created_at"),
            col("id"),
            lit(POST),
            IMPORTER,
            language_to_locale("lang"),
        ),
    )
