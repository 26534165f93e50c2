"""Parquet tables that can be updated safely, because every write goes to a new subfolder.

A subfolder is committed by an empty marker file `_versions/<first>-<last>-<subfolder>`, which is
created last. An interrupted write is therefore invisible, readers are isolated from writers, and no
data has to be renamed or deleted, so this also works on object stores.
"""

import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from postlens.operators.frames import empty_frame, union_all
from postlens.sources import files

VERSION = "_version"
MAX_SEGMENTS = 12
_RETIRED = "/_superseded"

# Merges the rows of several versions, identified by the `VERSION` column, into the table's content.
MergeFunction = Callable[[DataFrame], DataFrame]
# Validates rows that are written but not yet committed; raising aborts the commit.
Validator = Callable[[DataFrame], None]


class Segment(NamedTuple):
    """A subfolder that holds the versions from `first` to `last`."""

    first: int
    last: int
    path: str


class VersionedTable:
    """A table built from appended increments, each of which must already be in merged form."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        merge_fn: MergeFunction | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = merge_fn or (lambda df: df)
        self._own: set[Segment] = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((segment.last for segment in self._complete()), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def read(self) -> DataFrame:
        """Read the current content, which is empty if nothing is committed yet and the schema is known."""
        return self._folded(self.segments())

    def read_segments(self, segments: list[Segment]) -> DataFrame:
        """Read the given segments without merging them, adding the `VERSION` column."""
        if segments:
            scans = {
                segment.last: _read_parquet(self.spark, segment.path, self.schema)
                for segment in segments
            }
            return union_all(
                [
                    scan.withColumn(VERSION, lit(version))
                    for version, scan in scans.items()
                ]
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return empty_frame(self.spark, f"{self.schema}, {VERSION} bigint")

    def append(
        self, df: DataFrame, version: int | None = None, check: Validator | None = None
    ) -> None:
        """Append an increment. With a `version`, such as a streaming batch id, the call is idempotent.

        Otherwise the version is the commit timestamp, so several jobs can append concurrently.
        """
        segments = self.segments()
        if version is not None and segments and segments[-1].last >= version:
            return
        if len(segments) >= MAX_SEGMENTS:
            self._combine(self._recent(segments, at_least=2))
        path = self._write(df)
        if check:
            check(_read_parquet(self.spark, path, df.schema))
        version = self._now() if version is None else version
        self._commit(Segment(version, version, path))

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        up_to: int | None = None,
        check: Validator | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the versions through `up_to`, with `df` and return the written data.

        If another job has concurrently compacted those versions into a newer segment, that one wins and this call fails.
        """
        path = self._write(df, partition_by)
        written_df = _read_parquet(self.spark, path, df.schema)
        if check:
            check(written_df)
        self._commit(
            segment := Segment(0, self._now() if up_to is None else up_to + 1, path)
        )
        if segment not in self.segments():
            raise RuntimeError(
                f"Another job rewrote {self.path} at the same time; run this one again."
            )
        return written_df

    def settle(self) -> None:
        """Compact increments into older segments of a similar size, so that they need not be merged on every read."""
        self._combine(self._recent(self.segments(), at_least=1))

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        return _active_segments(self._complete())

    def superseded(self) -> list[str]:
        """Return the superseded subfolders, which may be deleted once their last reader has finished."""
        committed = self._complete()
        pattern = f"{files.escape_glob(self.path)}/*"
        names = {
            segment.path.rpartition("/")[2]
            for segment in set(committed) - set(_active_segments(committed))
        }
        names |= {
            marker.split("/")[-2]
            for marker in files.glob(self.spark, f"{pattern}{_RETIRED}")
        }
        return sorted(
            path
            for path in files.glob(self.spark, pattern)
            if path.rpartition("/")[2] in names
        )

    def _complete(self) -> list[Segment]:
        markers = files.glob(
            self.spark, f"{files.escape_glob(self.path)}/_versions/*-*-*"
        )
        parts = (marker.rpartition("/")[2].split("-") for marker in markers)
        return [
            Segment(int(first), int(last), f"{self.path}/{name}")
            for first, last, name in parts
        ]

    def _now(self) -> int:
        """Return the time in epoch microseconds, kept well above the latest version to tolerate clock skew."""
        return max(time.time_ns() // 1000, self.version() + 1000)

    def _recent(self, segments: list[Segment], at_least: int) -> list[Segment]:
        """Select the segments to compact, skipping an old one while it is over twice the size of all newer ones."""
        sizes = [
            files.content_size(self.spark, segment.path)[1] for segment in segments
        ]
        start = 0
        while start < len(segments) - at_least and sizes[start] > 2 * sum(
            sizes[start + 1 :]
        ):
            start += 1
        return segments[start:]

    def _combine(self, segments: list[Segment]) -> None:
        if len(segments) > 1:
            self._commit(
                Segment(
                    segments[0].first,
                    segments[-1].last,
                    self._write(self._folded(segments)),
                )
            )

    def _folded(self, segments: list[Segment]) -> DataFrame:
        df = self.read_segments(segments)
        return (self.fold(df) if len(segments) > 1 else df).drop(VERSION)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        return path

    def _commit(self, segment: Segment) -> None:
        """Commit a segment, and delete this writer's superseded commit markers to keep the listing short."""
        files.write_small_file(self.spark, self._marker(segment))
        self._own.add(segment)
        for stale_segment in self._own - set(_active_segments(list(self._own))):
            files.write_small_file(self.spark, f"{stale_segment.path}{_RETIRED}")
            file_system, marker = files.hadoop_path(
                self.spark, self._marker(stale_segment)
            )
            file_system.delete(marker, False)
            self._own.remove(stale_segment)

    def _marker(self, segment: Segment) -> str:
        return f"{self.path}/_versions/{segment.first}-{segment.last}-{segment.path.rpartition('/')[2]}"


def latest_per_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the latest row for each key (an upsert)."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(max_by(struct("*"), VERSION).alias("_row"))
            .select("_row.*")
        )

    return merge


def sum_per_key(*keys: str, largest: tuple[str, ...] = ()) -> MergeFunction:
    """Return a merge function that sums increments per key, but takes the maximum of the columns in `largest`."""

    def merge(df: DataFrame) -> DataFrame:
        measures = df.drop(*keys, VERSION).columns
        return df.groupBy(*keys).agg(
            *(
                (F.max if name in largest else F.sum)(name).alias(name)
                for name in measures
            )
        )

    return merge


def read_current(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a path that holds either plain Parquet or a versioned table that needs no merge function."""
    table = VersionedTable(spark, path, schema)
    return table.read() if table.exists() else _read_parquet(spark, path, schema)


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(files.escape_glob(path))


def _active_segments(committed: list[Segment]) -> list[Segment]:
    """Return the segments whose version range is not covered by another segment."""
    active: list[Segment] = []
    for segment in sorted(committed, key=lambda s: (s.first, -s.last, s.path)):
        if not active or segment.last > active[-1].last:
            active.append(segment)
    return active
