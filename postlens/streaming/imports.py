"""Streaming imports that write pseudonymised messages without analysing them."""

import hashlib
import json
import time
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.functions.geo import NETHERLANDS, Region
from postlens.functions.locales import DUTCH
from postlens.functions.times import utc_day
from postlens.operators.ingest import ingest
from postlens.operators.joins import lookup_join, shuffle_join
from postlens.plans.imports import imported_messages_table, read_valid_posts
from postlens.session import cached
from postlens.sinks.versioned import VERSION, VersionedTable, sum_per_key
from postlens.sources import archives, files
from postlens.sources.live import statuses_to_messages
from postlens.sources.tables import read_stream
from postlens.streaming.job import StreamJob, start_query

_LIVE_MESSAGE_SCHEMA = (
    "arrival struct<received_at timestamp, id bigint>, message string, author string, "
    f"metadata {schemas.METADATA}, reports {schemas.RESULTS}"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_FILE_SECONDS = 30


def start_live_import(
    statuses: DataFrame,
    folder: str,
    secret: str,
    region: Region = NETHERLANDS,
    language: str = DUTCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the region's posts to a Parquet sink in `folder`, writing each delivery exactly once."""
    messages = ingest(
        statuses_to_messages(statuses, region, language), secret, language
    )
    return start_query(
        messages.writeStream.format("parquet").option("path", f"{folder}/imported"),
        folder,
        interval,
    )


def read_live_import(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages committed by `start_live_import`."""
    return spark.read.schema(_LIVE_MESSAGE_SCHEMA).parquet(f"{folder}/imported")


class ArchiveWatcher(StreamJob):
    """Imports each new archive in a folder once and maintains exact totals per posting day.

    Distinct counts are incremented only for URLs, authors and files not already seen on that day.
    The `seen` table is sorted by day, so each micro-batch reads only the days it has posts for.
    """

    def __init__(
        self, spark: SparkSession, folder: str, secret: str, language: str = DUTCH
    ) -> None:
        super().__init__(spark, folder)
        self._secret = secret
        self.language = language
        self.messages = imported_messages_table(spark, self.folder)
        seen_schema = "post_day date, kind string, value string"
        self.seen = VersionedTable(
            spark,
            f"{self.folder}/seen",
            seen_schema,
            lambda df: df.orderBy("post_day", "value"),
        )
        totals_schema = (
            "post_day date, messages bigint, posts bigint, authors bigint, files bigint"
        )
        self.totals = VersionedTable(
            spark, f"{self.folder}/totals", totals_schema, sum_per_key("post_day")
        )

    def watch(
        self, input_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume watching `input_dir`. Move in only fully written files, even if their names are hidden."""

        def poll_hidden_files() -> None:
            while query.isActive:
                time.sleep(_HIDDEN_FILE_SECONDS)
                self._note_hidden(input_dir, pointer_dir)

        pointer_dir = f"{self.folder}/hidden"
        self._note_hidden(input_dir, pointer_dir)
        pattern = f"{files.escape_glob(input_dir.rstrip('/'))}/*{archives.FILE_MARKER}*"
        listed_paths = read_stream(
            self.spark, pattern, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
        ).select("path")
        visible_paths = listed_paths.filter(~col("path").rlike(files.HIDDEN))
        hidden_paths = read_stream(
            self.spark,
            f"{files.escape_glob(pointer_dir)}/*",
            "path string",
            "json",
            files_per_batch,
        )
        query = self.start(visible_paths.union(hidden_paths), interval)
        if interval:
            Thread(target=poll_hidden_files, daemon=True).start()
        return query

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.messages.version() < batch_id:
            messages = read_valid_posts(
                self.spark, [file.path for file in batch.collect()], self.folder
            )
            self.messages.append(
                ingest(messages, self._secret, self.language), batch_id
            )
        imported_df = self.messages.read_segments(self.messages.segments()[-1:])

        distinct_cols = {
            "posts": "metadata.url",
            "authors": "author",
            "files": "arrival.file_name",
        }
        values_df = imported_df.select(
            utc_day("metadata.date").alias("post_day"),
            *(col(source).alias(kind) for kind, source in distinct_cols.items()),
        ).unpivot("post_day", list(distinct_cols), "kind", "value")
        keys = ["post_day", "kind", "value"]
        with cached(values_df.dropna().groupBy(*keys).count()) as counts_df, cached(
            self._with_seen(counts_df)
        ) as joined_df:
            is_new = col(VERSION).isNull()
            kind = col("kind")
            increments_df = joined_df.groupBy("post_day").agg(
                F.sum(when(kind == "posts", col("count"))).alias("messages"),
                *(
                    count_if(is_new & (kind == name)).alias(name)
                    for name in distinct_cols
                ),
            )
            self.totals.append(increments_df, batch_id)
            self.seen.append(joined_df.filter(is_new).select(*keys), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _with_seen(self, counts_df: DataFrame) -> DataFrame:
        """Add the `VERSION` in which each value was recorded for its day, or null if the value is new."""
        keys_df = counts_df.drop("count")
        days = [row.post_day for row in keys_df.select("post_day").distinct().collect()]
        seen_df = self.seen.read_segments(self.seen.segments()).filter(
            col("post_day").isin(days)
        )
        return shuffle_join(
            counts_df,
            lookup_join(seen_df, keys_df, keys_df.columns, "semi"),
            keys_df.columns,
            "left",
        )

    def _note_hidden(self, input_dir: str, pointer_dir: str) -> None:
        """Write a pointer file with the path of each hidden archive, because Spark's file source skips hidden files."""
        for path in files.glob(
            self.spark,
            f"{files.escape_glob(input_dir.rstrip('/'))}/{{[._]*,*._COPYING_}}",
        ):
            path_hash = hashlib.sha256(path.encode()).hexdigest()
            source_fs, archive_path = files.hadoop_path(self.spark, path)
            pointer_fs, pointer_path = files.hadoop_path(
                self.spark, f"{pointer_dir}/{path_hash}"
            )
            if (
                archives.FILE_MARKER in archive_path.getName()
                and source_fs.isFile(archive_path)
                and not pointer_fs.exists(pointer_path)
            ):
                files.write_small_file(
                    self.spark,
                    f"{pointer_dir}/_{path_hash}",
                    json.dumps({"path": path}),
                )
                pointer_fs.rename(
                    files.hadoop_path(self.spark, f"{pointer_dir}/_{path_hash}")[1],
                    pointer_path,
                )
