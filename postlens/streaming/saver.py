"""Streaming upserts into the message store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count_if, explode_outer, expr
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.geo import NETHERLANDS, Region
from postlens.operators.analysers import Chain
from postlens.operators.frames import union_all
from postlens.operators.merge import with_arrival_from_id
from postlens.session import cached
from postlens.sinks.store import MessageStore
from postlens.sinks.versioned import VersionedTable, sum_per_key
from postlens.sources.live import with_line_order, statuses_to_messages
from postlens.streaming.feed import WRITE_BATCH_SIZE, SampledFeed
from postlens.streaming.job import StreamJob

_WRITE_LOG_SCHEMA = (
    "batch_no bigint, last_arrival bigint, deliveries bigint, set_aside bigint, inserted bigint, extended bigint, "
    "unchanged bigint, entries_added bigint, store_records bigint"
)


class UpsertJob(StreamJob):
    """Upserts a stream into the store and publishes the last of every `batch_size` messages to the `latest` feed.

    `transform` is applied to each micro-batch first. The store is the only state, so duplicates are merged however
    late they arrive, and the lowest arrival determines a record's fields even if its file is read later.
    """

    def __init__(
        self,
        store: MessageStore,
        name: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        batch_size: int = WRITE_BATCH_SIZE,
    ) -> None:
        super().__init__(store.spark, f"{store.path}/streams/{name}")
        self.store = store
        self.name = name
        self.stages = transform
        self.latest = SampledFeed(self.spark, f"{self.folder}/latest", batch_size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.stages(batch) if self.stages else batch) as messages:
            self._save(messages, batch_id, messages.count())

    def read(self) -> DataFrame:
        return self.store.read()

    def _save(self, messages: DataFrame, batch_id: int, count: int) -> None:
        self.latest.publish(messages, batch_id, count)
        self.store.upsert(messages, stream=self.name)


class LoggingUpsertJob(UpsertJob):
    """Upserts deliveries and records the outcome counts of each write batch in `log`.

    Each delivery is compared with the state of the store after all lower arrivals. It is `set_aside` if it has
    no URL, `inserted` if its URL is new, `extended` if it adds a result, and `unchanged` otherwise. The log is
    written before the store, so a replay never compares a delivery with itself. Micro-batches must be in
    arrival order, and `store_records` assumes this job is the store's only writer.
    """

    def __init__(
        self, store: MessageStore, name: str, batch_size: int = WRITE_BATCH_SIZE
    ) -> None:
        super().__init__(store, name, batch_size=batch_size)
        self._log = VersionedTable(
            self.spark,
            f"{self.folder}/log",
            _WRITE_LOG_SCHEMA,
            sum_per_key("batch_no", largest=("last_arrival", "store_records")),
        )

    def log(self) -> DataFrame:
        """Return the write log, with one row per write batch."""
        return self._log.read()

    def _save(self, messages: DataFrame, batch_id: int, count: int) -> None:
        if count and self._log.version() < batch_id:
            self._log.append(self._outcomes(messages, count), batch_id)
        super()._save(messages, batch_id, count)

    def _outcomes(self, batch: DataFrame, count: int) -> DataFrame:
        deliveries_df = self.latest.number(
            batch.select("arrival", "metadata.url", "reports"), count
        )
        stored_df = self.store.results_for(
            batch.select("metadata.url"), count
        ).selectExpr("*", "-1L AS place")
        # Append a null sentinel entry to track the first occurrence of the URL itself.
        entry = explode_outer(array_append("reports", None)).alias("entry")
        entries_df = union_all([stored_df, deliveries_df.dropna(subset="url")]).select(
            "url", "place", entry
        )
        new_entries_df = (
            entries_df.groupBy("url", "entry")
            .agg(F.min("place").alias("place"))
            .filter("place >= 0")
        )
        combined_df = union_all(
            [
                new_entries_df.selectExpr("place", "entry IS NULL AS is_url"),
                deliveries_df.drop("reports"),
            ]
        )
        per_delivery_df = combined_df.groupBy("place").agg(
            F.max("arrival").alias("arrival"),
            (F.count("url") > 0).alias("keyed"),
            (count_if("is_url") > 0).alias("is_new"),
            count_if(~col("is_url")).alias("added"),
        )
        outcome_conditions = {
            "set_aside": "NOT keyed",
            "inserted": "is_new",
            "extended": "NOT is_new AND added > 0",
            "unchanged": "keyed AND NOT is_new AND added = 0",
        }
        per_batch_df = per_delivery_df.groupBy(self.latest.batch_no()).agg(
            F.max("arrival").alias("last_arrival"),
            F.count("*").alias("deliveries"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in outcome_conditions.items()
            ),
            F.sum("added").alias("entries_added"),
        )
        # An unpartitioned window is safe here: it only sees one row per write batch of a bounded micro-batch.
        cumulative_inserted = F.sum("inserted").over(Window.orderBy("batch_no"))
        return per_batch_df.withColumn(
            "store_records", self._records_before() + cumulative_inserted
        )

    def _records_before(self) -> int:
        if segments := self._log.segments():
            return (
                self._log.read_segments(segments[-1:])
                .agg(F.max("store_records"))
                .first()[0]
            )
        return self.store.read().count()


def start_queue_stream(
    messages: DataFrame,
    store: MessageStore,
    pipeline: Chain,
    interval: str | None = None,
    batch_size: int = WRITE_BATCH_SIZE,
) -> StreamingQuery:
    """Run the pipeline on a stream of raw messages and upsert the results, creating the store if needed."""
    return UpsertJob(store, "queue", pipeline, batch_size).start(messages, interval)


def start_live_stream(
    statuses: DataFrame,
    store: MessageStore,
    pipeline: Chain,
    region: Region = NETHERLANDS,
    interval: str | None = None,
    batch_size: int = WRITE_BATCH_SIZE,
) -> StreamingQuery:
    """Run the pipeline on the region's posts in a stream of recorded or raw live statuses and upsert the results."""

    def transform(batch: DataFrame) -> DataFrame:
        return pipeline(
            statuses_to_messages(with_line_order(batch), region, pipeline.language)
        )

    return UpsertJob(store, "live", transform, batch_size).start(statuses, interval)


def start_delivery_stream(
    deliveries: DataFrame,
    store: MessageStore,
    initial_messages: DataFrame | None = None,
    interval: str | None = None,
    batch_size: int = WRITE_BATCH_SIZE,
    logged: bool = False,
) -> StreamingQuery:
    """Upsert a stream of analysed messages into the store, seeding a new store with `initial_messages`."""
    if initial_messages is not None and not store.records.exists():
        store.upsert(with_arrival_from_id(initial_messages))
    return (LoggingUpsertJob if logged else UpsertJob)(
        store, "deliveries", batch_size=batch_size
    ).start(deliveries, interval)


def read_write_log(store: MessageStore) -> DataFrame:
    """Read the outcome counts per write batch recorded by `start_delivery_stream` with `logged=True`."""
    return LoggingUpsertJob(store, "deliveries").log()
