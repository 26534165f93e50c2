"""Split a stream into fixed-size write batches and publish the last message of each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from postlens.operators.joins import lookup_join
from postlens.operators.ordering import number_rows
from postlens.sinks.versioned import VersionedTable, latest_per_key

WRITE_BATCH_SIZE = 100


class SampledFeed:
    """A feed of the last of every `size` consecutive messages, with its `batch_no` and `deliveries` count.

    The result is independent of micro-batch boundaries, provided micro-batches are in arrival order.
    A partial write batch is also published, and its row is replaced as more messages arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size: int = WRITE_BATCH_SIZE,
        schema: str | None = None,
    ) -> None:
        if size < 1:
            raise ValueError("A write batch must hold at least one message.")
        self.size = size
        self.table = VersionedTable(spark, path, schema, latest_per_key("batch_no"))
        # Cached (table version, total message count as of that version).
        self._known = -1, 0

    def read(self) -> DataFrame:
        """Return the current feed."""
        return self.table.read()

    def number(self, messages: DataFrame, count: int) -> DataFrame:
        """Add `place`, the zero-based offset in the whole stream, to the `count` unpublished messages."""
        return number_rows(messages, ["arrival"], "place", self._delivered(), count)

    def batch_no(self) -> Column:
        """Return the write batch number for the offset in `place`."""
        return expr(f"place div {self.size}").alias("batch_no")

    def publish(
        self, messages: DataFrame, batch_id: int, count: int | None = None
    ) -> None:
        """Publish a micro-batch, skipping it if it is already committed.

        `messages` is read twice, so it should be cached or cheap to recompute. Omitting `count` adds a count action.
        """
        if self.table.version() >= batch_id:
            return
        count = messages.count() if count is None else count
        if count or not self.table.exists():
            numbered_df = self.number(messages.select("arrival"), count)
            last_offset = self._delivered() + count - 1
            delivery_count = col("place") % self.size + 1
            batch_ends_df = numbered_df.filter(
                (delivery_count == self.size) | (col("place") == last_offset)
            )
            # Duplicate messages can share an arrival value, so one arrival may end several write batches.
            ended_batches = collect_list(
                struct(self.batch_no(), delivery_count.alias("deliveries"))
            ).alias("closed")
            sampled_df = lookup_join(
                messages,
                batch_ends_df.groupBy("arrival").agg(ended_batches),
                "arrival",
                size=count // self.size + 2,
            )
            self.table.append(
                sampled_df.dropDuplicates(["arrival"]).select(
                    inline("closed"), *messages.columns
                ),
                batch_id,
            )
            self._known = batch_id, last_offset + 1

    def _delivered(self) -> int:
        """Return the total message count, derived from the latest feed entry."""
        segments = self.table.segments()
        if segments and segments[-1].last != self._known[0]:
            total_count = F.max(col("batch_no") * self.size + col("deliveries"))
            self._known = (
                segments[-1].last,
                self.table.read_segments(segments[-1:]).agg(total_count).first()[0]
                or 0,
            )
        return self._known[1]
