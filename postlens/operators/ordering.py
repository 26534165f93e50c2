"""First-per-key, top-k and row numbering operations that avoid shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from postlens.operators.joins import lookup_join
from postlens.session import TASK_ROWS, checkpoint

_PRE_RANK_BUCKETS = 256


def first_per_key(
    df: DataFrame, key: Column | str, order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key. Duplicates are dropped before the shuffle."""
    first_rows = df.groupBy(key).agg(
        min_by(struct(*df.columns), order_by).alias("_first")
    )
    return first_rows.select("_first.*")


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_no`.

    Each group is pre-ranked in buckets, so the task that does the final ranking sees a bounded number of rows.
    """

    def keep_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        ranked = candidates.withColumn(
            "rank_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col("rank_no") <= k)

    bucketed = df.withColumn("_heat", spark_partition_id() % _PRE_RANK_BUCKETS)
    return keep_top_k(keep_top_k(bucketed, group_col, "_heat"), group_col).drop("_heat")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    size: int | None = None,
) -> DataFrame:
    """Sort by `order_by`, which must have no ties, and add consecutive row numbers in `output_col`.

    Rows are range-partitioned, and only per-partition statistics are collected. Partition boundaries
    are sampled, so a checkpoint fixes them before counting. If the row count is passed as `size` and
    fits one task, the rows are sorted and numbered in a single partition.
    """
    if size is not None and size <= TASK_ROWS.of(df.sparkSession):
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(output_col, monotonically_increasing_id() + start)
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        indexed.groupBy("_range").agg(count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_numbers = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=start
    )
    for (partition_id, _, min_id), start_number in zip(partition_stats, start_numbers):
        offsets[partition_id] = start_number - min_id
    offset = lit(offsets).cast("array<bigint>")[col("_range")]
    return indexed.withColumn(output_col, col("_place") + offset).drop(*position_cols)


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 0 by `order_by`. Large groups are spread across tasks."""
    numbered = number_rows(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    return (
        lookup_join(numbered, group_starts, group_cols)
        .withColumn(output_col, col(output_col) - col("_first"))
        .drop("_first")
    )
