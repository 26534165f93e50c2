"""General-purpose DataFrame helpers."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from a JSON literal, which needs no Python worker. Missing fields are null."""
    rows = from_json(
        lit(json.dumps(list(records))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rows))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty and can prune from the plan."""
    return from_records(spark, [], schema).limit(0)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping the plan shallow. Missing columns are null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate the expression only once per row.

    Predicate pushdown inlines a column's expression into every filter on it, so filtering on five fields
    of a parsed line would parse it six times. Spark cannot inline through a generator such as `explode`.
    """
    return df.withColumn(name, explode(array(value)))


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the fixed-shape arrays that `batch_fn` computes for each Arrow batch."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"place": np.arange(total.size), "amount": total})

    totals = (
        df.mapInArrow(sum_partition, "place bigint, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result
