"""Join helpers that broadcast based on actual row counts and handle data skew by salting hot keys."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from postlens.session import BROADCAST_ROWS, TASK_ROWS

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 2048


class HotKeys(NamedTuple):
    """The hashes of keys with too many rows for one task, and the number of salt values to split them over."""

    hashes: list[int]
    salts: int


def fits_broadcast(lookup: DataFrame, size: int | None = None) -> bool:
    """Return whether a narrow table is small enough to broadcast. Counts its rows unless `size` is given."""
    return (lookup.count() if size is None else size) <= BROADCAST_ROWS.of(
        lookup.sparkSession
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join `df` to a narrow lookup table with unique join keys; `how` is inner, left, semi or anti.

    The lookup table is broadcast if it passes `fits_broadcast`. Otherwise both sides are shuffled, and
    the hot keys in `df` are salted to spread them across tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, size):
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, find_hot_keys(df, keys), how)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that scale with the input and have no hot keys.

    Spark underestimates the size of exploded rows and vectors, so the hint prevents broadcasting either side.
    """
    return left.join(right.hint("merge"), on, how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Count the rows per key and return the keys that exceed the per-task row limit."""
    max_task_rows = TASK_ROWS.of(df.sparkSession)
    key_counts = df.groupBy(xxhash64(*keys).alias("hash")).agg(count("*").alias("size"))
    hot_keys = (
        key_counts.filter(col("size") > max_task_rows)
        .orderBy(desc("size"))
        .take(_MAX_HOT_KEYS)
    )
    num_salts = (
        min(math.ceil(hot_keys[0].size / max_task_rows), _MAX_SALTS) if hot_keys else 1
    )
    return HotKeys([key.hash for key in hot_keys], num_salts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that salts only the hot keys and replicates only their lookup rows."""
    if not hot_keys.hashes:
        return shuffle_join(df, lookup, list(keys), how)
    num_salts = when(xxhash64(*keys).isin(hot_keys.hashes), hot_keys.salts).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return shuffle_join(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")
