"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each vector is indexed in the cell of its nearest centroid, and each query probes only the few nearest
cells. With about sqrt(n) cells, the cost is O(n^1.5).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from postlens.functions.matrices import row_slices, to_matrix, unit_rows
from postlens.learning.features import to_ml_features
from postlens.operators.ordering import top_per_group
from postlens.session import MODEL_BYTES, checkpoint

_KMEANS_ITERATIONS = 5


def nearest_neighbours(
    directions: DataFrame,
    key_col: str,
    k: int,
    probes: int = 6,
    block_rows: int = 20_000,
    seed: int = 1,
    num_cells: int | None = None,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each unit `vector`, keyed by the string column `key_col`.

    Returns the key, `rank_no`, `neighbour` and the exact `similarity`. Increasing `probes` searches more
    cells and improves recall. Large cells are searched exhaustively, in blocks of about `block_rows`
    indexed vectors and as many queries.

    The centroids are fitted on all vectors; `num_cells` defaults to the square root of the vector count.
    They are broadcast, so `ValueError` is raised if they exceed the session's model size limit.
    """
    points_df = checkpoint(
        directions.select(
            col(key_col).alias("item"), col("vector").cast("array<float>")
        )
    )
    centroids = _fit_centroids(points_df, num_cells, probes, seed)

    # Ties are broken by key, so only the first k + 1 duplicates of a vector can be returned as neighbours.
    eligible_df = top_per_group(
        points_df.withColumn("digest", xxhash64("vector")), "digest", ["item"], k + 1
    )
    assigned_cell = _nearest_cells(points_df, centroids, np.ones(len(centroids)), 1, 1)[
        0
    ]
    index_df = checkpoint(
        eligible_df.select("item", "vector", assigned_cell.alias("cell"))
    )
    cell_sizes = np.zeros(len(centroids))
    for cell, size in index_df.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    queries_df = checkpoint(
        points_df.withColumn(
            "cell", _nearest_cells(points_df, centroids, cell_sizes, probes, k + 1)
        )
    )
    candidates_df = _search_cells(
        index_df, queries_df.withColumn("cell", explode("cell")), k, block_rows
    )

    rank_window = Window.partitionBy("item").orderBy(desc("similarity"), "neighbour")
    ranked_df = candidates_df.withColumn(
        "rank_no", row_number().over(rank_window)
    ).filter(col("rank_no") <= k)
    return ranked_df.select(
        col("item").alias(key_col), "rank_no", "neighbour", "similarity"
    )


def _fit_centroids(
    points_df: DataFrame, num_cells: int | None, probes: int, seed: int
) -> np.ndarray:
    count, dimension = points_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_cells = min(num_cells or math.isqrt(count), count)
    if num_cells <= probes:
        return np.array([point.vector for point in points_df.take(1)], dtype=np.float32)
    if 8 * num_cells * dimension > MODEL_BYTES.of(points_df.sparkSession):
        raise ValueError(
            f"The centres of {num_cells} cells exceed {MODEL_BYTES.setting}; raise it or ask for fewer."
        )
    # Random initialisation puts more centroids in dense regions, which keeps the cell sizes balanced.
    estimator = KMeans(
        k=num_cells, initMode="random", maxIter=_KMEANS_ITERATIONS, seed=seed
    )
    return unit_rows(
        estimator.fit(points_df.select(to_ml_features())).clusterCenters()
    ).astype(np.float32)


def _nearest_cells(
    points_df: DataFrame,
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    min_candidates: int,
) -> Column:
    """Return each vector's `probes` nearest non-empty cells, adding more until they hold `min_candidates` vectors."""
    non_empty_cells = np.flatnonzero(sizes).astype(np.int32)
    cells_broadcast = points_df.sparkSession.sparkContext.broadcast(
        (non_empty_cells, centroids[non_empty_cells], sizes[non_empty_cells])
    )

    @arrow_udf("array<int>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        cell_ids, cell_centroids, cell_sizes = cells_broadcast.value
        nearest, _ = _top_k_similar(
            to_matrix(vectors), cell_centroids, max(probes, min_candidates)
        )
        preceding_counts = np.cumsum(cell_sizes[nearest], axis=1) - cell_sizes[nearest]
        is_probed = (np.arange(nearest.shape[1]) < probes) | (
            preceding_counts < min_candidates
        )
        offsets = np.append(0, np.cumsum(is_probed.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cell_ids[nearest[is_probed]])

    return find_cells("vector")


def _search_cells(
    index_df: DataFrame, queries_df: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top `k` candidates in every block of the cells it probes, excluding self-matches."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / block_rows).alias(output_col))

    block_counts_df = broadcast(
        count_blocks(index_df, "member_block").join(
            count_blocks(queries_df, "seeker_block"), "cell"
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.join(block_counts_df, "cell").withColumn(
            salt_col, pmod(xxhash64("item"), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Both sides share the same lineage; re-alias the columns to avoid an ambiguous self-join.
        return replicated_df.toDF(*replicated_df.columns)

    def search_block(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        nearest, similarities = _top_k_similar(
            unit_rows(to_matrix(query_block["vector"])),
            unit_rows(to_matrix(index_block["vector"])),
            k + 1,
        )
        items = query_block["item"].take(
            np.repeat(np.arange(len(query_block)), nearest.shape[1])
        )
        neighbours = index_block["item"].take(nearest.ravel())
        return pa.table(
            {"item": items, "neighbour": neighbours, "similarity": similarities.ravel()}
        )

    block_keys = ["cell", "member_block", "seeker_block"]
    index_blocks = salt_and_replicate(index_df, "member_block", "seeker_block").groupBy(
        block_keys
    )
    query_blocks = salt_and_replicate(
        queries_df, "seeker_block", "member_block"
    ).groupBy(block_keys)
    cogrouped_blocks = index_blocks.cogroup(query_blocks)
    candidates_df = cogrouped_blocks.applyInArrow(
        search_block, "item string, neighbour string, similarity double"
    )
    return candidates_df.filter(col("item") != col("neighbour"))


def _top_k_similar(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each query's `k` most similar `candidates`, in descending order."""
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), dtype=np.int64)
    dot_products = np.empty((len(queries), k))
    for chunk in row_slices(len(queries), len(candidates)):
        similarity = queries[chunk] @ candidates.T
        top_indices = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        indices[chunk] = np.take_along_axis(
            top_indices,
            np.argsort(-np.take_along_axis(similarity, top_indices, 1), axis=1),
            1,
        )
        dot_products[chunk] = np.take_along_axis(similarity, indices[chunk], 1)
    return indices, dot_products
