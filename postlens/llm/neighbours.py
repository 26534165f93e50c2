"""Approximate maximum inner product search using multi-probe locality-sensitive hashing (LSH).

The buckets of all hash tables are hash-partitioned into cells. Vectors are sent to the cells of their
buckets and queries to the cells of the buckets they probe, so each query is compared only with its
candidates. A cell that is oversized due to a hot bucket is sub-partitioned on both the vector and query side.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    inline,
    lit,
    size,
    sqrt,
    struct,
    xxhash64,
)

from postlens.llm.batches import list_array, offsets_to_segment_ids, struct_array
from postlens.llm.stable_hashing import HashTables, TuningConfig, tune_hash_tables
from postlens.operators.frames import empty_frame, union_all
from postlens.operators.joins import lookup_join, shuffle_join
from postlens.operators.ordering import top_per_group
from postlens.session import materialise

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_HITS_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_FITTED_PASSES = 2
_ROW_BATCH_SIZE = 256
_MAX_SCORES_PER_BATCH = 2**18
_KEY_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tuning: TuningConfig = TuningConfig(),
    task_bytes: int = 2**26,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. Every vector is indexed, but never matches the
    query with the same id. Scores are exact, in double precision; ties are broken by the smaller id. Only
    the hash table parameters are tuned on a sample; see `TuningConfig`. Each task holds about `task_bytes`
    of vectors and the same amount of queries. Outlier queries with fewer than `k` results are retried
    with hash tables tuned for them, and finally with a single bucket. Duplicate vectors are indexed only
    under their `k + 1` smallest ids, since the tie-break means no other id can be returned.

    Rows are dropped if the id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the greatest
    vector. Other columns are ignored; the result is empty if there are no vectors or no queries.
    """
    vectors, queries, dimensions = _prepare_inputs(vectors, queries)
    vectors = _collapse_duplicate_vectors(vectors, k)
    max_norm, num_vectors = vectors.agg(F.max("norm"), count("*")).first()
    results = [empty_frame(vectors.sparkSession, _RESULT_SCHEMA)]
    while num_vectors and not queries.isEmpty():
        if num_vectors <= k or len(results) > _FITTED_PASSES:
            results.append(
                _search_index(
                    vectors,
                    queries,
                    HashTables.one_bucket(dimensions, max_norm),
                    k,
                    task_bytes,
                )
            )
            break
        index = tune_hash_tables(
            *_sample_with_ground_truth(vectors, queries, dimensions, k, tuning.sample),
            max_norm,
            num_vectors,
            tuning,
        )
        neighbours = materialise(
            _search_index(vectors, queries, index, k, task_bytes), "neighbours"
        )
        completed_ids = neighbours.filter(col("rank") == k).select("query_id")
        results.append(lookup_join(neighbours, completed_ids, "query_id", "semi"))
        queries = materialise(
            lookup_join(queries, completed_ids.toDF("vec_id"), "vec_id", "anti"),
            "vectors",
        )
    return union_all(results)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, max_queries: int = 1000
) -> DataFrame:
    """Return the exact equivalent of `nearest_neighbours` for up to `max_queries` queries, sampled by id hash.

    Scans all vectors once with the sampled queries broadcast. Intended for measuring recall.
    """
    vectors, queries, dimensions = _prepare_inputs(vectors, queries)
    return _brute_force_search(
        vectors, _sample_queries(queries, max_queries, dimensions), k
    )


class _Points(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "_Points":
        embeddings = pa.table(rows)["embedding"].combine_chunks()
        matrix = np.zeros((len(embeddings), dimensions))
        matrix[
            np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        ] = embeddings.flatten().to_numpy()
        return cls(rows["vec_id"].to_numpy(), matrix)


class _TopKAccumulator:
    """Tracks the running top-k vectors for each query as blocks of candidates are scored."""

    def __init__(self, vectors: _Points, queries: _Points, k: int) -> None:
        self._vectors = vectors
        self._queries = queries
        self._k = k
        # Matrix product rounding varies between rows, so these scores are only used to shortlist candidates.
        max_norm = np.linalg.norm(vectors.matrix, axis=1).max(initial=0)
        self._slack = 1e-12 * max_norm * np.linalg.norm(queries.matrix, axis=1)
        self._floors = np.full(len(queries.ids), -np.inf)
        self._held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def compare(self, queries: np.ndarray, vectors: np.ndarray) -> None:
        """Score the given queries against the given vectors, both passed as row indices."""
        block = self._vectors.matrix[vectors].T
        batch_size = max(_MAX_SCORES_PER_BATCH // len(vectors), 1)
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            scores = self._queries.matrix[query_batch] @ block
            if len(vectors) > 16 * self._k:
                # A large bucket gives a score threshold on its own. Use rank k + 1, as one hit may be a self-match.
                thresholds = np.partition(scores, -self._k - 1, axis=1)[:, -self._k - 1]
                self._floors[query_batch] = np.maximum(
                    self._floors[query_batch], thresholds - self._slack[query_batch]
                )
            rows, columns = np.nonzero(scores >= self._floors[query_batch, None])
            self._held.append(
                (query_batch[rows], vectors[columns], scores[rows, columns])
            )
            self._unsorted += len(rows)
            if self._unsorted > 2 * self._k * len(self._floors):
                self._prune()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and exact scores of the top-k results, ordered by query and rank."""
        self._prune()
        queries, vectors, scores = self._rerank(*self._held[0][:2])
        return self._queries.ids[queries], self._vectors.ids[vectors], scores

    def _prune(self) -> None:
        queries, vectors, scores = map(np.concatenate, zip(*self._held))
        indices = np.unique(queries << 32 | vectors, return_index=True)[1]
        indices = indices[
            self._queries.ids[queries[indices]] != self._vectors.ids[vectors[indices]]
        ]
        indices = indices[np.lexsort([-scores[indices], queries[indices]])]
        kth_indices = indices[_ranks(queries[indices]) == self._k]
        self._floors[queries[kth_indices]] = (
            scores[kth_indices] - self._slack[queries[kth_indices]]
        )
        indices = indices[scores[indices] >= self._floors[queries[indices]]]
        candidates = (queries[indices], vectors[indices], scores[indices])
        has_many_ties = len(indices) > 2 * self._k * len(self._floors)
        self._held, self._unsorted = [
            self._rerank(*candidates[:2]) if has_many_ties else candidates
        ], 0

    def _rerank(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore and keep the top k, summing in coordinate order so that equal vectors always get equal scores."""
        scores = np.zeros(len(queries))
        for start in range(0, len(queries), 8 * _ROW_BATCH_SIZE):
            chunk = slice(start, start + 8 * _ROW_BATCH_SIZE)
            products = (
                self._queries.matrix[queries[chunk]]
                * self._vectors.matrix[vectors[chunk]]
            )
            scores[chunk] = np.cumsum(products, axis=1)[:, -1]
        top_indices = _top_k_indices(
            queries, self._vectors.ids[vectors], scores, self._k
        )
        return queries[top_indices], vectors[top_indices], scores[top_indices]


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [True]])[: len(keys) + 1]
    )


def _ranks(keys: np.ndarray) -> np.ndarray:
    offsets = _run_offsets(keys)
    return np.arange(1, len(keys) + 1) - offsets[offsets_to_segment_ids(offsets)]


def _top_k_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` distinct ids, ordered by query and rank."""
    order = np.lexsort([ids, -scores, queries])
    order = order[
        np.union1d(_run_offsets(queries[order]), _run_offsets(ids[order]))[:-1]
    ]
    return order[_ranks(queries[order]) <= k]


def _prepare_inputs(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid rows of both inputs, deduplicated by id and with a `norm`, and the maximum embedding length."""

    def clean_embeddings(df: DataFrame) -> DataFrame:
        norm = sqrt(
            aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        with_norm = df.select(
            col("vec_id").cast("bigint"),
            struct("embedding", norm.alias("norm")).alias("row"),
        )
        valid = with_norm.filter(
            "vec_id IS NOT NULL AND row.norm > 0 AND row.norm < double('inf')"
        )
        return materialise(
            valid.groupBy("vec_id")
            .agg(F.max("row").alias("row"))
            .select("vec_id", "row.*"),
            "vectors",
        )

    vectors = clean_embeddings(vectors)
    queries = clean_embeddings(queries)
    sizes = vectors.select(size("embedding")).union(queries.select(size("embedding")))
    return vectors, queries, sizes.groupBy().max().first()[0] or 1


def _collapse_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per vector, so heavily duplicated vectors don't cause a quadratic number of ties."""
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    hot_hashes = materialise(
        hashed.groupBy("hash").count().filter(col("count") > k + 1).select("hash"),
        "copies",
    )
    if hot_hashes.isEmpty():
        return vectors
    representatives = top_per_group(
        lookup_join(hashed, hot_hashes, "hash", "semi"), "embedding", ["vec_id"], k + 1
    )
    collapsed = union_all(
        [lookup_join(hashed, hot_hashes, "hash", "anti"), representatives]
    )
    return materialise(collapsed.select(vectors.columns), "vectors")


def _sample_queries(queries: DataFrame, max_queries: int, dimensions: int) -> _Points:
    return _Points.of(
        queries.orderBy(xxhash64("vec_id"))
        .limit(max_queries)
        .toArrow()
        .sort_by("vec_id"),
        dimensions,
    )


def _brute_force_search(vectors: DataFrame, queries: _Points, k: int) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            accumulator = _TopKAccumulator(
                _Points.of(batch, queries.matrix.shape[1]), queries, k
            )
            for vector_indices in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / _ROW_BATCH_SIZE)
            ):
                accumulator.compare(np.arange(len(queries.ids)), vector_indices)
            yield pa.record_batch(
                list(accumulator.best()), names=["query_id", "vec_id", "score"]
            )

    candidates = vectors.mapInArrow(
        score_batches, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _sample_with_ground_truth(
    vectors: DataFrame, queries: DataFrame, dimensions: int, k: int, max_queries: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a sample of query vectors and, for each one, the vectors of its exact nearest neighbours."""
    sample = _sample_queries(queries, max_queries, dimensions)
    ground_truth = lookup_join(
        vectors,
        _brute_force_search(vectors, sample, k),
        "vec_id",
        size=k * len(sample.ids),
    ).toArrow()
    neighbours = _Points.of(ground_truth, dimensions).matrix
    query_ids = ground_truth["query_id"].to_numpy()
    return sample.matrix, [neighbours[query_ids == query_id] for query_id in sample.ids]


def _search_index(
    vectors: DataFrame, queries: DataFrame, index: HashTables, k: int, task_bytes: int
) -> DataFrame:
    def search_group(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _search_cell(cell_vectors, cell_queries, dimensions, k)

    dimensions = index.directions.shape[2] - 1
    group_cols = ("cell", "vector_part", "query_part")
    vector_cells, query_cells = _partition_by_cell(
        vectors, queries, index, dimensions, task_bytes
    )
    hits = (
        vector_cells.groupBy(*group_cols)
        .cogroup(query_cells.groupBy(*group_cols))
        .applyInArrow(search_group, _HITS_SCHEMA)
    )
    sorted_hits = hits.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_hits.mapInArrow(
        lambda batches: _merge_top_k(batches, k), _RESULT_SCHEMA
    )


def _partition_by_cell(
    vectors: DataFrame,
    queries: DataFrame,
    index: HashTables,
    dimensions: int,
    task_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign both inputs a `cell`, `vector_part` and `query_part`, with each row's bucket `keys` in that cell."""
    row_bytes = 8 * (dimensions + 4)
    # Size cells to be half full, so that only those with a hot bucket need to be split.
    num_cells = math.ceil(
        2 * vectors.count() * len(index.strides) * row_bytes / task_bytes
    )

    def assign_cells(
        df: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def add_cells_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch.slice(start, _ROW_BATCH_SIZE)
                    for start in range(0, len(batch), _ROW_BATCH_SIZE)
                ):
                    yield chunk.append_column(
                        "cells",
                        _group_keys_by_cell(
                            key_fn(_Points.of(chunk, dimensions).matrix), num_cells
                        ),
                    )

        df = df.select("vec_id", "embedding")
        schema = f"vec_id bigint, embedding {df.dtypes[1][1]}, cells array<struct<cell: bigint, keys: array<bigint>>>"
        return materialise(df.mapInArrow(add_cells_column, schema), "cells").select(
            "vec_id", "embedding", inline("cells")
        )

    def count_parts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.sum(row_bytes + 8 * size("keys")) / task_bytes).alias(output_col)
        )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt_expr = f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}"
        replica_expr = f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"
        with_plan = lookup_join(df, plan, "cell", size=num_cells)
        return with_plan.selectExpr(
            "vec_id", "embedding", "keys", "cell", salt_expr, replica_expr
        )

    vector_cells = assign_cells(vectors, index.buckets)
    query_cells = assign_cells(queries, index.probe_sequence)
    plan = materialise(
        shuffle_join(
            count_parts(vector_cells, "vector_parts"),
            count_parts(query_cells, "query_parts"),
            "cell",
        ),
        "plan",
    )
    return salt_and_replicate(
        vector_cells, "vector_part", "query_part"
    ), salt_and_replicate(query_cells, "query_part", "vector_part")


def _group_keys_by_cell(keys: np.ndarray, num_cells: int) -> pa.Array:
    """Group each row's bucket keys by cell, returning a list of (cell, keys) structs per row."""
    cell_ids = ((keys.view(np.uint64) * _KEY_HASH_MULTIPLIER >> 32) % num_cells).astype(
        np.int64
    )
    group_ids = (np.arange(len(keys))[:, None] * num_cells + cell_ids).ravel()
    order = np.argsort(group_ids, kind="stable")
    offsets = _run_offsets(group_ids[order])
    row_indices, cell_ids = np.divmod(group_ids[order[offsets[:-1]]], num_cells)
    cell_groups = struct_array(
        cell=cell_ids, keys=list_array(offsets, keys.ravel()[order])
    )
    return list_array(_run_offsets(row_indices), cell_groups)


def _search_cell(
    vectors: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Score each bucket's vectors against the queries that probe it, and return the top `k` per query."""
    accumulator = _TopKAccumulator(
        _Points.of(vectors, dimensions), _Points.of(queries, dimensions), k
    )
    vectors_by_bucket = dict(_group_by_bucket(vectors))
    for bucket, query_indices in _group_by_bucket(queries):
        if bucket in vectors_by_bucket:
            accumulator.compare(query_indices, vectors_by_bucket[bucket])
    query_ids, ids, scores = accumulator.best()
    offsets = _run_offsets(query_ids)
    hit_columns = {
        "ids": list_array(offsets, ids),
        "scores": list_array(offsets, scores),
    }
    return pa.table({"query_id": query_ids[offsets[:-1]], **hit_columns})


def _group_by_bucket(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    key_lists = rows["keys"].combine_chunks()
    order = np.argsort(keys := key_lists.flatten().to_numpy())
    row_indices = key_lists.value_parent_indices().to_numpy()[order]
    offsets = _run_offsets(keys[order])
    return zip(
        keys[order[offsets[:-1]]].tolist(),
        (row_indices[start:end] for start, end in pairwise(offsets.tolist())),
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge per-cell hits, sorted by query, into each query's top `k`. A query may span batch boundaries."""

    def to_ranked_batch(
        queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        columns = [queries, _ranks(queries).astype(np.int32), ids, scores]
        return pa.record_batch(columns, names=["query_id", "rank", "vec_id", "score"])

    pending_hits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for batch in filter(len, batches):
        queries = batch["query_id"].take(batch["ids"].value_parent_indices())
        new_hits = (
            queries.to_numpy(),
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )
        hits = [np.concatenate(pair) for pair in zip(pending_hits, new_hits)]
        top_indices = _top_k_indices(*hits, k)
        is_pending = hits[0][top_indices] == hits[0][-1]
        yield to_ranked_batch(*(column[top_indices[~is_pending]] for column in hits))
        pending_hits = [column[top_indices[is_pending]] for column in hits]
    yield to_ranked_batch(*pending_hits)
