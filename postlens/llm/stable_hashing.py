"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections (Lv et al., 2007).

The hashes preserve Euclidean locality. For maximum inner product search, each vector is augmented with
one coordinate that equalises the norms, so a query's nearest neighbour has the largest inner product.
"""

import heapq
from typing import NamedTuple

import numpy as np

# Bucket keys are sums of multiples of strides below this limit, which keeps float64 addition exact.
_STRIDE_LIMIT = 2**40
_MAX_HASHES = 24
_BUCKET_WIDTH_FACTOR = 3.0
# Each hash contributes about one bit, and buckets with fewer than 2**4 vectors are not worth probing.
_BUCKET_BITS = 4


class TuningConfig(NamedTuple):
    """Index tuning parameters. Exact neighbours are computed for `sample` queries, sampled by id hash.

    The slot width, hashes per table and number of probes are then chosen so that these queries
    reach the target `recall`, probing at most `most_probes` buckets across all `tables`.
    """

    recall: float = 0.96
    sample: int = 200
    tables: int = 12
    most_probes: int = 1024
    seed: int = 1


class HashTables(NamedTuple):
    """LSH tables. Each hash floors a projection to a slot; a bucket key is the sum of slots times `strides`.

    `perturbations[set, rank]` marks the slot boundaries that a probe crosses, ranked by distance.
    Each query probes `probes` buckets across all tables.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    longest: float
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int,
    ) -> "HashTables":
        """Generate random tables for vectors with norm up to `max_norm`, with slots of `width` on the unit sphere."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, hashes, dimensions + 1)) / width
        strides = rng.integers(1, _STRIDE_LIMIT, (tables, hashes)).astype(float)
        sets = perturbation_sets(hashes, max(2 * probes // tables, 1))
        return cls(
            directions,
            rng.random((tables, hashes)),
            strides,
            max_norm,
            sets,
            min(probes, tables * len(sets)),
        )

    @classmethod
    def one_bucket(cls, dimensions: int, max_norm: float) -> "HashTables":
        """Create a single table with no hashes, so that every vector is a candidate."""
        return cls.draw(
            dimensions, max_norm, tables=1, hashes=0, width=1.0, probes=1, seed=0
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._keys(
            (
                np.floor(self._project(project_to_sphere(vectors, self.longest)))
                * self.strides
            ).sum(axis=2)[..., None]
        )

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, in descending order of success probability.

        A neighbour's projection is normally distributed around the query's, so buckets are ranked by
        the sum of squared distances to the slot boundaries crossed to reach them, smallest first.
        """
        projections = self._project(project_queries(queries))
        slots = np.floor(projections)
        distances = np.concatenate(
            [projections - slots, slots + 1 - projections], axis=2
        )
        boundary_order = np.argsort(distances, axis=2, kind="stable")
        key_deltas = np.take_along_axis(
            np.hstack([-self.strides, self.strides])[None], boundary_order, axis=2
        )
        keys = self._keys(
            (slots * self.strides).sum(axis=2)[..., None]
            + key_deltas @ self.perturbations.T
        )
        costs = (
            np.take_along_axis(distances, boundary_order, axis=2) ** 2
            @ self.perturbations.T
        ).reshape(keys.shape)
        return np.take_along_axis(
            keys, np.argsort(costs, axis=1)[:, : self.probes], axis=1
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, axes=(1, 2)) + self.shifts

    def _keys(self, sums: np.ndarray) -> np.ndarray:
        """Flatten `sums[row, table, probe]` into per-row bucket keys that cannot collide across tables."""
        num_rows, num_tables, num_probes = sums.shape
        return (
            sums.astype(np.int64) * num_tables + np.arange(num_tables)[:, None]
        ).reshape(num_rows, num_tables * num_probes)


def project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale the indexed vectors and append a coordinate so that they lie on the unit sphere."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def project_queries(queries: np.ndarray) -> np.ndarray:
    """Normalise the queries to unit length and append a zero coordinate."""
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def perturbation_sets(hashes: int, num_sets: int) -> np.ndarray:
    """Return the `num_sets` sets of slot boundaries with the lowest expected cost, starting with the empty set.

    Boundaries are ranked by distance, so ranks `j` and `2 * hashes - 1 - j` are opposite sides of one slot.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_costs = [*near_costs, *(1 - ranks / (hashes + 1) + near_costs)[::-1]]
    sets = [()]
    heap = [(expected_costs[0], (0,))] if hashes else []
    while heap and len(sets) < num_sets:
        _, edges = heapq.heappop(heap)
        if not any(2 * hashes - 1 - edge in edges for edge in edges):
            sets.append(edges)
        if edges[-1] + 1 < 2 * hashes:
            for successor in ((*edges[:-1], edges[-1] + 1), (*edges, edges[-1] + 1)):
                heapq.heappush(
                    heap, (sum(expected_costs[edge] for edge in successor), successor)
                )
    return np.array(
        [[edge in edges for edge in range(2 * hashes)] for edges in sets], float
    )


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    max_norm: float,
    num_rows: int,
    config: TuningConfig,
) -> HashTables:
    """Return the tables with the most hashes, and then the fewest probes, that reach the target recall.

    If even one hash per table misses the target, fall back to a single bucket, which has perfect recall.
    """
    distances = [
        np.linalg.norm(project_to_sphere(vectors, max_norm) - query, axis=1)
        for query, vectors in zip(project_queries(queries), neighbours)
    ]
    width = _BUCKET_WIDTH_FACTOR * max(
        np.quantile(np.concatenate(distances), config.recall), 1e-3
    )
    dimensions = queries.shape[1]
    for hashes in range(min(num_rows.bit_length() - _BUCKET_BITS, _MAX_HASHES), 0, -1):
        index = HashTables.draw(
            dimensions,
            max_norm,
            config.tables,
            hashes,
            width,
            config.most_probes,
            config.seed,
        )
        required_probes = map(
            _count_required_probes,
            index.probe_sequence(queries),
            map(index.buckets, neighbours),
        )
        probes = int(
            np.quantile(
                np.concatenate(list(required_probes)), config.recall, method="higher"
            )
        )
        if probes <= index.probes:
            return index._replace(probes=max(probes, min(config.tables, index.probes)))
    return HashTables.one_bucket(dimensions, max_norm)


def _count_required_probes(probe_keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the number of probes needed to find each vector, or `len(probe_keys) + 1` if it is never found."""
    order = np.argsort(probe_keys)
    positions = order[
        np.searchsorted(probe_keys, buckets, sorter=order) % len(probe_keys)
    ]
    return (
        np.where(probe_keys[positions] == buckets, positions, len(probe_keys)).min(
            axis=1
        )
        + 1
    )
