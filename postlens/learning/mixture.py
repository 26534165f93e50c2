"""Fit a Gaussian mixture to post locations by expectation-maximisation (EM) over all points.

In each iteration, the executors compute every point's responsibilities and aggregate each component's
moments: the count, sums and sums of products. Few iterations are needed because EM is initialised from a
coarse fit to the same moments aggregated per grid tile (Verbeek, Nunnink and Vlassis, 2006).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from postlens.functions.geo import NETHERLANDS, Region
from postlens.operators.frames import from_records, sum_over_batches
from postlens.session import materialise

MIXTURE_SCHEMA = (
    "component int, weight double, mean_lon double, mean_lat double, "
    "var_lon double, var_lat double, covariance double, points bigint"
)
# Tiles per side of the region for the coarse fit; this bounds the data collected to the driver.
_TILES = 256
# Added to each variance when evaluating densities, so that heavily duplicated points cannot cause a singularity.
_VARIANCE_FLOOR = 1e-6
_ATTEMPTS, _MAX_STEPS, _MIN_GAIN = 4, 100, 1e-3


def fit_mixture(
    points: DataFrame, num_components: int, region: Region = NETHERLANDS, seed: int = 1
) -> DataFrame:
    """Fit a Gaussian mixture to `lon` and `lat` in the region and return one row per component.

    The result is empty if there are fewer distinct points than components.
    """
    points = materialise(points.select("lon", "lat"), "points")
    moments = _tile_moments(points, region)
    if (
        len(moments) < num_components
        and points.select("lon", "lat").distinct().limit(num_components).count()
        < num_components
    ):
        return from_records(points.sparkSession, [], MIXTURE_SCHEMA)
    rng = np.random.default_rng(seed)
    _, initial_moments = max(
        (_fit_tiles_with_em(moments, num_components, rng) for _ in range(_ATTEMPTS)),
        key=lambda fit: fit[0],
    )
    fitted_moments = _refine_with_em(
        points.select(col("lon") - region.west, col("lat") - region.south).toDF(
            "x", "y"
        ),
        initial_moments,
    )
    num_points = moments[:, 0, 0].sum()
    rows = [
        {
            "component": i,
            "weight": count / num_points,
            "mean_lon": float(np.clip(region.west + mean[0], region.west, region.east)),
            "mean_lat": float(
                np.clip(region.south + mean[1], region.south, region.north)
            ),
            "var_lon": covariance[0, 0],
            "var_lat": covariance[1, 1],
            "covariance": covariance[0, 1],
            "points": int(num_points),
        }
        for i, (count, mean, covariance) in enumerate(
            zip(*_moments_to_params(fitted_moments))
        )
    ]
    return from_records(points.sparkSession, rows, MIXTURE_SCHEMA)


def _refine_with_em(offsets_df: DataFrame, component_moments: np.ndarray) -> np.ndarray:
    """Run EM over all points until the mean log-likelihood converges, and return the component moments."""
    log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        sums = sum_over_batches(
            offsets_df,
            partial(_expectation_step, component_moments),
            (component_moments.size + 1,),
        )
        component_moments = sums[1:].reshape(component_moments.shape)
        prev_log_likelihood = log_likelihood
        log_likelihood = sums[0] / component_moments[:, 0, 0].sum()
        if log_likelihood - prev_log_likelihood < _MIN_GAIN:
            break
    return component_moments


def _expectation_step(
    component_moments: np.ndarray, points: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's total log-likelihood, followed by its contribution to each component's moments."""
    augmented_points = np.column_stack([np.ones(len(points)), *points.columns])
    moments = augmented_points[:, :, None] * augmented_points[:, None, :]
    log_density = _log_density(moments, component_moments)
    return np.append(
        np.logaddexp.reduce(log_density, axis=1).sum(),
        _component_moments(moments, log_density),
    )


def _component_moments(moments: np.ndarray, log_density: np.ndarray) -> np.ndarray:
    responsibilities = (
        np.exp(log_density - log_density.max(axis=1, keepdims=True)) + 1e-15
    )
    return np.tensordot(
        (responsibilities / responsibilities.sum(axis=1, keepdims=True)).T,
        moments,
        axes=1,
    )


def _tile_moments(points: DataFrame, region: Region) -> np.ndarray:
    """Sum the outer products of (1, x, y) per non-empty tile, with x and y relative to the south-west corner."""
    x = col("lon") - region.west
    y = col("lat") - region.south
    tile_width = (region.east - region.west) / _TILES
    tile_height = (region.north - region.south) / _TILES
    tile_id = floor(x / tile_width) * (_TILES + 1) + floor(y / tile_height)
    terms = {"n": lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    tiles_df = points.groupBy(tile_id.alias("tile")).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    table = tiles_df.toArrow().sort_by("tile")
    layout = ("n", "x", "y", "x", "xx", "xy", "y", "xy", "yy")
    return np.column_stack([table[name].to_numpy() for name in layout]).reshape(
        -1, 3, 3
    )


def _fit_tiles_with_em(
    moments: np.ndarray, num_components: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run EM on the tiles from one random initialisation; return the mean log-likelihood and component moments."""
    counts = moments[:, 0, 0]
    log_density = _init_kmeans_plus_plus(moments, num_components, rng)
    log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        component_moments = _component_moments(moments, log_density)
        log_density = _log_density(moments, component_moments)
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(
            np.logaddexp.reduce(log_density, axis=1), weights=counts
        )
        if log_likelihood - prev_log_likelihood < _MIN_GAIN:
            break
    return log_likelihood, component_moments


def _init_kmeans_plus_plus(
    moments: np.ndarray, num_components: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the log densities of low-variance components centred on tiles sampled as in k-means++."""
    counts, centroids, _ = _moments_to_params(moments)
    squared_distances, sampling_weights = [], counts
    for _ in range(num_components):
        centroid = centroids[
            rng.choice(len(centroids), p=sampling_weights / sampling_weights.sum())
        ]
        squared_distances.append(np.square(centroids - centroid).sum(axis=1))
        sampling_weights = counts * (
            np.min(squared_distances, axis=0) + _VARIANCE_FLOOR
        )
    return -np.transpose(squared_distances) / _VARIANCE_FLOOR


def _moments_to_params(
    moments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert summed moments to effective counts, means and covariance matrices."""
    counts = moments[:, 0, 0]
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    # Add an epsilon to the diagonal so that rounding error cannot make a variance negative.
    return counts, means, covariances + 1e-12 * np.eye(2)


def _log_density(moments: np.ndarray, component_moments: np.ndarray) -> np.ndarray:
    """Return log(weight * density) per tile and component, averaged over the tile's points."""
    counts, means, covariances = _moments_to_params(component_moments)
    covariances = covariances + _VARIANCE_FLOOR * np.eye(2)
    centring = np.concatenate(
        [-means[:, :, None], np.broadcast_to(np.eye(2), covariances.shape)], axis=2
    )
    quadratic_form = centring.transpose(0, 2, 1) @ np.linalg.inv(covariances) @ centring
    mean_sq_mahalanobis = (
        moments.reshape(-1, 9) @ quadratic_form.reshape(-1, 9).T / moments[:, 0, :1]
    )
    return (
        np.log(
            counts / counts.sum() / (2 * np.pi * np.sqrt(np.linalg.det(covariances)))
        )
        - mean_sq_mahalanobis / 2
    )
