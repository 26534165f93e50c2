"""Predict where a post was written, using a model trained on the words of geotagged posts.

The model is naive Bayes over quarter-degree grid cells. Each word has a vector of per-cell log-likelihood
ratios, so inference uses the same word vector summation as topic scoring and scales to any vocabulary size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    pmod,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from postlens import schemas
from postlens.functions.geo import grid_cell
from postlens.operators.frames import from_records
from postlens.operators.word_model import WordModel
from postlens.sinks.versioned import VersionedTable

# Pseudo-count added to each word, distributed over the cells like all words, so rare words have little influence.
SMOOTHING = 20.0
# Naive Bayes is overconfident, so the posterior is mixed with the prior. These are the candidate prior weights.
TEMPERING_FACTORS = (0.1, 0.2, 0.4, 0.6, 0.8, 1.0)
_NUM_FOLDS = 4
MAX_CELLS = 4096

_CELL_SCHEMA = "cell_no int, cell_x int, cell_y int, lon double, lat double, posts bigint, words bigint"
_SETTINGS_SCHEMA = f"cells array<struct<{_CELL_SCHEMA}>>, doubt double"


@dataclass(frozen=True)
class LocationModel:
    """A naive Bayes location model.

    `cells` holds the non-empty grid cells with their median coordinates, `evidence` holds each word's
    log-likelihood ratio per cell, and `doubt` is the tempering factor (the weight given to the prior).
    """

    cells: list[dict[str, float]]
    evidence: DataFrame
    doubt: float = TEMPERING_FACTORS[-1]

    @cached_property
    def words(self) -> WordModel:
        """The log-likelihood ratios as a `WordModel`, cached so that they are loaded only once."""
        return WordModel(self.evidence)

    def save(self, path: str) -> None:
        """Save the model, replacing any existing model at `path`."""
        spark = self.evidence.sparkSession
        settings_df = from_records(
            spark, [{"cells": self.cells, "doubt": self.doubt}], _SETTINGS_SCHEMA
        )
        VersionedTable(spark, path).replace(
            self.evidence.unionByName(settings_df, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        model_df = VersionedTable(
            spark, path, f"{schemas.WORD_VECTOR}, {_SETTINGS_SCHEMA}"
        ).read()
        if not (settings := model_df.dropna(subset="doubt").first()):
            raise FileNotFoundError(f"No location model in {path}")
        return cls(
            [cell.asDict() for cell in settings.cells],
            model_df.select("word", "vector").dropna(),
            settings.doubt,
        )


def fit(posts_df: DataFrame) -> LocationModel | None:
    """Fit a model on posts with `words`, `lon` and `lat`; return None for empty input.

    `posts_df` is read several times. The tempering factor is tuned on a held-out validation fold. The
    largest factor gives the best constant prediction, so uninformative words do not hurt accuracy.
    """
    is_validation = pmod(xxhash64("words", "lon", "lat"), lit(_NUM_FOLDS)) == 0
    model = _count(posts_df)
    tuning_model = _count(posts_df.filter(~is_validation))
    if tuning_model is None:
        return model
    predictions_df = tuning_model.words.with_sums(
        posts_df.filter(is_validation),
        col("words"),
        partial(_predict_coordinates, tuning_model.cells, TEMPERING_FACTORS),
    )
    error_exprs = (
        f"avg(hypot(vector[{2 * i}] - lon, vector[{2 * i + 1}] - lat))"
        for i in range(len(TEMPERING_FACTORS))
    )
    errors = predictions_df.selectExpr(*error_exprs).first()
    return (
        model
        if None in errors
        else replace(
            model, doubt=min(zip(errors, TEMPERING_FACTORS), key=_trial_sort_key)[1]
        )
    )


def _trial_sort_key(trial: tuple[float, float]) -> tuple[float, float]:
    return round(trial[0], 9), -trial[1]


def _count(posts_df: DataFrame) -> LocationModel | None:
    gridded_df = posts_df.select(
        *grid_cell(), "lon", "lat", array_distinct("words").alias("words")
    )
    cell_stats_df = gridded_df.groupBy("cell_x", "cell_y").agg(
        percentile_approx("lon", 0.5).alias("lon"),
        percentile_approx("lat", 0.5).alias("lat"),
        count("*").alias("posts"),
        F.sum(size("words")).alias("words"),
    )
    cell_rows = cell_stats_df.orderBy("cell_x", "cell_y").take(MAX_CELLS + 1)
    if len(cell_rows) > MAX_CELLS:
        raise ValueError(
            f"The posts lie in more than {MAX_CELLS} cells; fit a model per smaller region."
        )
    if not cell_rows:
        return None
    cells = [cell.asDict() | {"cell_no": i} for i, cell in enumerate(cell_rows)]

    cell_lookup_df = broadcast(
        from_records(posts_df.sparkSession, cells, _CELL_SCHEMA).select(
            "cell_x", "cell_y", "cell_no"
        )
    )
    cell_words_df = (
        gridded_df.join(cell_lookup_df, ["cell_x", "cell_y"])
        .select("cell_no", explode_outer("words").alias("word"))
        .dropna()
    )
    word_stats_df = (
        cell_words_df.groupBy("word", "cell_no")
        .count()
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("cell_no", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    word_counts = np.array([cell["words"] + 1 for cell in cells])

    def log_likelihood_ratio(expected_share: Column, cell_no: Column) -> Column:
        observed_count = coalesce(try_element_at("counts", cell_no), lit(0))
        return log(
            (observed_count / expected_share + SMOOTHING) / (col("total") + SMOOTHING)
        ).cast("float")

    log_ratios = transform(
        lit((word_counts / word_counts.sum()).tolist()), log_likelihood_ratio
    )
    return LocationModel(
        cells, word_stats_df.select("word", log_ratios.alias("vector"))
    )


def predict(posts_df: DataFrame, model: LocationModel | None) -> DataFrame:
    """Predict `lon` and `lat` from `words` alone, choosing the point that minimises the expected distance error."""
    if model is None:
        return posts_df.withColumns(
            {axis: lit(None).cast("double") for axis in ("lon", "lat")}
        )
    predictions_df = model.words.with_sums(
        posts_df,
        col("words"),
        partial(_predict_coordinates, model.cells, [model.doubt]),
    )
    return predictions_df.withColumns(
        {"lon": col("vector")[0], "lat": col("vector")[1]}
    ).drop("known_words", "vector")


def _predict_coordinates(
    cells: list[dict[str, float]],
    tempering_factors: Sequence[float],
    log_ratios: np.ndarray,
) -> np.ndarray:
    """Return a longitude and latitude per tempering factor for each row of summed log-likelihood ratios.

    Each prediction is either a cell's median or the overall geometric median.
    """
    points = np.array([[cell["lon"], cell["lat"]] for cell in cells])
    post_counts = np.array([cell["posts"] for cell in cells])
    prior = post_counts / post_counts.sum()
    candidates = np.vstack([points, _geometric_median(points, post_counts)])
    distances = np.hypot(
        *(
            np.subtract.outer(cell_coords, candidate_coords)
            for cell_coords, candidate_coords in zip(points.T, candidates.T)
        )
    )
    log_odds = np.log(prior) + (
        log_ratios if log_ratios.size else np.zeros((len(log_ratios), 1))
    )
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    posterior_risk = odds / odds.sum(axis=1, keepdims=True) @ distances
    prior_risk = prior @ distances
    return np.hstack(
        [
            candidates[
                ((1 - factor) * posterior_risk + factor * prior_risk).argmin(axis=1)
            ]
            for factor in tempering_factors
        ]
    )


def _geometric_median(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted geometric median with Weiszfeld's algorithm.

    The result is clipped because averaging can push a boundary point just out of bounds.
    """
    median = np.average(points, axis=0, weights=weights)
    for _ in range(100):
        median = np.average(
            points,
            axis=0,
            weights=weights / (np.linalg.norm(points - median, axis=1) + 1e-12),
        )
    return np.clip(median, points.min(axis=0), points.max(axis=0))
