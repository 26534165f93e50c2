"""K-means clustering of authors by the content of their messages."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, desc

from postlens.functions.matrices import to_matrix
from postlens.learning.features import author_vectors, to_ml_features
from postlens.operators.frames import sum_over_batches
from postlens.operators.joins import shuffle_join
from postlens.operators.word_model import WordModel
from postlens.session import checkpoint

_SAME_POINT_TOLERANCE = 1e-9


def cluster_authors(
    messages: DataFrame, model: WordModel, num_clusters: int, seed: int = 1
) -> DataFrame:
    """Return each author's k-means cluster (`group_no`), `distance` to the cluster mean, and message count.

    No cluster is empty, unless there are fewer distinct vectors than clusters.
    """
    points = checkpoint(author_vectors(messages, model))
    centroids = np.zeros((1, model.dimension))
    if num_clusters > 1 and not points.isEmpty():
        centroids = np.array(
            KMeans(k=num_clusters, seed=seed, tol=0.02)
            .fit(points.select(to_ml_features()))
            .clusterCenters()
        )
    centroids, means = _nonempty_clusters(points, centroids)
    while 0 < len(centroids) < num_clusters:
        # Reseed a cluster that k-means left empty with the author farthest from their cluster mean.
        distances = points.select(
            "vector", _assign_cluster(centroids, means)["distance"].alias("distance")
        )
        farthest = distances.orderBy(desc("distance")).first()
        if farthest.distance < _SAME_POINT_TOLERANCE:
            break
        centroids, means = _nonempty_clusters(
            points, np.vstack([means, farthest.vector])
        )
    assignments = points.select(
        "author", _assign_cluster(centroids, means).alias("placement")
    )
    message_counts = messages.groupBy("author").agg(count("*").alias("messages"))
    return shuffle_join(assignments, message_counts, "author").select(
        "author", "messages", "placement.*"
    )


def _nearest_centroid(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (matrix @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _nonempty_clusters(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids with at least one assigned point, and the mean of each centroid's points."""

    def compute_cluster_totals(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"])
        membership = np.eye(len(centroids))[_nearest_centroid(matrix, centroids)]
        return membership.T @ np.column_stack([np.ones(len(matrix)), matrix])

    sums = sum_over_batches(
        points.select("vector"),
        compute_cluster_totals,
        (len(centroids), centroids.shape[1] + 1),
    )
    is_nonempty = sums[:, 0] > 0
    return centroids[is_nonempty], sums[is_nonempty, 1:] / sums[is_nonempty, :1]


def _assign_cluster(centroids: np.ndarray, means: np.ndarray) -> Column:
    @arrow_udf("group_no int, distance double")
    def assign_to_cluster(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        cluster_ids = _nearest_centroid(matrix, centroids).astype(np.int32)
        distances = np.linalg.norm(matrix - means[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["group_no", "distance"]
        )

    return assign_to_cluster("vector")
