"""Suggest and expand a report's seed words by similarity search in the word model."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from postlens.functions.matrices import cosines, row_slices, to_matrix, unit_rows
from postlens.operators.frames import from_records, union_all
from postlens.operators.joins import lookup_join
from postlens.operators.ordering import top_per_group
from postlens.operators.search import RANKING_DECIMALS
from postlens.operators.topics import Topic
from postlens.operators.word_model import WordModel
from postlens.session import MODEL_BYTES, checkpoint, materialise

_KEY = ["report_id", "word"]
_NEAR = "word string, vector array<float>, report_id string"


def suggest_seeds(topics: Sequence[Topic], model: WordModel, k: int) -> DataFrame:
    """Return the `k` non-seed words most similar to the mean of each topic's seed vectors."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = cosines(
                to_matrix(batch["vector"]),
                np.array([topic.direction for topic in topics]),
            )
            for topic, similarity in zip(topics, similarities.T):
                report_id = pa.repeat(topic.report_id, len(batch))
                scored_batch = pa.record_batch(
                    {
                        "report_id": report_id,
                        "word": batch["word"],
                        "similarity": similarity,
                    }
                )
                yield scored_batch.filter(
                    pc.invert(pc.is_in(batch["word"], pa.array(topic.seeds)))
                )

    scored_df = model.vectors.mapInArrow(
        score_batches, "report_id string, word string, similarity double"
    )
    top_k_df = top_per_group(
        scored_df,
        "report_id",
        [F.round("similarity", RANKING_DECIMALS).desc(), "word"],
        k,
    )
    return top_k_df.select("report_id", "rank_no", "word", "similarity")


def expand_seeds(
    topics: Sequence[Topic], model: WordModel, min_cosine: float
) -> DataFrame:
    """Return every word reachable from each topic's seeds through similar words, with the minimum `hops`.

    The breadth-first search is exact but never builds the full similarity graph: each hop compares
    only the current frontier with the vocabulary. The frontier is broadcast if it fits the session's
    model size limit; otherwise both sides are shuffled into tiles and no vectors are collected to the driver.
    """
    if min_cosine <= 0:
        raise ValueError("Neighbours must have a positive cosine.")
    spark = model.vectors.sparkSession
    seed_records = [
        {"report_id": topic.report_id, "word": seed}
        for topic in topics
        for seed in sorted(set(topic.seeds))
    ]
    seeds_df = from_records(spark, seed_records, "report_id string, word string")
    max_broadcast_rows = max(MODEL_BYTES.of(spark) // (8 * max(model.dimension, 1)), 1)

    frontiers = [
        checkpoint(seeds_df.join(model.vectors, "word").withColumn("hops", lit(0)))
    ]
    frontier_sizes = [frontiers[0].count()]
    while frontier_sizes[-1]:
        if frontier_sizes[-1] <= max_broadcast_rows:
            neighbours_df = _broadcast_similarity_search(
                frontiers[-1], model.vectors, min_cosine
            )
        else:
            neighbours_df = _near_by_tiles(
                frontiers[-1],
                model.vectors,
                min_cosine,
                math.ceil(max_broadcast_rows / 2),
            )
        # Similarity is symmetric, so an already visited neighbour must be in one of the last two frontiers.
        unvisited_df = lookup_join(
            neighbours_df,
            union_all(frontiers[-2:]).select(_KEY),
            _KEY,
            "anti",
            sum(frontier_sizes[-2:]),
        )
        frontiers.append(
            checkpoint(unvisited_df.withColumn("hops", lit(len(frontiers))))
        )
        frontier_sizes.append(frontiers[-1].count())
    return union_all(frontiers).select(*_KEY, "hops")


def _broadcast_similarity_search(
    sources_df: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """For each report, return the rows of `vectors` that are similar to at least one of its source words.

    The result is materialised eagerly so that the broadcast can be destroyed before the next one is created.
    """
    sources_broadcast = sources_df.sparkSession.sparkContext.broadcast(
        _group_vectors_by_report(sources_df.select("report_id", "vector").toArrow())
    )
    neighbours_df = vectors.mapInArrow(
        lambda batches: _find_similar_words(
            sources_broadcast.value, batches, min_cosine
        ),
        _NEAR,
    )
    neighbours_df = materialise(neighbours_df, "near")
    sources_broadcast.destroy()
    return neighbours_df


def _near_by_tiles(
    sources_df: DataFrame, vectors: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the same rows as `_broadcast_similarity_search`, for any number of sources.

    Each task compares about `block_rows` sources with as many words.
    """

    def search_tile(tile_sources: pa.Table, tile_words: pa.Table) -> pa.Table:
        words = tile_words.select(["word", "vector"])
        matches = _find_similar_words(
            _group_vectors_by_report(tile_sources), words.to_batches(), min_cosine
        )
        return pa.Table.from_batches(
            matches, words.schema.append(pa.field("report_id", pa.string()))
        )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salt_sql = f"pmod(xxhash64(word), {block_counts[salt_col]}) AS {salt_col}"
        return df.selectExpr(
            "*",
            salt_sql,
            f"explode(sequence(0L, {block_counts[replica_col] - 1})) AS {replica_col}",
        ).groupBy(*block_counts)

    sides = {"source_block": sources_df, "word_block": vectors}
    block_counts = {
        name: math.ceil(df.count() / block_rows) for name, df in sides.items()
    }
    tiles = group_by_tile(sources_df, "source_block", "word_block").cogroup(
        group_by_tile(vectors, "word_block", "source_block")
    )
    return materialise(
        tiles.applyInArrow(search_tile, _NEAR).dropDuplicates(_KEY), "near"
    )


def _group_vectors_by_report(sources: pa.Table) -> dict[str, np.ndarray]:
    return {
        report_id: unit_rows(
            to_matrix(sources.filter(pc.field("report_id") == report_id)["vector"])
        )
        for report_id in sources["report_id"].unique().to_pylist()
    }


def _find_similar_words(
    sources_by_report: dict[str, np.ndarray],
    words: Iterable[pa.RecordBatch],
    min_cosine: float,
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, words):
        unit_vectors = unit_rows(to_matrix(batch["vector"]))
        for report_id, source_vectors in sources_by_report.items():
            max_similarities = [
                (unit_vectors[chunk] @ source_vectors.T).max(axis=1)
                for chunk in row_slices(len(unit_vectors), len(source_vectors))
            ]
            matches = batch.filter(np.concatenate(max_similarities) >= min_cosine)
            yield matches.append_column("report_id", pa.repeat(report_id, len(matches)))
