"""Geospatial analytics on the live feed: topics per grid cell and home location inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    every,
    explode,
    isnotnull,
    lit,
    lower,
    mode,
    struct,
    transform,
)

from postlens.analytics.graphs import CheckpointedEdges, symmetrize_edges
from postlens.functions import text
from postlens.functions.geo import NETHERLANDS, Region, grid_cell
from postlens.functions.locales import DUTCH
from postlens.functions.messages import POST
from postlens.functions.pseudonyms import pseudonym
from postlens.functions.times import parse_feed_timestamp, utc_week
from postlens.operators.cleaning import STRICT
from postlens.operators.frames import union_all
from postlens.operators.joins import lookup_join, shuffle_join
from postlens.operators.topics import HIT_SCORE, TopicAnalyser
from postlens.session import checkpoint
from postlens.sources.live import deduplicate_statuses, coordinate_columns


def topic_grid(
    statuses: DataFrame, analyser: TopicAnalyser, region: Region = NETHERLANDS
) -> DataFrame:
    """Aggregate clean geotagged Dutch posts into counts, hits and mean score per topic, week and 0.25-degree cell."""
    posts = deduplicate_statuses(
        statuses, "lang", "text", "created_at", *coordinate_columns(region)
    )
    is_clean = STRICT.keeps_once_pseudonymised("text")
    geotagged = posts.filter(
        (col("lang") == DUTCH) & col("lon").isNotNull() & is_clean
    ).select(
        utc_week(parse_feed_timestamp("created_at")).alias("week_start"),
        *grid_cell(),
        struct(
            lit(POST).alias("type"), text.tokens("text").alias("message_words")
        ).alias("metadata"),
    )
    scores = analyser.scores(geotagged.filter(col("week_start").isNotNull()))
    return scores.groupBy("report_id", "week_start", "cell_x", "cell_y").agg(
        count("*").alias("posts"),
        count_if(col("score") >= HIT_SCORE).alias("hits"),
        avg("score").alias("mean_score"),
    )


def infer_home_cells(
    statuses: DataFrame, secret: str, region: Region = NETHERLANDS
) -> DataFrame:
    """Infer each `person`'s home cell: their most frequent geotagged cell, or else a majority vote of their contacts.

    `round_no` is the number of hops to the nearest person with geotags. Both it and the cell are
    null for people with no path to such a person.
    """
    handle = lower("author.screen_name").alias("node")
    mentioned = transform(
        text.extract_mentions("text"), lambda name: lower(name)
    ).alias("names")
    posts = checkpoint(
        deduplicate_statuses(
            statuses, handle, mentioned, *coordinate_columns(region)
        ).filter(col("node") != "")
    )
    authors = checkpoint(posts.select("node").distinct())
    mentions = posts.select(
        col("node").alias("source"), explode("names").alias("target")
    )
    author_mentions = lookup_join(
        mentions.filter("source != target"), authors.toDF("target"), "target", "semi"
    )
    contact_edges = CheckpointedEdges(symmetrize_edges(author_mentions).distinct())

    geotags = posts.dropna(subset="lon").select(
        "node", struct(*grid_cell()).alias("cell")
    )
    layers = [_assign_majority_cell(geotags, [], 0)]
    while not layers[-1].isEmpty():
        votes = contact_edges.leaving(layers[-1]).selectExpr("target AS node", "cell")
        # The graph is undirected, so any revisited node is in one of the last two BFS layers.
        layers.append(_assign_majority_cell(votes, layers[-2:], len(layers)))
    home_cells = shuffle_join(authors, union_all(layers), "node", "left")
    return home_cells.select(
        pseudonym("node", secret).alias("person"), "cell.*", "round_no"
    )


def _assign_majority_cell(
    votes: DataFrame, visited_layers: Sequence[DataFrame], distance: int
) -> DataFrame:
    """Assign each `node` not in `visited_layers` its most frequent `cell`, breaking ties by the lowest cell."""
    visited_nodes = [layer.select("node") for layer in visited_layers]
    majority_cells = (
        union_all([votes, *visited_nodes])
        .groupBy("node")
        .agg(
            mode("cell", deterministic=True).alias("cell"),
            every(isnotnull("cell")).alias("is_free"),
        )
    )
    return checkpoint(
        majority_cells.filter("is_free").select(
            "node", "cell", lit(distance).alias("round_no")
        )
    )
