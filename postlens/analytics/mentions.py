"""Mention graph analytics over the pseudonymised accounts in stored messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from postlens.analytics.graphs import connected_components, page_rank
from postlens.functions.text import extract_mentioned_pseudonyms
from postlens.operators.joins import lookup_join, shuffle_join
from postlens.session import checkpoint


def mention_graph(messages: DataFrame) -> DataFrame:
    """Build `author` to `mentioned` edges with the message count, latest date and a `mutual` flag.

    Self-mentions are excluded. Both directions of a pair are aggregated in one group, which avoids a
    self-join to find the reverse edge.
    """
    author = col("author")
    mentioned = col("mentioned")
    mentions = (
        messages.select("author", "metadata.date", "message")
        .withColumn(
            "mentioned",
            explode(array_distinct(extract_mentioned_pseudonyms("message"))),
        )
        .filter(author != mentioned)
    )

    def aggregate_direction(direction: Column) -> Column:
        last_at = F.max(when(direction, col("date")))
        return struct(count_if(direction).alias("messages"), last_at.alias("last_at"))

    def build_edge(source: str, target: str, forward: str, reverse: str) -> Column:
        endpoints = (col(source).alias("author"), col(target).alias("mentioned"))
        return struct(
            *endpoints,
            f"{forward}.messages",
            f"{forward}.last_at",
            (col(f"{reverse}.messages") > 0).alias("mutual"),
        )

    pairs = mentions.groupBy(
        least(author, mentioned).alias("low"), greatest(author, mentioned).alias("high")
    ).agg(
        aggregate_direction(author < mentioned).alias("up"),
        aggregate_direction(author > mentioned).alias("down"),
    )
    edges = pairs.select(
        inline(
            array(
                build_edge("low", "high", "up", "down"),
                build_edge("high", "low", "down", "up"),
            )
        )
    )
    return edges.filter(col("messages") > 0)


def mutual_mention_components(messages: DataFrame) -> DataFrame:
    """Assign each author to a connected component of the mutual-mention graph, identified by its smallest member."""
    mutual = mention_graph(messages).filter(
        col("mutual") & (col("author") < col("mentioned"))
    )
    edges = checkpoint(
        mutual.select(col("author").alias("source"), col("mentioned").alias("target"))
    )
    degrees = (
        edges.select(explode(array("source", "target")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = checkpoint(shuffle_join(connected_components(edges), degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    author_groups = lookup_join(members, groups, "component").withColumnRenamed(
        "node", "author"
    )
    authors = messages.select("author").dropna().distinct()
    return shuffle_join(authors, author_groups, "author", "left").select(
        "author",
        coalesce("group_id", "author").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("count", lit(0)).alias("contacts"),
    )


def influence_scores(messages: DataFrame) -> DataFrame:
    """Compute each account's PageRank and in-degree (the number of authors who mention it) in the mention graph."""
    mention_counts = mention_graph(messages).select("author", "mentioned", "messages")
    edges = checkpoint(mention_counts.toDF("source", "target", "weight"))
    in_degrees = edges.groupBy(col("target").alias("node")).count()
    ranked = shuffle_join(page_rank(edges), in_degrees, "node", "left").fillna(
        0, "count"
    )
    return ranked.select("node", "rank", "count").toDF(
        "account", "influence", "mentioned_by"
    )
