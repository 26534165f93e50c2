"""Group near-duplicates with MinHash LSH banding, without materialising all pairs in a bucket.

1. Exact duplicates are reduced to one representative.
2. Each member of an LSH bucket is compared only with the bucket's smallest id (its pivot), first by
   signature and then by exact shingle set. This connects nearly every group.
3. If a pivot's buckets still span several components, they are split into tiles of bounded size. Each
   task compares a tile's members across components and emits only edges that merge two components.
"""

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from postlens.llm.batches import (
    arrow_schema,
    iter_rows,
    to_record_batches,
    to_valid_utf8,
    with_struct_fields,
)
from postlens.llm.components import star_components
from postlens.llm.minhash import MinHash
from postlens.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    shuffle_join,
)
from postlens.session import materialise

BLOCK_SHINGLES = 250_000
_EDGE_SCHEMA = "doc_id bigint, partner bigint"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest transitively connected id) and `kept` per row.

    Every edge is verified on the exact shingle sets of the full texts. A task holds at most two blocks
    of about `block_shingles`, or two texts if those are larger; this setting does not affect the result.

    A text that is null or has no words has no shingles and forms its own group. Rows with the same id
    are treated as one document with the edges of all its texts, and each produces an output row. A row
    with a null id matches nothing, has a null component and is kept. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketches = materialise(
        with_struct_fields(texts, minhash.sketch(col("text"))).drop("text"), "sketches"
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("rows")
    )
    originals = materialise(digest_groups.filter("rows > 1").drop("rows"), "originals")
    deduplicated = lookup_join(valid_sketches, originals, "digest", "left").filter(
        "original IS NULL OR original = doc_id"
    )

    members = materialise(_bucket_members(deduplicated, minhash), "buckets")
    candidate_ids = members.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    candidates = materialise(
        _join_texts(sketches, texts, materialise(candidate_ids, "involved")),
        "candidates",
    )
    components = star_components(
        _pivot_edges(members, candidates, minhash).union(
            _exact_duplicate_edges(sketches, originals)
        )
    )
    missed_edges = materialise(
        _tile_edges(members, candidates, components, minhash, block_shingles), "links"
    )
    if not missed_edges.isEmpty():
        components = star_components(components.union(missed_edges))

    result = lookup_join(sketches.drop("signature"), originals, "digest", "left")
    result = result.withColumn(
        "node", when(col("doc_id").isNotNull(), coalesce("original", "doc_id"))
    )
    result = lookup_join(result, components, "node", "left").withColumn(
        "component_id", coalesce("component", "node")
    )
    return result.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id are deduplicated to one with the smallest text. Rows with a null id are all kept.
    """
    groups = (
        near_duplicate_groups(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialise(groups.filter("NOT kept OR count > 1"), "duplicates")
    unique_docs = lookup_join(docs, duplicates.select("doc_id"), "doc_id", "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = lookup_join(docs, repeated_ids, "doc_id", "semi")
        representatives = repeated_docs.groupBy("doc_id").agg(
            min_by(struct("*"), to_valid_utf8("text")).alias("row")
        )
        unique_docs = unique_docs.union(representatives.select("row.*"))
    return unique_docs.to(docs.schema)


def _bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each `doc_id` with every smaller `pivot` it shares a bucket with, and list those buckets' `bands`.

    `weight` estimates the document's memory footprint in a task, measured in shingles.
    """
    hash_exprs = [f"signature[{i}]" for i in range(minhash.bands * minhash.rows)]
    band_exprs = (
        ", ".join(hash_exprs[band * minhash.rows : (band + 1) * minhash.rows])
        for band in range(minhash.bands)
    )
    bucket_keys = ", ".join(
        f"xxhash64({band_index}, {band})" for band_index, band in enumerate(band_exprs)
    )
    weight_expr = f"n_shingles + {len(hash_exprs)} AS weight"
    entries = sketches.selectExpr(
        "doc_id", weight_expr, f"posexplode(array({bucket_keys})) AS (band, bucket)"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    shared_buckets = materialise(
        buckets.filter("members > 1").drop("members"), "pivots"
    )
    pairs = (
        lookup_join(entries, shared_buckets, "bucket")
        .filter("doc_id != pivot")
        .groupBy("doc_id", "pivot")
    )
    return pairs.agg(
        collect_set("band").alias("bands"), F.max("weight").alias("weight")
    )


def _join_texts(sketches: DataFrame, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return `signature`, `n_shingles` and `text` for the given ids, with one row per id and distinct text."""
    join_keys = ["doc_id", "digest"]
    join_inputs = [
        lookup_join(df, ids, "doc_id", "semi").dropDuplicates(join_keys)
        for df in (sketches, texts)
    ]
    return shuffle_join(*join_inputs, join_keys).drop("digest")


def _exact_duplicate_edges(sketches: DataFrame, originals: DataFrame) -> DataFrame:
    """Return edges from exact duplicates to their originals, only for ids that have multiple rows.

    Exact duplicates are otherwise left out of the graph, but an id's other rows must also connect to the original.
    """
    repeated_ids = materialise(
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated",
    )
    repeated_rows = lookup_join(
        sketches.select("doc_id", "digest"), repeated_ids, "doc_id", "semi"
    )
    return lookup_join(repeated_rows, originals, "digest").select("doc_id", "original")


def _pivot_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = (
            (minhash.shingles(left.as_py()), minhash.shingles(right.as_py()))
            for left, right in zip(left_texts, right_texts)
        )
        return pa.array([minhash.linked(*pair) for pair in pairs], pa.bool_())

    def join_doc_and_pivot_values(pairs: DataFrame, column: str) -> DataFrame:
        with_doc_value = shuffle_join(
            pairs, candidates.select("doc_id", column), "doc_id"
        )
        return salted_join(
            with_doc_value,
            candidates.selectExpr("doc_id AS pivot", f"{column} AS of_pivot"),
            ["pivot"],
            hot_keys,
        )

    hot_keys = find_hot_keys(members, ["pivot"])
    match_count = expr(
        "size(array_remove(zip_with(signature, of_pivot, (one, other) -> one = other), false))"
    )
    with_signatures = join_doc_and_pivot_values(
        members.select("doc_id", "pivot"), "signature"
    )
    candidate_pairs = with_signatures.filter(
        match_count >= minhash.least_agreement()
    ).select("doc_id", "pivot")
    return (
        join_doc_and_pivot_values(candidate_pairs, "text")
        .filter(is_near_duplicate("text", "of_pivot"))
        .select("doc_id", "pivot")
    )


def _tile_edges(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Return edges between components that share a bucket but were not merged by the pivot comparisons."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_rows(batches), itemgetter(*tile_keys))
        return to_record_batches(
            (
                edge
                for _, rows in tiles
                for edge in _find_connecting_edges(list(rows), minhash, min_matches)
            ),
            edge_schema,
        )

    tile_keys = ["pivot", "first_block", "second_block"]
    edge_schema = arrow_schema(_EDGE_SCHEMA)
    min_matches = minhash.least_agreement()
    labelled = lookup_join(
        members, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    tiled = shuffle_join(_build_tiles(labelled, block_shingles), candidates, "doc_id")
    return (
        tiled.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "block")
        .mapInArrow(compare_tiles, _EDGE_SCHEMA)
    )


def _build_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition the members of multi-component pivots into blocks and replicate each to its block pairs.

    If the members do not fit in one block, the largest component gets dedicated blocks that are never
    paired with each other. This avoids quadratic work within a very large near-duplicate group, whose
    members are only compared with documents outside it.
    """
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    weight_aggs = F.sum("weight").alias("total"), F.max(
        struct("weight", "component")
    ).alias("largest")
    multi_component_pivots = (
        component_weights.groupBy("pivot")
        .agg(*weight_aggs)
        .filter("total > largest.weight")
    )
    block_counts = multi_component_pivots.selectExpr(
        "pivot",
        "largest.component AS main",
        f"ceil((total - largest.weight) / {block_shingles}) AS mixed_blocks",
        f"if(total > {block_shingles}, ceil(largest.weight / {block_shingles}), 0) AS main_blocks",
    )
    with_block_counts = lookup_join(
        members, materialise(block_counts, "tiles"), "pivot"
    )
    in_main_block = "main_blocks > 0 AND component = main"
    block_expr = f"if({in_main_block}, mixed_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), mixed_blocks))"
    other_blocks_expr = (
        f"explode(sequence(0, mixed_blocks + if({in_main_block}, 0, main_blocks) - 1))"
    )
    passthrough_cols = "pivot", "bands", "doc_id", "component"
    paired = with_block_counts.selectExpr(
        *passthrough_cols, f"{block_expr} AS block", f"{other_blocks_expr} AS other"
    )
    tile_exprs = (
        "least(block, other) AS first_block",
        "greatest(block, other) AS second_block",
    )
    return paired.selectExpr(*passthrough_cols, "block", *tile_exprs)


def _find_connecting_edges(
    tile: list[dict], minhash: MinHash, min_matches: int
) -> Iterator[dict]:
    """Yield one edge for each merge of two components in a tile. The rows must be sorted by block."""
    shingle_ids: dict[bytes, int] = {}

    @cache
    def get_shingle_set(member: int) -> set[int]:
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in minhash.shingles(tile[member]["text"])
        }

    labels, signatures = (
        np.array([row[name] for row in tile]) for name in ("component", "signature")
    )
    first_block_size = sum(row["block"] == row["first_block"] for row in tile)
    is_single_block = tile[0]["first_block"] == tile[0]["second_block"]
    for member in range(first_block_size):
        start = member + 1 if is_single_block else first_block_size
        others = start + np.flatnonzero(labels[start:] != labels[member])
        hash_matches = signatures[others] == signatures[member]
        # A pair that shares several bands is only compared under the pivot of the first shared band.
        first_band = (
            hash_matches.reshape(len(others), minhash.bands, minhash.rows)
            .all(axis=2)
            .argmax(axis=1)
        )
        should_compare = np.isin(first_band, tile[member]["bands"]) & (
            hash_matches.sum(axis=1) >= min_matches
        )
        for other in others[should_compare].tolist():
            if labels[other] != labels[member] and minhash.linked(
                get_shingle_set(member), get_shingle_set(other)
            ):
                yield {"doc_id": int(labels[member]), "partner": int(labels[other])}
                low, high = sorted(labels[[member, other]])
                labels[labels == high] = low
