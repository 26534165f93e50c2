"""Iterative graph algorithms on skewed (`source`, `target`) edge lists: one node may have a third of the edges."""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from postlens.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    salted_join,
    shuffle_join,
)
from postlens.session import TASK_ROWS, checkpoint, materialise

_ITERATIONS_PER_CYCLE = 10
_EXTRAPOLATED_CYCLES = 10


class CheckpointedEdges:
    """An edge list checkpointed for repeated joins, with the join strategy (broadcast or salted) chosen once."""

    def __init__(self, edges: DataFrame) -> None:
        self.table = checkpoint(edges)
        self._hot = (
            None
            if fits_broadcast(self.table)
            else find_hot_keys(self.table, ["source"])
        )

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Join `nodes` to their outgoing edges, keeping its other columns. Values of `node` must be unique."""
        sources = nodes.withColumnRenamed("node", "source")
        if self._hot is None:
            return sources.join(broadcast(self.table), "source")
        return salted_join(self.table, sources, ["source"], self._hot)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reverse = struct(F.col("target").alias("source"), F.col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by one representative node.

    Each iteration contracts every node into the node with the lowest hash among itself and its neighbours.
    This shrinks the graph by a constant factor regardless of topology, so even a long chain needs only
    O(log n) iterations. Once the remaining edges fit in a single task, they are solved locally in that task.
    """
    mappings = []
    for iteration in count():
        candidates = symmetrize_edges(edges).select(
            "source", explode(array("source", "target")).alias("target")
        )
        min_hash_node = min_by("target", xxhash64("target", lit(iteration))).alias(
            "component"
        )
        mapping = materialise(
            candidates.groupBy(F.col("source").alias("node")).agg(min_hash_node),
            "merges",
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = _relabel(edges, endpoint, mapping)
        cross_edges = edges.filter(F.col("source") != F.col("target"))
        canonical = cross_edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialise(canonical.distinct(), "edges")
        if edges.count() <= TASK_ROWS.of(edges.sparkSession):
            break
    components = edges.coalesce(1).mapInArrow(
        _compute_local_components, mappings[0].schema
    )
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", checkpoint(components))
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank (`rank`) of each `node` from edges with a `weight` column.

    Ranks sum to 1, each within `tolerance` of its exact value. Dangling nodes distribute their rank
    uniformly, which only rescales the solution of x = 1 + Ax. The range of that system's residuals bounds
    the relative error of every rank and serves as the stopping criterion. Each cycle propagates the residual
    for several iterations in one job and applies the linear combination that minimises the residual
    (restarted GMRES). If that stalls, it falls back to plain iteration, which always converges.

    `edges` is read several times, so it should be materialised or checkpointed.
    """
    nodes, transitions = _build_transition_edges(edges, damping)
    state = nodes.selectExpr("number AS node", "0D AS rank", "1D AS step_0")
    for cycle in count():
        iterates = _propagate_ranks(state, transitions)
        weights = (
            _fit_extrapolation_weights(iterates)
            if cycle < _EXTRAPOLATED_CYCLES
            else np.ones(_ITERATIONS_PER_CYCLE)
        )
        residual_weights = np.append(1.0, weights) - np.append(weights, 0.0)
        state = iterates.selectExpr(
            "node",
            f"rank + {_weighted_sum_expr(weights)} AS rank",
            f"{_weighted_sum_expr(residual_weights)} AS step_0",
        )
        min_residual, max_residual, rank_sum = state.agg(
            F.min("step_0"), F.max("step_0"), F.sum("rank")
        ).first()
        if rank_sum is None or max_residual - min_residual <= tolerance * (
            1 - max_residual
        ):
            break
    ranks = state.select(
        F.col("node").alias("number"), (F.col("rank") / lit(rank_sum)).alias("rank")
    )
    return shuffle_join(nodes, ranks, "number").select("node", "rank")


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (edges := list(batches)):
        return
    endpoints = pc.dictionary_encode(
        pa.concat_arrays(
            [batch[col] for col in ("source", "target") for batch in edges]
        )
    )
    sources, targets = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[sources] != root[targets]).any():
        pairs = np.sort([root[sources], root[targets]], axis=0)
        np.minimum.at(root, pairs[1], pairs[0])
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )


def _build_transition_edges(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, CheckpointedEdges]:
    """Assign each node a numeric id (`number`, cheaper to shuffle) and each edge a transition weight (`share`)."""
    node_weights = edges.selectExpr("source AS node", "weight").union(
        edges.select("target", lit(0))
    )
    out_weights = node_weights.groupBy("node").agg(F.sum("weight").alias("sent"))
    nodes = checkpoint(out_weights.withColumn("number", monotonically_increasing_id()))
    num_nodes = nodes.count()
    for col in ("source", "target"):
        edges = lookup_join(
            edges, nodes.toDF(col, f"{col}_sent", f"{col}_number"), col, size=num_nodes
        )
    transitions = edges.select(
        "source_number",
        "target_number",
        damping * F.col("weight") / F.col("source_sent"),
    )
    # Self-loops with a null share carry each node's state over to the next iteration.
    self_loops = nodes.select("number", "number", lit(None))
    return nodes, CheckpointedEdges(
        transitions.union(self_loops).toDF("source", "target", "share")
    )


def _propagate_ranks(state: DataFrame, transitions: CheckpointedEdges) -> DataFrame:
    """Add columns `step_1` to `step_n`, where `step_i` is the residual `step_0` propagated `i` times."""
    step_cols = [f"step_{i}" for i in range(_ITERATIONS_PER_CYCLE + 1)]
    # Values start in the last column and shift left once per iteration, so all iterations reuse the generated code.
    state = state.selectExpr(
        "node",
        "rank",
        *(f"0D AS {col}" for col in step_cols[:-1]),
        f"step_0 AS {step_cols[-1]}",
    )
    shifts = [("rank", "rank"), *pairwise(step_cols)]
    carried_cols = [
        expr(f"sum(if(share IS NULL, {old}, 0)) AS {new}") for new, old in shifts
    ]
    incoming_sum = expr(f"sum({step_cols[-1]} * coalesce(share, 0)) AS {step_cols[-1]}")
    for _ in range(_ITERATIONS_PER_CYCLE):
        state = (
            transitions.leaving(state)
            .groupBy(expr("target AS node"))
            .agg(*carried_cols, incoming_sum)
        )
    return checkpoint(state)


def _fit_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Fit the weight of each step in the rank update by least squares, minimising the remaining residual."""
    steps = range(_ITERATIONS_PER_CYCLE + 1)
    dot_products = ", ".join(
        f"sum(step_{min(i, j)} * step_{max(i, j)})" for i in steps for j in steps
    )
    gram = np.array(
        iterates.selectExpr(f"array({dot_products})").first()[0], dtype=float
    )
    gram = np.nan_to_num(gram).reshape(len(steps), len(steps))
    diff_matrix = -np.diff(np.eye(len(steps)), axis=0)
    return np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[0], rcond=1e-13
    )[0]


def _weighted_sum_expr(weights: np.ndarray) -> str:
    return " + ".join(f"step_{step} * {weight}D" for step, weight in enumerate(weights))
