"""Connected components and PageRank, implemented as iterative joins and aggregations.

No step collects an adjacency list, so a high-degree node takes no more memory than any other.
Lineage is truncated by checkpointing to shared storage, so a lost executor costs at most one pass.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from rosterhouse.operators.joins import broadcast_if_small, join_summary
from rosterhouse.runtime import checkpoint, materialize

# PageRank steps between checkpoints. Their results are extrapolated to speed up convergence.
_STEPS_PER_PASS = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting that minimum node.

    ``edges`` has the columns ``src`` and ``dst``; direction is ignored. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of passes grows logarithmically with path length.
    """
    canonical_edges = materialize(
        edges.where("src != dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    return canonical_edges.toDF("node", "component")


def _min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_summary(edges, _min_neighbour(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_summary(edges, _min_neighbour(edges, "high"), ["high"], "left")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("max(is_high) = 1 AND count(*) > 1 AS unsettled")
    )
    return degrees.where("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``node`` and its PageRank ``score`` for the distinct ``nodes``. Scores sum to 1.

    ``edges`` has the columns ``src``, ``dst`` and a positive ``weight``. A dangling node (one with
    no outgoing edges) distributes its score over all nodes. ``tolerance`` bounds each score's
    relative error before normalization.

    Every node starts with a residual of 1. Each step adds the residual to the node's ``mass`` and
    propagates a damped share along its edges. Redistributing the residuals of dangling nodes would
    only scale the result, so they are dropped and the masses are normalized at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    state = checkpoint(nodes.selectExpr("node", "0D AS mass", "1D AS pending_0"))
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    damped_edges = join_summary(edges, out_weights, ["src"], "inner").select(
        "src", "dst", (col("weight") / col("total") * damping).alias("share")
    )
    # Self-loops carry each node's state forward, so a step needs only one join.
    self_loops = state.selectExpr("node AS src", "node AS dst")
    transitions = broadcast_if_small(
        damped_edges.unionByName(self_loops, allowMissingColumns=True)
    )

    max_residual = 1.0
    while max_residual > tolerance:
        for step in range(_STEPS_PER_PASS):
            state = _propagate_residuals(state, transitions, step)
        state, max_residual = _accumulate_pass(checkpoint(state))

    total_mass = state.agg(F.sum("mass")).first()[0]
    return state.select("node", (col("mass") / (total_mass or 1.0)).alias("score"))


def _propagate_residuals(
    state: DataFrame, transitions: DataFrame, step: int
) -> DataFrame:
    """Add ``pending_{step + 1}`` by propagating the ``pending_{step}`` residuals along edges."""
    carried_columns = [
        expr(f"sum(if(share IS NULL, {name}, 0)) AS {name}")
        for name in state.columns[1:]
    ]
    next_residual = expr(
        f"sum(coalesce(share, 0) * pending_{step}) AS pending_{step + 1}"
    )
    messages = join_summary(
        transitions, state.withColumnRenamed("node", "src"), ["src"], "inner"
    )
    return messages.groupBy(col("dst").alias("node")).agg(
        *carried_columns, next_residual
    )


def _accumulate_pass(state: DataFrame) -> tuple[DataFrame, float]:
    """Reduce a pass to ``mass`` and ``pending_0``; return the new state and its maximum residual.

    Any affine combination of the steps' states (weights summing to 1) is also a valid state. The
    one that minimizes the residual is much closer to convergence than the last step (reduced rank
    extrapolation). It is used only if it lowers the residual, so it never slows convergence.
    """
    last_step_weights = np.eye(_STEPS_PER_PASS + 1)[-1]
    candidates = [last_step_weights, _solve_extrapolation_weights(state)]
    residuals = [F.abs(_weighted_residual(weights)) for weights in candidates]
    norms = state.agg(
        *(array(F.sum(residual), F.max(residual)) for residual in residuals)
    ).first()
    weights, (_, max_residual) = min(
        zip(candidates, norms), key=lambda pair: pair[1][0] or 0.0
    )
    mass_weights = weights.sum() - weights.cumsum()
    next_state = state.select(
        "node",
        (col("mass") + _weighted_residual(mass_weights)).alias("mass"),
        _weighted_residual(weights).alias("pending_0"),
    )
    return next_state, max_residual or 0.0


def _solve_extrapolation_weights(state: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the L2 norm of the combined residual."""
    size = _STEPS_PER_PASS + 1
    row_indices, col_indices = np.triu_indices(size)
    dot_products = state.selectExpr(
        *(
            f"coalesce(sum(pending_{i} * pending_{j}), 0)"
            for i, j in zip(row_indices, col_indices)
        )
    ).first()
    gram = np.zeros((size, size))
    gram[row_indices, col_indices] = gram[col_indices, row_indices] = dot_products
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(size)[-1]
    regularized_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(size)
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_residual(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(f"{float(w)!r}D * pending_{i}" for i, w in enumerate(weights))
    )
