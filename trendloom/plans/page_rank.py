"""Weighted PageRank using iterative joins, accelerated by extrapolation.

Every node starts with one unit of flow. In each step, a node adds its flow to its rank and
propagates a damped fraction along its outgoing edges. Normalizing the ranks to sum to 1 gives the
PageRank. This holds even when dangling nodes are meant to distribute their rank uniformly, because
their contributions scale every rank by the same factor.

Plain power iteration needs over a hundred shuffles on clustered graphs. Instead, each pass runs a
few steps and then weights their flows to minimize the residual (restarted GMRES, Saad and Schultz
1986). Only the dot products of those flows are collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.plans.workspace import checkpoint, materialize

_STEPS_PER_PASS = 8
_FLOW_COLUMNS = [f"flow_{step}" for step in range(_STEPS_PER_PASS + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the `rank` of each `node`, with a total (L1) error of at most `tolerance`.

    `edges` has `node`, `target` and the weight `share`. A node's outgoing weights, if any, must
    sum to 1.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    # A zero-weight self-loop preserves a node's earlier flows through each step's aggregation.
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0D AS share", "true AS is_own"
    )
    all_edges = materialize(
        self_loops.unionByName(edges, allowMissingColumns=True).hint("rebalance")
    )

    state = nodes.selectExpr("node", "0D AS rank", "1D AS flow_0")
    residual, use_extrapolation = 1.0, True
    while 2 * residual / (1 - damping) > tolerance:
        state = checkpoint(_propagate_flows(state, all_edges, damping))
        weights = (
            _fit_flow_weights(state) if use_extrapolation else np.ones(_STEPS_PER_PASS)
        )
        state = state.select(
            "node",
            (F.col("rank") + _weighted_flow_sum(weights)).alias("rank"),
            _weighted_flow_sum(-np.diff([1, *weights, 0])).alias("flow_0"),
        )
        residual_bound = residual * damping**_STEPS_PER_PASS
        (residual,) = state.selectExpr("zeroifnull(avg(abs(flow_0)))").first()
        # Extrapolation can stall on some graphs. Fall back to power iteration, which cannot.
        use_extrapolation = use_extrapolation and residual <= residual_bound

    total_rank = state.select(F.sum("rank")).scalar()
    return state.select("node", (F.col("rank") / total_rank).alias("rank"))


def _propagate_flows(state: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Run one pass. Each step leaves the state partitioned for the next, so it shuffles once."""
    passthrough_cols = [
        F.expr(f"max(if(is_own, {name}, NULL)) AS {name}")
        for name in ["rank", *_FLOW_COLUMNS]
    ]
    for step in range(_STEPS_PER_PASS):
        inflow = damping * F.sum(F.col("share") * F.col(_FLOW_COLUMNS[step]))
        state = (
            edges.join(state, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(*passthrough_cols[: step + 2], inflow.alias(_FLOW_COLUMNS[step + 1]))
        )
    return state


def _fit_flow_weights(state: DataFrame) -> np.ndarray:
    """Fit each flow's weight in the rank update by least squares on the residual."""
    pairs = list(combinations_with_replacement(range(_STEPS_PER_PASS + 1), 2))
    dot_products = state.selectExpr(
        *(f"zeroifnull(sum(flow_{i} * flow_{j}))" for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((_STEPS_PER_PASS + 1, _STEPS_PER_PASS + 1))
    for (i, j), dot_product in zip(pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = dot_product

    # With unit weights, the residual is the last flow. Each extra unit of weight on a flow
    # subtracts that flow from the residual and adds the next one.
    diff_matrix = -np.diff(np.eye(_STEPS_PER_PASS + 1), axis=0)
    correction, *_ = np.linalg.lstsq(
        diff_matrix @ gram_matrix @ diff_matrix.T,
        diff_matrix @ gram_matrix[-1],
        rcond=1e-14,
    )
    return 1 + correction


def _weighted_flow_sum(weights: Sequence[float]) -> Column:
    return sum(
        float(weight) * F.col(flow_col)
        for weight, flow_col in zip(weights, _FLOW_COLUMNS)
    )
