"""PageRank on a graph whose edges are defined implicitly by intermediaries.

Each intermediary (``via``) links each of its source nodes to each of its destination nodes,
excluding self-loops. These edges are never materialized: scores propagate from nodes to
intermediaries and back to nodes, so an intermediary with n links costs n rows instead of n^2.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from repotide.operators.joins import lookup
from repotide.operators.series import union_and_sum, union
from repotide.scratch import keep, keep_as_table, materialize_and_count, observe_metrics

_STEPS_PER_CHECKPOINT = 4
_PASSES_MIXED = 3

# Scores propagate through two kinds of channel: the real intermediaries, and a correction channel
# per node that subtracts its self-loop contributions.
_REAL, _SELF = range(2)
_CHANNEL = ["kind", "via"]


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``in_weight`` and PageRank ``score`` of every ``node``; scores sum to 1.

    ``links`` has one row per ``via`` and ``node``, with the 0/1 flags ``leaves`` (source) and
    ``arrives`` (destination). An edge's weight is the number of intermediaries that create it.
    Dangling nodes distribute their score uniformly. Iteration stops once the L1 change in scores
    between two checkpoints is below ``tolerance``.

    The uniformly distributed score only scales the solution, so each step adds a constant instead
    and the scores are normalized at the end.
    """
    links = _with_fan_counts(keep(links))
    weights, node_count = materialize_and_count(_node_weights(nodes, links))
    uniform_score = 1 / max(node_count, 1)

    def build_channel(
        df: DataFrame, kind: int, via_col: str, share_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            "node", f"{kind} AS kind", f"{via_col} AS via", f"{share_expr} AS share"
        )

    source_nodes = weights.filter("out_weight > 0")
    self_loop_nodes = source_nodes.filter("loops > 0")
    edge_share = f"{damping}D / out_weight"
    outgoing = [
        build_channel(
            lookup(links.filter("leaves = 1"), source_nodes, "node"),
            _REAL,
            "via",
            edge_share,
        ),
        build_channel(self_loop_nodes, _SELF, "node", edge_share),
    ]
    incoming = [
        build_channel(links.filter("arrives = 1"), _REAL, "via", "1D"),
        build_channel(self_loop_nodes, _SELF, "node", "-loops"),
    ]
    outgoing, incoming = keep_as_table(union(outgoing)), keep_as_table(union(incoming))
    weighted_sum = expr("sum(score * share) AS score")
    initial_scores = weights.select("node", lit(uniform_score).alias("score"))
    teleport_term = initial_scores.withColumn("share", lit(1.0))

    def propagate_scores(scores: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_CHECKPOINT):
            out_contributions = lookup(outgoing, _with_shuffle_hint(scores), "node")
            channel_scores = out_contributions.groupBy(_CHANNEL).agg(weighted_sum)
            in_contributions = union(
                [
                    lookup(incoming, _with_shuffle_hint(channel_scores), _CHANNEL),
                    teleport_term,
                ]
            )
            scores = in_contributions.groupBy("node").agg(weighted_sum)
        return scores

    scores = _iterate_to_convergence(initial_scores, propagate_scores, tolerance)
    scores = scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )
    return weights.select("node", "in_weight").join(_with_shuffle_hint(scores), "node")


def _with_shuffle_hint(scores: DataFrame) -> DataFrame:
    """Hint a shuffle hash join; a broadcast would send every step's scores through the driver."""
    return scores.hint("shuffle_hash")


def _iterate_to_convergence(
    scores: DataFrame, update_scores: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Apply ``update_scores`` until the scores converge.

    A few nodes that link only to each other limit power iteration to the damping factor's rate of
    convergence, around a hundred steps. Anderson acceleration (Anderson, 1965) instead starts each
    iteration from the combination of recent results that minimizes the residual. This needs only
    the residuals' dot products, which Spark collects as observed metrics during the write.
    """
    state, history = scores, []
    for iteration in count():
        history = [*history[1 - _PASSES_MIXED :], iteration]
        next_scores = update_scores(state.select("node", "score")).toDF(
            "node", f"outcome_{iteration}"
        )
        state, observation = observe_metrics(
            state.join(_with_shuffle_hint(next_scores), "node").selectExpr(
                "node",
                *[f"outcome_{n}" for n in history],
                *[f"move_{n}" for n in history[:-1]],
                f"outcome_{iteration} - score AS move_{iteration}",
            ),
            moved=expr(f"zeroifnull(sum(abs(move_{iteration})))"),
            **{
                f"{a}_{b}": expr(f"sum(move_{a} * move_{b})")
                for a in history
                for b in history
            },
        )
        state, metrics = keep_as_table(state), observation.get
        if metrics["moved"] < tolerance:
            return state.selectExpr("node", f"outcome_{iteration} AS score")
        weights = _solve_mixing_weights(
            np.array([[metrics[f"{a}_{b}"] for b in history] for a in history])
        )
        mixed_score = " + ".join(
            f"{float(weight)!r}D * outcome_{n}" for weight, n in zip(weights, history)
        )
        state = state.withColumn("score", expr(mixed_score))


def _solve_mixing_weights(dot_products: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of the combined residual."""
    scale = 1 / np.sqrt(dot_products.diagonal())
    regularized = dot_products * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()


def _with_fan_counts(links: DataFrame) -> DataFrame:
    """Add each intermediary's fan-in and fan-out, keeping only links where both are positive."""
    fan_counts = links.groupBy("via").agg(
        F.sum("leaves").alias("origins"), F.sum("arrives").alias("ends")
    )
    return keep(lookup(links, fan_counts.filter("origins > 0 AND ends > 0"), "via"))


def _node_weights(nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_weights = links.selectExpr(
        "node",
        "leaves * (ends - arrives) AS out_weight",
        "arrives * (origins - leaves) AS in_weight",
        "leaves * arrives AS loops",
    )
    return union_and_sum(
        [link_weights, nodes.selectExpr("node", "0 AS in_weight")], ["node"]
    )
