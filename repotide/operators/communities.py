"""Community detection on nodes that share members, using local moves to optimize modularity.

The edge weight between two nodes is the number of members they share. Edges are never materialized:
a node's weight to a community is the sum, over its members, of each member's node count in that
community. Each pass is therefore linear in the number of memberships, even for high-degree members.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from repotide.operators.joins import lookup
from repotide.scratch import keep, keep_as_table, observe_metrics

_NODE_COLUMNS = ["node", "strength", "community"]


def detect_communities(memberships: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return the ``strength`` (weighted degree) and ``community`` of every ``node`` with an edge.

    ``memberships`` must contain distinct ``node`` and ``member`` pairs. Communities propagate only
    along edges, so they never span connected components. The result is deterministic.
    """
    return max(
        iter_community_passes(memberships, min_gain), key=lambda result: result[1]
    )[0]


def iter_community_passes(
    memberships: DataFrame, min_gain: float = 0.002
) -> Iterator[tuple[DataFrame, float]]:
    """Yield the nodes and modularity before each pass, until two passes gain under ``min_gain``."""
    memberships = keep(memberships)
    member_degrees = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("reach"))
        .filter("reach > 1")
    )
    links = keep_as_table(lookup(memberships, member_degrees, "member"))
    strengths = links.groupBy("node").agg(expr("sum(reach - 1) AS strength"))
    nodes, weight_observation = observe_metrics(
        strengths.withColumn("community", col("node")), weight=F.sum("strength")
    )
    nodes, history = keep_as_table(nodes), []
    total_strength = weight_observation.get["weight"] or 1
    for iteration in count():
        reassigned, gain_observation = observe_metrics(
            _reassign_nodes(nodes, links, total_strength, iteration),
            gain=F.sum("staying"),
        )
        reassigned = keep_as_table(reassigned).select(_NODE_COLUMNS)
        history.append(round((gain_observation.get["gain"] or 0) / total_strength, 9))
        yield nodes, history[-1]
        if iteration >= 2 and max(history[-2:]) < max(history[:-2]) + min_gain:
            return
        nodes = reassigned


def _reassign_nodes(
    nodes: DataFrame, links: DataFrame, total_strength: int, iteration: int
) -> DataFrame:
    """Reassign nodes by modularity gain, reporting the current community's gain as ``staying``.

    Each member proposes two of its communities: the one with the highest affinity and a pseudorandom
    one resampled each pass. A node compares the best proposal of each type with its current
    community, using the total weight over all its members. Updates are synchronous, so to prevent
    oscillation every second pass only allows moves to larger communities.
    """
    volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    assigned_links = keep(lookup(links, lookup(nodes, volumes, "community"), "node"))
    member_communities = assigned_links.groupBy(
        "member", col("community").alias("target")
    ).agg(
        F.count("*").alias("pull"),
        F.max("volume").alias("size"),
        F.max("reach").alias("reach"),
    )
    seeded_hash = f"xxhash64(target, {iteration})"
    sort_keys = [
        f"struct(pull - reach * (size / {total_strength}) + {seeded_hash} / 4e19, target)",
        seeded_hash,
    ]
    proposal_exprs = ", ".join(
        f"max_by(struct(target, size, pull), {sort_key})" for sort_key in sort_keys
    )
    proposals = member_communities.groupBy("member").agg(
        expr(f"array({proposal_exprs}) AS proposals")
    )

    gain = f"pull - strength * (size / {total_strength})"
    is_larger = "struct(size, target) > struct(volume, community)"
    is_allowed = "target <> community" if iteration % 2 else is_larger
    current_community = (
        "struct(community AS target, volume - strength AS size, 0L AS pull)"
    )
    candidates = (
        lookup(assigned_links, proposals, "member")
        .selectExpr(
            "*",
            f"posexplode(array_prepend(proposals, {current_community})) AS (sort, way)",
        )
        .select(*_NODE_COLUMNS, "volume", "sort", "way.*")
        .filter(f"sort = 0 OR {is_allowed}")
        .groupBy(*_NODE_COLUMNS, "sort", "target", "size")
        .agg(F.sum("pull").alias("pull"))
        .groupBy(*_NODE_COLUMNS, "sort")
        .agg(expr(f"max_by(struct(target, size), struct({gain}, target)) AS way"))
        .select(*_NODE_COLUMNS, "sort", "way.*")
    )
    member_weights = member_communities.select("member", "target", "pull")
    return (
        lookup(lookup(links, candidates, "node"), member_weights, ["member", "target"])
        .groupBy(candidates.columns)
        .agg(expr("sum(pull - int(sort = 0)) AS pull"))
        .groupBy("node", "strength")
        .agg(
            expr(f"max_by(target, struct({gain}, -sort)) AS community"),
            expr(f"max(if(sort = 0, {gain}, NULL)) AS staying"),
        )
    )
