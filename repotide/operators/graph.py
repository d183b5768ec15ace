"""Graph traversal using iterative joins.

Every iteration is written to the shared checkpoint directory, so lineage stays short and a lost
executor costs at most one iteration. The loops return only row counts to the driver and run until
convergence, with no fixed iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from repotide.operators.joins import lookup
from repotide.operators.series import union
from repotide.scratch import keep_as_table, materialize_and_count, observe_metrics

_HOPS_PER_CONTRACTION = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` linked to another by an undirected edge ``a``, ``b``.

    Each iteration labels every node with the lowest-hash node in its neighbourhood and drops edges
    between equal labels. The graph shrinks by a constant factor each time, so a chain of n nodes
    takes about log n iterations. The hash changes every second iteration, since two with the same
    hash collapse a star of any size. Based on Lacki, Mirrokni and Wlodarczyk, "Connected Components
    at Scale via Local Contractions" (2018).
    """
    label_mappings = []
    remaining_edges = edges.filter("a <> b")
    for iteration in count():
        ranked = [
            f"struct(xxhash64({endpoint}, {iteration // 2}) AS rank, {endpoint} AS name)"
            for endpoint in "ab"
        ]
        min_hash_label = expr(f"min(least({', '.join(ranked)})).name AS component")
        labels = keep_as_table(
            _symmetrize_edges(remaining_edges)
            .groupBy(col("a").alias("node"))
            .agg(min_hash_label)
        )
        label_mappings.append(labels)
        relabelled = lookup(remaining_edges, labels.toDF("a", "new_a"), "a")
        relabelled = lookup(relabelled, labels.toDF("b", "new_b"), "b").filter(
            "new_a <> new_b"
        )
        remaining_edges, edge_count = materialize_and_count(
            relabelled.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )
        if not edge_count:
            break

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        components = lookup(
            labels, components.toDF("component", "final"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def find_nearest_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest seed's ``source`` and distance in ``hops`` for each reachable ``node``.

    ``seeds`` maps start nodes to sources; ties go to the smallest source. In each iteration the
    frontier propagates its distances to its neighbours, and only improvements are written. Every
    few iterations the graph is contracted by pruning leaves and collapsing chains into single
    links, so a tree of any depth needs a logarithmic number of contractions. Removed nodes are
    resolved at the end, in one pass per contraction.
    """
    links = _symmetrize_edges(edges.filter("a <> b")).distinct()
    links = keep_as_table(
        links.selectExpr("a AS node", "b AS neighbour", "1 AS length")
    )
    frontier = keep_as_table(
        _select_nearest_source([seeds.selectExpr("node", "0 AS hops", "source")])
    )
    visited, deferred_links = [frontier], []
    for iteration in count(1):
        known_distances = union(visited).selectExpr(
            "node AS settled", "struct(hops, source) AS known"
        )
        not_improved = expr("node = settled AND known <= struct(hops, source)")
        improved = _select_nearest_source([_propagate_distances(links, frontier)]).join(
            known_distances, not_improved, "left_anti"
        )
        frontier, observation = observe_metrics(improved, nodes=F.count("*"))
        frontier = keep_as_table(frontier)
        if not observation.get["nodes"]:
            break
        visited.append(frontier)
        if iteration % _HOPS_PER_CONTRACTION == 0:
            visited = [keep_as_table(_select_nearest_source(visited))]
            links, leaf_links = _prune_leaves(links, frontier)
            links, chain_links = _contract_chains(links, frontier)
            deferred_links += [leaf_links, chain_links]
    for link_batch in reversed(deferred_links):
        visited.append(
            keep_as_table(
                _select_nearest_source(
                    [_propagate_distances(link_batch, _select_nearest_source(visited))]
                )
            )
        )
    return _select_nearest_source(visited)


def find_forest_roots(nodes: DataFrame, length: str = "1") -> DataFrame:
    """Return each ``node``'s ``root`` and ``depth``, weighting ``parent`` links by ``length``.

    A root's parent is null or missing from ``nodes``. Pointer jumping halves the remaining distance
    in each iteration. Once an iteration resolves no nodes, the rest are in or lead to a cycle and
    get a null root and depth.
    """
    known_parents = nodes.selectExpr("node AS parent", "true AS has_parent")
    state = keep_as_table(
        lookup(nodes, known_parents, "parent", "left").selectExpr(
            "node",
            "if(has_parent, parent, node) AS ancestor",
            f"if(has_parent, {length}, 0L) AS depth",
            "has_parent IS NULL AS settled",
        )
    )
    resolved = []
    while True:
        ancestors = union([state, *resolved]).toDF(
            "ancestor", "next", "further", "settled"
        )
        next_state = lookup(
            state.filter("NOT settled").drop("settled"), ancestors, "ancestor"
        ).selectExpr("node", "next AS ancestor", "depth + further AS depth", "settled")
        next_state, observation = observe_metrics(
            next_state, settled=count_if("settled"), rows=F.count("*")
        )
        resolved.append(state.filter("settled"))
        state = keep_as_table(next_state)
        if observation.get["settled"] in (0, observation.get["rows"]):
            break
    return union([state, *resolved]).selectExpr(
        "node",
        "if(settled, ancestor, NULL) AS root",
        "int(if(settled, depth, NULL)) AS depth",
    )


def _select_nearest_source(candidates: list[DataFrame]) -> DataFrame:
    nearest = F.min(struct("hops", "source")).alias("best")
    return union(candidates).groupBy("node").agg(nearest).select("node", "best.*")


def _propagate_distances(links: DataFrame, distances: DataFrame) -> DataFrame:
    return lookup(links, distances, "node").selectExpr(
        "neighbour AS node", "hops + length AS hops", "source"
    )


def _filter_by_degree(
    links: DataFrame, degree: int, excluded_nodes: DataFrame
) -> DataFrame:
    """Return nodes of the given degree (1 or 2) as ``neighbour``, with their adjacent nodes."""
    return (
        links.groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour"), F.max("neighbour"))
        .filter(col("degree") == degree)
        .join(excluded_nodes.select("node"), "node", "left_anti")
        .toDF("neighbour", "degree", "one", "other")
    )


def _prune_leaves(
    links: DataFrame, protected_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the links between internal nodes and the links from internal nodes to leaves."""
    leaves = keep_as_table(
        _filter_by_degree(links, 1, protected_nodes).select("neighbour")
    )
    outgoing_links = lookup(links, leaves.toDF("node"), "node", "left_anti")
    internal_links = lookup(outgoing_links, leaves, "neighbour", "left_anti")
    return keep_as_table(internal_links), lookup(
        outgoing_links, leaves, "neighbour", "left_semi"
    )


def _contract_chains(
    links: DataFrame, protected_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the links with chains collapsed, and links from chain endpoints to interior nodes.

    A directed link into a node of degree 2 has exactly one successor. The links therefore form a
    forest whose roots are the chain endpoints.
    """
    interior_nodes = _filter_by_degree(links, 2, protected_nodes)
    next_link = "array(neighbour, if(node = one, other, one))"
    successors = lookup(links, interior_nodes, "neighbour", "left").selectExpr(
        "array(node, neighbour)",
        f"if(degree = 2, {next_link}, array(neighbour))",
        "length",
    )
    endpoints = links.selectExpr("array(node) AS node").distinct()
    shortcuts = keep_as_table(
        find_forest_roots(
            union([successors.toDF("node", "parent", "length"), endpoints]), "length"
        )
        .filter("root[0] <> node[0]")
        .groupBy(expr("root[0] AS node"), expr("node[0] AS neighbour"))
        .agg(F.min("depth").alias("length"))
        .transform(
            lookup, interior_nodes.select("neighbour", "degree"), "neighbour", "left"
        )
    )
    return shortcuts.filter("degree IS NULL").drop("degree"), shortcuts.filter(
        "degree = 2"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
