"""Near-duplicate detection for embeddings using NN-descent.

Each vector keeps a list of its nearest known neighbours. Each iteration compares a vector's
neighbours with each other, since a neighbour's neighbour is likely to be a neighbour too (Dong,
Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction", 2011). Each iteration also
compares vectors that share a leaf under new random projections, which initialises the lists and
helps them escape local optima.

The search runs on int16-quantised vectors, with the threshold lowered by the quantisation error. It
produces connected groups of candidates, within which links are then verified in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    least,
    lit,
    nvl,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from repotide.llm.batches import (
    Columns,
    column,
    flatten_binary_array,
    map_batches,
    map_groups,
    map_partitions,
    rows_to_binary_array,
    find_run_offsets,
)
from repotide.llm.tiles import (
    TILE_KEY_COLUMNS,
    assign_to_tiles,
    batch_groups_by_size,
    find_component_roots,
    smallest_reachable,
)
from repotide.llm.vectors import as_matrix, validate_vectors, l2_normalise, rescale_rows
from repotide.operators.graph import connected_components
from repotide.operators.joins import lookup
from repotide.operators.ranking import top_n_per_key
from repotide.operators.series import union
from repotide.scratch import keep_as_table, observe_metrics

# L2 norm of a quantised vector. Dot products stay below 2 ** 24, so they are exact in float32.
_SCALE = 2_048
_VECTORS_PER_SLICE = 768
_SIGN_BITS = 64


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for refining the nearest-neighbour graph.

    A neighbour list holds ``neighbours`` entries. Once half of them are links (pairs that meet the
    threshold), it is saturated and grows to twice its link count, up to ``max_neighbours``; links
    beyond that limit still connect their groups.

    The search continues until an iteration neither merges two groups nor adds a link to a sparse
    vector (one with fewer than ``neighbours`` links), and the estimated probability that the
    projections missed an isolated pair at the threshold is at most ``tolerance``. Then
    ``audit_size`` sparse vectors, and as many of the rest, are compared with all other vectors.
    Each sample must reach ``min_recall``, so that large groups cannot mask misses in small ones.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    projections: int = 6
    leaf_size: int = 512
    tolerance: float = 0.002
    audit_size: int = 1_024
    min_recall: float = 0.99


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each ``vec_id``.

    Vectors are linked if their cosine similarity is at least ``threshold``. A component is
    identified by its smallest id, which is the vector kept. Exact duplicates are collapsed for the
    search, but all count towards ``n_links``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Rows are deduplicated by id, and rows with a null id are
    dropped. Empty input returns no rows. Other columns are ignored.
    """
    vectors = keep_as_table(validate_vectors(embeddings))
    distinct, metrics = observe_metrics(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        width=F.max(F.size("vector")),
    )
    distinct = keep_as_table(distinct)
    width = metrics.get["width"] or 1

    groups, recall = _run_nn_descent(distinct, width, threshold, descent)
    links = _count_links_within_groups(
        keep_as_table(groups.join(distinct, "id")), width, threshold
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    results = (
        distinct.join(link_counts, "id", "left")
        .join(smallest_reachable(links.select("id", "root")), "id", "left")
        .selectExpr(
            "vector",
            "copies - 1 + zeroifnull(links) links",
            "nvl(component_id, id) name",
        )
    )
    return lookup(vectors, results, "vector", "left").select(
        col("id").alias("vec_id"),
        zeroifnull("links").alias("n_links"),
        coalesce("name", "id").alias("component_id"),
        expr("id = nvl(name, id) AS kept"),
        lit(recall).alias("audited_recall"),
    )


def _run_nn_descent(
    vectors: DataFrame, width: int, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return the ``group`` of each ``id`` with a candidate link, and the estimated recall."""
    max_error = math.sqrt(width) / 2
    near = math.floor(threshold * _SCALE**2 - 2 * _SCALE * max_error - max_error**2)

    def quantise(batch: pa.RecordBatch) -> Columns:
        codes = np.rint(l2_normalise(as_matrix(batch["vector"], width)) * _SCALE)
        return {"id": batch["id"], "code": rows_to_binary_array(codes.astype(np.int16))}

    codes = keep_as_table(map_batches(vectors, quantise, "id long, code binary"))
    graph = codes.selectExpr(
        "*",
        "cast(array() AS array<struct<closeness: int, neighbour: long>>) AS list",
        f"{-2 * _SCALE**2} AS floor",
    )
    compare = partial(_generate_candidates, near=near, descent=descent)
    schema = "id long, neighbour long, closeness int"
    edges = []
    link_count = 0
    for step in count():
        candidates = _compare_in_projection_leaves(
            graph.drop("list"), compare, schema, descent, step
        )
        if step:
            neighbourhoods = _sample_neighbourhoods(graph, descent.neighbours, step)
            candidates = candidates.union(
                map_groups(neighbourhoods, ["group"], ["id"], compare, schema)
            )
        candidates = keep_as_table(candidates)
        edges.append(
            candidates.filter("closeness IS NULL").selectExpr(
                "id AS a", "neighbour AS b"
            )
        )
        graph, metrics = observe_metrics(
            _update_neighbour_lists(graph, candidates, near, descent),
            links=F.sum(least("links", lit(descent.neighbours))),
            sparse=count_if(col("links") < descent.neighbours),
            size=F.count("*"),
        )
        graph = keep_as_table(graph)
        prev_link_count = link_count
        link_count = metrics.get["links"] or 0
        miss_prob = _estimate_miss_probability(
            metrics.get["size"], threshold, descent
        ) ** (step + 1)
        if (
            not step
            or link_count > prev_link_count
            or (metrics.get["sparse"] and miss_prob > descent.tolerance)
        ):
            continue
        prev_edges = keep_as_table(union(edges[:-1]).distinct())
        groups = keep_as_table(connected_components(prev_edges).toDF("id", "group"))
        if _has_cross_group_edges(edges[-1], groups):
            continue
        recall = _estimate_recall(graph, groups, near, descent)
        if recall >= min(descent.min_recall, 1):
            return groups, recall


def _estimate_miss_probability(
    size: int, threshold: float, descent: NNDescentConfig
) -> float:
    """Estimate the probability that a pair at the threshold shares no leaf in one iteration."""
    same_sign_prob = 1 - math.acos(min(max(threshold, 0), 1)) / math.pi
    prefix_bits = math.log2(max(size / descent.leaf_size, 1))
    return (1 - same_sign_prob**prefix_bits) ** descent.projections


def _has_cross_group_edges(edges: DataFrame, groups: DataFrame) -> bool:
    """Return whether any edge has endpoints that are not yet in the same group."""
    endpoints = lookup(edges, groups.toDF("a", "group_a"), "a", "left")
    endpoints = lookup(endpoints, groups.toDF("b", "group_b"), "b", "left")
    return not endpoints.filter("nvl(group_a, a) <> nvl(group_b, b)").isEmpty()


def _compare_in_projection_leaves(
    nodes: DataFrame, compare, schema: str, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Sort vectors by their random-projection sign bits and compare them within each leaf."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codes = _decode_quantised_vectors(batch)
            for projection in range(descent.projections):
                rng = np.random.default_rng([seed, projection])
                hyperplanes = rng.standard_normal(
                    (codes.shape[1], _SIGN_BITS), np.float32
                )
                signs = (
                    np.packbits(codes @ hyperplanes > 0, axis=1)
                    .view(">i8")
                    .astype(np.int64)
                )
                sort_keys = {
                    "projection": np.full(len(batch), projection),
                    "signs": signs.ravel(),
                }
                yield dict(zip(batch.schema.names, batch.columns)) | sort_keys

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            leaf_ids = np.arange(len(batch)) // descent.leaf_size
            yield from compare(
                batch, find_run_offsets(column(batch, "projection"), leaf_ids)
            )

    sort_cols = ["projection", "signs", "id"]
    projected_schema = "id long, code binary, floor int, projection int, signs long"
    partitioned = map_partitions(nodes, project, projected_schema).repartitionByRange(
        *sort_cols
    )
    return map_partitions(
        partitioned.sortWithinPartitions(*sort_cols), compare_leaves, schema
    )


def _sample_neighbourhoods(graph: DataFrame, neighbours: int, seed: int) -> DataFrame:
    """Sample each vector's forward and reverse neighbours, using its id as the ``group``.

    Both group size and groups per vector are capped, so a high-degree node produces neither a
    large group nor many candidates.
    """
    pairs = graph.selectExpr("id", "explode(list.neighbour) AS neighbour")
    pairs = pairs.selectExpr(
        "stack(2, id, neighbour, neighbour, id) AS (group, id)"
    ).distinct()
    sample_order = [xxhash64("group", "id", lit(seed))]
    pairs = top_n_per_key(pairs, ["group"], sample_order, 2 * neighbours)
    pairs = top_n_per_key(pairs, ["id"], sample_order, 4 * neighbours).drop("place")
    return pairs.union(graph.selectExpr("id AS group", "id")).join(
        graph.drop("list"), "id"
    )


def _generate_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, near: int, descent: NNDescentConfig
) -> Iterator[Columns]:
    """For each vector, yield the members of its group that qualify for its neighbour list.

    Rows with a null ``closeness`` are edges that keep linked pairs connected, even if their
    neighbour lists are full.
    """
    ids = column(batch, "id")
    cutoffs = column(batch, "floor")
    codes = _decode_quantised_vectors(batch)
    for rows in batch_groups_by_size(bounds):
        scores = codes[rows] @ codes[rows].transpose(0, 2, 1)
        np.einsum("gii->gi", scores)[:] = -np.inf
        links = scores >= near
        capacity = np.clip(
            2 * links.sum(axis=2), descent.neighbours, descent.max_neighbours
        )
        nearest = np.argsort(-scores, axis=2)[:, :, : capacity.max()]
        top_scores = np.take_along_axis(scores, nearest, axis=2)
        is_candidate = (np.arange(top_scores.shape[2]) < capacity[:, :, None]) & (
            top_scores > cutoffs[rows][:, :, None]
        )
        group_idx, member_idx, _ = np.nonzero(is_candidate)
        yield {
            "id": ids[rows[group_idx, member_idx]],
            "neighbour": ids[rows[group_idx, nearest[is_candidate]]],
            "closeness": top_scores[is_candidate].astype(np.int32),
        }
        members = ids[rows.ravel()]
        roots = ids[find_component_roots(rows, links)]
        non_root = members != roots
        yield {
            "id": members[non_root],
            "neighbour": roots[non_root],
            "closeness": [None] * non_root.sum(),
        }


def _update_neighbour_lists(
    graph: DataFrame, found: DataFrame, near: int, descent: NNDescentConfig
) -> DataFrame:
    """Merge the best candidates into the neighbour lists, growing any saturated lists."""
    candidates = found.filter("closeness IS NOT NULL").groupBy("id")
    candidates = candidates.agg(
        collect_set(struct("closeness", "neighbour")).alias("offers")
    )
    capacity = (
        f"least(greatest(2 * links, {descent.neighbours}), {descent.max_neighbours})"
    )
    # To enter a full list, a candidate must exceed the lowest similarity in it.
    cutoff = f"nvl(try_element_at(known, {capacity}).closeness, {-2 * _SCALE**2})"
    return (
        graph.join(candidates, "id", "left")
        .withColumn(
            "known", expr("sort_array(array_union(list, nvl(offers, array())), false)")
        )
        .withColumn(
            "links", expr(f"size(filter(known, entry -> entry.closeness >= {near}))")
        )
        .selectExpr(
            "id",
            "code",
            f"slice(known, 1, {capacity}) AS list",
            f"{cutoff} AS floor",
            "links",
        )
    )


def _estimate_recall(
    graph: DataFrame, groups: DataFrame, near: int, descent: NNDescentConfig
) -> float:
    """Estimate recall as the fraction of a sample's brute-force links that fall within one group.

    The sample is stratified into vectors with few and many links; the lower recall is returned.
    """
    nodes = graph.join(groups, "id", "left").selectExpr(
        "id",
        "code",
        "nvl(group, id) AS group",
        f"links < {descent.neighbours} AS sparse",
    )
    strata = [
        nodes.filter(stratum).orderBy(xxhash64("id")).limit(descent.audit_size)
        for stratum in ("sparse", "NOT sparse")
    ]
    sample = union(strata).toArrow().combine_chunks()
    sample = graph.sparkSession.sparkContext.broadcast(sample.to_batches())

    def count_pairs(batch: pa.RecordBatch) -> Columns:
        sample_batch = sample.value[0]
        codes = _decode_quantised_vectors(sample_batch)
        total_pairs = 0
        found_pairs = 0
        for start in range(0, len(batch), _VECTORS_PER_SLICE):
            block = batch.slice(start, _VECTORS_PER_SLICE)
            links = codes @ _decode_quantised_vectors(block).T >= near
            links &= column(sample_batch, "id")[:, None] != column(block, "id")
            total_pairs += links.sum(axis=1)
            links &= column(sample_batch, "group")[:, None] == column(block, "group")
            found_pairs += links.sum(axis=1)
        return {
            "sparse": sample_batch["sparse"],
            "pairs": total_pairs,
            "found": found_pairs,
        }

    counts = map_batches(nodes, count_pairs, "sparse boolean, pairs long, found long")
    recalls = counts.groupBy("sparse").agg(
        expr("try_divide(sum(found), sum(pairs)) AS share")
    )
    return recalls.agg(nvl(F.min("share"), lit(1.0))).first()[0]


def _count_links_within_groups(
    members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return exact partial ``links`` counts per ``id``, each with a ``root`` it is connected to.

    Vectors within half the threshold angle of their group's centroid form a clique. This core needs
    no pairwise comparisons, so a tight cluster of any size takes linear time.
    """

    def sum_unit_vectors(batch: pa.RecordBatch) -> Columns:
        groups, group_idx = np.unique(column(batch, "group"), return_inverse=True)
        sums = np.zeros((len(groups), width))
        np.add.at(sums, group_idx, l2_normalise(as_matrix(batch["vector"], width)))
        axes = np.tile(np.arange(width), len(groups))
        return {"group": np.repeat(groups, width), "axis": axes, "value": sums.ravel()}

    def flag_core_vectors(batch: pa.RecordBatch) -> Columns:
        centroids = as_matrix(batch["centre"], width)
        dot_products = (
            l2_normalise(as_matrix(batch["vector"], width)) * centroids
        ).sum(axis=1)
        cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
        is_core = dot_products > cos_half_angle * np.linalg.norm(centroids, axis=1)
        return dict(zip(batch.schema.names, batch.columns), core=is_core)

    def count_links(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        vectors = rescale_rows(as_matrix(batch["vector"], width))
        norms = np.linalg.norm(vectors, axis=1)
        ids = column(batch, "id")
        copies = column(batch, "copies")
        # In a tile of two slices, count only cross-slice pairs to avoid double counting.
        side = np.where(
            column(batch, "low") == column(batch, "high"), ids, column(batch, "slice")
        )
        for rows in batch_groups_by_size(bounds):
            left, right = rows[:, :, None], rows[:, None, :]
            dot_products = vectors[rows] @ vectors[rows].transpose(0, 2, 1)
            links = dot_products / (norms[left] * norms[right]) >= threshold
            links &= side[left] != side[right]
            yield {
                "id": ids[rows.ravel()],
                "links": (links * copies[right]).sum(axis=2).ravel(),
                "root": ids[find_component_roots(rows, links)],
            }

    centroids = (
        map_batches(members, sum_unit_vectors, "group long, axis int, value double")
        .groupBy("group", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    schema = "group long, id long, copies long, vector array<double>, core boolean"
    flagged = keep_as_table(
        map_batches(lookup(members, centroids, "group"), flag_core_vectors, schema)
    )
    core = flagged.filter("core").drop("vector")
    cliques = core.groupBy("group").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    core_links = lookup(core, cliques, "group").selectExpr(
        "id", "size - copies AS links", "root"
    )
    tiles = assign_to_tiles(flagged.withColumn("load", lit(1 / _VECTORS_PER_SLICE)))
    tile_links = map_groups(
        tiles, TILE_KEY_COLUMNS, ["id"], count_links, "id long, links long, root long"
    )
    return keep_as_table(core_links.union(tile_links))


def _decode_quantised_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_binary_array(batch["code"], np.int16)[0]
        .reshape(len(batch), -1)
        .astype(np.float32)
    )
