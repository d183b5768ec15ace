"""Pairwise comparison within groups of any size, using bounded tiles instead of a self-join.

Each member has a ``load``, the fraction of a slice's capacity that it uses. A group is partitioned
into as many slices as its total load requires, and a tile holds one or two slices. Pairs are only
materialised as a matrix inside a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from repotide.llm.batches import Columns, column, map_groups
from repotide.operators.graph import connected_components
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table, observe_metrics

# Maps a batch and its row indices, shaped (tile, member), to an adjacency matrix for each tile.
Comparison = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

TILE_KEY_COLUMNS = ("group", "low", "high")

_PAIRS_PER_BATCH = 1 << 18
_ANCHOR_LOAD = 1 / 32


def connect_within_groups(
    members: DataFrame, features: DataFrame, compare: Comparison
) -> DataFrame:
    """Return (``id``, ``root``) pairs such that any two matching members of a group share a root.

    ``members`` has ``group``, ``id`` and ``load``; ``features`` has the columns that ``compare``
    needs for each ``id``. A member is connected to each of its roots by a path of matches.

    The first pass compares each slice with itself and a few anchors replicated to every slice of
    its group. This fully resolves small groups and connects a large group of near-duplicates in
    linear time. The second pass compares members outside their group's largest component with all
    other members of the group.
    """
    sizes = members.groupBy("group").agg(
        count("*").alias("size"), F.sum("load").alias("total")
    )
    n_slices = ceil("total")
    is_anchor = xxhash64("id") / 2.0**64 + 0.5 < _ANCHOR_LOAD / col("total")
    assigned_slice = array(pmod(xxhash64("id", "group"), n_slices))
    all_slices = sequence(lit(0), n_slices - 1)
    sliced = (
        lookup(members, sizes.filter("size > 1"), "group")
        .withColumn(
            "low", explode(when(is_anchor, all_slices).otherwise(assigned_slice))
        )
        .selectExpr("group", "low", "low AS high", "id", "load", "total > 1 AS split")
        .withColumns({"root": col("id"), "core": lit(False)})
    )
    first_pass, metrics = observe_metrics(
        _connect_within_tiles(sliced, features, compare), split=count_if("split")
    )
    first_pass = keep_as_table(first_pass)
    matches = first_pass.filter("linked")
    if metrics.get["split"]:
        split_members = first_pass.filter("split").drop("linked").distinct()
        largest = split_members.groupBy("group", "root").count().groupBy("group")
        largest = largest.agg(F.max(struct("count", "root"))["root"].alias("largest"))
        flagged = lookup(split_members, largest, "group").withColumn(
            "core", expr("root = largest")
        )
        tiles = assign_to_tiles(keep_as_table(flagged.drop("largest")))
        matches = matches.unionByName(
            _connect_within_tiles(tiles, features, compare).filter("linked")
        )
    return matches.selectExpr("explode(array(id, root)) AS id", "root").distinct()


def assign_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate members across tiles to cover every pair in a group, except pairs within ``core``.

    Adds the member's ``slice`` and the tile's two slices, ``low`` and ``high``. A pair from the
    same slice appears in several tiles but belongs to the one where ``low`` equals ``high``.
    """
    slice_counts = members.groupBy("group").agg(
        expr("ceil(sum(if(core, 0, load))) AS rim_slices"),
        expr("ceil(sum(if(core, load, 0))) AS core_slices"),
    )
    slice_expr = (
        "if(core, rim_slices + pmod(hash(id), core_slices), pmod(hash(id), rim_slices))"
    )
    other_slices_expr = (
        "explode(sequence(0, rim_slices + if(core, 0, core_slices) - 1))"
    )
    return (
        lookup(members, slice_counts.filter("rim_slices > 0"), "group")
        .selectExpr(
            *members.columns, f"{slice_expr} AS slice", f"{other_slices_expr} AS other"
        )
        .selectExpr(
            "* EXCEPT (other)", "least(slice, other) low", "greatest(slice, other) high"
        )
    )


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in ``edges`` with ``component_id``, the smallest id in its component."""
    components = keep_as_table(
        connected_components(keep_as_table(edges.toDF("a", "b")))
    )
    labels = components.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(components, labels, "component").selectExpr(
        "node AS id", "component_id"
    )


def batch_groups_by_size(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of all groups as matrices, each a batch of equally sized groups."""
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        starts = offsets[:-1][sizes == size]
        batch_size = max(_PAIRS_PER_BATCH // size**2, 1)
        for batch_start in range(0, len(starts), batch_size):
            yield starts[batch_start : batch_start + batch_size, None] + np.arange(size)


def find_component_roots(rows: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Map each of ``rows``, shaped (tile, member), to the first row of its connected component."""
    tile, src, dst = np.nonzero(np.triu(adjacency, 1))
    low = tile * rows.shape[1] + src
    high = tile * rows.shape[1] + dst
    parent = np.arange(rows.size)
    while len(low):
        np.minimum.at(parent, high, low)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[low] != parent[high]
        src = parent[low[is_unmerged]]
        dst = parent[high[is_unmerged]]
        low = np.minimum(src, dst)
        high = np.maximum(src, dst)
    return rows.ravel()[parent]


def _connect_within_tiles(
    tiles: DataFrame, features: DataFrame, compare: Comparison
) -> DataFrame:
    """Assign each non-core member the ``root`` of the first member of its component in a tile."""

    def assign_roots(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        is_core = column(batch, "core")
        root_idx = np.arange(len(batch))
        for rows in batch_groups_by_size(offsets):
            core_pairs = is_core[rows][:, :, None] & is_core[rows][:, None, :]
            root_idx[rows.ravel()] = find_component_roots(
                rows, core_pairs | compare(batch, rows)
            )
        is_linked = np.bincount(root_idx)[root_idx] > 1
        output_mask = ~is_core & (is_linked | column(batch, "split"))
        yield {
            **{
                name: column(batch, name)[output_mask]
                for name in ("group", "id", "load", "split")
            },
            "root": column(batch, "root")[root_idx[output_mask]],
            "linked": is_linked[output_mask],
        }

    # Anchors have the lowest hashes, so the slices of a group tend to choose the same roots.
    sort_keys = [desc("core"), xxhash64("id")]
    schema = (
        "group long, id long, load double, split boolean, root long, linked boolean"
    )
    return map_groups(
        tiles.join(features, "id").distinct(),
        TILE_KEY_COLUMNS,
        sort_keys,
        assign_roots,
        schema,
    )
