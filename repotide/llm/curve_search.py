"""Approximate maximum inner product search using several shifted Hilbert curves.

Each curve orders the vectors by a different random projection. A query is compared with the rows
in a window around its position on each curve, and the candidates are merged by exact inner product.
Based on Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves"
(2001).

The required window size depends on the data, so it is fitted on a sample: narrow for clustered
vectors, and a large fraction of the table for unstructured ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    expr,
    hypot,
    lit,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from repotide.llm.batches import (
    Columns,
    column,
    map_groups,
    map_partitions,
    concat_ranges,
    find_run_offsets,
)
from repotide.llm.vectors import as_matrix, validate_vectors, l2_normalise
from repotide.operators.joins import lookup
from repotide.operators.ranking import top_n_per_key, with_preceding_total
from repotide.scratch import keep_as_table, observe_metrics

_ROWS_PER_CELL = (64, 4_096)
_QUERIES_PER_TILE = 2_048
_QUERIES_PER_PRODUCT = 256
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for the Hilbert curves and for fitting the search window.

    Ground truth is computed by brute force for ``audit_size`` queries, and the window is the
    narrowest that achieves the target ``recall`` on them.
    """

    count: int = 8
    axes: int = 12
    bits: int = 5
    audit_size: int = 256
    recall: float = 0.95
    seed: int = 0

    def __post_init__(self):
        if self.axes * self.bits > 63:
            raise ValueError("a key of axes times bits must fit in 63 bits")

    def keys(self, points: np.ndarray, curve: int) -> np.ndarray:
        """Return the Hilbert keys of unit vectors on the given curve."""
        rng = np.random.default_rng([self.seed, curve])
        projected = points @ rng.standard_normal((points.shape[1], self.axes))
        # The logistic function maps normal values to a nearly uniform distribution on (0, 1).
        uniform = 1 / (1 + np.exp(-1.7 * projected))
        shifted = 0.75 * uniform + rng.uniform(0, 0.25, self.axes)
        return hilbert_keys((shifted * (1 << self.bits)).astype(np.int64), self.bits)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find each query's approximate top ``count`` rows by inner product, excluding its own id.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id``, the exact ``score``, and the ``audited_recall`` of the window. Ties go to the
    smaller id, so only the first ``count + 1`` copies of a duplicate vector can be returned, and
    the rest are not indexed.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded, and rows are deduplicated by id. A query
    returns all rows if there are too few, and none from an empty table. Other columns are ignored.
    """
    index_df = validate_vectors(embeddings).filter("vector IS NOT NULL")
    index_df = top_n_per_key(index_df, ["vector"], ["id"], count + 1).drop("place")
    query_df = validate_vectors(queries).filter("vector IS NOT NULL")
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    points, metrics = observe_metrics(
        index_df.selectExpr("*", "1 AS indexed").union(
            query_df.selectExpr("*", "0 AS indexed")
        ),
        width=F.max(size("vector")),
        longest=F.max(when(col("indexed") == 1, norm)),
    )
    points = keep_as_table(points)
    dim = metrics.get["width"] or 1
    max_norm = metrics.get["longest"] or 1.0

    positions = _compute_curve_positions(points, dim, max_norm, config)
    radius, recall = _fit_window(points, positions, dim, count, config)

    def search_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        ids = column(batch, "id")
        vectors = as_matrix(batch["vector"], dim)
        is_indexed = column(batch, "indexed")
        for start, end in zip(offsets, offsets[1:]):
            split = end - is_indexed[start:end].sum()
            query_rows = slice(start, split)
            index_rows = slice(split, end)
            yield from _select_top_k(
                ids[query_rows],
                vectors[query_rows],
                ids[index_rows],
                vectors[index_rows],
                count,
            )

    tiles = _tiles(positions, radius).join(points, ["id", "indexed"])
    candidates = map_groups(
        tiles, ["curve", "cell", "share"], ["indexed"], search_tiles, _CANDIDATE_SCHEMA
    )
    return _rank_candidates(candidates, count).withColumn("audited_recall", lit(recall))


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates.

    Based on Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coordinates.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
    keys = np.zeros(len(coordinates), np.int64)
    key_bit = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            key_bit ^= axis >> level & 1
            keys = keys << 1 | key_bit
    return keys


def _compute_curve_positions(
    points: DataFrame, dim: int, max_norm: float, config: CurveSearchConfig
) -> DataFrame:
    """Count the indexed rows before each row and query on each curve, and the curve's ``total``."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            # An extra dimension puts all rows on a sphere, where max inner product means nearest.
            vectors = as_matrix(batch["vector"], dim)
            is_indexed = column(batch, "indexed") == 1
            vectors[is_indexed] /= max_norm
            vectors[~is_indexed] = l2_normalise(vectors[~is_indexed])
            residual = np.sqrt(
                np.maximum(1 - (vectors**2).sum(axis=1, keepdims=True), 0)
            )
            augmented = np.hstack([vectors, residual])
            for curve in range(config.count):
                yield {
                    "curve": np.full(len(batch), curve),
                    "key": config.keys(augmented, curve),
                    "id": batch["id"],
                    "indexed": batch["indexed"],
                }

    keyed = map_partitions(
        points, compute_keys, "curve int, key long, id long, indexed int"
    )
    partitioned = keep_as_table(
        keyed.repartitionByRange("curve", "key", "id").withColumn(
            "range", spark_partition_id()
        )
    )
    order_by = ["key", "id", "indexed"]
    positions = with_preceding_total(
        partitioned, ["curve"], col("range"), order_by, "indexed"
    )
    return keep_as_table(
        positions.selectExpr("curve", "id", "indexed", "preceding AS place", "total")
    )


def _fit_window(
    points: DataFrame,
    positions: DataFrame,
    dim: int,
    count: int,
    config: CurveSearchConfig,
) -> tuple[int, float]:
    """Return the required window radius, in positions, and its recall on the sampled queries."""
    shuffled = points.filter("indexed = 0").orderBy(xxhash64("id"))
    sample = shuffled.limit(config.audit_size).toArrow()
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        (column(sample, "id"), as_matrix(sample["vector"].combine_chunks(), dim))
    )

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = as_matrix(batch["vector"], dim)
            yield from _select_top_k(
                *broadcast_queries.value, column(batch, "id"), vectors, count
            )

    ground_truth = _rank_candidates(
        map_partitions(
            points.filter("indexed = 1"), search_brute_force, _CANDIDATE_SCHEMA
        ),
        count,
    )
    query_positions = positions.filter("indexed = 0").selectExpr(
        "curve", "id AS query_id", "place AS start"
    )
    index_positions = positions.filter("indexed = 1").selectExpr(
        "curve", "id AS vec_id", "place"
    )
    # Safe to broadcast: there are at most ``audit_size * count`` ground truth pairs.
    distances = (
        index_positions.join(
            broadcast(query_positions.join(broadcast(ground_truth), "query_id")),
            ["curve", "vec_id"],
        )
        .groupBy("query_id", "vec_id")
        .agg(expr("min(abs(place - start)) AS distance"))
    )
    distances = np.sort(column(distances.select("distance").toArrow(), "distance"))
    if not len(distances):
        return count + 1, 1.0
    radius = max(
        int(distances[math.ceil(config.recall * len(distances)) - 1]), count + 1
    )
    return radius, float(np.mean(distances <= radius))


def _tiles(positions: DataFrame, radius: int) -> DataFrame:
    """Partition the curves into cells, and assign each query to the cells its window overlaps.

    Cells with many queries are salted: their rows are replicated to every ``share``, and their
    queries are split across the shares.
    """
    cell_size = int(np.clip(radius // 2, *_ROWS_PER_CELL))
    first = f"greatest(place - {radius}, 0)"
    last = f"least(place + {radius}, total - 1)"
    cell_expr = (
        f"explode(sequence({first} div {cell_size}, {last} div {cell_size})) AS cell"
    )
    query_cells = positions.filter("indexed = 0 AND total > 0").selectExpr(
        "*", cell_expr
    )
    index_cells = positions.filter("indexed = 1").selectExpr(
        "*", f"place div {cell_size} AS cell"
    )
    num_salts = ceil(F.count("*") / _QUERIES_PER_TILE).alias("shares")
    salt_expr = "explode(if(indexed = 1, sequence(0, shares - 1), array(pmod(hash(id), shares))))"
    salts_per_cell = query_cells.groupBy("curve", "cell").agg(num_salts)
    return lookup(
        index_cells.union(query_cells), salts_per_cell, ["curve", "cell"]
    ).selectExpr("id", "indexed", "curve", "cell", f"{salt_expr} AS share")


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> Iterator[Columns]:
    """Yield the top ``count`` vectors by inner product for each query.

    Rounding in a matrix product varies by position, so it is only used to shortlist candidates.
    These are rescored one dimension at a time, so a pair gets the same score in every batch.
    """
    scale = np.abs(vectors).max()
    k = min(count, len(vectors))
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        block = slice(start, start + _QUERIES_PER_PRODUCT)
        approx_scores = l2_normalise(queries[block]) @ (vectors / scale).T
        is_not_self = query_ids[block, None] != vec_ids
        approx_scores[~is_not_self] = -np.inf
        threshold = (
            np.partition(approx_scores, -k, axis=1)[:, -k, None]
            - 1e-12 * vectors.shape[1]
        )
        query_indices, vec_indices = np.nonzero(
            (approx_scores >= threshold) & is_not_self
        )
        scores = np.zeros(len(query_indices))
        for query_axis, vec_axis in zip(queries[block].T, vectors.T):
            scores += query_axis[query_indices] * vec_axis[vec_indices]
        order = np.lexsort((vec_ids[vec_indices], -scores, query_indices))
        top_k = order[
            concat_ranges(0, np.diff(find_run_offsets(query_indices))) < count
        ]
        yield {
            "query_id": query_ids[block][query_indices[top_k]],
            "vec_id": vec_ids[vec_indices[top_k]],
            "score": scores[top_k],
        }


def _rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` distinct candidates. Duplicates share one dense rank."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = candidates.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= count
    )
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()
