"""Detect near-duplicate documents with MinHash LSH, odd sketches and exact Jaccard verification.

An odd sketch flips one bit for each MinHash sample. Samples that two documents share cancel in the
XOR of their sketches, so its population count measures only their symmetric difference, and is more
precise at higher similarities. Based on Mitzenmacher, Pagh and Pham, "Efficient Estimation for High
Similarities Using Odd Sketches" (2014).
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from repotide.llm.batches import (
    Columns,
    lengths_to_offsets,
    flatten_binary_array,
    map_batches,
    offsets_to_segment_ids,
    concat_ranges,
    rows_to_binary_array,
    find_run_offsets,
)
from repotide.llm.tiles import connect_within_groups, smallest_reachable
from repotide.llm.words import WordBatch, splitmix64, sequence_hashes
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table, observe_metrics

_SKETCHES_PER_SLICE = 512
_TEXTS_PER_SLICE = 256
_SHINGLES_PER_SLICE = 1 << 19
_SHINGLES_PER_SAMPLING = 256
_SHINGLES_PER_PRODUCT = 4_096
_MAX_BROADCAST_IDS = 4_000_000
_SIGNATURES = (
    "doc_id long, n_shingles long, digest binary, sketch binary, buckets array<long>"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for MinHash signatures, LSH bands and odd sketches.

    With the defaults, a pair of similarity 0.75 has a 1 in 50,000 chance of sharing no band and
    about a 1 in 100,000 chance of failing the sketch test. At 0.8, the false negative rate is below
    one in a million.
    """

    samples: int = 512
    bands: int = 40
    band_size: int = 5
    bits: int = 1_024
    margin: float = 4.5
    seed: int = 0

    def __post_init__(self):
        if self.bands * self.band_size > self.samples or self.bits % 64:
            raise ValueError(
                "the bands must fit in the samples, and bits be a multiple of 64"
            )

    def summarise(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the odd sketch of each shingle set."""
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 32, size=self.samples) | 1
        )
        multipliers = multipliers.astype(np.uint32)
        sample_prefixes = np.arange(self.samples, dtype=np.uint64) << 32
        keys = np.empty((len(sets), self.bands), np.uint64)
        sketches = np.empty((len(sets), self.bits // 8), np.uint8)
        for row, shingles in enumerate(sets):
            hashes = shingles.astype(np.uint32)[:, None] | 1
            min_hashes = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(hashes), _SHINGLES_PER_SAMPLING):
                permuted = hashes[start : start + _SHINGLES_PER_SAMPLING] * multipliers
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            samples = splitmix64(sample_prefixes | min_hashes)
            keys[row] = (
                samples[: self.bands * self.band_size]
                .reshape(-1, self.bands)
                .sum(axis=0)
            )
            flips = np.bincount(
                (samples % self.bits).view(np.int64), minlength=self.bits
            )
            sketches[row] = np.packbits((flips & 1).astype(bool))
        return keys, sketches

    def allowed_difference(self, similarity: float) -> float:
        """Return the Hamming distance threshold for sketches of sets with the given similarity.

        This is the expected distance plus ``margin`` standard deviations. The variance accounts for
        both the number of differing samples and the bit flips that cancel through collisions.
        """
        flips = 2 * self.samples * (1 - similarity)
        decay = math.exp(-2 * flips / self.bits)
        sampling_var = 2 * flips * similarity * decay**2
        collision_var = self.bits / 4 * (1 - decay**2) - flips * decay**2
        return self.bits / 2 * (1 - decay) + self.margin * math.sqrt(
            sampling_var + max(collision_var, 0)
        )


def find_near_duplicates(
    documents: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    sketching: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased shingles is at least
    ``percent``. Each connected component is labelled with its smallest id, which is the document
    kept. Identical shingle sets are deduplicated before the search. Documents in the same LSH
    bucket with similar odd sketches become candidates, which are verified on the full shingle sets.
    Bucket sizes are not capped.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts, texts without words
    and rows with a null id are never linked; rows with a null id are kept with a null component.
    Rows sharing an id are treated as one document, but each gets an output row. Empty input returns
    no rows. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, sketching=sketching
    )
    signatures = keep_as_table(map_batches(texts, signature_fn, _SIGNATURES))
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = keep_as_table(
        valid_signatures.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("id")
        )
    )
    deduplicated = valid_signatures.withColumnRenamed("doc_id", "id").join(
        representatives, ["id", "digest"], "left_semi"
    )

    buckets = deduplicated.select(
        explode("buckets").alias("group"),
        "id",
        lit(1 / _SKETCHES_PER_SLICE).alias("load"),
    )
    is_candidate = partial(
        _compare_sketches, limit=sketching.allowed_difference(percent / 100)
    )
    candidates = keep_as_table(
        connect_within_groups(
            buckets, deduplicated.select("id", "sketch"), is_candidate
        )
    )

    # Bands produce largely overlapping groups with different roots. Reassigning a root's members to
    # the lowest-hashed of its own roots merges them without chaining into one giant component.
    root_mapping = candidates.groupBy("id").agg(min_by("root", xxhash64("root")))
    load = greatest(lit(1 / _TEXTS_PER_SLICE), col("n_shingles") / _SHINGLES_PER_SLICE)
    groups = keep_as_table(
        lookup(candidates, root_mapping.toDF("root", "group"), "root")
        .join(representatives, "id")
        .select("group", "id", least(load, lit(1.0)).alias("load"))
        .distinct()
    )
    is_similar = partial(
        _meets_jaccard_threshold, shingle_words=shingle_words, percent=percent
    )
    candidate_texts = _filter_by_ids(
        texts.toDF("id", "text"), groups.select("id").distinct(), "left_semi"
    )
    edges = connect_within_groups(groups, candidate_texts, is_similar)

    components = representatives.join(smallest_reachable(edges), "id", "left").select(
        "digest", coalesce("component_id", "id").alias("component_id")
    )
    component_id = when(isnotnull("doc_id"), coalesce("component_id", "doc_id"))
    return (
        lookup(
            signatures.select("doc_id", "n_shingles", "digest"),
            components,
            "digest",
            "left",
        )
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document per component of :func:`find_near_duplicates`, with all its columns.

    Rows sharing an id are deduplicated to one. All rows with a null id are kept.
    """
    duplicate_ids = keep_as_table(
        find_near_duplicates(documents, **options)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    row_structs = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = (
        _filter_by_ids(
            row_structs, duplicate_ids.filter("kept").select("doc_id"), "left_semi"
        )
        .groupBy("doc_id")
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(
        _filter_by_ids(documents, duplicate_ids.select("doc_id"), "left_anti")
    )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = WordBatch(texts, lower=True)
    shingles, sets = words.phrases(size), []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= size:
            ordered = np.sort(shingles[start : end - size + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        elif end > start:
            sets.append(
                sequence_hashes(words.hashes[start:end], np.array([0, end - start]))
            )
        else:
            sets.append(shingles[:0])
    return sets


def _filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with ``ids``, shuffling only if there are too many ids to broadcast."""
    ids, observation = observe_metrics(ids, count=count("*"))
    ids = keep_as_table(ids)
    can_broadcast = observation.get["count"] <= _MAX_BROADCAST_IDS
    return rows.join(broadcast(ids) if can_broadcast else ids, ids.columns, how)


def _compute_signatures(
    batch: pa.RecordBatch, shingle_words: int, sketching: MinHashConfig
) -> Columns:
    sets = shingle_sets(batch["text"], shingle_words)
    keys, sketches = sketching.summarise(sets)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "sketch": rows_to_binary_array(sketches),
        "buckets": list(keys.view(np.int64)),
    }


def _compare_sketches(
    batch: pa.RecordBatch, rows: np.ndarray, limit: float
) -> np.ndarray:
    sketches = flatten_binary_array(batch["sketch"], np.uint64)[0].reshape(
        len(batch), -1
    )
    hamming_distances = np.zeros((*rows.shape, rows.shape[1]), np.uint16)
    for word in np.ascontiguousarray(sketches[rows].transpose(2, 0, 1)):
        hamming_distances += np.bitwise_count(word[:, :, None] ^ word[:, None, :])
    return hamming_distances <= limit


def _meets_jaccard_threshold(
    batch: pa.RecordBatch, rows: np.ndarray, shingle_words: int, percent: int
) -> np.ndarray:
    sets = shingle_sets(batch["text"].take(rows.ravel()), shingle_words)
    tile_size = rows.shape[1]
    tiles = [
        sets[start : start + tile_size] for start in range(0, len(sets), tile_size)
    ]
    intersections = np.stack([_count_shared_shingles(tile) for tile in tiles])
    sizes = np.reshape([len(shingles) for shingles in sets], rows.shape)
    return 100 * intersections >= percent * (
        sizes[:, :, None] + sizes[:, None, :] - intersections
    )


def _count_shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as an incidence matrix product."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    set_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(members) for members in sets])
    )[order]
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared_runs), _SHINGLES_PER_PRODUCT):
        chunk = shared_runs[start : start + _SHINGLES_PER_PRODUCT]
        counts = run_offsets[chunk + 1] - run_offsets[chunk]
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[
            offsets_to_segment_ids(lengths_to_offsets(counts)),
            set_ids[concat_ranges(run_offsets[chunk], counts)],
        ] = 1
        intersections += incidence.T @ incidence
    return intersections
