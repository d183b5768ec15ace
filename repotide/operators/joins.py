"""Skew-tolerant joins and Bloom filter prefiltering for selective joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, xxhash64

_ROUTE = "_route"

# Below this stored size, shuffling a table is faster than building a Bloom filter for it.
MIN_SIEVED_BYTES = 32 * 2**20

_SIEVE_WORDS = 2**18


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension with few rows per key, allowing skewed keys to be split.

    Adaptive execution splits a skewed join partition across tasks, but only if both sides are
    shuffled specifically for the join and nothing downstream relies on its partitioning. This
    excludes the most common cases: joining to an aggregate on the same key, or grouping by that
    key afterwards. An extra join key gives the join its own partitioning, so the optimization
    always applies. That key is always 0, in a form that Catalyst cannot constant-fold, so it does
    not affect results and has negligible compressed size. A small dimension is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dummy_key = expr(f"hash(`{join_keys[0]}`) & 0")
    keyed_dimension = dimension.withColumn(_ROUTE, dummy_key)
    return (
        facts.withColumn(_ROUTE, dummy_key)
        .join(keyed_dimension, [*join_keys, _ROUTE], how)
        .drop(_ROUTE)
    )


def split_by_key_hash(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the given :func:`key_hashes`.

    Only the possible matches need to be shuffled for an exact join. The hashes are packed into a
    Bloom filter with a fixed number of words, so the broadcast size is bounded; more hashes only
    raise the false positive rate. Null is treated as a regular key value.
    """
    bloom_columns = {
        "_word": expr(f"shiftright(_hash, 12) & {_SIEVE_WORDS - 1}"),
        "_bits": expr(
            "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63))"
        ),
    }
    bloom_filter = (
        hashes.withColumns(bloom_columns)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    probed = rows.withColumn("_hash", xxhash64(*key)).withColumns(bloom_columns)
    probed = probed.join(broadcast(bloom_filter), "_word", "left")
    might_match = expr("(coalesce(_set, 0L) & _bits) = _bits")
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash each row's key for :func:`split_by_key_hash`. Key types must match on both sides."""
    return rows.select(xxhash64(*key).alias("_hash"))


def duplicate_key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the :func:`key_hashes` that occur more than once."""
    return (
        key_hashes(rows, key).groupBy("_hash").count().filter("count > 1").drop("count")
    )


def should_prefilter(stored_bytes: int) -> bool:
    """Return whether :func:`split_by_key_hash` pays off at this size; results are unaffected."""
    return stored_bytes >= MIN_SIEVED_BYTES
