"""Mix sources to target weights by upsampling and downsampling documents, using only Spark SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from repotide.llm.words import WORD_PATTERN
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table

_RANDOM_BITS = 53


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Assign weights by source name; unlisted and null sources get ``default``."""
    weight = lit(default)
    for source, value in weights.items():
        weight = when(col("source") == source, value).otherwise(weight)
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def compute_source_targets(
    sizes: DataFrame, weight: Column, volume: float, max_rate: float
) -> DataFrame:
    """Return the ``source_size``, ``target`` size and sampling ``rate`` of each ``source``.

    A budget of ``volume`` times the total ``size`` is allocated by weight. Each source is capped at
    ``max_rate`` times its own size, and the excess is redistributed to the others (water-filling).
    Sources reach their cap in order of cap-to-weight ratio, so a single pass over one row per
    source finds the final allocation per unit weight.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("ceiling", col("source_size") * float(max_rate))
    )
    window = Window.orderBy(try_divide("ceiling", "weight").asc_nulls_last(), "source")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(all_rows) * float(volume)
    remaining_budget = budget - zeroifnull(F.sum("ceiling").over(preceding_rows))
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    unit_share = when(
        col("weight") > 0, remaining_budget / greatest(remaining_weight, "weight")
    )
    allocation = zeroifnull(F.max("unit_share").over(all_rows)) * col("weight")
    return (
        sources.withColumn("unit_share", unit_share)
        .select("source", "source_size", least("ceiling", allocation).alias("target"))
        .withColumn("rate", zeroifnull(try_divide("target", "source_size")))
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    seeds: Sequence[int] = range(16),
    keep_omitted: bool = False,
) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one more with probability ``rate % 1``.

    ``weight`` is an expression over ``source`` and ``source_size``; ``size`` is a document's token
    count and defaults to its word count. The extra copy is a Bernoulli draw from the hash of
    ``doc_id`` and a seed, so results are deterministic regardless of partitioning. A few long
    documents can skew a small source far from its target, so each source uses the seed in ``seeds``
    that minimises its error.

    Adds ``size``, ``source_size``, ``target`` and ``copy`` (zero-based), overwriting columns of the
    same name. With ``keep_omitted``, an unsampled document gets one row with a null ``copy``.

    A null or empty text has size 0 and is sampled at its source's rate; a source without any tokens
    is omitted. Null sources and ids are treated like any other value. Duplicate rows all count and
    get the same draw. Empty input returns no rows.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    docs_with_size = documents.select(
        struct("*").alias("row"),
        "doc_id",
        "source",
        zeroifnull(size).cast("long").alias("size"),
    )
    sizes = keep_as_table(docs_with_size.drop("row"))
    # Materialise the targets so that Spark has size statistics and broadcasts them only if they are
    # small.
    targets = keep_as_table(compute_source_targets(sizes, weight, volume, max_rate))

    def compute_error(seed: int) -> Column:
        sampled_size = F.sum(col("size") * _sample_copy_count(lit(seed)))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_seed = array_min(array(*map(compute_error, seeds)))["seed"].alias("seed")
    targets_with_seed = keep_as_table(
        _join_on_source(sizes, targets).groupBy(*targets.columns).agg(best_seed)
    )

    n_copies = _sample_copy_count(col("seed"))
    copy_indices = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    explode_fn = explode_outer if keep_omitted else explode
    row = col("row")
    for name in ("size", "source_size", "target", "copy"):
        row = row.withField(name, col(name))
    mixed = _join_on_source(docs_with_size, targets_with_seed).withColumn(
        "copy", explode_fn(copy_indices)
    )
    return mixed.select(row.alias("row")).select("row.*")


def _sample_copy_count(seed: Column) -> Column:
    draw = shiftrightunsigned(xxhash64("doc_id", seed.cast("long")), 64 - _RANDOM_BITS)
    return floor("rate") + (draw / float(1 << _RANDOM_BITS) < col("rate") % 1).cast(
        "long"
    )


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``source``, wrapping the join key in an array to make the join null-safe."""
    join_key = array("source")
    return lookup(
        rows.withColumn("key", join_key),
        sources.withColumn("key", join_key).drop("source"),
        "key",
    )
