"""Ranks, prefix sums and exact percentiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, when, zeroifnull

from repotide.functions import ColumnOrName

_VALUES_PER_BLOCK = 65_536


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a one-based rank in ``place``.

    Spark also applies a small rank limit on the map side, so each task shuffles at most ``n`` rows
    per key, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def with_preceding_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    weight_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum (``preceding``) and the ``total`` of ``weight_col`` per key.

    Rows are ordered by the numeric ``block`` and then by ``order_by``. Each block is summed
    independently and only a key's block totals are combined in one task, so a key can be processed
    by as many tasks as it has blocks.
    """
    # A non-nullable block adds no null filter to either side of the join, so both share one scan.
    blocked_df = df.withColumn("_block", zeroifnull(block))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *keys,
            "_block",
            zeroifnull(
                F.sum("_weight").over(key_window.rowsBetween(*preceding_frame))
            ).alias("_offset"),
            F.sum("_weight").over(key_window.rowsBetween(*full_frame)).alias("total"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        blocked_df.join(offsets, [*keys, "_block"])
        .withColumn(
            "preceding",
            col("_offset") + zeroifnull(F.sum(weight_col).over(block_window)),
        )
        .drop("_block", "_offset")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles of a non-null integer column per key.

    With n values sorted and indexed from 0, percentile p lies at position p/100 * (n - 1),
    interpolated linearly. The built-in ``percentile`` holds every distinct value of a group in
    one task's memory; this function builds a histogram and derives positions from a blocked
    prefix sum.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    block = floor(col(value_col) / _VALUES_PER_BLOCK)
    cumulative_counts = with_preceding_total(
        histogram, keys, block, [value_col], "copies"
    )

    def value_at(position: str) -> Column:
        contains_position = expr(
            f"{position} BETWEEN `preceding` AND `preceding` + copies - 1"
        )
        return F.max(when(contains_position, col(value_col)))

    def interpolate_percentile(percent: int) -> Column:
        lower = value_at(f"({percent} * (total - 1)) div 100")
        upper = value_at(f"({percent} * (total - 1) + 99) div 100")
        return lower + (upper - lower) * expr(
            f"({percent} * (max(total) - 1)) % 100 / 100"
        )

    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias("value_count"),
        *[
            interpolate_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ],
    )
