"""Time series operators for DataFrames with one row per key and period.

Window and array sizes are bounded by the number of periods, regardless of event volume.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from repotide.operators.calendar import Calendar, with_period_ordinal
from repotide.operators.expand import spread_out
from repotide.session import SHUFFLE_PARTITIONS_KEY
from repotide.sources.files import estimate_input_bytes

# In memory, wide rows are about ten times the size of their input files.
_INPUT_BYTES_PER_TASK = 32 * 2**20


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames and sum each non-key column by key; null if no input has a value.

    This is equivalent to chained full outer joins but needs only one pre-aggregated shuffle.
    """
    df = union(dfs)
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys
    ]
    return (
        df.groupBy(*keys).agg(*sum_exprs) if sum_exprs else df.select(*keys).distinct()
    )


def assemble_metrics(
    dfs: Iterable[DataFrame],
    keys: Sequence[str],
    spine: DataFrame | None = None,
    num_periods: int = 1,
) -> DataFrame:
    """Combine additive metrics from several sources into one row per key and period.

    A row with every source's columns is mostly null, so it is large in memory but small in shuffle
    bytes, which Spark uses to size tasks. Sources with different schemas are therefore
    pre-aggregated separately while still narrow. This leaves a few rows per key and period, which
    are then merged. Both steps use partitions that are never coalesced and whose count scales with
    input size.

    ``spine`` is an extra input that skips pre-aggregation. It repeats each source row
    ``num_periods`` times, so its estimated input size is scaled by that factor.
    """
    dfs, group_keys = list(dfs), [*keys, "period"]
    if spine is None and len({frozenset(df.columns) for df in dfs}) == 1:
        return union_and_sum(dfs, group_keys)
    sizes = [estimate_input_bytes(df) for df in dfs]
    wide_df = union(
        _preaggregate_source(df, keys, size, len(dfs)) for df, size in zip(dfs, sizes)
    )
    size = sum(sizes)
    if spine is not None:
        wide_df, size = union(
            [wide_df, spine]
        ), size + num_periods * estimate_input_bytes(spine)
    return union_and_sum(
        [spread_out(wide_df, keys or group_keys, size // _INPUT_BYTES_PER_TASK)],
        group_keys,
    )


def cumulative_window(keys: Sequence[str], order: str = "period") -> WindowSpec:
    """Return a window over each key's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def running_total(change: str, keys: Sequence[str]) -> Column:
    """Return the running sum of ``change``: 0 before a key's first value, null if it has none."""
    window = cumulative_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return when(
        count(change).over(full_window) > 0, zeroifnull(F.sum(change).over(window))
    )


def fill_missing_periods(
    series: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Add null rows for each key's missing calendar periods, keeping all existing periods.

    Each key's rows are collected into a map and looked up by period. This scans the series once
    and leaves it partitioned by key for downstream window functions.
    """
    values = struct(*[name for name in series.columns if name not in (*keys, "period")])
    by_period = map_from_entries(collect_list(struct("period", values)))
    periods = array_union(calendar.period_array(), map_keys("by_period"))
    return (
        series.groupBy(*keys)
        .agg(by_period.alias("by_period"))
        .withColumn("period", explode(periods))
        .select(*keys, "period", try_element_at("by_period", "period").alias("found"))
        .select(*keys, "period", "found.*")
    )


def require_activity(metrics: DataFrame, activity_col: str) -> DataFrame:
    """Keep only the periods where ``activity_col`` is positive.

    Apply this after computing running totals, which must include the dropped periods.
    """
    return metrics.filter(col(activity_col) > 0)


def fill_metric_defaults(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns`` with 0."""
    return metrics.fillna(0, subset=list(columns))


def order_periods(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each key's periods as ``ordinal`` and sort by key and period within partitions."""
    return with_period_ordinal(metrics, keys, "ordinal").sortWithinPartitions(
        *keys, "period"
    )


def latest_period(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key.

    The window uses ascending period order to avoid a second sort after running totals.
    """
    has_next = lead(lit(True), 1, False).over(
        Window.partitionBy(*keys).orderBy("period")
    )
    return (
        metrics.withColumn("_followed", has_next)
        .filter("NOT _followed")
        .drop("_followed")
    )


def pack_series(columns: Sequence[str]) -> Column:
    """Aggregate a key's rows into a struct of parallel arrays sorted by period."""
    rows = sort_array(collect_list(struct("period", *columns)))

    def transpose(sorted_rows: Column) -> Column:
        return struct(*[sorted_rows[name].alias(name) for name in columns])

    return transform(array(rows), transpose)[0]


def _preaggregate_source(
    df: DataFrame, keys: Sequence[str], size: int, num_sources: int
) -> DataFrame:
    """Sum one source by key and period in its own tasks.

    The session's shuffle partitions are split across ``num_sources``, and a source gets more as its
    input ``size`` grows. Spark runs co-partitioned union branches in the same tasks. To prevent
    this, an extra key that is always 0 but not constant-folded hides the partitioning from the union.

    Without keys there is only one sum per period, so partial aggregation before the shuffle is best.
    """
    if not keys:
        return union_and_sum([df], ["period"])
    partitions_per_source = (
        int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)) // num_sources
    )
    # A source with narrow rows yields more aggregates per input byte than the combined sources.
    num_partitions = max(2, partitions_per_source, 2 * size // _INPUT_BYTES_PER_TASK)
    group_keys = [*keys, "period", "_route"]
    keyed_df = df.withColumn("_route", expr(f"hash(`{keys[0]}`) & 0"))
    return union_and_sum(
        [keyed_df.repartition(num_partitions, *group_keys)], group_keys
    ).drop("_route")
