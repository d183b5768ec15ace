"""Gaps-and-islands operators: state intervals and event sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    unix_micros,
    zeroifnull,
)

from repotide.functions.time import SECONDS_PER_DAY, time_bucket


def build_state_intervals(
    observations: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Return the observations where a key's state changes, adding ``spell`` and ``valid_to``.

    ``spell`` numbers a key's state intervals from 1, and ``valid_to`` is the start of the next one.
    Timestamps must be unique within a key. Runs are detected per day and then merged using one
    summary row per day, so a key with a large history is never sorted in one task.
    """
    intraday_window = Window.partitionBy(key, "_day").orderBy(time_col)
    run_starts = (
        observations.withColumn("_day", time_bucket(time_col, SECONDS_PER_DAY))
        .withColumn("_repeats", lag(state_col).over(intraday_window) == col(state_col))
        .filter("_repeats IS NOT TRUE")
        .withColumns(
            {
                "_run": row_number().over(intraday_window),
                "_next": lead(time_col).over(intraday_window),
            }
        )
    )
    daily_summaries = run_starts.groupBy(key, "_day").agg(
        F.max("_run").alias("runs"),
        min_by(state_col, "_run").alias("first_state"),
        max_by(state_col, "_run").alias("last_state"),
        F.min(time_col).alias("first_time"),
        F.min("_next").alias("second_time"),
    )

    daily_window = Window.partitionBy(key).orderBy("_day")
    preceding_days = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    following_days = preceding_days.orderBy(desc("_day"))
    # A day's first run continues the previous interval if it matches the last observed state.
    is_continuation = equal_null(
        lag("last_state").over(daily_window), col("first_state")
    ).cast("int")
    day_boundaries = daily_summaries.withColumn("_carried", is_continuation).select(
        key,
        "_day",
        "_carried",
        zeroifnull(expr("sum(runs - _carried)").over(preceding_days)).alias(
            "_spells_before"
        ),
        expr("min(if(_carried = 1, second_time, first_time))")
        .over(following_days)
        .alias("_later"),
    )
    return (
        run_starts.join(day_boundaries, [key, "_day"])
        .filter("_run > _carried")
        .select(
            *observations.columns,
            expr("int(_spells_before + _run - _carried) AS spell"),
            coalesce("_next", "_later").alias("valid_to"),
        )
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, size_col: str
) -> DataFrame:
    """Merge intervals at most ``gap_seconds`` apart into sessions, summing ``size_col``.

    An interval spans ``session_start`` to ``session_end`` and may be a single event or an existing
    session. Intervals starting in the same ``gap_seconds`` bucket always share a session, so they
    are merged before the shuffle, and a key's window has at most one row per bucket.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(size_col).alias(size_col),
    ]
    bucket = time_bucket("session_start", gap_seconds)
    buckets = intervals.groupBy(*keys, bucket.alias("slot")).agg(*session_aggs)
    key_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    return (
        buckets.withColumn("breaks", gap_micros > gap_seconds * 1_000_000)
        .withColumn("session", count_if("breaks").over(key_window))
        .groupBy(*keys, "session")
        .agg(*session_aggs)
        .drop("session")
    )
