"""Download counter time series: daily values, increments, forward fills and snapshot gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    zeroifnull,
)

from repotide.functions.time import is_on_or_before, utc_day
from repotide.operators.calendar import Calendar
from repotide.operators.series import fill_missing_periods, cumulative_window
from repotide.plans.downloads import COUNTER_KEYS
from repotide.plans.selections import payload_assets

# Seven days without a snapshot is enough to produce a weekly total of zero.
MIN_GAP_DAYS = 7


def daily_counter_values(assets: DataFrame) -> DataFrame:
    """Return each counter's maximum ``value`` per UTC ``day``, with its previous day and value.

    ``increment`` is the delta from the previous value. A decrease indicates a counter reset, so
    the full value counts as the increment. The first value is a baseline with an increment of 0.
    """
    window = Window.partitionBy(*COUNTER_KEYS).orderBy("day")
    increment = "if(value < previous_value, value, zeroifnull(value - previous_value))"
    return (
        payload_assets(assets)
        .groupBy(*COUNTER_KEYS, utc_day("fetched_at").alias("day"))
        .agg(F.max("download_count").alias("value"))
        .withColumns(
            {f"previous_{name}": lag(name).over(window) for name in ("day", "value")}
        )
        .withColumn("increment", expr(increment))
    )


def download_increments(assets: DataFrame) -> DataFrame:
    """Sum download increments per repository and snapshot day, accounting for counter resets."""
    return (
        daily_counter_values(assets)
        .groupBy("repo_id", "day")
        .agg(
            expr("sum(increment) AS downloads"),
            expr("count(*) AS counters"),
            expr("count_if(value < previous_value) AS resets"),
            expr("count_if(previous_day IS NULL) AS baselines"),
        )
    )


def forward_fill_downloads(assets: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the weekly sum of each counter's running maximum, alongside the observed total.

    Only increases in the running maximum are accumulated, so a counter needs one row per week
    with a snapshot and none for forward-filled weeks.
    """
    snapshots = payload_assets(
        assets.filter(is_on_or_before("fetched_at", calendar.last_day))
    )
    period = calendar.fold_history(calendar.grain.period_of("fetched_at"))
    running_max = F.max("peak").over(cumulative_window(COUNTER_KEYS))
    previous_max = F.max("peak").over(
        cumulative_window(COUNTER_KEYS).rowsBetween(Window.unboundedPreceding, -1)
    )
    shared_aggs = [F.sum("rise").alias("rise"), F.max("fetched_at").alias("fetched_at")]
    weekly_totals = (
        snapshots.groupBy(*COUNTER_KEYS, period.alias("period"))
        .agg(
            F.max("download_count").alias("peak"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .withColumn("rise", running_max - zeroifnull(previous_max))
        .groupBy("repo_id", "period", "asset_name")
        .agg(F.max("peak").alias("peak"), *shared_aggs)
        .groupBy("repo_id", "period")
        .agg(F.sum("peak").alias("downloads_seen"), *shared_aggs)
    )
    return (
        fill_missing_periods(weekly_totals, ["repo_id"], calendar)
        .select(
            "repo_id",
            "period",
            "downloads_seen",
            F.sum("rise")
            .over(cumulative_window(["repo_id"]))
            .alias("downloads_carried"),
            F.max("fetched_at")
            .over(cumulative_window(["repo_id"]))
            .alias("last_fetch"),
        )
        .filter(calendar.holds("period") & isnotnull("last_fetch"))
        .transform(calendar.grain.relabel, "week")
    )


def snapshot_gaps(assets: DataFrame, as_of: date) -> DataFrame:
    """Find gaps of ``MIN_GAP_DAYS`` or more from a repository's first snapshot through ``as_of``."""
    snapshot_days = (
        assets.filter(is_on_or_before("fetched_at", as_of))
        .select("repo_id", utc_day("fetched_at").alias("day"))
        .distinct()
    )
    next_snapshot_day = lead("day").over(Window.partitionBy("repo_id").orderBy("day"))
    return (
        snapshot_days.select(
            "repo_id",
            date_add("day", 1).alias("gap_start"),
            coalesce(date_sub(next_snapshot_day, 1), lit(as_of)).alias("gap_end"),
        )
        .selectExpr(
            "*",
            "bigint(datediff(gap_end, gap_start) + 1) AS gap_days",
            f"gap_end = DATE '{as_of}' AS ongoing",
        )
        .filter(f"gap_days >= {MIN_GAP_DAYS}")
    )
