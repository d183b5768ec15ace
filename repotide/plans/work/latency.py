"""Merge and close latency benchmarks across all repositories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from repotide.functions.time import elapsed_hours, month_label
from repotide.operators.calendar import MONTHLY
from repotide.operators.intervals import completed_items
from repotide.operators.series import union
from repotide.plans.selections import true_issues

# The relative rank error of percentile_approx is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def compute_latency_quantiles(
    pull_requests: DataFrame, issues: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of hours to merge or close, by creation month and overall.

    Each task builds a quantile sketch in bounded memory, and only the sketches are shuffled.
    """
    sources = (
        ("pr", pull_requests, "merged_at"),
        ("issue", true_issues(issues), "closed_at"),
    )
    latencies = union(
        completed_items(items.filter("created_at IS NOT NULL"), end_col).select(
            lit(kind).alias("kind"),
            "id",
            MONTHLY.period_of("created_at").alias("period"),
            elapsed_hours("created_at", end_col).alias("hours"),
        )
        for kind, items, end_col in sources
    )
    quantiles = percentile_approx("hours", [p / 100 for p in percents], _RANK_ACCURACY)
    quantiles_by_percent = map_from_arrays(lit(list(percents)), "quantiles")
    return (
        latencies.distinct()
        .groupingSets([("kind", "period"), ("kind",)], "kind", "period")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", explode(quantiles_by_percent).alias("percent", "hours"))
        .withColumn("month", coalesce(month_label("period"), lit("all")))
        .select("kind", "month", "percent", "value_count", "hours")
    )
