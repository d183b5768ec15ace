"""Pull request outcomes, throughput and time to merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    when,
)

from repotide.functions.time import (
    SECONDS_PER_HOUR,
    elapsed_days,
    elapsed_seconds,
    month_label,
)
from repotide.operators.calendar import MONTHLY, WEEKLY
from repotide.operators.intervals import completed_items
from repotide.operators.ranking import exact_percentiles, top_n_per_key
from repotide.operators.series import cumulative_window
from repotide.plans.selections import deduplicate_items

# A newcomer counts as retained if they open another pull request within this many days.
RETURN_WINDOW_DAYS = 90

_PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100}


def compute_merge_durations(pull_requests: DataFrame) -> DataFrame:
    """Return merged pull requests with a creation time, adding the time to merge as ``seconds``."""
    merged = completed_items(pull_requests, "merged_at").filter(
        "created_at IS NOT NULL"
    )
    return merged.withColumn("seconds", elapsed_seconds("created_at", "merged_at"))


def compute_throughput(pull_requests: DataFrame) -> DataFrame:
    """Aggregate merges and rejections by completion week, so past weeks never change."""
    completed_prs = pull_requests.withColumns(
        {
            "period": WEEKLY.period_of(coalesce("merged_at", "closed_at")),
            "is_merged": isnotnull("merged_at"),
            "seconds": elapsed_seconds("created_at", "merged_at"),
        }
    ).filter("merged_at IS NOT NULL OR closed_at IS NOT NULL")
    return (
        deduplicate_items(
            completed_prs, "period", "is_merged", "seconds", "changed_lines"
        )
        .groupBy("repo_id", "period")
        .agg(
            expr("count_if(is_merged) AS merged"),
            expr("count_if(NOT is_merged) AS rejected"),
            expr("count_if(is_merged) / count(*) AS merge_rate"),
            expr(f"avg(seconds) / {SECONDS_PER_HOUR} AS mean_hours"),
            expr(
                "zeroifnull(sum(changed_lines) FILTER (WHERE is_merged)) AS merged_lines"
            ),
        )
        .transform(WEEKLY.relabel, "week")
    )


def compute_merge_time_percentiles(pull_requests: DataFrame) -> DataFrame:
    """Compute exact percentiles of hours to merge, per repository and creation month."""
    merges = compute_merge_durations(pull_requests).withColumn(
        "period", MONTHLY.period_of("created_at")
    )
    percentile_seconds = exact_percentiles(
        deduplicate_items(merges, "period", "seconds"),
        ["repo_id", "period"],
        "seconds",
        _PERCENTILES,
    )
    return percentile_seconds.selectExpr(
        "repo_id",
        "period",
        "value_count AS merged",
        *[f"{name} / {SECONDS_PER_HOUR} AS {name}" for name in _PERCENTILES],
    ).transform(MONTHLY.relabel, "month")


def compute_merge_restatements(pull_requests: DataFrame) -> DataFrame:
    """Compute each version of a creation month's merge count and mean hours, by as-of month."""
    created = MONTHLY.period_of("created_at")
    merged = MONTHLY.period_of("merged_at")
    increments = (
        compute_merge_durations(pull_requests)
        .groupBy(
            "repo_id",
            created.alias("created"),
            greatest(created, merged).alias("known"),
        )
        .agg(
            count_distinct("id").alias("merges"),
            F.sum("seconds").alias("seconds"),
            count("*").alias("copies"),
        )
    )
    as_of_window = cumulative_window(["repo_id", "created"], "known")
    mean_seconds = F.sum("seconds").over(as_of_window) / F.sum("copies").over(
        as_of_window
    )
    versions = increments.withColumns(
        {
            "pr_merged": F.sum("merges").over(as_of_window),
            "mean_hours": mean_seconds / SECONDS_PER_HOUR,
        }
    )
    version_window = Window.partitionBy("repo_id", "created").orderBy("known")
    return versions.select(
        "repo_id",
        month_label("created").alias("month"),
        month_label("known").alias("known_month"),
        "pr_merged",
        "mean_hours",
        lag("pr_merged").over(version_window).alias("previous_merged"),
        lag("mean_hours").over(version_window).alias("previous_mean_hours"),
    )


def compute_newcomer_outcomes(pull_requests: DataFrame) -> DataFrame:
    """Count first pull request outcomes and retained newcomers, per repository and month."""
    outcome = (
        when(isnotnull("merged_at"), "merged")
        .when(isnotnull("closed_at"), "rejected")
        .otherwise("still_open")
    )
    valid_prs = pull_requests.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    unique_prs = deduplicate_items(
        valid_prs.withColumn("fate", outcome), "user_id", "created_at", "fate"
    )
    author_keys = ["repo_id", "user_id"]
    order_cols = ["created_at", "id"]
    next_pr_at = lead("created_at").over(
        Window.partitionBy(*author_keys).orderBy(*order_cols)
    )
    return (
        top_n_per_key(unique_prs, author_keys, order_cols, 2)
        .withColumn(
            "is_back", elapsed_days("created_at", next_pr_at) < RETURN_WINDOW_DAYS
        )
        .filter("place = 1")
        .groupBy("repo_id", MONTHLY.period_of("created_at").alias("period"))
        .agg(
            expr("count(*) AS newcomers"),
            expr("count_if(fate = 'merged') AS merged"),
            expr("count_if(fate = 'rejected') AS rejected"),
            expr("count_if(fate = 'still_open') AS still_open"),
            expr("count_if(is_back) AS came_back"),
            expr("count_if(is_back AND fate = 'merged') AS came_back_after_merge"),
        )
        .transform(MONTHLY.relabel, "month")
    )
