"""Build the metric table, with one row per entity and period, as a single lazy query plan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when, zeroifnull

from repotide.functions.time import ONE_DAY, SECONDS_PER_HOUR, format_period_label
from repotide.operators.calendar import (
    MONTHLY,
    Grain,
    monthly_calendar,
    period_spine,
    weeks,
)
from repotide.operators.series import (
    assemble_metrics,
    fill_metric_defaults,
    require_activity,
    running_total,
    cumulative_window,
)
from repotide.plans.metrics import contributions
from repotide.plans.metrics.contributions import MetricScope
from repotide.sources.store import Tables

MEAN_HOURS = "pr_time_to_merge_mean_hours"

# Maps each metric, in report order, to the function that computes its partial aggregates.
_SOURCES = {
    "commits": contributions.commit_counts,
    "committers": contributions.committer_counts,
    "committers_new": contributions.committer_counts,
    "committers_recurrent": contributions.committer_counts,
    "issues_new": contributions.issue_flow,
    "issues_closed": contributions.issue_flow,
    "issues_open_total": contributions.issue_flow,
    "issues_closed_total": contributions.issue_flow,
    "pr_new": contributions.pull_request_flow,
    "pr_closed": contributions.pull_request_flow,
    "pr_merged": contributions.pull_request_flow,
    "pr_open_total": contributions.pull_request_flow,
    "pr_closed_total": contributions.pull_request_flow,
    MEAN_HOURS: contributions.pull_request_flow,
    "stars_new": contributions.star_counts,
    "stars_total": contributions.star_counts,
    "downloads_total": contributions.download_peaks,
}
METRICS = tuple(_SOURCES)
INPUT_TABLES = ("commits", "issues", "pull_requests", "stars", "users", "assets")


def metric_table(
    tables: Tables,
    scope: MetricScope,
    metrics: Sequence[str] = METRICS,
    entities: DataFrame | None = None,
) -> DataFrame:
    """Compute the requested metrics by key and ``period``, reading only the required tables.

    By default, an entity has a row for each period with activity in any of those tables. If
    ``entities`` (a DataFrame of keys) is given, exactly those keys get a row for every period.

    Counts default to 0. Merge, star and download metrics are null in periods with no matching
    records, and backlog totals are null for entities that have no items of that type.
    """
    unknown = [name for name in metrics if name not in _SOURCES]
    if unknown:
        raise ValueError(f"unknown metrics: {', '.join(unknown)}")
    metric_dfs = [
        source(tables, scope) for source in dict.fromkeys(map(_SOURCES.get, metrics))
    ]
    spine = None
    row_filter = scope.calendar.holds("period")
    if entities is not None:
        spine = period_spine(
            entities.selectExpr(*scope.keys, "1 AS listed"), scope.calendar
        )
        row_filter = isnotnull("listed")
    metric_columns = [_metric_column(name, scope.keys).alias(name) for name in metrics]
    return (
        assemble_metrics(metric_dfs, scope.keys, spine, scope.calendar.length)
        .select(*scope.keys, "period", *metric_columns, row_filter.alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )


def reported_metrics(
    tables: Tables,
    scope: MetricScope,
    fill: bool = True,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute the report metrics, keeping only periods with a star from a human user.

    With ``fill``, nulls are replaced with 0, so a period without merges shows 0 hours to merge.
    """
    metrics = list(dict.fromkeys([*metrics, "stars_new"]))
    starred_periods = require_activity(
        metric_table(tables, scope, metrics), "stars_new"
    )
    return fill_metric_defaults(starred_periods, metrics) if fill else starred_periods


def period_label(grain: Grain) -> Column:
    """Return the period's report label, such as ``2024-W07`` or ``2024-Feb``."""
    label = grain.label("period")
    return format_period_label(label) if grain == MONTHLY else label


def with_period_labels(metrics: DataFrame, scope: MetricScope) -> DataFrame:
    """Sort partitions by key and period, then replace ``period`` with a ``date`` label column."""
    sorted_df = metrics.sortWithinPartitions(*scope.keys, "period")
    labeled_df = sorted_df.withColumn("period", period_label(scope.calendar.grain))
    return labeled_df.withColumnRenamed("period", "date")


def metrics_by_repository(
    tables: Tables, scope: MetricScope, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute metrics for every known repository and period, including those without stars."""
    repositories = tables["repos"].selectExpr("id AS repo_id")
    return with_period_labels(metric_table(tables, scope, metrics, repositories), scope)


def weekly_metrics(
    tables: Tables,
    start: date,
    as_of: date,
    keys: Sequence[str] = ("repo_id",),
    fill: bool = True,
) -> DataFrame:
    """Compute the weekly report metrics."""
    scope = MetricScope(weeks(start, as_of), tuple(keys))
    return with_period_labels(reported_metrics(tables, scope, fill), scope)


def monthly_metrics(
    tables: Tables,
    start: date,
    as_of: date,
    keys: Sequence[str] = ("repo_id",),
    fill: bool = True,
) -> DataFrame:
    """Compute the monthly report metrics from raw rows, since distinct counts are not additive."""
    scope = MetricScope(monthly_calendar(start, as_of), tuple(keys))
    return with_period_labels(reported_metrics(tables, scope, fill), scope)


def weekly_metrics_with_history(
    tables: Tables, start: date, as_of: date, since: date
) -> DataFrame:
    """Compute weekly metrics for long-lived repositories, through the day before ``as_of``.

    Commit history from ``since`` onward is used to identify new committers, so existing committers
    are not all counted as new in the first week.
    """
    return metrics_by_repository(
        tables, MetricScope(weeks(start, as_of - ONE_DAY), since=since)
    )


def _metric_column(metric: str, keys: Sequence[str]) -> Column:
    """Return the expression that derives a metric from the summed partial aggregates."""
    match metric:
        case (
            "issues_open_total"
            | "issues_closed_total"
            | "pr_open_total"
            | "pr_closed_total"
        ):
            return running_total(metric.replace("_total", "_change"), keys)
        case "pr_time_to_merge_mean_hours":
            return try_divide("merge_seconds", "merge_rows") / SECONDS_PER_HOUR
        case "stars_total":
            return when(
                isnotnull("stars_new"), F.sum("stars_new").over(cumulative_window(keys))
            )
        case "pr_merged" | "stars_new" | "downloads_total":
            return col(metric)
        case _:
            return zeroifnull(metric)
