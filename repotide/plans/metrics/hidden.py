"""Activity excluded from the report."""

from pyspark.sql import DataFrame

from repotide.operators.calendar import Calendar
from repotide.operators.presence import first_seen_period
from repotide.operators.series import assemble_metrics, fill_metric_defaults
from repotide.plans.metrics.contributions import MetricScope, commit_counts, star_counts
from repotide.plans.selections import (
    calendar_commits,
    deduplicate_items,
    ready_pull_requests,
    true_issues,
)
from repotide.sources.store import Tables

_COUNT_METRICS = ("commits", "committers_new", "issues_new", "pr_new")


def starless_activity(tables: Tables, calendar: Calendar) -> DataFrame:
    """Count activity in the weeks that the report excludes for having no new human stargazers."""
    scope = MetricScope(calendar)

    def count_created(items: DataFrame, metric: str) -> DataFrame:
        items_in_range = items.filter(calendar.covers("created_at")).withColumn(
            "period", calendar.grain.period_of("created_at")
        )
        return deduplicate_items(items_in_range, "period").selectExpr(
            "repo_id", "period", f"1 AS {metric}"
        )

    commits = calendar_commits(tables["commits"], calendar)
    first_commit_periods = first_seen_period(commits, scope.keys, "raw_author")
    contributions = [
        commit_counts(tables, scope),
        first_commit_periods.selectExpr("repo_id", "period", "1 AS committers_new"),
        count_created(true_issues(tables["issues"]), "issues_new"),
        count_created(ready_pull_requests(tables["pull_requests"]), "pr_new"),
        star_counts(tables, scope),
    ]
    starless_weeks = assemble_metrics(contributions, scope.keys).filter(
        "stars_new IS NULL"
    )
    return fill_metric_defaults(starless_weeks, _COUNT_METRICS).select(
        "repo_id", calendar.grain.label("period").alias("week"), *_COUNT_METRICS
    )
