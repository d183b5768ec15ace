"""Compute each source table's contribution to the metric table.

A contribution contains the scope's keys, a ``period`` and additive measures. Each one shuffles on a
high-cardinality key (commit, item, stargazer or asset) to avoid data skew from large repositories.
The final aggregation happens when the contributions are assembled.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from repotide.functions.time import elapsed_seconds
from repotide.operators.calendar import AnyCalendar
from repotide.operators.intervals import interval_flow, with_lifecycle
from repotide.operators.presence import actor_presence, calendar_activity_status
from repotide.plans.selections import (
    calendar_commits,
    human_stars,
    is_ready,
    issue_lifecycle,
    payload_assets,
)
from repotide.sources.store import Tables

# Indicator expressions per author and active period that sum to the three committer counts.
COMMITTER_COUNTS = (
    "int(raw_author IS NOT NULL) AS committers",
    "int(is_new) AS committers_new",
    "int(is_recurrent) AS committers_recurrent",
)


@dataclass(frozen=True)
class MetricScope:
    """The calendar, grouping keys and commit options of a metric table.

    ``keys`` are the grouping columns; if empty, all repositories are aggregated together. ``since``
    starts the commit history used to identify new committers and defaults to the calendar's start.
    ``distinct_commits`` skips deduplication, so set it only if hashes are unique within each group,
    as in a table keyed by the grouping columns and the hash.
    """

    calendar: AnyCalendar
    keys: tuple[str, ...] = ("repo_id",)
    since: date | None = None
    distinct_commits: bool = False


def commit_counts(tables: Tables, scope: MetricScope) -> DataFrame:
    """Emit a count of 1 for each distinct commit hash per group and period."""
    commits = calendar_commits(tables["commits"], scope.calendar, scope.since)
    commits_in_range = commits.filter(
        scope.calendar.covers("author_date") & isnotnull("sha")
    )
    hashes = commits_in_range.select(*scope.keys, "period", "sha")
    if not scope.distinct_commits:
        hashes = hashes.distinct()
    return hashes.selectExpr(*scope.keys, "period", "1 AS commits")


def committer_counts(tables: Tables, scope: MetricScope) -> DataFrame:
    """Emit active, new and recurrent indicators for each author per group and period."""
    commits = calendar_commits(tables["commits"], scope.calendar, scope.since)
    activity_status = calendar_activity_status(
        commits, scope.keys, "raw_author", scope.calendar
    )
    return activity_status.selectExpr(*scope.keys, "period", *COMMITTER_COUNTS)


def issue_flow(tables: Tables, scope: MetricScope) -> DataFrame:
    """Compute opened and closed issue counts and backlog deltas."""
    issues = issue_lifecycle(tables["issues"], scope.calendar)
    return interval_flow(issues, scope.keys, scope.calendar).selectExpr(
        *scope.keys,
        "period",
        "opened AS issues_new",
        "closed AS issues_closed",
        "open_change AS issues_open_change",
        "closed_change AS issues_closed_change",
    )


def pull_request_flow(tables: Tables, scope: MetricScope) -> DataFrame:
    """Compute opened, closed and merged pull request counts and backlog deltas.

    Drafts are excluded from ``pr_new`` only. A merge is attributed to the period in which its pull
    request was created, so past periods change as older pull requests are merged.
    """
    pull_requests = with_lifecycle(tables["pull_requests"], scope.calendar).withColumns(
        {"ready": is_ready(), "seconds": elapsed_seconds("created_at", "merged_at")}
    )
    creation_aggs = [
        expr("max(int(opens AND ready)) AS pr_new"),
        expr("max(if(opens AND merged_at IS NOT NULL, 1, NULL)) AS pr_merged"),
        expr("sum(if(opens, seconds, NULL)) AS merge_seconds"),
        expr("count(if(opens, seconds, NULL)) AS merge_rows"),
    ]
    return interval_flow(
        pull_requests, scope.keys, scope.calendar, creation_aggs
    ).selectExpr(
        *scope.keys,
        "period",
        "pr_new",
        "closed AS pr_closed",
        "pr_merged",
        "merge_seconds",
        "merge_rows",
        "open_change AS pr_open_change",
        "closed_change AS pr_closed_change",
    )


def star_counts(tables: Tables, scope: MetricScope) -> DataFrame:
    """Emit a count of 1 for each distinct human stargazer per group and period."""
    stars = (
        tables["stars"]
        .filter(scope.calendar.covers("starred_at"))
        .withColumn("period", scope.calendar.period_of("starred_at"))
    )
    stargazers = human_stars(
        actor_presence(stars, scope.keys, "user_id"), tables["users"]
    )
    return stargazers.selectExpr(*scope.keys, "period", "1 AS stars_new")


def download_peaks(tables: Tables, scope: MetricScope) -> DataFrame:
    """Return the maximum download count per group, period and asset name, across releases."""
    return (
        payload_assets(tables["assets"].filter(scope.calendar.covers("fetched_at")))
        .withColumn("period", scope.calendar.period_of("fetched_at"))
        .groupBy(*scope.keys, "period", "asset_name")
        .agg(F.max("download_count").alias("downloads_total"))
        .drop("asset_name")
    )
