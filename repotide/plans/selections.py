"""Row filters and deduplication rules shared by all plans."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from repotide.functions.time import timestamp_literal, is_on_or_before
from repotide.operators.calendar import AnyCalendar, PeriodSpec
from repotide.operators.intervals import with_lifecycle
from repotide.operators.joins import lookup

# Account and item type values used by the hosting service; comparisons are case-sensitive.
HUMAN = "User"
BOT = "Bot"
ISSUE = "issue"

# Assets whose name contains this (ASCII case-insensitive) are checksums, excluded from downloads.
CHECKSUM_MARKER = "SHA256SUMS"


def commits_since(commits: DataFrame, since: date, periods: PeriodSpec) -> DataFrame:
    """Return commits authored on or after ``since``, with the ``period`` of their author date."""
    filtered_df = commits.filter(col("author_date") >= timestamp_literal(since))
    return filtered_df.withColumn("period", periods.period_of("author_date"))


def commits_between(
    commits: DataFrame, start: date, end: date, periods: PeriodSpec
) -> DataFrame:
    """Return commits authored from ``start`` to ``end`` inclusive, with their ``period``."""
    return commits_since(commits, start, periods).filter(
        is_on_or_before("author_date", end)
    )


def calendar_commits(
    commits: DataFrame, calendar: AnyCalendar, since: date | None = None
) -> DataFrame:
    """Return commits from ``since`` (default: calendar start) to the end of the last period.

    Only commits are cut off at the start date; other activity counts for the entire first period.
    """
    return commits_between(
        commits, since or calendar.start, calendar.last_day, calendar
    )


def authored_commits(
    commits: DataFrame, start: date, end: date, periods: PeriodSpec
) -> DataFrame:
    """Return the rows from :func:`commits_between` that have a non-null author."""
    return commits_between(commits, start, end, periods).filter(
        "raw_author IS NOT NULL"
    )


def deduplicate_commits(commits: DataFrame, *columns: str) -> DataFrame:
    """Select the commit keys and ``columns``, dropping duplicates from crawls."""
    return commits.select("repo_id", "sha", *columns).distinct()


def commits_by_author(commits: DataFrame, period_col: str = "period") -> DataFrame:
    """Count distinct commits per repository, author and ``period_col``."""
    return (
        deduplicate_commits(commits, "raw_author", period_col)
        .groupBy("repo_id", "raw_author", period_col)
        .agg(count("*").alias("commits"))
    )


def deduplicate_items(items: DataFrame, *columns: str) -> DataFrame:
    """Select the issue or pull request keys and ``columns``, dropping duplicates from crawls."""
    return items.select("id", "repo_id", *columns).distinct()


def true_issues(issues: DataFrame) -> DataFrame:
    """Return only issues; the issues table also contains every pull request."""
    return issues.filter(col("type") == ISSUE)


def issue_lifecycle(issues: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return issues, excluding pull requests, with their created and closed periods."""
    return with_lifecycle(true_issues(issues), periods)


def is_ready() -> Column:
    """Return a predicate for non-draft pull requests; a null ``draft`` does not match."""
    return expr("draft IS FALSE")


def ready_pull_requests(pull_requests: DataFrame) -> DataFrame:
    """Return non-draft pull requests, which are the ones counted as new."""
    return pull_requests.filter(is_ready())


def is_payload() -> Column:
    """Return a predicate for assets that are not checksum files."""
    return ~col("asset_name").rlike(f"(?i){CHECKSUM_MARKER}")


def payload_assets(assets: DataFrame) -> DataFrame:
    """Return asset download records, excluding checksum files."""
    return assets.filter(is_payload())


def filter_human_activity(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is a human account; unknown accounts are dropped."""
    humans = users.filter(col("type") == HUMAN).selectExpr("id AS user_id")
    return lookup(activity, humans, "user_id", "left_semi")


def human_stars(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Return stars from human users."""
    return filter_human_activity(stars, users).select(stars.columns)


def stargazers(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per repository and human user, with the earliest non-null ``starred_at``."""
    first_stars = (
        stars.filter("starred_at IS NOT NULL")
        .groupBy("repo_id", "user_id")
        .agg(F.min("starred_at").alias("starred_at"))
    )
    return human_stars(first_stars, users)


def distinct_repository_users(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct pairs of ``repo_id`` and human ``user_id`` from commits, stars or items."""
    pairs = (
        activity.filter("user_id IS NOT NULL").select("repo_id", "user_id").distinct()
    )
    return filter_human_activity(pairs, users)
