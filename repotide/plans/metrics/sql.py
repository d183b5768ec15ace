"""DuckDB SQL for the metric tables, computing each value independently from the raw rows."""

from repotide.plans.metrics.table import MEAN_HOURS, METRICS
from repotide.plans.sql import MONTH, WEEK, periods, seconds

_KNOWN_REPOSITORIES = "SELECT id FROM repos"


def metric_grid(
    pattern: str = WEEK,
    end: str = "2025-03-31",
    since: str = "2023-08-16",
    unit: str = "repo_id",
    units: str = "SELECT DISTINCT unit FROM s",
    prefix: str = "",
) -> str:
    """Build a subquery that computes every metric for each group and period.

    ``units`` is a query listing the groups, and ``prefix`` is prepended to the source table names.
    """

    def in_period(time_col: str) -> str:
        return f"unit = g.unit AND {time_col} >= g.first_day AND {time_col} < g.stop"

    def count_matching(table: str, condition: str) -> str:
        count_expr = f"sum((({condition}) IS TRUE)::INT)::BIGINT"
        return f"(SELECT {count_expr} FROM {table} WHERE unit = g.unit)"

    is_closed = "closed_at < g.stop"
    is_open = f"created_at < g.stop AND ({is_closed}) IS NOT TRUE"
    return f"""(
    WITH c AS (SELECT {unit} AS unit, * FROM {prefix}commits WHERE author_date >= '{since}'),
    i AS (SELECT {unit} AS unit, * FROM {prefix}issues WHERE type = 'issue'),
    p AS (SELECT {unit} AS unit, * FROM {prefix}pull_requests),
    s AS (SELECT {unit} AS unit, * FROM {prefix}stars
          WHERE user_id IN (SELECT id FROM {prefix}users WHERE type = 'User')),
    a AS (SELECT {unit} AS unit, * FROM {prefix}assets
          WHERE NOT contains(lower(asset_name), 'sha256sums')),
    debuts AS (SELECT unit, min(author_date) AS debut FROM c GROUP BY unit, raw_author),
    calendar AS (
        SELECT *, lag(first_day) OVER (ORDER BY frame) AS earlier FROM {periods(pattern, end)})
    SELECT unit AS repo_id, frame, strftime(first_day, '{pattern.replace("%m", "%b")}') AS date,
        (SELECT count(DISTINCT sha) FROM c WHERE {in_period("author_date")}) AS commits,
        (SELECT count(DISTINCT raw_author) FROM c WHERE {in_period("author_date")}) AS committers,
        (SELECT count(*) FROM debuts WHERE {in_period("debut")}) AS committers_new,
        (SELECT count(raw_author) FROM (
            SELECT raw_author FROM c WHERE {in_period("author_date")} INTERSECT
            SELECT raw_author FROM c
            WHERE unit = g.unit AND author_date >= g.earlier AND author_date < g.first_day
        )) AS committers_recurrent,
        (SELECT count(DISTINCT id) FROM i WHERE {in_period("created_at")}) AS issues_new,
        (SELECT count(DISTINCT id) FROM i WHERE {in_period("closed_at")}) AS issues_closed,
        {count_matching("i", is_open)} AS issues_open_total,
        {count_matching("i", is_closed)} AS issues_closed_total,
        (SELECT count(DISTINCT id) FROM p WHERE {in_period("created_at")} AND NOT draft) AS pr_new,
        (SELECT count(DISTINCT id) FROM p WHERE {in_period("closed_at")}) AS pr_closed,
        nullif((SELECT count(DISTINCT id) FROM p
                WHERE {in_period("created_at")} AND merged_at IS NOT NULL), 0) AS pr_merged,
        {count_matching("p", is_open)} AS pr_open_total,
        {count_matching("p", is_closed)} AS pr_closed_total,
        (SELECT avg({seconds("created_at", "merged_at")}) / 3600 FROM p
         WHERE {in_period("created_at")}) AS {MEAN_HOURS},
        nullif((SELECT count(DISTINCT user_id) FROM s
                WHERE {in_period("starred_at")}), 0) AS stars_new,
        CASE WHEN EXISTS (FROM s WHERE {in_period("starred_at")}) THEN (
            SELECT count(DISTINCT (user_id, label)) FROM s
            JOIN calendar k ON k.label = strftime(starred_at, '{pattern}')
            WHERE unit = g.unit AND starred_at < g.stop) END AS stars_total,
        (SELECT sum(peak) FROM (
            SELECT max(download_count) AS peak FROM a
            WHERE {in_period("fetched_at")} GROUP BY asset_name
        ))::BIGINT AS downloads_total
    FROM (SELECT * FROM ({units}) AS units(unit), calendar) AS g)"""


def fill_defaults(grid: str) -> str:
    """Build a subquery that replaces null metric values in ``grid`` with 0."""
    metric_exprs = ", ".join(f"coalesce({name}, 0) AS {name}" for name in METRICS)
    return f"(SELECT repo_id, frame, date, {metric_exprs} FROM {grid})"


def reported_periods(grid: str) -> str:
    """Build a subquery of the periods with new stars, zero-filled and numbered by ``ordinal``."""
    return f"""(
    SELECT * EXCLUDE (frame), (rank() OVER (PARTITION BY repo_id ORDER BY frame))::INT AS ordinal
    FROM {fill_defaults(grid)} WHERE stars_new > 0)"""


def summarize_weeks(weeks: str) -> str:
    """Build a subquery that summarizes the weekly output of :func:`reported_periods`."""
    return f"""(
    SELECT repo_id, date AS last_week, stars_total AS stars, downloads_total AS downloads,
           pr_open_total AS pr_open, issues_open_total AS issues_open,
           (sum(committers_new) OVER (PARTITION BY repo_id))::BIGINT AS committers,
           committers_recurrent
    FROM {weeks} QUALIFY ordinal = max(ordinal) OVER (PARTITION BY repo_id))"""


def _active_periods_query(source_table: str, *metrics: str) -> str:
    grid = metric_grid(units=f"SELECT DISTINCT repo_id FROM {source_table}")
    return (
        f"SELECT repo_id, date, {', '.join(metrics)} FROM {grid} WHERE {metrics[0]} > 0"
    )


REPORTED_WEEKS = reported_periods(metric_grid())
REPORTED_MONTHS = reported_periods(metric_grid(MONTH))
ALL_WEEKS = metric_grid(units=_KNOWN_REPOSITORIES)
ALL_MONTHS = metric_grid(MONTH, units=_KNOWN_REPOSITORIES)

WEEKLY_METRICS = f"SELECT * EXCLUDE (ordinal) FROM {REPORTED_WEEKS}"
MONTHLY_METRICS = f"SELECT * EXCLUDE (ordinal) FROM {REPORTED_MONTHS}"
WEEKLY_METRICS_WITH_HISTORY = f"""
    SELECT * EXCLUDE (frame)
    FROM {metric_grid(end="2025-03-30", since="2015-01-01", units=_KNOWN_REPOSITORIES)}"""
POOLED_WEEKLY_METRICS = f"""
    SELECT * EXCLUDE (repo_id, frame) FROM {metric_grid(unit="0")} WHERE stars_new > 0"""
METRICS_BY_REPOSITORY = f"SELECT * EXCLUDE (frame) FROM {ALL_MONTHS}"
REPORT_SUMMARY = f"SELECT * FROM {summarize_weeks(REPORTED_WEEKS)}"
SUMMARY = f"SELECT * EXCLUDE (repo_id) FROM {summarize_weeks(reported_periods(metric_grid(unit='0')))}"

_ACTIVE_REPOSITORIES = (
    "SELECT unit FROM c UNION SELECT unit FROM i UNION SELECT unit FROM p"
)
STARLESS_WEEK_ACTIVITY = f"""
    SELECT repo_id, date AS week, commits, committers_new, issues_new, pr_new
    FROM {metric_grid(units=_ACTIVE_REPOSITORIES)}
    WHERE stars_new IS NULL AND commits + committers_new + issues_new + pr_new > 0"""

COMMITS_PER_PERIOD = _active_periods_query("commits", "commits")
COMMITTERS_PER_PERIOD = _active_periods_query("commits", "committers")
COMMITTERS_NEW = _active_periods_query("commits", "committers_new")
COMMITTERS_RECURRENT = _active_periods_query("commits", "committers_recurrent")
ISSUES_NEW = _active_periods_query("issues", "issues_new")
ISSUES_CLOSED = _active_periods_query("issues", "issues_closed")
PR_NEW = _active_periods_query("pull_requests", "pr_new")
PR_CLOSED = _active_periods_query("pull_requests", "pr_closed")
PR_MERGED = _active_periods_query("pull_requests", "pr_merged")
PR_TIME_TO_MERGE = _active_periods_query("pull_requests", "pr_merged", MEAN_HOURS)
STARS_NEW = _active_periods_query("stars", "stars_new")
STARS_TOTAL = _active_periods_query("stars", "stars_new", "stars_total")
DOWNLOADS_TOTAL = _active_periods_query("assets", "downloads_total")

ISSUES_OPEN_TOTAL = f"SELECT repo_id, date, issues_open_total FROM {ALL_WEEKS}"
ISSUES_CLOSED_TOTAL = f"SELECT repo_id, date, issues_closed_total FROM {ALL_WEEKS}"
PR_OPEN_TOTAL = f"SELECT repo_id, date, pr_open_total FROM {ALL_WEEKS}"
PR_CLOSED_TOTAL = f"SELECT repo_id, date, pr_closed_total FROM {ALL_WEEKS}"
