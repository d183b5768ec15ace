"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from repotide.jobs.sql import (
    EXTRACT_DOWNLOADS,
    LOAD_ISSUES,
    LOAD_PULL_REQUESTS,
    post_load_metrics_sql,
)
from repotide.plans.metrics.sql import STARS_TOTAL, metric_grid
from repotide.plans.sql import WEEK, authored_commits, seconds
from repotide.sources.sql import CLASSIFIED_RESPONSES

# No week depends on a later one, so this query is valid for any crawls up to the end of 2026.
STREAM_LIVE_METRICS = f"""
    SELECT * EXCLUDE (ordinal) FROM {post_load_metrics_sql(WEEK, "2026-12-31")}
    WHERE date <= (
        SELECT strftime(greatest(max(fetched_at)::DATE, DATE '2025-03-31'), '{WEEK}')
        FROM (SELECT fetched_at FROM activity_exports
              UNION SELECT fetched_at FROM api_responses))"""

STREAM_DOWNLOAD_SNAPSHOTS = f"""
    SELECT repo_id, week, sum(readings)::BIGINT AS readings,
           sum(if(contains(lower(asset_name), 'sha256sums'), 0, peak))::BIGINT AS downloads_total
    FROM (
        SELECT repo_id, strftime(fetched_at, '{WEEK}') AS week, asset_name, count(*) AS readings,
               max(download_count) AS peak
        FROM ({EXTRACT_DOWNLOADS}) GROUP BY ALL)
    GROUP BY ALL"""

STREAM_FETCH_FAILURES = f"""
    SELECT date_trunc('hour', fetched_at) - to_hours(ago) AS window_start, count(*) AS responses,
           count(*) FILTER (outcome <> 'ok') AS failures,
           count(DISTINCT repo_id) FILTER (outcome <> 'ok') AS failed_repos,
           failures / responses AS failure_rate
    FROM {CLASSIFIED_RESPONSES}, range(6) AS offsets(ago) GROUP BY window_start"""

STREAM_COMMITTER_METRICS = f"""
    SELECT repo_id, date AS week, commits, committers, committers_new, committers_recurrent
    FROM {metric_grid(units="SELECT DISTINCT repo_id FROM commits")} WHERE commits > 0"""

STREAM_COMMIT_SESSIONS = f"""
    SELECT repo_id, raw_author, min(author_date) AS session_start, max(author_date) AS session_end,
           count(*) AS commits
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (
            PARTITION BY repo_id, raw_author ORDER BY author_date) AS session
        FROM (
            SELECT *, author_date - INTERVAL 2 HOUR > lag(author_date) OVER (
                PARTITION BY repo_id, raw_author ORDER BY author_date) AS breaks
            FROM {authored_commits("2023-08-16")}))
    GROUP BY repo_id, raw_author, session"""

_MERGE_LAG_SECONDS = seconds("committer_date", "merged_at")

STREAM_MERGE_COMMIT_MATCH = f"""
    SELECT DISTINCT id, p.repo_id, merged_at, sha IS NOT NULL AS matched, raw_author,
           {_MERGE_LAG_SECONDS}::BIGINT AS lag_seconds
    FROM pull_requests p
    LEFT JOIN commits c ON c.repo_id = p.repo_id AND sha = merge_commit_sha AND abs({_MERGE_LAG_SECONDS}) <= 3600
    WHERE merged_at IS NOT NULL"""

STREAM_ISSUE_BACKLOG = f"""
    SELECT repo_id, count(*) - count(closed_at) AS issues_open, count(closed_at) AS issues_closed,
           min(created_at) FILTER (closed_at IS NULL) AS oldest_open
    FROM ({LOAD_ISSUES}) WHERE type = 'issue' GROUP BY ALL"""

STREAM_MERGE_TIMES = f"""
    SELECT repo_id, strftime(created_at, '{WEEK}') AS week, count(*) AS pr_merged,
           avg({seconds("created_at", "merged_at")}) / 3600 AS mean_hours
    FROM ({LOAD_PULL_REQUESTS})
    WHERE created_at IS NOT NULL AND merged_at IS NOT NULL GROUP BY ALL"""

STREAM_STAR_TOTALS = (
    f"SELECT repo_id, date AS week, stars_new, stars_total FROM ({STARS_TOTAL})"
)
