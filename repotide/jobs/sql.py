"""DuckDB SQL reference queries for the batch job outputs."""

from repotide.plans.metrics.sql import (
    REPORTED_MONTHS,
    REPORTED_WEEKS,
    summarize_weeks,
    metric_grid,
    reported_periods,
)
from repotide.plans.metrics.table import METRICS
from repotide.plans.sql import MONTH, WEEK
from repotide.sources.schemas import KINDS
from repotide.sources.sql import (
    LANDED_READINGS,
    PARSED_LINES,
    build_crawled_records_sql,
    field,
)


def merged(kind: str, key: str, version: str = "0::INT", landed: str = "true") -> str:
    """Build SQL for a table after upserting its crawled records, with each row's ``origin``."""
    return f"""(
    SELECT * EXCLUDE (fetched_at, line_id),
           CASE WHEN line_id IS NULL THEN 'kept'
                WHEN bool_or(line_id IS NULL) OVER (PARTITION BY {key}) THEN 'replaced'
                ELSE 'inserted' END AS origin
    FROM (FROM {build_crawled_records_sql(kind, landed)} UNION ALL BY NAME FROM {kind})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key}
        ORDER BY {version} DESC NULLS LAST, fetched_at DESC NULLS LAST, line_id DESC))"""


def chart_points_sql(source_sql: str) -> str:
    """Build SQL that unpivots each source row into the nine chart values.

    The source must have ``repo_id``, ``grain``, ``date``, ``ordinal`` and the metric columns.
    """
    return f"""
    SELECT repo_id, grain, chart, series, date, ordinal, value::DOUBLE AS value
    FROM {source_sql} AS periods, LATERAL (VALUES
        ('issues', 'new', issues_new), ('issues', 'closed', issues_closed),
        ('pr', 'new', pr_new), ('pr', 'merged', pr_merged),
        ('pr_time_to_merge', 'hours', pr_time_to_merge_mean_hours),
        ('committers', 'total', committers), ('committers', 'recurrent', committers_recurrent),
        ('committers', 'new', committers_new), ('commits', 'total', commits)
    ) AS points(chart, series, value)"""


def post_load_metrics_sql(period_format: str, end: str, landed: str = "true") -> str:
    return f"""(
    WITH loaded_commits AS {merged("commits", "repo_id, sha", landed=landed)},
    loaded_issues AS {merged("issues", "id", "updated_at", landed)},
    loaded_pull_requests AS {merged("pull_requests", "id", "updated_at", landed)},
    loaded_stars AS {merged("stars", "repo_id, user_id", "starred_at", landed)},
    loaded_users AS {merged("users", "id", landed=landed)},
    loaded_assets AS (FROM assets UNION ALL BY NAME FROM {LANDED_READINGS} WHERE {landed})
    FROM {reported_periods(metric_grid(period_format, end, prefix="loaded_"))})"""


def _report_summary_sql(weekly_sql: str, monthly_sql: str, updated_at: str) -> str:
    return f"""
    WITH w AS MATERIALIZED {weekly_sql}, m AS MATERIALIZED {monthly_sql}
    SELECT * EXCLUDE (last_week), (SELECT count(*) FROM w WHERE repo_id = h.repo_id) AS weeks,
           (SELECT count(*) FROM m WHERE repo_id = h.repo_id) AS months,
           last_week, '{updated_at}' AS updated_at
    FROM {summarize_weeks("w")} AS h"""


def _report_points_sql(weekly_sql: str, monthly_sql: str, updated_at: str) -> str:
    return f"""
    WITH w AS MATERIALIZED {weekly_sql}, m AS MATERIALIZED {monthly_sql}
    SELECT repo_id, grain, ordinal, date, {", ".join(f"points.{name}" for name in METRICS)},
           h.stars AS summary_stars, h.downloads AS summary_downloads,
           h.pr_open AS summary_pr_open, h.issues_open AS summary_issues_open,
           h.committers AS summary_committers,
           h.committers_recurrent AS summary_committers_recurrent, '{updated_at}' AS updated_at
    FROM (SELECT 'weekly' AS grain, * FROM w UNION ALL SELECT 'monthly', * FROM m) AS points
    JOIN {summarize_weeks("w")} AS h USING (repo_id)"""


ACTIVITY_INGEST = f"""
    SELECT repo_id, kind,
           CASE WHEN kind NOT IN ('commits', 'issues', 'pull_requests', 'stars', 'users',
                                  'raw_authors', 'contributors') THEN 'unknown_kind'
                WHEN record IS NULL THEN 'malformed'
                WHEN key IS NULL THEN 'no_key' ELSE 'accepted' END AS outcome,
           count(*) AS line_count, count(DISTINCT key) AS key_count
    FROM (
        SELECT *, CASE
            WHEN kind = 'commits' THEN {field("commits", "sha")}
            WHEN kind = 'raw_authors' THEN {field("raw_authors", "id")}
            WHEN kind IN ('stars', 'contributors') THEN ({field("stars", "user_id")})::VARCHAR
            WHEN kind IN ('issues', 'pull_requests', 'users') THEN ({field("users", "id")})::VARCHAR
        END AS key
        FROM {PARSED_LINES})
    GROUP BY ALL"""

_INGESTED_COLUMNS = dict.fromkeys(KINDS, "*") | {
    "raw_authors": "id AS raw_author, * EXCLUDE (id)"
}
_INGESTED = " UNION ALL BY NAME ".join(
    f"SELECT {columns} FROM {build_crawled_records_sql(kind)}"
    for kind, columns in _INGESTED_COLUMNS.items()
)
INGEST_ACTIVITY_JSON = f"""
    SELECT kind, lines.repo_id, records.* EXCLUDE (repo_id)
    FROM ({_INGESTED}) AS records JOIN activity_exports AS lines USING (line_id)"""

LOAD_COMMITS = f"SELECT * FROM {merged('commits', 'repo_id, sha')}"
LOAD_ISSUES = f"SELECT * FROM {merged('issues', 'id', 'updated_at')}"
LOAD_PULL_REQUESTS = f"SELECT * FROM {merged('pull_requests', 'id', 'updated_at')}"

LOAD_STARGAZERS = f"""
    SELECT repo_id, user_id, starred_at, login, type, inserted
    FROM (
        SELECT repo_id, user_id, max(starred_at) AS starred_at,
               bool_and(line_id IS NOT NULL) AS inserted
        FROM (FROM stars UNION ALL BY NAME FROM {build_crawled_records_sql("stars")}) GROUP BY ALL)
    LEFT JOIN {merged("users", "id")} ON id = user_id"""

LOAD_CONTRIBUTORS = f"""
    SELECT DISTINCT ON (repo_id, user_id) repo_id, user_id, contributions, fetched_at
    FROM {build_crawled_records_sql("contributors")} ORDER BY fetched_at DESC, line_id DESC"""

EXTRACT_DOWNLOADS = f"""
    SELECT repo_id, release_name, asset_name, download_count, fetched_at, false AS appended
    FROM assets
    UNION ALL SELECT * EXCLUDE (response_id), true FROM {LANDED_READINGS}"""

APPEND_SNAPSHOT = f"""
    SELECT repo_id, release_name, asset_name, download_count, fetched_at FROM assets UNION ALL
    SELECT * EXCLUDE (response_id) REPLACE (TIMESTAMPTZ '2025-04-28 23:59:59+00' AS fetched_at)
    FROM {LANDED_READINGS}"""

SNAPSHOT_LOG_COMPACTION = """
    SELECT id, repo_id, release_name, asset_name, download_count, fetched_at FROM assets
    QUALIFY fetched_at >= '2025-01-01' OR 1 = row_number() OVER (
        PARTITION BY repo_id, release_name, asset_name,
                     date_trunc('month', fetched_at), date_trunc('week', fetched_at)
        ORDER BY download_count DESC, fetched_at DESC, id DESC)"""

METRICS_REPORT = _report_points_sql(
    REPORTED_WEEKS, REPORTED_MONTHS, "2025-03-31T23:59:59Z"
)

WRITE_REPORT_JSON = _report_summary_sql(
    REPORTED_WEEKS, REPORTED_MONTHS, "2025-03-31T23:59:59Z"
)

DASHBOARD_CHART_FEED = chart_points_sql(f"({METRICS_REPORT})")

_YEAR_END_METRICS = [
    reported_periods(metric_grid(period_format, "2024-12-31"))
    for period_format in (WEEK, MONTH)
]
PUBLISH_CURRENT_REPORT = f"""
    SELECT 1 AS run, * FROM ({_report_summary_sql(*_YEAR_END_METRICS, "2024-12-31T23:59:59Z")})
    UNION ALL SELECT 2, * FROM ({WRITE_REPORT_JSON})"""

_REFRESHED_METRICS = [
    post_load_metrics_sql(period_format, "2025-04-28")
    for period_format in (WEEK, MONTH)
]
FULL_REFRESH = _report_summary_sql(*_REFRESHED_METRICS, "2025-04-28T23:59:59Z")

REPOSITORY_REFRESH = f"""
    SELECT * FROM ({_report_points_sql(*_REFRESHED_METRICS, "2025-04-28T23:59:59Z")})
    WHERE repo_id IN (SELECT id FROM repos WHERE full_name = 'quorvane/tessolith')"""

CRAWL_BACKFILL_LIST = f"""
    WITH c AS MATERIALIZED ({LOAD_COMMITS}), i AS MATERIALIZED ({LOAD_ISSUES}),
    p AS MATERIALIZED ({LOAD_PULL_REQUESTS}),
    dangling(kind, repo_id, record_key, origin, is_star) AS (
        SELECT 'users', NULL::BIGINT, user_id::VARCHAR, repo_id, is_star
        FROM (SELECT repo_id, user_id, true AS is_star FROM ({LOAD_STARGAZERS})
              UNION ALL SELECT repo_id, user_id, false FROM c
              UNION ALL SELECT repo_id, user_id, false FROM i
              UNION ALL SELECT repo_id, user_id, false FROM p)
        ANTI JOIN {merged("users", "id")} ON id = user_id
        UNION ALL SELECT 'raw_authors', NULL, raw_author, repo_id, false
        FROM c ANTI JOIN {merged("raw_authors", "id")} ON id = raw_author
        UNION ALL SELECT 'commits', repo_id, merge_commit_sha, repo_id, false
        FROM p ANTI JOIN c ON c.repo_id = p.repo_id AND sha = merge_commit_sha
        UNION ALL SELECT 'pull_requests', repo_id, number::VARCHAR, repo_id, false
        FROM i ANTI JOIN p USING (repo_id, number) WHERE type = 'pull')
    SELECT kind, repo_id, record_key, count(*) AS referrers, count(DISTINCT origin) AS repositories,
           count(*) FILTER (is_star) AS stars
    FROM dangling WHERE record_key IS NOT NULL GROUP BY ALL"""

_UNPIVOTED_METRIC_COLUMNS = f"""
    repo_id, date, unnest({list(METRICS)}) AS metric,
    unnest([{", ".join(f"{name}::DOUBLE" for name in METRICS)}])"""

INCREMENTAL_METRICS_REFRESH = f"""
    SELECT repo_id, date, metric, old_value, new_value
    FROM (SELECT {_UNPIVOTED_METRIC_COLUMNS} AS old_value
          FROM {post_load_metrics_sql(WEEK, "2025-04-21", "fetched_at < '2025-04-22'")})
    FULL JOIN (SELECT {_UNPIVOTED_METRIC_COLUMNS} AS new_value FROM {post_load_metrics_sql(WEEK, "2025-04-28")})
    USING (repo_id, date, metric)
    WHERE old_value IS NULL OR new_value IS NULL OR abs(new_value - old_value) > 0.000001"""
