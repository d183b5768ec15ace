"""The issue and pull request analyses in DuckDB SQL."""

from repotide.plans.sql import MONTH, WEEK, WORK_ITEMS, ascii_lower, periods, seconds
from repotide.sources.sql import build_crawled_records_sql

_MERGE_SECONDS = seconds("created_at", "merged_at")

DAILY_BACKLOG = f"""
    WITH items AS (
        SELECT repo_id, kind, id, created_at::DATE AS created_on, closed_at::DATE AS closed_on
        FROM {WORK_ITEMS}),
    days AS (SELECT DISTINCT repo_id, kind, unnest([created_on, closed_on]) AS day FROM items)
    SELECT repo_id, kind, day, count(DISTINCT id) FILTER (created_on = day) AS opened,
           count(DISTINCT id) FILTER (closed_on = day) AS closed,
           count(*) FILTER (created_on <= day AND (closed_on <= day) IS NOT TRUE) AS open_total,
           count(*) FILTER (closed_on <= day) AS closed_total
    FROM days JOIN items USING (repo_id, kind) WHERE day IS NOT NULL GROUP BY ALL"""

BACKLOG_AGING = f"""
    SELECT repo_id, kind, as_of, count(*) AS open_items, count(*) FILTER (age <= 6) AS age_0_6,
           count(*) FILTER (age BETWEEN 7 AND 29) AS age_7_29,
           count(*) FILTER (age BETWEEN 30 AND 364) AS age_30_364,
           count(*) FILTER (age >= 365) AS age_365_up,
           first(id ORDER BY created_at, id) AS oldest_id, max(age) AS oldest_days
    FROM (
        SELECT DISTINCT repo_id, kind, id, created_at, stop AS as_of,
               (epoch_us(stop) - epoch_us(created_at)) // 86400000000 AS age
        FROM {WORK_ITEMS}, {periods(MONTH)}
        WHERE created_at < stop AND (closed_at IS NULL OR closed_at >= stop))
    GROUP BY ALL"""

BACKLOG_RECONCILIATION = """
    SELECT repo_id, count(*) AS stock, count(*) FILTER (reason = 1) AS repeats,
           count(*) FILTER (reason = 2) AS undated, count(*) FILTER (reason = 3) AS out_of_range,
           count(*) FILTER (reason = 4) AS drafts, count(*) FILTER (reason = 5) AS unflagged,
           count(*) FILTER (reason = 6) AS flow
    FROM (
        SELECT repo_id, CASE
            WHEN row_number() OVER (PARTITION BY id) > 1 THEN 1
            WHEN created_at IS NULL THEN 2
            WHEN created_at < '2023-08-01' OR created_at >= '2025-04-01' THEN 3
            WHEN draft THEN 4 WHEN draft IS NULL THEN 5 ELSE 6 END AS reason
        FROM pull_requests WHERE created_at < '2025-04-01' OR closed_at < '2025-04-01')
    GROUP BY ALL"""

PULL_REQUEST_THROUGHPUT = f"""
    SELECT repo_id, strftime(coalesce(merged_at, closed_at), '{WEEK}') AS week,
           count(merged_at) AS merged, count(*) - count(merged_at) AS rejected,
           count(merged_at) / count(*) AS merge_rate, avg({_MERGE_SECONDS}) / 3600 AS mean_hours,
           coalesce(sum(changed_lines) FILTER (merged_at IS NOT NULL), 0)::BIGINT AS merged_lines
    FROM (SELECT DISTINCT * FROM pull_requests) WHERE week IS NOT NULL GROUP BY ALL"""

MERGE_TIME_PERCENTILES = f"""
    SELECT repo_id, strftime(created_at, '{MONTH}') AS month, count(*) AS merged,
           quantile_cont(hours, 0.5::DOUBLE) AS p50_hours,
           quantile_cont(hours, 0.9::DOUBLE) AS p90_hours,
           quantile_cont(hours, 0.99::DOUBLE) AS p99_hours, max(hours) AS max_hours
    FROM (SELECT DISTINCT *, {_MERGE_SECONDS} / 3600 AS hours FROM pull_requests)
    WHERE hours IS NOT NULL GROUP BY ALL"""

MERGE_METRIC_RESTATEMENT = f"""
    WITH merges AS (
        SELECT repo_id, id, strftime(created_at, '{MONTH}') AS month, {_MERGE_SECONDS} AS took,
               strftime(greatest(created_at, merged_at), '{MONTH}') AS known
        FROM pull_requests WHERE took IS NOT NULL),
    versions AS (
        SELECT repo_id, month, known_month, count(DISTINCT id) AS pr_merged,
               avg(took) / 3600 AS mean_hours
        FROM (SELECT DISTINCT repo_id, month, known AS known_month FROM merges)
        JOIN merges USING (repo_id, month) WHERE known <= known_month GROUP BY ALL)
    SELECT *, lag(pr_merged) OVER history AS previous_merged,
           lag(mean_hours) OVER history AS previous_mean_hours
    FROM versions WINDOW history AS (PARTITION BY repo_id, month ORDER BY known_month)"""

NEWCOMER_PULL_REQUEST_OUTCOMES = f"""
    WITH known AS (FROM pull_requests WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
    firsts AS (SELECT DISTINCT ON (repo_id, user_id) * FROM known ORDER BY created_at, id)
    SELECT repo_id, strftime(created_at, '{MONTH}') AS month, count(*) AS newcomers,
           count(merged_at) AS merged, count(closed_at) FILTER (merged_at IS NULL) AS rejected,
           count(*) FILTER (merged_at IS NULL AND closed_at IS NULL) AS still_open,
           count(*) FILTER (back) AS came_back,
           count(merged_at) FILTER (back) AS came_back_after_merge
    FROM (
        SELECT *, EXISTS (
            FROM known k WHERE k.repo_id = f.repo_id AND k.user_id = f.user_id AND k.id <> f.id
                AND k.created_at < f.created_at + INTERVAL 90 DAY) AS back
        FROM firsts f)
    GROUP BY ALL"""

ISSUE_SURVIVAL = """
    WITH observed AS (
        SELECT DISTINCT repo_id, id, coalesce(closed_at < '2025-04-01', false) AS ended,
               (epoch_us(if(ended, closed_at, '2025-04-01')) - epoch_us(created_at)) // 86400000000
                   AS days
        FROM issues
        WHERE type = 'issue' AND created_at < '2025-04-01'
            AND (closed_at IS NULL OR closed_at >= created_at)),
    steps AS (
        SELECT repo_id, step,
               1 - count(*) FILTER (ended AND days = step) / count(*) FILTER (days >= step)
                   AS factor
        FROM (SELECT DISTINCT repo_id, days AS step FROM observed WHERE ended)
        JOIN observed USING (repo_id) GROUP BY ALL),
    counts AS (
        SELECT repo_id, horizon_days, count(*) AS issues,
               count(*) FILTER (ended AND days < horizon_days) AS closed,
               count(*) FILTER (days >= horizon_days) AS at_risk
        FROM observed, unnest([1, 7, 30, 90, 365]) AS horizons(horizon_days) GROUP BY ALL)
    SELECT *, coalesce((SELECT product(factor) FROM steps
                        WHERE repo_id = counts.repo_id AND step < horizon_days), 1) AS survival
    FROM counts"""

ISSUE_STATE_HISTORY = f"""
    WITH seen AS (
        SELECT DISTINCT ON (id, updated_at)
               id, repo_id, updated_at, if(closed_at IS NULL, 'open', 'closed') AS state
        FROM (FROM issues UNION ALL BY NAME FROM {build_crawled_records_sql("issues")})
        WHERE type = 'issue' AND updated_at IS NOT NULL
        ORDER BY fetched_at DESC NULLS LAST, line_id DESC),
    changes AS (
        FROM seen
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at))
    SELECT id, (row_number() OVER life)::INT AS spell, repo_id, state, updated_at AS valid_from,
           lead(updated_at) OVER life AS valid_to, state = 'open' AND spell > 1 AS reopened
    FROM changes WINDOW life AS (PARTITION BY id ORDER BY updated_at)"""

ISSUE_FIX_COMMITS = rf"""
    WITH mentions AS (
        SELECT repo_id, sha, committer_date, unnest(regexp_extract_all(
            {ascii_lower("message")},
            '\b(close|closes|closed|fix|fixes|fixed|resolve|resolves|resolved) +#([0-9]+)', 2
        )) AS digits
        FROM commits)
    SELECT id AS issue_id, i.repo_id, number, count(DISTINCT sha) AS commits,
           first(sha ORDER BY committer_date NULLS LAST, sha) AS first_sha,
           min({seconds("created_at", "committer_date")}) / 3600 AS hours_to_fix
    FROM issues i JOIN mentions m ON m.repo_id = i.repo_id AND digits = number::VARCHAR
    WHERE type = 'issue' GROUP BY ALL"""

SORTED_LATENCIES = f"""
    SELECT kind, coalesce(month, 'all') AS month, list(took / 3600 ORDER BY took) AS hours
    FROM (
        SELECT DISTINCT 'pr' AS kind, id, strftime(created_at, '{MONTH}') AS month,
               {_MERGE_SECONDS} AS took
        FROM pull_requests
        UNION
        SELECT 'issue', id, strftime(created_at, '{MONTH}'), {seconds("created_at", "closed_at")}
        FROM issues WHERE type = 'issue')
    WHERE took IS NOT NULL GROUP BY GROUPING SETS ((kind, month), (kind))"""
