"""The star analyses in DuckDB SQL."""

from repotide.plans.sql import HUMANS, MONTH, STARGAZERS, WEEK, periods

STAR_GROWTH = f"""
    SELECT repo_id, label AS week,
           count(*) FILTER (starred_at >= first_day AND starred_at < stop) AS stars_new,
           count(*) FILTER (starred_at < stop) AS stars_total,
           stars_new / nullif(count(*) FILTER (starred_at < first_day), 0) AS growth
    FROM {STARGAZERS}, {periods()} GROUP BY repo_id, label"""

STAR_BURSTS = f"""
    WITH daily AS (
        SELECT repo_id, starred_at::DATE AS day, count(*) AS stars FROM {STARGAZERS} GROUP BY ALL)
    SELECT *, 28 * stars / nullif(previous_28, 0) AS lift
    FROM (
        SELECT *, (SELECT coalesce(sum(stars), 0) FROM daily
                   WHERE repo_id = d.repo_id AND d.day - day BETWEEN 1 AND 28
                  )::BIGINT AS previous_28
        FROM daily d)
    WHERE stars >= 5 AND 28 * stars >= 5 * previous_28"""

TRENDING_REPOSITORIES = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY frame ORDER BY stars_new DESC, repo_id) AS place
        FROM (
            SELECT label, frame, repo_id, count(DISTINCT user_id) AS stars_new
            FROM stars JOIN {periods()} ON label = strftime(starred_at, '{WEEK}')
            WHERE user_id IN {HUMANS} GROUP BY ALL))
    SELECT now.label AS week, now.place::INT AS place, now.repo_id, full_name, now.stars_new,
           coalesce(prior.stars_new, 0) AS previous_stars, prior.place AS previous_place
    FROM ranked now
    LEFT JOIN ranked prior ON prior.repo_id = now.repo_id AND prior.frame = now.frame - 1
    LEFT JOIN repos ON id = now.repo_id
    WHERE now.place <= 10"""

STARGAZER_CONVERSION = f"""
    WITH acts AS (
        SELECT repo_id, user_id, 'issue' AS act, created_at AS acted
        FROM issues WHERE type = 'issue'
        UNION ALL SELECT repo_id, user_id, 'pr', created_at FROM pull_requests
        UNION ALL SELECT repo_id, user_id, 'commit', author_date FROM commits),
    people AS (
        SELECT repo_id, user_id, starred_at, count(*) FILTER (acted < starred_at) > 0 AS veteran,
               list(act) FILTER (acted >= starred_at AND acted < starred_at + INTERVAL 90 DAY)
                   AS did
        FROM {STARGAZERS} LEFT JOIN acts USING (repo_id, user_id) GROUP BY ALL)
    SELECT repo_id, strftime(starred_at, '{MONTH}') AS month, count(*) AS stargazers,
           count(*) FILTER (veteran) AS already_active,
           count(*) FILTER (NOT veteran AND list_contains(did, 'issue')) AS opened_issue,
           count(*) FILTER (NOT veteran AND list_contains(did, 'pr')) AS opened_pr,
           count(*) FILTER (NOT veteran AND list_contains(did, 'commit')) AS committed,
           count(*) FILTER (NOT veteran AND len(did) > 0) AS converted
    FROM people GROUP BY ALL"""
