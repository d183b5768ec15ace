"""DuckDB reference queries for the committer analyses."""

from repotide.plans.sql import MONTH, WEEK, authored_commits, periods

WEEKLY_COMMITS = f"""(
    SELECT DISTINCT repo_id, sha, raw_author, user_id, label AS week, frame
    FROM commits JOIN {periods()} ON label = strftime(author_date, '{WEEK}')
    WHERE author_date >= '2023-08-16')"""

COMMITTER_WEEK_STATUS = f"""
    WITH active AS (
        SELECT repo_id, raw_author, week, frame, count(*) AS commits
        FROM {WEEKLY_COMMITS} WHERE raw_author IS NOT NULL GROUP BY ALL)
    SELECT *, min(week) OVER (PARTITION BY repo_id, raw_author) AS first_week,
           CASE WHEN week = first_week THEN 'new'
                WHEN (repo_id, raw_author, frame - 1) IN (
                    SELECT repo_id, raw_author, frame FROM active) THEN 'recurrent'
                ELSE 'returning' END AS status
    FROM active"""

COMMITTERS_BY_ACCOUNT = f"""
    WITH typed AS (
        SELECT *, coalesce(type, '') AS kind,
               list(frame) OVER (PARTITION BY repo_id, user_id) AS frames
        FROM {WEEKLY_COMMITS} LEFT JOIN users ON id = user_id)
    SELECT repo_id, week, count(*) FILTER (kind = 'User') AS human_commits,
           count(*) FILTER (kind = 'Bot') AS bot_commits,
           count(*) FILTER (kind NOT IN ('User', 'Bot')) AS other_commits,
           count(DISTINCT user_id) FILTER (kind = 'User') AS accounts,
           count(DISTINCT user_id) FILTER (kind = 'User' AND frame = list_min(frames))
               AS accounts_new,
           count(DISTINCT user_id) FILTER (kind = 'User' AND list_contains(frames, frame - 1))
               AS accounts_recurrent
    FROM typed GROUP BY ALL"""

COMMITTER_STREAKS = f"""
    WITH runs AS (
        SELECT repo_id, raw_author, count(*) AS weeks, min(week) AS first_week,
               max(week) AS last_week
        FROM (SELECT *, frame - rank() OVER (PARTITION BY repo_id, raw_author ORDER BY frame) AS run
              FROM ({COMMITTER_WEEK_STATUS}))
        GROUP BY repo_id, raw_author, run)
    SELECT repo_id, raw_author, sum(weeks)::BIGINT AS active_weeks, count(*) AS streaks,
           max(weeks) AS longest,
           first(first_week ORDER BY weeks DESC, first_week) AS longest_start,
           coalesce(max(weeks) FILTER (last_week = '2025-W13'), 0) AS current_streak
    FROM runs GROUP BY ALL"""

ROLLING_ACTIVE_COMMITTERS = f"""
    SELECT repo_id, c.day + ago::INT AS day,
           count(DISTINCT raw_author) FILTER (ago < 1) AS active_1,
           count(DISTINCT raw_author) FILTER (ago < 7) AS active_7,
           count(DISTINCT raw_author) AS active_28
    FROM {authored_commits("2023-01-01")} AS c, range(28) AS offsets(ago)
    WHERE c.day + ago::INT BETWEEN '2023-08-16' AND '2025-03-31' GROUP BY ALL"""

COMMITTER_GROWTH_ACCOUNTING = f"""
    SELECT repo_id, label AS month, count(*) FILTER (now) AS active,
           count(*) FILTER (now AND NOT ever) AS joined,
           count(*) FILTER (now AND prior) AS retained,
           count(*) FILTER (now AND ever AND NOT prior) AS returned,
           count(*) FILTER (prior AND NOT now) AS lapsed
    FROM (
        SELECT repo_id, label, list_contains(months, first_day) AS now,
               list_contains(months, (first_day - INTERVAL 1 MONTH)::DATE) AS prior,
               list_min(months) < first_day AS ever
        FROM (SELECT repo_id, raw_author, list(month) AS months FROM {authored_commits("2015-01-01")}
              GROUP BY ALL), {periods(MONTH)})
    GROUP BY ALL"""

COMMITTER_COHORT_RETENTION = f"""
    SELECT repo_id, strftime(joined, '{MONTH}') AS cohort,
           datediff('month', joined, first_day)::INT AS months_since, count(*) AS cohort_size,
           count(*) FILTER (list_contains(months, first_day)) AS active,
           active / cohort_size AS retention
    FROM (SELECT repo_id, raw_author, list(month) AS months, min(month) AS joined
          FROM {authored_commits("2023-08-16")} GROUP BY ALL)
    JOIN {periods(MONTH)} ON first_day >= joined
    GROUP BY repo_id, joined, first_day"""

TOP_COMMITTERS = f"""
    SELECT repo_id, strftime(month, '{MONTH}') AS month,
           (rank() OVER (unit ORDER BY commits DESC, raw_author))::INT AS place,
           raw_author, name, commits, commits / sum(commits) OVER unit AS share
    FROM (SELECT repo_id, month, raw_author, count(*) AS commits FROM {authored_commits("2023-08-16")}
          GROUP BY ALL)
    LEFT JOIN raw_authors ON id = raw_author
    WINDOW unit AS (PARTITION BY repo_id, month) QUALIFY place <= 5"""

COMMIT_CONCENTRATION = f"""
    WITH counts AS (
        SELECT repo_id, year(day)::INT AS year, raw_author, count(*) AS made
        FROM {authored_commits("2015-01-01")} GROUP BY ALL),
    ranked AS (
        SELECT *, sum(made) OVER (unit ORDER BY made DESC, raw_author) - made AS made_before,
               sum(made) OVER unit AS total
        FROM counts WINDOW unit AS (PARTITION BY repo_id, year)),
    gaps AS (
        SELECT repo_id, year, sum(abs(a.made - b.made)) AS gap
        FROM counts a JOIN counts b USING (repo_id, year) GROUP BY ALL)
    SELECT repo_id, year, total::BIGINT AS commits, count(*) AS committers,
           count(*) FILTER (2 * made_before < total) AS bus_factor, max(made) / total AS top_share,
           gap / (2 * count(*) * total) AS gini
    FROM ranked JOIN gaps USING (repo_id, year) GROUP BY repo_id, year, total, gap"""

EXACT_COMMITTER_ROLLUP = f"""
    SELECT repo_id, grain, period, count(DISTINCT day) AS active_days,
           count(DISTINCT raw_author) AS committers
    FROM {authored_commits("2023-08-16")} AS c, LATERAL (VALUES
        ('month', strftime(day, '{MONTH}')), ('quarter', year(day) || '-Q' || quarter(day)),
        ('year', year(day)::VARCHAR), ('all', 'all')) AS periods(grain, period)
    GROUP BY GROUPING SETS ((repo_id, grain, period), (grain, period))"""
