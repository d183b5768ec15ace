"""DuckDB reference queries for the cross-repository analyses."""

from repotide.plans.sql import HUMANS, MONTH, periods


def _audit_query(
    table: str, time_col: str, is_inverted: str, actor_col: str, actor_table: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, repo_id, count(*) AS row_count,
           count(*) - count(DISTINCT audited) AS repeats,
           count(*) FILTER ({time_col} IS NULL) AS undated,
           count(*) FILTER ({time_col} >= '2025-04-01') AS postdated,
           count(*) FILTER ({is_inverted}) AS inverted, count(*) FILTER ({actor_col} IS NULL) AS no_actor,
           count({actor_col}) FILTER ({actor_col} NOT IN (SELECT id FROM {actor_table})) AS unknown_actor,
           repo_id IN (SELECT id FROM repos) AS known_repo
    FROM {table} AS audited GROUP BY repo_id"""


def _repository_pairs_query(table: str) -> str:
    return f"""(
    WITH people AS (
        SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
        FROM (SELECT DISTINCT repo_id, user_id FROM {table} WHERE user_id IN {HUMANS}))
    SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared, a.size AS people_a,
           b.size AS people_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM people a JOIN people b ON a.user_id = b.user_id AND a.repo_id < b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.size, b.size)"""


_COMMITTED_BEFORE_AUTHORED = "committer_date < author_date"
_ENDED_BEFORE_CREATED = "closed_at < created_at OR merged_at < created_at"

ACTIVITY_QUALITY_AUDIT = " UNION ALL ".join(
    (
        _audit_query(
            "commits",
            "author_date",
            _COMMITTED_BEFORE_AUTHORED,
            "raw_author",
            "raw_authors",
        ),
        _audit_query(
            "issues", "created_at", "closed_at < created_at", "user_id", "users"
        ),
        _audit_query(
            "pull_requests", "created_at", _ENDED_BEFORE_CREATED, "user_id", "users"
        ),
        _audit_query("stars", "starred_at", "false", "user_id", "users"),
    )
)

OWNER_ACTIVITY_ROLLUP = f"""
    WITH acts AS (
        SELECT repo_id, author_date AS acted, sha, raw_author FROM commits
        WHERE author_date >= '2023-08-16'
        UNION ALL BY NAME
        SELECT repo_id, created_at AS acted, id AS issue FROM issues WHERE type = 'issue'
        UNION ALL BY NAME
        SELECT repo_id, created_at AS acted, id AS pr FROM pull_requests WHERE NOT draft
        UNION ALL BY NAME
        SELECT repo_id, starred_at AS acted, user_id FROM stars WHERE user_id IN {HUMANS})
    SELECT ['repository', 'owner', NULL, 'all'][1 + grouping(owner_id, repo_id)] AS scope,
           owner_id, repo_id, month, count(DISTINCT sha) AS commits,
           count(DISTINCT raw_author) AS committers, count(DISTINCT issue) AS issues_new,
           count(DISTINCT pr) AS pr_new, count(DISTINCT user_id) AS stargazers
    FROM (SELECT *, strftime(acted, '{MONTH}') AS month FROM acts JOIN repos ON id = repo_id)
    WHERE month BETWEEN '2023-08' AND '2025-03' GROUP BY month, ROLLUP (owner_id, repo_id)"""

EXACT_AUDIENCE_GROWTH = f"""
    SELECT owner_id, label AS month, count(DISTINCT user_id) AS audience
    FROM (SELECT repo_id, user_id, starred_at AS acted FROM stars
          UNION ALL SELECT repo_id, user_id, created_at FROM issues
          UNION ALL SELECT repo_id, user_id, created_at FROM pull_requests
          UNION ALL SELECT repo_id, user_id, author_date FROM commits)
    JOIN repos ON id = repo_id JOIN {periods(MONTH)} ON acted < stop
    WHERE user_id IN {HUMANS} GROUP BY ALL"""

FORK_UPSTREAM_COMPARISON = """
    WITH forks AS (
        SELECT id AS fork, parent_id, created_at,
               ARRAY(SELECT DISTINCT sha FROM commits WHERE repo_id = id) AS own,
               ARRAY(SELECT DISTINCT sha FROM commits WHERE repo_id = parent_id) AS upstream
        FROM repos WHERE parent_id IS NOT NULL),
    movers AS (
        SELECT fork, bool_or(author_date >= created_at) AS stayed
        FROM (SELECT DISTINCT fork, parent_id, created_at, raw_author AS author
              FROM forks JOIN commits ON repo_id = fork WHERE NOT list_contains(upstream, sha))
        JOIN commits ON repo_id = parent_id AND raw_author = author
        GROUP BY fork, author HAVING bool_or(author_date < created_at))
    SELECT fork AS repo_id, parent_id, len(list_intersect(own, upstream)) AS shared,
           len(own) - shared AS ahead, len(upstream) - shared AS behind,
           (SELECT count(*) FROM movers WHERE fork = forks.fork) AS moved_authors,
           (SELECT count(*) FROM movers WHERE fork = forks.fork AND stayed) AS still_upstream
    FROM forks"""

FORK_NETWORKS = """
    WITH RECURSIVE lineage(repo_id, root_id, depth) AS (
        SELECT id, id, 0 FROM repos
        WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM repos)
        UNION ALL SELECT id, root_id, depth + 1 FROM lineage JOIN repos ON parent_id = repo_id),
    networks AS (
        SELECT root_id, count(DISTINCT repo_id) AS network_repos,
               count(DISTINCT sha) AS network_commits,
               count(DISTINCT raw_author) AS network_committers
        FROM lineage LEFT JOIN commits USING (repo_id) GROUP BY ALL)
    SELECT id AS repo_id, root_id, depth, network_repos, network_commits, network_committers
    FROM repos LEFT JOIN lineage ON repo_id = id LEFT JOIN networks USING (root_id)"""

COMMITTER_EDGES = (
    f"SELECT repo_a, repo_b, shared FROM {_repository_pairs_query('commits')}"
)

COMMITTER_OVERLAP = (
    f"SELECT * FROM {_repository_pairs_query('commits')} WHERE shared >= 2"
)

SIMILAR_REPOSITORIES = f"""
    SELECT repo_a, repo_b, shared, jaccard FROM {_repository_pairs_query("stars")}
    WHERE least(people_a, people_b) >= 10 AND 10 * shared >= 3 * (people_a + people_b - shared)"""

INFLUENCE_EDGES = f"""
    SELECT c.repo_id AS builder, s.repo_id AS starred, count(DISTINCT user_id) AS weight
    FROM commits c JOIN stars s USING (user_id)
    WHERE user_id IN {HUMANS} AND builder <> starred
        AND builder IN (SELECT id FROM repos) AND starred IN (SELECT id FROM repos)
    GROUP BY ALL"""
