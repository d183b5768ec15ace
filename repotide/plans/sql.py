"""DuckDB SQL fragments shared by the ``sql`` modules.

Those modules hold reference queries that favor simplicity over performance and independently
validate the Spark plans. The queries assume the tables are registered as views, the session time
zone is UTC and the default dates are used.
"""

WEEK = "%Y-W%W"
MONTH = "%Y-%m"

HUMANS = "(SELECT id FROM users WHERE type = 'User')"

PAYLOAD_ASSETS = (
    "(SELECT * FROM assets WHERE NOT contains(lower(asset_name), 'sha256sums'))"
)

STARGAZERS = f"""(
    SELECT repo_id, user_id, min(starred_at) AS starred_at
    FROM stars WHERE starred_at IS NOT NULL AND user_id IN {HUMANS} GROUP BY ALL)"""

WORK_ITEMS = """(
    SELECT repo_id, 'issue' AS kind, id, created_at, closed_at FROM issues WHERE type = 'issue'
    UNION ALL SELECT repo_id, 'pr', id, created_at, closed_at FROM pull_requests)"""


def periods(label_format: str = WEEK, end: str = "2025-03-31") -> str:
    """Build a calendar subquery with ``label``, ``frame``, ``first_day`` and exclusive ``stop``."""
    return f"""(
    SELECT strftime(day, '{label_format}') AS label, min(day)::DATE AS first_day,
           max(day)::DATE + 1 AS stop, (rank() OVER (ORDER BY min(day)))::INT AS frame
    FROM range(DATE '2023-07-01', DATE '{end}' + 40, INTERVAL 1 DAY) AS days(day)
    GROUP BY label HAVING bool_or(day BETWEEN DATE '2023-08-16' AND DATE '{end}'))"""


def seconds(start: str, end: str) -> str:
    """Build an expression for the difference between two timestamps in whole epoch seconds."""
    return f"(floor(epoch({end})) - floor(epoch({start})))"


def ascii_lower(expr: str) -> str:
    """Build an expression that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def authored_commits(start: str, end: str = "2025-03-31") -> str:
    """Build a subquery for distinct commits with a non-null author, adding ``day`` and ``month``.

    The date range includes both ``start`` and ``end``.
    """
    return f"""(
    SELECT DISTINCT repo_id, sha, raw_author, author_date, author_date::DATE AS day,
           date_trunc('month', author_date)::DATE AS month
    FROM commits
    WHERE raw_author IS NOT NULL AND author_date::DATE BETWEEN '{start}' AND '{end}')"""
