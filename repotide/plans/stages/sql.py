"""The intermediate steps of the report in DuckDB SQL."""

from repotide.jobs.sql import chart_points_sql
from repotide.plans.committers.sql import COMMITTER_WEEK_STATUS, WEEKLY_COMMITS
from repotide.plans.metrics import sql as metrics
from repotide.plans.metrics.table import INPUT_TABLES, METRICS
from repotide.plans.sql import HUMANS, MONTH, WEEK, WORK_ITEMS, periods, seconds
from repotide.sources.schemas import SCHEMAS
from repotide.sources.sql import LANDED_READINGS


def _week_of(time_col: str) -> str:
    return (
        f"{time_col}::DATE - least(isodow({time_col}), dayofyear({time_col}))::INT + 1"
    )


SCAN_ACTIVITY_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) - count({column}) AS null_count, count(*) AS row_count FROM {table}"""
    for table in (*INPUT_TABLES, "raw_authors")
    for column in SCHEMAS[table].names
)

FLATTEN_RELEASE_ASSETS = f"SELECT * EXCLUDE (fetched_at) FROM {LANDED_READINGS}"

COMMITS_SINCE = f"""
    SELECT repo_id, {_week_of("author_date")} AS period, sha, raw_author
    FROM commits WHERE author_date >= '2023-08-16'"""

ISSUE_LIFECYCLE = f"""
    SELECT id, repo_id, {_week_of("created_at")} AS period_created,
           {_week_of("closed_at")} AS period_closed
    FROM issues WHERE type = 'issue'"""

COMPLETED_ITEMS = """
    SELECT * FROM (
        SELECT 'issue' AS kind, id, repo_id, closed_at AS completed_at
        FROM issues WHERE type = 'issue'
        UNION ALL SELECT 'pr', id, repo_id, merged_at FROM pull_requests)
    WHERE completed_at IS NOT NULL"""

READY_PULL_REQUESTS = "SELECT * FROM pull_requests WHERE NOT draft"

PAYLOAD_ASSETS = (
    "SELECT * FROM assets WHERE NOT contains(lower(asset_name), 'sha256sums')"
)

HUMAN_STARS = (
    f"SELECT repo_id, user_id, starred_at FROM stars WHERE user_id IN {HUMANS}"
)

WEEK_BUCKET = f"""
    SELECT repo_id, sha, {_week_of("author_date")} AS period,
           strftime(author_date, '{WEEK}') AS label
    FROM commits"""

MONTH_BUCKET = f"""
    SELECT repo_id, sha, date_trunc('month', author_date)::DATE AS period,
           strftime(author_date, '{MONTH}') AS label
    FROM commits"""

DISPLAY_LABEL = f"""
    SELECT repo_id, user_id, starred_at, strftime(starred_at, '{WEEK}') AS week,
           strftime(starred_at, '%Y-%b') AS month
    FROM stars"""

ELAPSED_SECONDS = f"""
    SELECT id, repo_id, {seconds("created_at", "merged_at")}::BIGINT AS seconds
    FROM pull_requests"""

RFC3339 = """
    SELECT repo_id, strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS stamp, count(*) AS readings
    FROM assets GROUP BY repo_id, fetched_at"""

DAY_SPINE = """
    SELECT id AS repo_id, day::DATE AS day
    FROM repos JOIN generate_series(DATE '2023-08-16', DATE '2025-03-31', INTERVAL 1 DAY) days(day)
    ON created_at::DATE <= day"""

PERIOD_SPINE = f"""
    SELECT id AS repo_id, first_day AS period, label AS date
    FROM repos JOIN {periods()} ON created_at < stop"""

PERIOD_ORDINAL = f"""
    SELECT *, (rank() OVER (PARTITION BY repo_id ORDER BY date))::INT AS frame
    FROM ({PERIOD_SPINE})"""

ACTOR_PRESENCE = f"""
    SELECT DISTINCT repo_id, first_day AS period, frame, raw_author
    FROM (SELECT id AS repo_id, first_day, frame FROM repos, {periods()})
    LEFT JOIN {WEEKLY_COMMITS} USING (repo_id, frame)"""

FIRST_SEEN_PERIOD = f"""
    SELECT DISTINCT ON (repo_id, raw_author) repo_id, raw_author, period
    FROM ({COMMITS_SINCE}) ORDER BY period"""

RECURRENT_ACTORS = f"""
    SELECT repo_id, raw_author, first_day AS period
    FROM ({COMMITTER_WEEK_STATUS}) JOIN {periods()} USING (frame) WHERE status = 'recurrent'"""

INTERVAL_STOCK = f"""
    SELECT repo_id, kind, first_day AS period,
           count(*) FILTER (created_at < stop AND (closed_at < stop) IS NOT TRUE) AS open_total,
           count(*) FILTER (closed_at < stop) AS closed_total
    FROM {WORK_ITEMS}, {periods(MONTH)} GROUP BY ALL"""

ASSEMBLE_METRICS = f"SELECT * EXCLUDE (frame) FROM {metrics.ALL_WEEKS}"

REQUIRE_ACTIVITY = (
    f"SELECT * EXCLUDE (frame) FROM {metrics.metric_grid()} WHERE stars_new > 0"
)

FILL_METRIC_DEFAULTS = (
    f"SELECT * EXCLUDE (frame) FROM {metrics.fill_defaults(metrics.ALL_MONTHS)}"
)

ORDER_PERIODS = f"SELECT * FROM {metrics.REPORTED_MONTHS}"

LATEST_PERIOD = f"""
    SELECT DISTINCT ON (repo_id) * FROM ({metrics.WEEKLY_METRICS}) ORDER BY date DESC"""

_LISTS = ", ".join(
    f"list({name} ORDER BY ordinal) AS {name}" for name in ("date", *METRICS)
)

PACK_SERIES = f"""
    SELECT repo_id, grain, {_LISTS}
    FROM (SELECT 'weekly' AS grain, * FROM {metrics.REPORTED_WEEKS}
          UNION ALL SELECT 'monthly', * FROM {metrics.REPORTED_MONTHS})
    GROUP BY ALL"""

CHART_SERIES = chart_points_sql(
    f"(SELECT 'weekly' AS grain, * FROM {metrics.REPORTED_WEEKS})"
)
