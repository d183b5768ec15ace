"""DuckDB SQL implementations of the download analyses."""

from repotide.plans.sql import HUMANS, MONTH, PAYLOAD_ASSETS, WEEK, ascii_lower, periods
from repotide.sources.sql import CLASSIFIED_RESPONSES

API_RESPONSE_TRIAGE = f"""
    SELECT response_id, repo_id, outcome, message,
           CASE WHEN outcome = 'ok' THEN len(releases) END AS release_count,
           CASE WHEN outcome = 'ok' THEN len(files) END AS asset_count
    FROM {CLASSIFIED_RESPONSES}"""

ASSET_PEAK_DOWNLOADS = f"""
    SELECT *,
           downloads / nullif(sum(downloads) OVER (PARTITION BY repo_id, grain, period), 0) AS share
    FROM (
        SELECT repo_id, grain, period, asset_name, max(download_count) AS downloads,
               first(release_name ORDER BY download_count DESC, id DESC) AS release_name
        FROM {PAYLOAD_ASSETS} AS readings, LATERAL (VALUES
            ('weekly', strftime(fetched_at, '{WEEK}')), ('monthly', strftime(fetched_at, '{MONTH}'))
        ) AS periods(grain, period)
        GROUP BY ALL)"""

DOWNLOADS_BY_PLATFORM = f"""
    SELECT *, downloads / nullif(sum(downloads) OVER (PARTITION BY repo_id), 0) AS share
    FROM (
        SELECT repo_id,
               coalesce([t FOR t IN tokens IF t IN ('linux', 'darwin', 'windows', 'freebsd')][1],
                        'other') AS os,
               coalesce([t FOR t IN tokens IF t IN ('amd64', 'arm64', 'arm', '386')][1],
                        'other') AS arch,
               count(*) AS counters, sum(peak)::BIGINT AS downloads
        FROM (
            SELECT repo_id, max(download_count) AS peak,
                   regexp_extract_all({ascii_lower("asset_name")}, '[a-z0-9]+') AS tokens
            FROM {PAYLOAD_ASSETS} GROUP BY repo_id, release_name, asset_name)
        GROUP BY ALL)"""


def _downloads_at(days: int) -> str:
    cutoff = f"first_seen + INTERVAL {days} DAY"
    return f"arg_max(total, fetched_at) FILTER (fetched_at <= {cutoff} AND last_fetch >= {cutoff})"


RELEASE_ADOPTION = f"""
    WITH totals AS (
        SELECT repo_id, release_name, fetched_at, sum(peak)::BIGINT AS total,
               min(fetched_at) OVER (PARTITION BY repo_id, release_name) AS first_seen,
               max(fetched_at) OVER (PARTITION BY repo_id) AS last_fetch
        FROM (SELECT repo_id, release_name, fetched_at, asset_name, max(download_count) AS peak
              FROM {PAYLOAD_ASSETS} GROUP BY ALL)
        GROUP BY repo_id, release_name, fetched_at)
    SELECT repo_id, release_name, first_seen, {_downloads_at(7)} AS downloads_7,
           {_downloads_at(30)} AS downloads_30, {_downloads_at(90)} AS downloads_90,
           arg_max(total, fetched_at) AS downloads_latest
    FROM totals GROUP BY ALL"""

DOWNLOAD_INCREMENTS = f"""
    WITH daily AS (
        SELECT repo_id, release_name, asset_name, fetched_at::DATE AS day,
               max(download_count) AS value
        FROM {PAYLOAD_ASSETS} GROUP BY ALL)
    SELECT now.repo_id, now.day,
           sum(CASE WHEN prior.value IS NULL THEN 0 WHEN now.value < prior.value THEN now.value
                    ELSE now.value - prior.value END)::BIGINT AS downloads,
           count(*) AS counters, count(*) FILTER (now.value < prior.value) AS resets,
           count(*) FILTER (prior.value IS NULL) AS baselines
    FROM daily now ASOF LEFT JOIN daily prior
        ON now.repo_id = prior.repo_id AND now.release_name = prior.release_name
        AND now.asset_name = prior.asset_name AND now.day > prior.day
    GROUP BY ALL"""

DOWNLOADS_CARRIED_FORWARD = f"""
    WITH known AS (FROM {PAYLOAD_ASSETS} JOIN {periods()} ON fetched_at < stop),
    seen AS (
        SELECT repo_id, label, sum(peak)::BIGINT AS downloads_seen
        FROM (SELECT repo_id, label, asset_name, max(download_count) AS peak
              FROM known WHERE fetched_at >= first_day GROUP BY ALL)
        GROUP BY ALL),
    carried AS (
        SELECT repo_id, label, sum(peak)::BIGINT AS downloads_carried, max(latest) AS last_fetch
        FROM (SELECT repo_id, label, release_name, asset_name, max(download_count) AS peak,
                     max(fetched_at) AS latest
              FROM known GROUP BY ALL)
        GROUP BY ALL)
    SELECT repo_id, label AS week, downloads_seen, downloads_carried, last_fetch
    FROM carried LEFT JOIN seen USING (repo_id, label)"""

SNAPSHOT_GAPS = """
    WITH covered AS (SELECT DISTINCT repo_id, fetched_at::DATE AS seen FROM assets),
    days AS (
        SELECT repo_id, day::DATE AS day, max(seen) AS last_seen
        FROM covered JOIN range(DATE '2000-01-01', DATE '2025-04-01', INTERVAL 1 DAY) AS days(day)
            ON seen <= day
        GROUP BY ALL)
    SELECT repo_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days,
           max(day) = '2025-03-31' AS ongoing
    FROM days WHERE last_seen < day GROUP BY repo_id, last_seen HAVING count(*) >= 7"""

_RELEASE_WINDOW_COUNTS = ", ".join(
    f"""(SELECT count(DISTINCT {id_col}) FROM {filtered_table} AND repo_id = r.repo_id
         AND {time_col} >= first_seen + to_days({offset}) AND {time_col} < first_seen + to_days({offset} + 14)
        ) AS {metric}_{window}"""
    for metric, id_col, filtered_table, time_col in (
        ("stars", "user_id", f"stars WHERE user_id IN {HUMANS}", "starred_at"),
        ("issues", "id", "issues WHERE type = 'issue'", "created_at"),
        ("pr", "id", "pull_requests WHERE NOT draft", "created_at"),
    )
    for window, offset in (("before", -14), ("after", 0))
)

RELEASE_IMPACT = f"""
    SELECT *, {_RELEASE_WINDOW_COUNTS}, first_seen + to_days(14) <= '2025-04-01' AS complete
    FROM (SELECT repo_id, release_name, min(fetched_at) AS first_seen
          FROM {PAYLOAD_ASSETS} GROUP BY ALL) AS r
    WHERE first_seen > (SELECT min(fetched_at) FROM {PAYLOAD_ASSETS} WHERE repo_id = r.repo_id)"""
