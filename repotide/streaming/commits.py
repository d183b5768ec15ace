"""Streaming commit jobs: committer metrics, sessionization, and merge-to-commit matching."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from repotide.defaults import MAX_END_DATE, OPEN_ENDED_WEEKS, START
from repotide.functions.time import SECONDS_PER_HOUR, elapsed_seconds
from repotide.operators.calendar import DAILY, Calendar
from repotide.operators.intervals import completed_items
from repotide.operators.joins import lookup
from repotide.operators.presence import with_activity_status
from repotide.operators.runs import merge_sessions
from repotide.operators.series import assemble_metrics, union
from repotide.plans.metrics.contributions import COMMITTER_COUNTS
from repotide.plans.selections import authored_commits, calendar_commits
from repotide.scratch import keep
from repotide.sources.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    build_struct,
)
from repotide.sources.store import Store
from repotide.sources.table import REMOVED
from repotide.streaming.copies import deduplicate_stream
from repotide.streaming.views import (
    LiveTable,
    MaterializedView,
    create_live_table,
    maintain_incremental_table,
)

# A longer gap between an author's consecutive commits starts a new session.
SESSION_GAP_SECONDS = 2 * SECONDS_PER_HOUR

# Maximum time difference for a merge to match its commit.
MERGE_TOLERANCE_SECONDS = SECONDS_PER_HOUR

_COMMIT_KEY = ["repo_id", "sha"]
_AUTHOR_KEY = ["repo_id", "raw_author"]


def committer_metrics(
    commits: DataFrame, store: Store, calendar: Calendar = OPEN_ENDED_WEEKS
) -> LiveTable:
    """Maintain weekly counts of commits and of active, new and recurrent committers.

    A late commit can change its author's first week or make them recurrent in the following week.
    """
    period_commits = calendar_commits(commits, calendar).select(
        *_COMMIT_KEY, "raw_author", "period"
    )
    author_weeks = store.table(
        "live/author_weeks",
        build_struct(repo_id=LONG, raw_author=STRING, period=DATE, commits=LONG),
        [*_AUTHOR_KEY, "period"],
        ["repo_id"],
    )
    count_columns = ("commits", "committers", "committers_new", "committers_recurrent")
    schema = build_struct(
        repo_id=LONG, period=DATE, **dict.fromkeys(count_columns, LONG)
    )
    metrics_table = store.table(
        "live/committer_metrics", schema, ["repo_id", "period"], ["repo_id"]
    )

    def compute_weekly_metrics(activity: DataFrame) -> DataFrame:
        with_status = with_activity_status(
            activity, ["repo_id"], "raw_author", calendar.grain
        )
        counts = with_status.selectExpr(
            "repo_id", "period", "commits", *COMMITTER_COUNTS
        )
        return assemble_metrics([counts], ["repo_id"])

    def merge_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
        increments = batch.selectExpr(*_AUTHOR_KEY, "period", "1 AS commits")
        return assemble_metrics([existing, increments], _AUTHOR_KEY)

    return maintain_incremental_table(
        deduplicate_stream(period_commits),
        author_weeks,
        merge_batch,
        MaterializedView(metrics_table, compute_weekly_metrics),
    )


def commit_sessions(
    commits: DataFrame, store: Store, start: date = START, as_of: date = MAX_END_DATE
) -> LiveTable:
    """Maintain each author's sessions, including open ones; a late commit may merge two sessions.

    ``session_window`` would not emit a session until the watermark closes it. Instead, each new
    commit becomes a single-commit session and is merged with its author's stored sessions.
    """
    authored = authored_commits(commits, start, as_of, DAILY)
    new_sessions = deduplicate_stream(
        authored.select(*_COMMIT_KEY, "raw_author", "author_date")
    ).selectExpr(
        *_AUTHOR_KEY,
        "author_date AS session_start",
        "author_date AS session_end",
        "1 AS commits"
    )
    schema = build_struct(
        repo_id=LONG,
        raw_author=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        commits=LONG,
    )
    sessions_table = store.table(
        "live/commit_sessions", schema, [*_AUTHOR_KEY, "session_start"], _AUTHOR_KEY
    )

    def merge_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return merge_sessions(
            union([existing, batch]), _AUTHOR_KEY, SESSION_GAP_SECONDS, "commits"
        )

    return maintain_incremental_table(new_sessions, sessions_table, merge_batch)


def merge_commit_match(
    pull_requests: DataFrame, commits: DataFrame, store: Store
) -> LiveTable:
    """Match each merged pull request to its merge commit, within the time tolerance.

    A merge is written as unmatched and updated once its commit arrives. The streams are combined
    by aggregation because a stream-stream join cannot handle skew from a SHA shared by many merges.
    The state holds one row per commit, and an incoming merge causes that row to be re-emitted.
    Merges whose commit has not arrived yet are buffered in a pending table.
    """
    merged_prs = completed_items(pull_requests, "merged_at")
    merges = merged_prs.selectExpr(
        "id", "repo_id", "merged_at", "merge_commit_sha AS sha"
    )
    commit_events = commits.selectExpr(
        *_COMMIT_KEY, "raw_author", "committer_date", "true AS arrived"
    )
    updates = (
        union([merges, merges.select(_COMMIT_KEY), commit_events])
        .groupBy(merges.columns)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("raw_author", "committer_date", "arrived")
            ]
        )
    )
    schema = build_struct(
        id=LONG,
        repo_id=LONG,
        merged_at=TIMESTAMP,
        matched=BOOLEAN,
        raw_author=STRING,
        lag_seconds=LONG,
    )
    match_table = store.table("live/merge_commit_match", schema, ["id"])
    pending_table = store.table(
        "live/waiting_merges", merges.schema, ["id"], _COMMIT_KEY
    )
    lag = elapsed_seconds("committer_date", "merged_at")
    is_matched = (F.abs(lag) <= MERGE_TOLERANCE_SECONDS).eqNullSafe(True)
    match_columns = {
        "matched": is_matched,
        "raw_author": when(is_matched, col("raw_author")),
        "lag_seconds": when(is_matched, lag),
    }

    def process_batch(batch: DataFrame, tag: str) -> None:
        batch = keep(batch)
        known_commits = batch.filter("arrived").select(commit_events.columns)
        candidate_merges = union(
            [batch.filter("merged_at IS NOT NULL"), pending_table.read(known_commits)]
        )
        joined = lookup(
            candidate_merges.select(merges.columns).distinct(),
            known_commits,
            _COMMIT_KEY,
            "left",
        )
        match_table.upsert(joined.withColumns(match_columns), tag)
        pending_table.upsert(
            joined.withColumn(REMOVED, isnotnull("arrived") | isnull("sha")), tag
        )

    return create_live_table(updates, match_table, process_batch, "update")
