"""Test runs of the streaming jobs against a directory of table dumps.

Each query replays its input tables in several micro-batches, writes to a new store under the shared
checkpoint directory, and returns the final result table.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, START, WEEKS
from repotide.operators.calendar import WEEKLY, Calendar
from repotide.sources.store import create_scratch_store
from repotide.streaming import commits, crawls, metrics, responses, stars
from repotide.streaming.feeds import replay_as_stream, estimate_state_partitions
from repotide.streaming.views import LiveTable


def stream_live_metrics(
    spark: SparkSession, folder: str, start: date = START
) -> DataFrame:
    """Compute the seventeen weekly metrics, extending the calendar as crawls arrive."""
    feeds = ["activity_exports", "api_responses"]
    return _run_replay(spark, folder, metrics.live_metrics, feeds, start).drop("period")


def stream_download_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly download totals as release responses are appended to the log."""
    totals = _run_replay(spark, folder, responses.download_snapshots, ["api_responses"])
    return WEEKLY.relabel(totals, "week")


def stream_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the release fetch failure rate over sliding windows."""
    return _run_replay(spark, folder, responses.fetch_failures, ["api_responses"])


def stream_committer_metrics(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute weekly commit and committer counts from an out-of-order commit stream."""
    counts = _run_replay(
        spark, folder, commits.committer_metrics, ["commits"], calendar
    )
    return calendar.grain.relabel(counts, "week")


def stream_commit_sessions(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Sessionize the commit stream by repository and author."""
    return _run_replay(
        spark, folder, commits.commit_sessions, ["commits"], start, as_of
    )


def stream_merge_commit_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each merge in the pull request stream against the commit stream."""
    return _run_replay(
        spark, folder, commits.merge_commit_match, ["pull_requests", "commits"]
    )


def stream_issue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open and closed issue counts from a stream of crawled changes."""
    return _run_replay(spark, folder, crawls.issue_backlog, ["activity_exports"])


def stream_merge_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly merge counts and durations, updating past weeks as old pull requests merge."""
    merge_stats = _run_replay(spark, folder, crawls.merge_times, ["activity_exports"])
    return WEEKLY.relabel(merge_stats, "week")


def stream_star_totals(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute weekly new and cumulative star counts from a stream of star events."""
    totals = _run_replay(spark, folder, stars.star_totals, ["stars"], calendar)
    return calendar.grain.relabel(totals, "week")


def _run_replay(
    spark: SparkSession,
    folder: str,
    job: Callable[..., LiveTable],
    feeds: list[str],
    *settings
) -> DataFrame:
    store = create_scratch_store(spark, folder)
    live_table = job(
        *[replay_as_stream(store, name) for name in feeds], store, *settings
    )
    return live_table.catch_up(estimate_state_partitions(store, *feeds))
