"""Issue and pull request analyses over a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, START
from repotide.plans.work import backlog, issues, latency, pull_requests
from repotide.scratch import new_scratch_path
from repotide.sources.exports import get_accepted_records, decode_lines
from repotide.sources.schemas import KINDS
from repotide.sources.store import Store
from repotide.sources.table import Table


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily issue and pull request flow and backlog over each repository's full history."""
    store = Store(spark, folder)
    return backlog.compute_daily_backlog(
        backlog.build_work_items(store["issues"], store["pull_requests"])
    )


def backlog_aging(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Compute the age distribution of the open backlog at each month end."""
    store = Store(spark, folder)
    items = backlog.build_work_items(store["issues"], store["pull_requests"])
    return backlog.compute_backlog_aging(items, start, as_of)


def backlog_reconciliation(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile open and closed pull request totals with the sum of new pull requests."""
    return backlog.reconcile_backlog(
        Store(spark, folder)["pull_requests"], start, as_of
    )


def pull_request_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate merged and rejected pull requests by completion week."""
    return pull_requests.compute_throughput(Store(spark, folder)["pull_requests"])


def merge_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact time-to-merge percentiles to show the spread that the mean hides."""
    return pull_requests.compute_merge_time_percentiles(
        Store(spark, folder)["pull_requests"]
    )


def merge_metric_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Track restatements of each month's published merge metrics caused by later merges."""
    return pull_requests.compute_merge_restatements(
        Store(spark, folder)["pull_requests"]
    )


def newcomer_pull_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count first pull request outcomes and retained newcomers."""
    return pull_requests.compute_newcomer_outcomes(
        Store(spark, folder)["pull_requests"]
    )


def issue_survival(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Estimate the probability that an issue stays open for 1, 7, 30, 90 and 365 days."""
    return issues.survival(Store(spark, folder)["issues"], as_of)


def issue_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each issue's open and closed intervals to a scratch table and read it back."""
    store = Store(spark, folder)
    kind = KINDS["issues"]
    crawled = get_accepted_records(decode_lines(store["activity_exports"], kind), kind)
    intervals = issues.build_state_history(store["issues"], crawled)
    history = Table(spark, new_scratch_path(spark, "issue-history"), intervals.schema)
    history.replace(intervals)
    return history.read()


def issue_fix_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Find issues that commits reference with a closing keyword, and the time to the first fix."""
    store = Store(spark, folder)
    return issues.find_fix_commits(store["commits"], store["issues"])


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the time to merge or close across all repositories."""
    store = Store(spark, folder)
    return latency.compute_latency_quantiles(store["pull_requests"], store["issues"])
