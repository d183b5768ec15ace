"""Download analyses over a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, WEEKS
from repotide.operators.calendar import Calendar
from repotide.plans.downloads import breakdowns, counters, releases
from repotide.sources.responses import parse_api_responses, with_release_counts
from repotide.sources.store import Store


def api_response_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each ingested release response is usable and, if not, why."""
    parsed_responses = parse_api_responses(Store(spark, folder)["api_responses"])
    return with_release_counts(parsed_responses).select(
        "response_id", "repo_id", "outcome", "message", "release_count", "asset_count"
    )


def asset_peak_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Break down weekly and monthly download totals into peak counts per asset name."""
    return breakdowns.asset_peak_downloads(Store(spark, folder)["assets"])


def downloads_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Sum lifetime downloads by operating system and CPU architecture."""
    return breakdowns.sum_downloads_by_platform(Store(spark, folder)["assets"])


def release_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Return each release's downloads 7, 30 and 90 days after it was first seen."""
    return breakdowns.release_adoption(Store(spark, folder)["assets"])


def release_impact(
    spark: SparkSession, folder: str, as_of: date = AS_OF, days: int = 14
) -> DataFrame:
    """New stars, issues and pull requests in the two weeks before and after each release."""
    return releases.release_impact(Store(spark, folder), as_of, days)


def download_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Derive daily downloads from cumulative counters, accounting for resets."""
    return counters.download_increments(Store(spark, folder)["assets"])


def downloads_carried_forward(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return weekly download totals, forward-filled across missed fetches and removed assets."""
    return counters.forward_fill_downloads(Store(spark, folder)["assets"], calendar)


def snapshot_gaps(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Find gaps of a week or more in each repository's download snapshots."""
    return counters.snapshot_gaps(Store(spark, folder)["assets"], as_of)
