"""Committer analyses over a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, HISTORY_SINCE, START, WEEKS
from repotide.operators.calendar import Calendar
from repotide.plans.committers import activity, concentration, retention, sketches
from repotide.scratch import new_scratch_path
from repotide.sources.store import Store
from repotide.sources.table import Table


def committer_week_status(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Classify each week's active committers as new, recurrent or returning."""
    return activity.week_status(Store(spark, folder)["commits"], calendar)


def committers_by_account(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count weekly committers by human account, reporting bot and unlinked commits separately."""
    store = Store(spark, folder)
    return activity.count_committers_by_account(
        store["commits"], store["users"], calendar
    )


def committer_streaks(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Summarize each committer's streaks of consecutive active weeks."""
    return activity.streaks(Store(spark, folder)["commits"], calendar)


def rolling_active_committers(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Return exact daily committer counts over trailing 1-, 7- and 28-day windows."""
    return activity.count_rolling_active_authors(
        Store(spark, folder)["commits"], start, as_of
    )


def committer_growth_accounting(
    spark: SparkSession,
    folder: str,
    start: date = START,
    as_of: date = AS_OF,
    since: date = HISTORY_SINCE,
) -> DataFrame:
    """Break down monthly committer growth into joined, retained, returned and lapsed."""
    return retention.growth_accounting(
        Store(spark, folder)["commits"], start, as_of, since
    )


def committer_cohort_retention(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Build the retention triangle for each repository's monthly cohorts of new committers."""
    return retention.cohort_retention(Store(spark, folder)["commits"], start, as_of)


def top_committers(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Return the five most active committers per repository and month."""
    store = Store(spark, folder)
    return concentration.top_committers(
        store["commits"], store["raw_authors"], start, as_of
    )


def commit_concentration(
    spark: SparkSession, folder: str, since: date = HISTORY_SINCE, as_of: date = AS_OF
) -> DataFrame:
    """Measure how concentrated commits are among authors, per repository and year."""
    return concentration.commit_concentration(
        Store(spark, folder)["commits"], since, as_of
    )


def approx_committer_rollup(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct committers at four grains."""
    sketch_table = Table(
        spark, new_scratch_path(spark, "summaries"), sketches.SUMMARY_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_sketches(Store(spark, folder)["commits"], start, as_of)
    )
    return sketches.committer_rollup(sketch_table.read())
