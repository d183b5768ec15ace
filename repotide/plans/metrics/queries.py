"""Query entry points that compute metric tables and individual metrics from a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, HISTORY_SINCE, START, WEEKS
from repotide.operators.calendar import GRAINS, Calendar
from repotide.plans.metrics import hidden, report, table
from repotide.plans.metrics.contributions import MetricScope
from repotide.sources.store import Store


def weekly_metrics(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Compute all seventeen metrics for each repository and week with a new human stargazer."""
    return table.weekly_metrics(Store(spark, folder), start, as_of)


def monthly_metrics(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Compute all seventeen metrics for each repository and month with a new human stargazer."""
    return table.monthly_metrics(Store(spark, folder), start, as_of)


def weekly_metrics_with_history(
    spark: SparkSession,
    folder: str,
    start: date = START,
    as_of: date = AS_OF,
    since: date = HISTORY_SINCE,
) -> DataFrame:
    """Compute metrics for every week, using history from ``since`` to identify new committers."""
    return table.weekly_metrics_with_history(Store(spark, folder), start, as_of, since)


def pooled_weekly_metrics(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Compute weekly metrics across all repositories combined, leaving missing values null."""
    return table.weekly_metrics(Store(spark, folder), start, as_of, keys=(), fill=False)


def metrics_by_repository(
    spark: SparkSession,
    folder: str,
    start: date = START,
    as_of: date = AS_OF,
    grain: str = "monthly",
) -> DataFrame:
    """Compute the dense metric grid for every known repository, by day, week or month."""
    scope = MetricScope(Calendar(GRAINS[grain], start, as_of))
    return table.metrics_by_repository(Store(spark, folder), scope)


def report_summary(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute the six summary metrics for each repository's dashboard."""
    return _build_summary(Store(spark, folder), MetricScope(calendar))


def summary(spark: SparkSession, folder: str, calendar: Calendar = WEEKS) -> DataFrame:
    """Compute the six summary metrics across all repositories combined."""
    return _build_summary(Store(spark, folder), MetricScope(calendar, keys=()))


def starless_week_activity(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count activity in the weeks that the report excludes for having no new human stargazers."""
    return hidden.starless_activity(Store(spark, folder), calendar)


def commits_per_period(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count distinct commits per repository and period."""
    return _metrics_for_active_periods(spark, folder, calendar, "commits")


def committers_per_period(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count distinct authors per repository and period."""
    return _metrics_for_active_periods(spark, folder, calendar, "committers")


def committers_new(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count authors per repository and period of their first commit."""
    return _metrics_for_active_periods(spark, folder, calendar, "committers_new")


def committers_recurrent(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count authors per repository and period who also committed in the previous period."""
    return _metrics_for_active_periods(spark, folder, calendar, "committers_recurrent")


def issues_new(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count issues opened per repository and period."""
    return _metrics_for_active_periods(spark, folder, calendar, "issues_new")


def issues_closed(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count issues closed per repository and period."""
    return _metrics_for_active_periods(spark, folder, calendar, "issues_closed")


def issues_open_total(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return each repository's issue backlog at the end of every period."""
    return _metric_for_all_periods(spark, folder, calendar, "issues_open_total")


def issues_closed_total(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return each repository's cumulative closed issue count at the end of every period."""
    return _metric_for_all_periods(spark, folder, calendar, "issues_closed_total")


def pr_new(spark: SparkSession, folder: str, calendar: Calendar = WEEKS) -> DataFrame:
    """Count non-draft pull requests opened per repository and period."""
    return _metrics_for_active_periods(spark, folder, calendar, "pr_new")


def pr_closed(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count pull requests closed per repository and period, whether or not they were merged."""
    return _metrics_for_active_periods(spark, folder, calendar, "pr_closed")


def pr_merged(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count merged pull requests per repository and creation period."""
    return _metrics_for_active_periods(spark, folder, calendar, "pr_merged")


def pr_open_total(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return each repository's pull request backlog at the end of every period."""
    return _metric_for_all_periods(spark, folder, calendar, "pr_open_total")


def pr_closed_total(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return each repository's cumulative closed pull request count at the end of every period."""
    return _metric_for_all_periods(spark, folder, calendar, "pr_closed_total")


def pr_time_to_merge(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute the mean hours to merge a pull request per repository and creation period."""
    return _metrics_for_active_periods(
        spark, folder, calendar, "pr_merged", table.MEAN_HOURS
    )


def stars_new(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count distinct human stargazers per repository and period."""
    return _metrics_for_active_periods(spark, folder, calendar, "stars_new")


def stars_total(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Count new stars per repository and period, with a running total from the calendar's start."""
    return _metrics_for_active_periods(
        spark, folder, calendar, "stars_new", "stars_total"
    )


def downloads_total(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return lifetime downloads per repository, based on the snapshots fetched in each period."""
    return _metrics_for_active_periods(spark, folder, calendar, "downloads_total")


def _metrics_for_active_periods(
    spark: SparkSession, folder: str, calendar: Calendar, *metrics: str
) -> DataFrame:
    scope = MetricScope(calendar)
    metrics_df = table.metric_table(Store(spark, folder), scope, metrics)
    return table.with_period_labels(metrics_df.filter(f"{metrics[0]} > 0"), scope)


def _metric_for_all_periods(
    spark: SparkSession, folder: str, calendar: Calendar, metric: str
) -> DataFrame:
    return table.metrics_by_repository(
        Store(spark, folder), MetricScope(calendar), [metric]
    )


def _build_summary(store: Store, scope: MetricScope) -> DataFrame:
    weekly_df = table.reported_metrics(store, scope, metrics=report.SUMMARY_METRICS)
    return report.summary(weekly_df, scope.keys)
