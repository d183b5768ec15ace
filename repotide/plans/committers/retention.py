"""Monthly committer growth accounting and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, zeroifnull

from repotide.functions.time import month_label, calendar_months_between
from repotide.operators.calendar import MONTHLY, monthly_calendar
from repotide.operators.presence import actor_presence, with_activity_status
from repotide.operators.series import fill_metric_defaults, fill_missing_periods
from repotide.plans.selections import authored_commits


def growth_accounting(
    commits: DataFrame, start: date, as_of: date, since: date
) -> DataFrame:
    """Count joined, retained, returned and lapsed authors per month.

    Commit history from ``since`` onward determines whether an author was previously active.
    """
    calendar = monthly_calendar(start, as_of)
    counts = (
        _monthly_activity_status(commits, since, as_of)
        .groupBy("repo_id", "period")
        .agg(
            count("*").alias("active"),
            count_if("is_new").alias("joined"),
            count_if("is_recurrent").alias("retained"),
        )
    )
    # Start one month early so the lag has a value for the first reported month.
    dense_counts = fill_missing_periods(
        counts, ["repo_id"], monthly_calendar(calendar.opening, as_of)
    )
    previous_active = lag("active").over(
        Window.partitionBy("repo_id").orderBy("period")
    )
    return (
        fill_metric_defaults(dense_counts, ["active", "joined", "retained"])
        .withColumns(
            {
                "returned": expr("active - joined - retained"),
                "lapsed": previous_active - col("retained"),
            }
        )
        .filter(calendar.holds("period"))
        .transform(MONTHLY.relabel, "month")
    )


def cohort_retention(commits: DataFrame, start: date, as_of: date) -> DataFrame:
    """Compute monthly retention for each cohort of new authors, starting with its first month."""
    active_counts = (
        _monthly_activity_status(commits, start, as_of)
        .groupBy("repo_id", "first_period", "period")
        .agg(count("*").alias("active"))
    )
    cohort_keys = ["repo_id", "first_period"]
    return (
        fill_missing_periods(active_counts, cohort_keys, monthly_calendar(start, as_of))
        .filter("period >= first_period")
        .select(
            "repo_id",
            month_label("first_period").alias("cohort"),
            calendar_months_between("first_period", "period").alias("months_since"),
            F.max("active").over(Window.partitionBy(*cohort_keys)).alias("cohort_size"),
            zeroifnull("active").alias("active"),
        )
        .withColumn("retention", expr("active / cohort_size"))
    )


def _monthly_activity_status(commits: DataFrame, start: date, end: date) -> DataFrame:
    authored = authored_commits(commits, start, end, MONTHLY)
    presence = actor_presence(authored, ["repo_id"], "raw_author")
    return with_activity_status(presence, ["repo_id"], "raw_author", MONTHLY)
