"""The backlog of open issues and pull requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from repotide.functions.time import ONE_DAY, elapsed_days, start_of_day, is_on_or_before
from repotide.operators.calendar import DAILY, MONTHLY, monthly_calendar
from repotide.operators.intervals import interval_flow, with_lifecycle
from repotide.operators.series import assemble_metrics, running_total, union
from repotide.plans.selections import true_issues

# Age bands of open items, in whole days with inclusive bounds.
_AGE_BANDS = {
    "age_0_6": "age < 7",
    "age_7_29": "age BETWEEN 7 AND 29",
    "age_30_364": "age BETWEEN 30 AND 364",
    "age_365_up": "age >= 365",
}


def build_work_items(issues: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Union non-PR issues with all pull requests, adding a ``kind`` discriminator column."""
    items_by_kind = {"issue": true_issues(issues), "pr": pull_requests}
    return union(
        items.selectExpr(
            "repo_id", f"'{kind}' AS kind", "id", "created_at", "closed_at"
        )
        for kind, items in items_by_kind.items()
    )


def compute_daily_backlog(items: DataFrame) -> DataFrame:
    """Compute opened and closed counts and all-time running totals for each day with activity."""
    keys = ["repo_id", "kind"]
    flow = interval_flow(with_lifecycle(items, DAILY), keys).drop("id")
    return assemble_metrics([flow], keys).select(
        *keys,
        col("period").alias("day"),
        "opened",
        "closed",
        running_total("open_change", keys).alias("open_total"),
        running_total("closed_change", keys).alias("closed_total"),
    )


def compute_backlog_aging(items: DataFrame, start: date, as_of: date) -> DataFrame:
    """Count open items by age band at each month end, and identify the oldest item.

    Each item is exploded only to the month ends at which it was open, so most produce no rows.
    """
    calendar = monthly_calendar(start, as_of)
    open_intervals = (
        with_lifecycle(items.filter("created_at IS NOT NULL"), MONTHLY)
        .select(
            "repo_id",
            "kind",
            "id",
            "created_at",
            add_months(greatest("period_created", lit(calendar.first)), 1).alias(
                "first_end"
            ),
            least("period_closed", lit(calendar.last_day + ONE_DAY)).alias("last_end"),
        )
        .filter("first_end <= last_end")
        .distinct()
    )
    month_offsets = "sequence(0, int(months_between(last_end, first_end)))"
    return (
        open_intervals.withColumn("step", expr(f"explode({month_offsets})"))
        .withColumn("as_of", add_months("first_end", "step"))
        .withColumn("age", elapsed_days("created_at", start_of_day("as_of")))
        .groupBy("repo_id", "kind", "as_of")
        .agg(
            count("*").alias("open_items"),
            *[expr(f"count_if({band}) AS {name}") for name, band in _AGE_BANDS.items()],
            expr("min(struct(created_at, id)).id AS oldest_id"),
            F.max("age").alias("oldest_days"),
        )
    )


def reconcile_backlog(pull_requests: DataFrame, start: date, as_of: date) -> DataFrame:
    """Reconcile each repository's open plus closed PR total with the sum of its monthly new PRs.

    Every row in ``stock`` is attributed either to ``flow`` or to exactly one exclusion reason.
    """
    calendar = monthly_calendar(start, as_of)
    reason = (
        when(isnull("created_at"), "undated")
        .when(~calendar.covers("created_at"), "out_of_range")
        .when(col("draft"), "drafts")
        .when(isnull("draft"), "unflagged")
        .otherwise("flow")
    )
    reasons = ("undated", "out_of_range", "drafts", "unflagged", "flow")
    in_stock = is_on_or_before(least("created_at", "closed_at"), calendar.last_day)
    return (
        pull_requests.filter(in_stock)
        .groupBy("repo_id", "id", reason.alias("reason"))
        .agg(count("*").alias("copies"))
        .groupBy("repo_id")
        .agg(
            expr("sum(copies) AS stock"),
            expr("sum(copies - 1) AS repeats"),
            *[expr(f"count_if(reason = '{name}') AS {name}") for name in reasons],
        )
    )
