"""Entry points for running each stage of the report pipeline against a store folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from repotide.defaults import AS_OF, MONTHS, REPORT_TIME, START, WEEKS
from repotide.functions import time
from repotide.operators import calendar as calendars
from repotide.operators import intervals, presence, series
from repotide.operators.calendar import MONTHLY, WEEKLY, Calendar, Calendars, Grain
from repotide.operators.joins import lookup
from repotide.plans import selections
from repotide.plans.metrics import report, table
from repotide.plans.metrics.contributions import MetricScope
from repotide.plans.work.backlog import build_work_items
from repotide.sources import responses
from repotide.sources.store import Store

_REPO = ["repo_id"]


def scan_activity_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and nulls per column of the activity tables, using their declared schemas."""
    store = Store(spark, folder)

    def profile_table(table_name: str) -> DataFrame:
        df = store[table_name]
        null_counts = ", ".join(
            f"'{column}', count_if({column} IS NULL)" for column in df.columns
        )
        return df.selectExpr(
            "count(*) AS row_count", f"map({null_counts}) AS by_column"
        ).selectExpr(
            f"'{table_name}' AS table_name",
            "explode(by_column) AS (column_name, null_count)",
            "row_count",
        )

    return series.union(map(profile_table, (*table.INPUT_TABLES, "raw_authors")))


def unwrap_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw API response and return its typed data as JSON, or its error."""
    return responses.parse_api_responses(
        Store(spark, folder)["api_responses"]
    ).selectExpr(
        "response_id",
        "to_json(data) AS data",
        f"nullif(concat_ws(': ', outcome, message), '{responses.OK}') AS error",
    )


def flatten_release_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid API responses into one download record per release asset."""
    parsed_df = responses.parse_api_responses(Store(spark, folder)["api_responses"])
    return responses.flatten_release_assets(parsed_df).select(
        "response_id", "repo_id", "release_name", "asset_name", "download_count"
    )


def commits_since(spark: SparkSession, folder: str, since: date = START) -> DataFrame:
    """Return commits authored on or after ``since``, with their weekly period."""
    commits = selections.commits_since(Store(spark, folder)["commits"], since, WEEKLY)
    return commits.select("repo_id", "period", "sha", "raw_author")


def issue_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return issues, excluding pull requests, with the weeks they were opened and closed."""
    issues = selections.issue_lifecycle(Store(spark, folder)["issues"], WEEKLY)
    return issues.select("id", "repo_id", "period_created", "period_closed")


def completed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed issues and merged pull requests with their completion timestamps."""
    store = Store(spark, folder)
    sources = {
        "issue": (selections.true_issues(store["issues"]), "closed_at"),
        "pr": (store["pull_requests"], "merged_at"),
    }
    return series.union(
        intervals.completed_items(items, end_col).selectExpr(
            f"'{kind}' AS kind", "id", "repo_id", f"{end_col} AS completed_at"
        )
        for kind, (items, end_col) in sources.items()
    )


def ready_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return pull requests where ``draft`` is false, which are the ones counted as new."""
    return selections.ready_pull_requests(Store(spark, folder)["pull_requests"])


def payload_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return asset download records, excluding checksum files."""
    return selections.payload_assets(Store(spark, folder)["assets"])


def human_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Return stars from human users."""
    store = Store(spark, folder)
    return selections.human_stars(store["stars"], store["users"])


def week_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commit with the start date and label of its week."""
    return _bucketed_commits(spark, folder, WEEKLY)


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commit with the start date and label of its month."""
    return _bucketed_commits(spark, folder, MONTHLY)


def display_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add the dashboard's week and month labels to each star."""
    day = time.utc_day("starred_at")
    labels = {"week": WEEKLY.label(day), "month": MONTHLY.label(day)}
    display_labels = {
        name: time.format_period_label(label) for name, label in labels.items()
    }
    return Store(spark, folder)["stars"].withColumns(display_labels)


def elapsed_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pull request's seconds from creation to merge, used for mean time to merge."""
    seconds = time.elapsed_seconds("created_at", "merged_at").alias("seconds")
    return Store(spark, folder)["pull_requests"].select("id", "repo_id", seconds)


def rfc3339(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RFC 3339 timestamp and row count of each repository's download snapshots."""
    snapshots = Store(spark, folder)["assets"].groupBy("repo_id", "fetched_at").count()
    return snapshots.select(
        "repo_id",
        time.format_rfc3339("fetched_at").alias("stamp"),
        col("count").alias("readings"),
    )


def day_spine(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Build a date spine per repository, from ``start`` (or creation, if later) to ``as_of``."""
    repos = _load_repositories(spark, folder).filter(col("created") <= as_of)
    first_day = greatest("created", lit(start))
    return calendars.day_spine(repos, first_day, lit(as_of)).drop("created")


def period_spine(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Build a labeled spine of the calendar periods in which each repository existed."""
    spine = calendars.period_spine(
        _load_repositories(spark, folder), calendar, since="created"
    )
    return spine.select(
        "repo_id", "period", calendar.grain.label("period").alias("date")
    )


def period_ordinal(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Number each repository's calendar periods in chronological order."""
    return calendars.with_period_ordinal(period_spine(spark, folder, calendar), _REPO)


def actor_presence(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return commit authors per known repository and period; inactive periods get a null author."""
    repos = _load_repositories(spark, folder).select("repo_id")
    active = lookup(
        _author_presence(spark, folder, calendar), repos, "repo_id", "left_semi"
    )
    flags = active.selectExpr(*_REPO, "period", "1 AS seen")
    spine = calendars.period_spine(repos, calendar)
    inactive = series.assemble_metrics([flags], _REPO, spine, calendar.length).filter(
        "seen IS NULL"
    )
    presence_df = series.union([active, inactive])
    return presence_df.select(
        "repo_id", "period", calendar.frame("period").alias("frame"), "raw_author"
    )


def first_seen_period(
    spark: SparkSession, folder: str, since: date = START
) -> DataFrame:
    """Return the week of each author's first commit to each repository, on or after ``since``."""
    return presence.first_seen_period(
        commits_since(spark, folder, since), _REPO, "raw_author"
    )


def recurrent_actors(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return the authors per repository and period who also committed in the previous period."""
    active = _author_presence(spark, folder, calendar)
    return presence.recurrent_actors(active, _REPO, "raw_author", calendar.grain)


def interval_stock(
    spark: SparkSession, folder: str, calendar: Calendar = MONTHS
) -> DataFrame:
    """Count open and closed issues and pull requests at the end of each period."""
    store = Store(spark, folder)
    items = build_work_items(store["issues"], store["pull_requests"])
    lifecycles = intervals.with_lifecycle(items, calendar.grain)
    return intervals.interval_stock(lifecycles, ["repo_id", "kind"], calendar)


def assemble_metrics(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute all metrics for every known repository and period, before filtering on stars."""
    return table.metrics_by_repository(Store(spark, folder), MetricScope(calendar))


def require_activity(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return metrics for periods with a star from a human user, before nulls are filled with 0."""
    scope = MetricScope(calendar)
    return table.with_period_labels(
        table.reported_metrics(Store(spark, folder), scope, fill=False), scope
    )


def fill_metric_defaults(
    spark: SparkSession, folder: str, calendar: Calendar = MONTHS
) -> DataFrame:
    """Return metrics for every known repository and period, with nulls filled with 0."""
    return series.fill_metric_defaults(
        assemble_metrics(spark, folder, calendar), table.METRICS
    )


def order_periods(
    spark: SparkSession, folder: str, calendar: Calendar = MONTHS
) -> DataFrame:
    """Number each repository's reported periods chronologically, as labels do not sort by date."""
    scope = MetricScope(calendar)
    ordered_df = series.order_periods(
        table.reported_metrics(Store(spark, folder), scope), _REPO
    )
    return table.with_period_labels(ordered_df, scope)


def latest_period(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return each repository's latest reported period, which supplies its summary metrics."""
    scope = MetricScope(calendar)
    latest_df = series.latest_period(
        table.reported_metrics(Store(spark, folder), scope), _REPO
    )
    return table.with_period_labels(latest_df, scope)


def pack_series(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Collect each repository's labels and 17 metrics into aligned, chronological arrays."""
    packed_df = report.build_packed_series(
        Store(spark, folder), Calendars((WEEKLY, MONTHLY), start, as_of)
    )
    return packed_df.select("repo_id", "grain", "series.*")


def report_document(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Serialize each repository's report to JSON without publishing it."""
    documents = report.report_document(Store(spark, folder), start, run_time)
    return documents.selectExpr("repo_id", "to_json(struct(*)) AS document")


def chart_series(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute the nine chart series at the calendar's grain, directly from the stored tables."""
    scope = MetricScope(calendar)
    metrics_df = table.reported_metrics(
        Store(spark, folder), scope, metrics=report.CHART_METRICS
    )
    periods = table.with_period_labels(series.order_periods(metrics_df, _REPO), scope)
    return report.chart_series(periods.withColumn("grain", lit(calendar.grain.name)))


def _load_repositories(spark: SparkSession, folder: str) -> DataFrame:
    repos = Store(spark, folder)["repos"]
    return repos.select(
        col("id").alias("repo_id"), time.utc_day("created_at").alias("created")
    )


def _author_presence(spark: SparkSession, folder: str, calendar: Calendar) -> DataFrame:
    commits = selections.calendar_commits(Store(spark, folder)["commits"], calendar)
    return presence.actor_presence(commits, _REPO, "raw_author")


def _bucketed_commits(spark: SparkSession, folder: str, grain: Grain) -> DataFrame:
    commits = Store(spark, folder)["commits"].withColumn(
        "period", grain.period_of("author_date")
    )
    return commits.select(
        "repo_id", "sha", "period", grain.label("period").alias("label")
    )
