"""Run the batch jobs in isolation against a folder of dumps and landed crawls.

Each query runs the real job, writes to a new scratch folder under the shared checkpoint folder,
and returns results read back from the written tables. The input is never modified.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repotide.defaults import (
    COMPACT_BEFORE,
    EARLIER_REPORT_TIME,
    REFRESH_TIME,
    REPORT_TIME,
    REPOSITORY,
    START,
)
from repotide.functions.time import ONE_DAY, as_utc, timestamp_literal
from repotide.jobs import (
    backfill,
    download_log,
    incremental,
    ingest,
    load,
    publish,
    refresh,
)
from repotide.operators.calendar import weeks
from repotide.operators.joins import lookup
from repotide.operators.series import union
from repotide.plans.metrics import report
from repotide.scratch import new_scratch_path
from repotide.session import run_concurrently
from repotide.sources import exports
from repotide.sources.schemas import KINDS, SCHEMAS
from repotide.sources.store import NO_RESPONSE, Store, create_scratch_store


def activity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exported lines into typed tables and summarize the outcomes."""
    return ingest.summarize_ingestion(_build_ingested_store(spark, folder))


def ingest_activity_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of all ingested tables, with nulls for columns that a record kind lacks."""
    store = _build_ingested_store(spark, folder)
    table_dfs = {
        name: ingest.ingested(store, kind).read() for name, kind in KINDS.items()
    }
    # Author identity ids are strings, so use the name of the foreign key column in commits.
    table_dfs["raw_authors"] = table_dfs["raw_authors"].withColumnRenamed(
        "id", "raw_author"
    )
    return union(
        df.select(lit(name).alias("kind"), "*") for name, df in table_dfs.items()
    )


def load_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert crawled commits and author identities, and return all commits."""
    return _read_with_origin(
        _build_loaded_store(spark, folder, "commits", "raw_authors"), "commits"
    )


def load_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert crawled issues and return the latest state of every issue."""
    return _read_with_origin(_build_loaded_store(spark, folder, "issues"), "issues")


def load_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert crawled pull requests and return the latest state of every pull request."""
    return _read_with_origin(
        _build_loaded_store(spark, folder, "pull_requests"), "pull_requests"
    )


def load_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert crawled stars and users, and return each star with its user details."""
    store = _build_loaded_store(spark, folder, "stars", "users")
    users_df = store["users"].withColumnRenamed("id", "user_id")
    return lookup(store.loaded("stars").read(), users_df, "user_id", "left").select(
        *SCHEMAS["stars"].names,
        "login",
        "type",
        (col("origin") == load.INSERTED).alias("inserted"),
    )


def load_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's contributors with lifetime counts from the latest crawl."""
    contributors_df = (
        _build_loaded_store(spark, folder, "contributors").loaded("contributors").read()
    )
    return contributors_df.select(*SCHEMAS["contributors"].names, "fetched_at")


def extract_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Append download counts from the landed API responses and return the download log."""
    store = create_scratch_store(spark, folder)
    download_log.append_snapshot(store, store["api_responses"])
    is_appended = col("response_id") != NO_RESPONSE
    return (
        store.loaded("assets")
        .read()
        .withColumn("appended", is_appended)
        .drop("id", "response_id")
    )


def append_snapshot(
    spark: SparkSession, folder: str, run_time: datetime = REFRESH_TIME
) -> DataFrame:
    """Append all landed download counts as one snapshot at ``run_time`` and return the log."""
    store = create_scratch_store(spark, folder)
    download_log.append_snapshot(store, store["api_responses"], fetched_at=run_time)
    return store["assets"].drop("id")


def snapshot_log_compaction(
    spark: SparkSession, folder: str, before: date = COMPACT_BEFORE
) -> DataFrame:
    """Compact older download log entries to weekly and monthly maximums and return the log."""
    store = create_scratch_store(spark, folder)
    download_log.compact_log(store, before)
    return store["assets"]


def metrics_report(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the JSON reports and return every data point with its report's summary."""
    output = new_scratch_path(spark, "output")
    reports = publish.write_report_json(Store(spark, folder), output, start, run_time)
    return report.explode_report_documents(reports.read())


def write_report_json(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish JSON reports from the stored tables and return one summary row per report."""
    output = new_scratch_path(spark, "output")
    reports = publish.write_report_json(Store(spark, folder), output, start, run_time)
    return report.report_overview(reports.read())


def dashboard_chart_feed(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the nine chart series for each published report, in long format."""
    output = new_scratch_path(spark, "output")
    publish.write_report_json(Store(spark, folder), output, start, run_time)
    return publish.write_chart_feed(spark, output).read()


def full_refresh(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Run a full refresh over all crawls and return one summary row per published report."""
    store = create_scratch_store(spark, folder)
    output = new_scratch_path(spark, "output")
    reports = refresh.full_refresh(Store(spark, folder), store, output, start, run_time)
    return report.report_overview(reports.read())


def repository_refresh(
    spark: SparkSession,
    folder: str,
    repository: str = REPOSITORY,
    start: date = START,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Refresh one repository and return every data point in its published report."""
    landing = Store(spark, folder)
    store = create_scratch_store(spark, folder)
    output = new_scratch_path(spark, "output")
    reports = refresh.refresh_repository(
        repository, landing, store, output, start, run_time
    )
    return report.explode_report_documents(reports.read())


def publish_current_report(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish twice and summarize the reports referenced by the pointer file after each run."""
    output = new_scratch_path(spark, "output")
    overview_dfs = []
    for run_number, report_time in enumerate((EARLIER_REPORT_TIME, run_time), 1):
        publish.write_report_json(Store(spark, folder), output, start, report_time)
        overview_df = report.report_overview(
            publish.read_current_reports(spark, output)
        )
        overview_dfs.append(overview_df.select(lit(run_number).alias("run"), "*"))
    return union(overview_dfs)


def crawl_backfill_list(spark: SparkSession, folder: str) -> DataFrame:
    """List referenced users, author identities, commits and pull requests missing after a load."""
    store = _build_loaded_store(spark, folder, *KINDS.keys() - {"contributors"})
    return backfill.write_backfill_list(store).read()


def incremental_metrics_refresh(
    spark: SparkSession,
    folder: str,
    start: date = START,
    run_time: datetime = REFRESH_TIME,
    days: int = 7,
) -> DataFrame:
    """Return the weekly metrics, for any week, changed by crawls from the last ``days`` days."""
    store = create_scratch_store(spark, folder)
    lines_df = store["activity_exports"]
    responses_df = store["api_responses"]
    as_of = as_utc(run_time).date()
    cutoff_date = as_of - timedelta(days=days)
    is_old = col("fetched_at") < timestamp_literal(cutoff_date + ONE_DAY)
    for batch_filter, end in ((is_old, cutoff_date), (~is_old, as_of)):
        incremental.refresh_weekly_metrics(
            store,
            lines_df.filter(batch_filter),
            responses_df.filter(batch_filter),
            weeks(start, end),
        )
    return incremental.metric_revisions_table(store).read()


def _build_ingested_store(spark: SparkSession, folder: str) -> Store:
    store = create_scratch_store(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    exports.write_json_lines(store["activity_exports"], landing_path)
    ingest.ingest_activity_json(store, landing_path)
    return store


def _build_loaded_store(spark: SparkSession, folder: str, *kinds: str) -> Store:
    store = create_scratch_store(spark, folder)
    lines_df = store["activity_exports"]
    run_concurrently(
        spark,
        *[partial(load.load_records, store, KINDS[kind], lines_df) for kind in kinds],
    )
    return store


def _read_with_origin(store: Store, name: str) -> DataFrame:
    return store.loaded(name).read().select(*SCHEMAS[name].names, "origin")
