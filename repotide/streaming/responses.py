"""Streaming jobs over release API responses: the download log and fetch failure rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from repotide.functions.time import start_of_day
from repotide.jobs.download_log import append_snapshot, initialize_log
from repotide.operators.calendar import WEEKLY
from repotide.plans.selections import is_payload
from repotide.sources.responses import OK, parse_api_responses
from repotide.sources.schemas import DATE, DOUBLE, LONG, TIMESTAMP, build_struct
from repotide.sources.store import Store
from repotide.streaming.views import (
    LiveTable,
    MaterializedView,
    create_live_table,
    maintain_aggregate_view,
)


def download_snapshots(responses: DataFrame, store: Store) -> LiveTable:
    """Append download snapshots to the log idempotently and maintain weekly download totals."""
    key = ["repo_id", "period"]

    def with_period(df: DataFrame) -> DataFrame:
        return df.withColumn("period", WEEKLY.period_of("fetched_at"))

    def compute_totals(snapshots: DataFrame) -> DataFrame:
        return (
            snapshots.groupBy(*key, "asset_name")
            .agg(count("*").alias("readings"), F.max("download_count").alias("peak"))
            .groupBy(key)
            .agg(
                F.sum("readings").alias("readings"),
                F.sum(when(is_payload(), col("peak")).otherwise(0)).alias(
                    "downloads_total"
                ),
            )
        )

    schema = build_struct(
        repo_id=LONG, period=DATE, readings=LONG, downloads_total=LONG
    )
    view = MaterializedView(
        store.table("live/weekly_downloads", schema, key, key), compute_totals
    )
    initialize_log(store)
    download_log = store.loaded("assets")
    view.start(with_period(download_log.read()))

    def process_batch(batch: DataFrame, tag: str) -> None:
        appended = with_period(append_snapshot(store, batch, tag))
        # This lower bound lets the scan skip log data from before the batch's earliest week.
        lower_bound = appended.agg(start_of_day(F.min("period"))).scalar()
        view.refresh(
            download_log,
            appended,
            lambda df: with_period(df.filter(col("fetched_at") >= lower_bound)),
        )

    return create_live_table(responses, view.table, process_batch)


def fetch_failures(responses: DataFrame, store: Store) -> LiveTable:
    """Maintain the fetch failure rate over six-hour windows that slide by one hour."""
    window = F.window("fetched_at", "6 hours", "1 hour")
    failed_repo = when(col("outcome") != OK, col("repo_id"))
    updates = (
        parse_api_responses(responses)
        .groupBy(window, failed_repo.alias("failed_repo"))
        .agg(count("*").alias("responses"))
        .withColumn("window_start", col("window.start"))
    )
    outcomes_table = store.table(
        "live/fetch_outcomes",
        build_struct(window_start=TIMESTAMP, failed_repo=LONG, responses=LONG),
        ["window_start", "failed_repo"],
        ["window_start"],
    )

    def compute_failure_rates(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("window_start")
            .agg(
                expr("sum(responses) AS responses"),
                expr("sum(if(failed_repo IS NULL, 0, responses)) AS failures"),
                expr("count(failed_repo) AS failed_repos"),
            )
            .withColumn("failure_rate", expr("failures / responses"))
        )

    schema = build_struct(
        window_start=TIMESTAMP,
        responses=LONG,
        failures=LONG,
        failed_repos=LONG,
        failure_rate=DOUBLE,
    )
    key = ["window_start"]
    view = MaterializedView(
        store.table("live/fetch_failures", schema, key, key), compute_failure_rates
    )
    return maintain_aggregate_view(updates, outcomes_table, view)
