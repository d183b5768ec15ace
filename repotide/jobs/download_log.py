"""Maintain the append-only download counter log: append new readings and compact old ones."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from repotide.functions.time import (
    SECONDS_PER_DAY,
    timestamp_literal,
    time_bucket,
    truncate_to_seconds,
)
from repotide.operators.calendar import MONTHLY, WEEKLY
from repotide.operators.ranking import first_per_key, with_preceding_total
from repotide.scratch import keep
from repotide.session import run_concurrently
from repotide.sources.responses import (
    OK,
    flatten_release_assets,
    parse_api_responses,
    with_release_counts,
)
from repotide.sources.schemas import LONG, build_struct
from repotide.sources.store import Store

_ID_BUCKETS_PER_DAY = 1_024


def initialize_log(store: Store) -> None:
    """Initialize the log from its dump if it does not already exist."""
    log_table = store.loaded("assets")
    if (
        store.repo_ids is None
        and not log_table.has_snapshot()
        and store.has_dump("assets")
    ):
        if log_table.exists():
            appended_responses(store)
        log_table.replace(log_table.read())


def appended_responses(store: Store) -> DataFrame:
    """Return every ``response_id`` ever appended to the log, with the ``last_id`` of its readings.

    This ledger is stored separately because compaction removes readings. It records the log's
    latest write before each new write, so an interrupted run cannot lose an entry.
    """
    log_table = store.loaded("assets")
    ledger = store.table(
        "appended_responses", build_struct(response_id=LONG, last_id=LONG)
    )
    pending_readings = log_table.last_written() if ledger.exists() else log_table.read()
    entries = pending_readings.groupBy("response_id").agg(F.max("id").alias("last_id"))
    if not log_table.exists():
        return entries
    ledger.append(entries, f"log-{log_table.version()}")
    return ledger.read()


def append_snapshot(
    store: Store,
    responses: DataFrame,
    tag: str | None = None,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Append readings from valid responses to the log and quarantine invalid responses.

    Readings use their response's timestamp truncated to seconds; ``fetched_at`` overrides it for
    the whole batch. Identical readings are not deduplicated, but each response is appended only
    once. Returns the valid responses that contain assets.
    """
    log_table = store.loaded("assets")
    quarantine = store.response_quarantine()
    if fetched_at is not None:
        responses = responses.withColumn("fetched_at", timestamp_literal(fetched_at))
    parsed = with_release_counts(parse_api_responses(responses)).withColumn(
        "body", when(col("outcome") != OK, col("body"))
    )
    if log_table.has(tag) and quarantine.has(tag):
        return parsed.filter("asset_count > 0")
    ledger = appended_responses(store)
    materialized, _ = run_concurrently(
        store.spark, lambda: keep(parsed), lambda: initialize_log(store)
    )
    valid_responses = materialized.filter("asset_count > 0")
    run_concurrently(
        store.spark,
        lambda: log_table.append(build_new_readings(ledger, valid_responses), tag),
        lambda: quarantine.upsert(materialized.filter(col("outcome") != OK), tag),
    )
    return valid_responses


def build_new_readings(ledger: DataFrame, valid_responses: DataFrame) -> DataFrame:
    """Build readings for responses not yet appended, continuing the log's id sequence.

    Ids come from a prefix sum over the responses' asset counts, so they increase with the fetch
    date and do not depend on partitioning. They are deterministic across task retries and restarts.
    """
    # The lower bound lets the scan skip older ledger data, provided response ids are increasing.
    recent_entries = ledger.filter(
        col("response_id") >= valid_responses.agg(F.min("response_id")).scalar()
    )
    # Use a sort-merge join: broadcasting to the block totals would flatten all responses in one task.
    new_responses = valid_responses.join(
        recent_entries, "response_id", "left_anti"
    ).hint("merge")
    hash_bucket = pmod(xxhash64("response_id"), lit(_ID_BUCKETS_PER_DAY))
    block_id = (
        time_bucket("fetched_at", SECONDS_PER_DAY) * _ID_BUCKETS_PER_DAY + hash_bucket
    )
    with_offsets = with_preceding_total(
        new_responses, [], block_id, ["fetched_at", "response_id"], "asset_count"
    )
    last_id = zeroifnull(ledger.agg(F.max("last_id")).scalar())
    return flatten_release_assets(with_offsets).select(
        (last_id + col("preceding") + col("position") + 1).alias("id"),
        "repo_id",
        "release_name",
        "asset_name",
        "download_count",
        truncate_to_seconds("fetched_at").alias("fetched_at"),
        "response_id",
    )


def downsample_readings(readings: DataFrame, before: date) -> DataFrame:
    """Downsample readings older than ``before`` to each counter's peak per week and month.

    All other readings are kept. A week spanning two months keeps a peak in each, so weekly and
    monthly metrics are unchanged.
    """
    is_old = col("fetched_at") < timestamp_literal(before)
    period_start = greatest(
        WEEKLY.period_of("fetched_at"), MONTHLY.period_of("fetched_at")
    )
    peak_readings = first_per_key(
        readings.filter(is_old).withColumn("stretch", period_start),
        ["repo_id", "release_name", "asset_name", "stretch"],
        [desc("download_count"), desc("fetched_at"), desc("id")],
    )
    return peak_readings.drop("stretch").unionByName(readings.filter(~is_old))


def compact_log(store: Store, before: date) -> None:
    """Atomically replace the log with its downsampled readings."""
    appended_responses(store)
    log_table = store.loaded("assets")
    log_table.replace(downsample_readings(log_table.read(), before))
