"""Tests for the physical plan properties that queries need to scale to large data."""

import re
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from repotide.catalog import QUERIES
from repotide.defaults import REPOSITORY
from repotide.operators import series
from repotide.operators.joins import lookup
from repotide.plans.metrics.table import INPUT_TABLES
from repotide.sources.files import estimate_input_bytes
from repotide.sources.store import Store
from tests.helpers import make_records, rows_of, settings, write_store

NO_AUTO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("metrics|committers|work|downloads|stages", query.__module__)
]


@pytest.fixture
def plan_of(spark, sample, capsys):
    def get_physical_plan(name: str) -> str:
        with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
            QUERIES[name](spark, sample).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan_of, name):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan_of(name))


def test_weekly_metrics_join_once_without_single_partition_or_global_sort(plan_of):
    plan = plan_of("weekly_metrics")
    assert plan.count("Join") == 1
    assert "SinglePartition" not in plan and "rangepartitioning" not in plan


def test_weekly_metrics_prune_columns_and_push_down_time_filters(plan_of):
    plan = plan_of("weekly_metrics")
    read_schemas = " ".join(re.findall(r"ReadSchema: \S+", plan))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert not re.search(
        "message|title|login|release_name|committer_date", read_schemas
    )
    for time_col in ("author_date", "starred_at", "fetched_at"):
        assert (
            f"GreaterThanOrEqual({time_col}" in pushed_filters
            and f"LessThan({time_col}" in pushed_filters
        )


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [("report_summary", "sha"), ("summary", "sha"), ("chart_series", "asset")],
)
def test_summaries_and_charts_prune_unused_columns(plan_of, name, unneeded):
    assert unneeded not in " ".join(re.findall(r"ReadSchema: \S+", plan_of(name)))


def test_repository_filter_is_pushed_down_to_every_activity_scan(spark, sample, capsys):
    store = Store(spark, sample).only(REPOSITORY)
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        QUERIES["weekly_metrics"](spark, store).explain()
    scans = re.findall(r"FileScan.*repo_id.*", capsys.readouterr().out)
    assert len(scans) == 6 and all(
        f"EqualTo(repo_id,{store.repo_ids[0]})" in s for s in scans
    )


@pytest.mark.parametrize("name", ["top_committers", "newcomer_pull_request_outcomes"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["api_response_triage", "flatten_release_assets"])
def test_json_bodies_are_parsed_once_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_lookup_splits_skewed_partition_unlike_plain_join(spark, capsys):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS k", "id"
    )
    key_counts_df = facts_df.groupBy("k").count()
    skew_settings = {
        **NO_AUTO_BROADCAST_SETTINGS,
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("k").agg(expr("sum(id / count)"))
        with settings(spark, skew_settings):
            totals_df.collect()
        totals_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(lookup(facts_df, key_counts_df, "k"))
    assert not uses_skew_join(facts_df.join(key_counts_df, "k"))


@pytest.mark.parametrize(
    "name",
    [
        "assemble_metrics",
        "require_activity",
        "weekly_metrics_with_history",
        "weekly_metrics",
        "latest_period",
    ],
)
def test_wide_metric_rows_are_built_only_in_uncoalesced_partitions(plan_of, name):
    last_stage, repartition_marker, earlier_stages = plan_of(name).partition(
        "REPARTITION_BY_NUM"
    )
    assert repartition_marker and last_stage.count("Exchange") == 1
    assert "functions=[partial_sum(downloads_total" in earlier_stages
    assert not re.search(r"sum\(issues_new.*sum\(downloads_total", earlier_stages)


@pytest.fixture
def wide_tasks(spark, sample, tmp_path, capsys, monkeypatch):
    """Return a function that counts a query's wide-row tasks after replicating sample tables."""
    monkeypatch.setattr(series, "_INPUT_BYTES_PER_TASK", 2**14)

    def count_wide_row_tasks(
        name: str, copies: int, replicated_tables=INPUT_TABLES
    ) -> int:
        store_dir = tmp_path / f"times {copies}"
        for table in (*INPUT_TABLES, "repos"):
            (table_dir := store_dir / f"{table}.parquet").mkdir(parents=True)
            for i in range(copies if table in replicated_tables else 1):
                shutil.copyfile(f"{sample}/{table}.parquet", table_dir / f"{i}.parquet")
        QUERIES[name](spark, str(store_dir)).explain()
        return int(
            re.search(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[1]
        )

    return count_wide_row_tasks


@pytest.mark.parametrize(
    "name", ["require_activity", "weekly_metrics", "latest_period"]
)
def test_task_count_scales_with_activity_volume(wide_tasks, name):
    assert wide_tasks(name, 3) >= 3 * wide_tasks(name, 1)


def test_input_size_is_estimated_for_many_files_and_zero_without_files(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i} at 100%.txt").write_text("ten bytes\n")
    assert estimate_input_bytes(spark.read.text(str(tmp_path))) == 3_000
    assert estimate_input_bytes(spark.range(5)) == 0


def test_task_count_accounts_for_empty_weeks_of_every_repository(wide_tasks, sample):
    base_tasks, scaled_tasks = (
        wide_tasks("weekly_metrics_with_history", copies, ["repos"])
        for copies in (1, 3)
    )
    min_added_bytes = 2 * 52 * Path(sample, "repos.parquet").stat().st_size
    assert (
        scaled_tasks - base_tasks >= min_added_bytes // series._INPUT_BYTES_PER_TASK > 1
    )


def test_latest_period_sorts_wide_rows_once(plan_of):
    last_stage = plan_of("latest_period").partition("REPARTITION_BY_NUM")[0]
    assert last_stage.count("Sort [") == 1


@pytest.mark.parametrize("merging", ["true", "false"])
def test_each_source_is_aggregated_in_multiple_dedicated_tasks(spark, merging):
    metric_cols = ["a", "b", "c"]
    events_df = spark.range(0, 600, 1, 2).selectExpr(
        "id % 100 AS repo_id", "id % 3 AS period"
    )
    source_dfs = [
        events_df.withColumn(name, lit(value))
        for value, name in enumerate(metric_cols, 1)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": merging}):
        with patch.object(
            series, "spread_out", wraps=series.spread_out
        ) as spread_out_spy:
            metrics_df = series.assemble_metrics(source_dfs, ["repo_id"])
        aggregated_df = spread_out_spy.call_args.args[0].withColumn(
            "task", spark_partition_id()
        )
        task_sources = {
            (row.task, row.a or row.b or row.c) for row in aggregated_df.collect()
        }
        assert rows_of(metrics_df, *metric_cols) == [(2, 4, 6)] * 300
    sources = [source for _, source in task_sources]
    assert len(sources) == len({task for task, _ in task_sources})
    assert min(map(sources.count, (2, 4, 6))) > 1


def test_aggregation_task_count_scales_with_source_size(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(series, "_INPUT_BYTES_PER_TASK", 2**12)
    stars = make_records(
        "repo_id user_id", *[(n, n) for n in range(3_000)], starred_at="2024-05-06"
    )
    path = Path(write_store(tmp_path, stars=stars), "stars.parquet")
    forks_df = spark.range(3).selectExpr("id AS repo_id", "0 AS period", "1 AS forks")

    def get_task_counts(copies: int) -> list[int]:
        files = [
            str(shutil.copyfile(path, tmp_path / f"{i}.parquet")) for i in range(copies)
        ]
        stars_df = spark.read.parquet(*files).selectExpr(
            "repo_id", "user_id AS period", "1 AS n"
        )
        series.assemble_metrics([stars_df, forks_df], ["repo_id"]).explain()
        return list(
            map(
                int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
            )
        )

    (_, star_tasks_1x, fork_tasks_1x), (_, star_tasks_3x, fork_tasks_3x) = (
        get_task_counts(1),
        get_task_counts(3),
    )
    assert star_tasks_3x >= 3 * star_tasks_1x and fork_tasks_1x == fork_tasks_3x


def test_pooled_sources_are_partially_aggregated_before_shuffle(plan_of):
    partial_agg_pattern = (
        r"hashpartitioning\(period#\d+, \d+\), ENSURE_REQUIREMENTS.*\n.*partial_sum"
    )
    assert len(re.findall(partial_agg_pattern, plan_of("pooled_weekly_metrics"))) == 6
