"""Fork-to-upstream comparisons and fork network metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from repotide.operators.graph import find_forest_roots
from repotide.operators.joins import lookup
from repotide.operators.series import fill_metric_defaults, union_and_sum
from repotide.plans.selections import deduplicate_commits
from repotide.scratch import keep, keep_as_table


def compare_with_upstream(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Compare each fork's commits with its parent's and count the authors who moved to the fork.

    Only the forks' commits are looked up in the parent. The ``behind`` count is derived from the
    parent's total commit count, which avoids duplicating the parent's history for each fork.
    """
    forks = repos.filter("parent_id IS NOT NULL").selectExpr(
        "id AS repo_id", "parent_id", "created_at"
    )
    repo_ids = forks.selectExpr(
        "explode(array(repo_id, parent_id)) AS repo_id"
    ).distinct()
    distinct_commits = deduplicate_commits(commits, "raw_author", "author_date")
    repo_commits = keep_as_table(
        lookup(distinct_commits, repo_ids, "repo_id", "left_semi")
    )
    upstream = repo_commits.withColumnRenamed("repo_id", "parent_id")
    upstream_authors = upstream.groupBy("parent_id", "raw_author").agg(
        F.min("author_date").alias("first_upstream"),
        F.max("author_date").alias("last_upstream"),
    )
    upstream_counts = upstream.groupBy("parent_id").agg(
        count("*").alias("upstream_commits")
    )
    upstream_shas = upstream.selectExpr("parent_id", "sha", "true AS in_parent")

    by_author = (
        lookup(
            lookup(repo_commits, forks, "repo_id"),
            upstream_shas,
            ["parent_id", "sha"],
            "left",
        )
        .groupBy("repo_id", "parent_id", "created_at", "raw_author")
        .agg(
            expr("count(in_parent) AS shared"),
            expr("count_if(in_parent IS NULL) AS ahead"),
        )
    )
    moved_to_fork = "ahead > 0 AND first_upstream < created_at"
    by_fork = (
        lookup(by_author, upstream_authors, ["parent_id", "raw_author"], "left")
        .groupBy("repo_id")
        .agg(
            expr("sum(shared) AS shared"),
            expr("sum(ahead) AS ahead"),
            expr(f"count_if({moved_to_fork}) AS moved_authors"),
            expr(
                f"count_if({moved_to_fork} AND last_upstream >= created_at) AS still_upstream"
            ),
        )
    )
    joined_df = lookup(
        forks.join(by_fork, "repo_id", "left"), upstream_counts, "parent_id", "left"
    )
    return joined_df.fillna(0).selectExpr(
        "repo_id",
        "parent_id",
        "shared",
        "ahead",
        "upstream_commits - shared AS behind",
        "moved_authors",
        "still_upstream",
    )


def fork_networks(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each repository's root and fork network totals, counting shared history once."""
    lineage = find_forest_roots(repos.selectExpr("id AS node", "parent_id AS parent"))
    lineage = keep(lineage.toDF("repo_id", "root_id", "depth"))
    members = lineage.filter("root_id IS NOT NULL").select("repo_id", "root_id")

    def build_count_rows(column: str, metric: str) -> DataFrame:
        repo_values = commits.select("repo_id", column).dropna().distinct()
        network_values = (
            lookup(repo_values, members, "repo_id").select("root_id", column).distinct()
        )
        return network_values.selectExpr("root_id", f"1 AS {metric}")

    metric_dfs = [
        members.selectExpr("root_id", "1 AS network_repos"),
        build_count_rows("sha", "network_commits"),
        build_count_rows("raw_author", "network_committers"),
    ]
    networks = union_and_sum(metric_dfs, ["root_id"])
    metric_names = networks.columns[1:]
    return lookup(
        lineage, fill_metric_defaults(networks, metric_names), "root_id", "left"
    ).select(*lineage.columns, *metric_names)
