"""Entry points for running cross-repository analyses against a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, START
from repotide.plans.repositories import forks, network, owners, quality
from repotide.sources.store import Store


def activity_quality_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count duplicates, invalid timestamps and orphaned keys in each repository's activity."""
    return quality.quality_audit(Store(spark, folder), as_of)


def owner_activity_rollup(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Count monthly activity per repository, per owner and overall, deduplicated at each level."""
    return owners.activity_rollup(Store(spark, folder), start, as_of)


def approx_audience_growth(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the cumulative distinct human users active in each owner's repositories."""
    return owners.audience_growth(Store(spark, folder), start, as_of)


def fork_upstream_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Count each fork's shared and diverging commits, and the authors who moved from upstream."""
    store = Store(spark, folder)
    return forks.compare_with_upstream(store["repos"], store["commits"])


def fork_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's root, with the size and activity totals of its fork network."""
    store = Store(spark, folder)
    return forks.fork_networks(store["repos"], store["commits"])


def committer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return repository pairs that share human committers."""
    store = Store(spark, folder)
    return network.committer_overlap(store["commits"], store["users"])


def similar_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Return repository pairs with similar stargazer sets, measured by Jaccard index."""
    store = Store(spark, folder)
    return network.similar_repositories(store["stars"], store["users"])


def repository_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank repositories with PageRank, based on stars from other repositories' committers."""
    return network.compute_influence(Store(spark, folder))


def repository_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster repositories into communities based on shared committers."""
    store = Store(spark, folder)
    return network.detect_repository_communities(store["commits"], store["users"])
