"""Graph analyses of repositories linked by their committers and stargazers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from repotide.operators.communities import detect_communities
from repotide.operators.joins import lookup
from repotide.operators.overlap import find_overlapping_sets
from repotide.operators.pagerank import pagerank
from repotide.operators.series import union
from repotide.plans.selections import filter_human_activity, distinct_repository_users
from repotide.sources.store import Tables

MIN_SHARED_COMMITTERS = 2

# Minimum stargazers per repository and minimum Jaccard index for a pair to count as similar.
MIN_AUDIENCE = 10
MIN_AUDIENCE_JACCARD = Fraction(3, 10)


def committer_overlap(commits: DataFrame, users: DataFrame) -> DataFrame:
    """Return all repository pairs that share at least two human committers."""
    members = distinct_repository_users(commits, users).selectExpr(
        "repo_id set_id", "user_id member"
    )
    return find_overlapping_sets(members, min_shared=MIN_SHARED_COMMITTERS).selectExpr(
        "set_a AS repo_a",
        "set_b AS repo_b",
        "shared",
        "size_a AS people_a",
        "size_b AS people_b",
        "jaccard",
    )


def similar_repositories(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Return all repository pairs whose stargazer sets meet the size and Jaccard thresholds."""
    members = distinct_repository_users(stars, users).selectExpr(
        "repo_id set_id", "user_id member"
    )
    pairs = find_overlapping_sets(
        members, min_jaccard=MIN_AUDIENCE_JACCARD, min_size=MIN_AUDIENCE
    )
    return pairs.selectExpr("set_a AS repo_a", "set_b AS repo_b", "shared", "jaccard")


def compute_influence(tables: Tables) -> DataFrame:
    """Compute PageRank over edges from the repositories users commit to, to those they star."""
    nodes = tables["repos"].selectExpr("id AS node")
    flags = {
        "commits": ("1 AS leaves", "0 AS arrives"),
        "stars": ("0 AS leaves", "1 AS arrives"),
    }
    user_links = (
        union(
            tables[name].selectExpr("repo_id AS node", "user_id", *flags[name])
            for name in flags
        )
        .groupBy("node", "user_id")
        .agg(F.max("leaves").alias("leaves"), F.max("arrives").alias("arrives"))
    )
    links = lookup(
        filter_human_activity(user_links, tables["users"]), nodes, "node", "left_semi"
    )
    ranks = pagerank(nodes, links.withColumnRenamed("user_id", "via"))
    return ranks.withColumnRenamed("node", "repo_id")


def detect_repository_communities(commits: DataFrame, users: DataFrame) -> DataFrame:
    """Cluster repositories by shared committers; each community's ID is its lowest ``repo_id``."""
    members = distinct_repository_users(commits, users).selectExpr(
        "repo_id node", "user_id member"
    )
    assignments = detect_communities(members)
    communities = assignments.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return lookup(assignments, communities, "community").selectExpr(
        "node AS repo_id", "strength", "community_id", "community_size"
    )
