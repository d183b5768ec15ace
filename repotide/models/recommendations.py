"""Community-based repository recommendations for stargazers.

Repositories are grouped into communities by shared stargazers, and each user is assigned to the
community with the highest affinity (the ``circle`` column). That community's most-starred
repositories rank first, with global popularity as a fallback. Using one ranked list per community
avoids scoring every user against every repository.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from repotide.functions.time import timestamp_literal
from repotide.operators.communities import detect_communities
from repotide.operators.expand import repeat_rows
from repotide.operators.joins import lookup
from repotide.operators.ranking import top_n_per_key, with_preceding_total
from repotide.scratch import keep, materialize_and_count

TOP_K = 10

# Approximate communities are sufficient here, so use a looser convergence threshold.
_MIN_MODULARITY_GAIN = 0.02
_TIE_BUCKETS = 64

# Each user has two candidate lists: their community's list and the global list.
_CANDIDATE_LISTS_EXPR = "stack(2, true, circle, false, 0L) AS (personal, circle)"
_CANDIDATE_LIST_KEYS = ["personal", "circle"]


def recommend_repositories(stargazers: DataFrame, cutoff: date) -> DataFrame:
    """Recommend ten repositories to each user with stars before ``cutoff``, based on those stars.

    The ``score`` increases with star count. It is between 1 and 2 for community recommendations
    and below 1 for the global popularity fallback.
    """
    training_stars = stargazers.filter(
        col("starred_at") < timestamp_literal(cutoff)
    ).select("user_id", "repo_id")
    stars, star_count = materialize_and_count(training_stars)
    user_communities = keep(_assign_user_communities(stars, star_count))
    ranked = _rank_candidates(lookup(stars, user_communities, "user_id"))

    # For a user with n stars, the top n + 10 entries of a list include ten unstarred repositories.
    user_lists = user_communities.selectExpr(
        "user_id", f"starred + {TOP_K} AS depth", _CANDIDATE_LISTS_EXPR
    )
    positions = repeat_rows(user_lists, "depth").withColumnRenamed("copy", "position")
    candidates = (
        lookup(positions, ranked, [*_CANDIDATE_LIST_KEYS, "position"])
        .groupBy("user_id", "repo_id")
        .agg(F.max("score").alias("score"))
        .join(stars, ["user_id", "repo_id"], "left_anti")
    )
    top_candidates = top_n_per_key(
        candidates, ["user_id"], [desc("score"), "repo_id"], TOP_K
    )
    return top_candidates.select("user_id", "place", "repo_id", "score")


def _assign_user_communities(stars: DataFrame, star_count: int) -> DataFrame:
    """Set each user's ``circle`` to the community where their stars most exceed the expected count."""
    repo_communities = detect_communities(
        stars.toDF("member", "node"), _MIN_MODULARITY_GAIN
    )
    user_community_stars = (
        lookup(
            stars,
            repo_communities.selectExpr("node AS repo_id", "community"),
            "repo_id",
            "left",
        )
        .groupBy("user_id", coalesce("community", "repo_id").alias("circle"))
        .agg(count("*").alias("there"))
    )
    user_community_stars = keep(user_community_stars)
    community_totals = user_community_stars.groupBy("circle").agg(
        F.sum("there").alias("size")
    )
    user_totals = user_community_stars.groupBy("user_id").agg(
        F.sum("there").alias("starred")
    )
    affinity = f"there - starred * (size / {max(star_count, 1)})"
    return (
        lookup(
            lookup(user_community_stars, community_totals, "circle"),
            user_totals,
            "user_id",
        )
        .groupBy("user_id", "starred")
        .agg(expr(f"max_by(circle, struct({affinity}, circle)) AS circle"))
    )


def _rank_candidates(stars: DataFrame) -> DataFrame:
    """Rank each list's repositories by star count, adding a 0-based ``position`` and a ``score``."""
    star_counts = keep(
        stars.selectExpr("repo_id", _CANDIDATE_LISTS_EXPR)
        .groupBy(*_CANDIDATE_LIST_KEYS, "repo_id")
        .count()
    )
    bucket = expr(f"-count * {_TIE_BUCKETS} + pmod(xxhash64(repo_id), {_TIE_BUCKETS})")
    entries = star_counts.withColumn("entry", lit(1))
    return with_preceding_total(
        entries, _CANDIDATE_LIST_KEYS, bucket, ["repo_id"], "entry"
    ).selectExpr(
        *_CANDIDATE_LIST_KEYS,
        "repo_id",
        "`preceding` AS position",
        "int(personal) + count / (count + 1) AS score",
    )
