"""Detection of rings of accounts that star the same repositories in lockstep.

A candidate window is a one-day window in which many accounts star one repository. A ring's accounts
co-occur in the candidate windows of several repositories, not necessarily on the same day, and make
up most of each window. Accounts and windows that fail either condition are pruned iteratively until
convergence. This excludes organic bursts, whose accounts star nothing else together, and popular
repositories, where lockstep accounts are a small share of the window. No pairwise comparison of
accounts is needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    struct,
)

from repotide.functions.time import SECONDS_PER_HOUR, format_rfc3339, time_bucket
from repotide.operators.graph import connected_components
from repotide.operators.joins import lookup
from repotide.operators.overlap import find_overlapping_sets
from repotide.scratch import keep, keep_as_table, observe_metrics

_REPO_WINDOW_KEYS = ["repo_id", "window"]


@dataclass(frozen=True)
class LockstepThresholds:
    """Density thresholds for classifying a group of stars as a coordinated campaign.

    Windows overlap by half, so a campaign lasting up to half a window fits entirely within one.
    """

    window_hours: int = 24
    min_accounts: int = 8
    min_repositories: int = 3
    min_share: float = 0.5


def lockstep_stars(
    stargazers: DataFrame, thresholds: LockstepThresholds = LockstepThresholds()
) -> DataFrame:
    """Return coordinated stars, each with a ``ring_id`` derived from its ring's first star.

    Candidate windows belong to the same ring if they share at least ``min_accounts`` accounts, so
    a single account in two rings does not merge them. Each ring must then meet the thresholds on
    its own, which excludes highly active users who co-occur in unrelated windows.
    """
    core = _prune_to_dense_core(
        _find_candidate_windows(stargazers, thresholds), ["user_id"], thresholds
    )
    core = core.withColumn("node", concat_ws("@", *_REPO_WINDOW_KEYS))
    memberships = core.selectExpr("node AS set_id", "user_id AS member")
    overlaps = find_overlapping_sets(memberships, min_shared=thresholds.min_accounts)
    components = connected_components(
        keep_as_table(overlaps.selectExpr("set_a a", "set_b b"))
    )
    rings = lookup(core, components, "node").withColumnRenamed("component", "ring")
    rings = _prune_to_dense_core(keep_as_table(rings), ["ring", "user_id"], thresholds)
    stars = keep(rings.select("ring", "user_id", "repo_id", "starred_at").distinct())
    first_star = F.min(struct("starred_at", "repo_id"))
    ring_id = concat_ws(
        "/", format_rfc3339(first_star["starred_at"]), first_star["repo_id"]
    )
    return lookup(
        stars, stars.groupBy("ring").agg(ring_id.alias("ring_id")), "ring"
    ).drop("ring")


def ring_members(ring_stars: DataFrame) -> DataFrame:
    """Return each ring's accounts with their lockstep star counts."""
    return ring_stars.groupBy("ring_id", "user_id").agg(
        count("*").alias("lockstep_stars")
    )


def restated_totals(stargazers: DataFrame, ring_stars: DataFrame) -> DataFrame:
    """Count each repository's stargazers with and without ring accounts.

    Restated totals exclude all stars from ring accounts, even camouflage stars outside campaigns.
    """
    ring_accounts = ring_stars.selectExpr("user_id", "true AS in_ring").distinct()
    return (
        lookup(stargazers, ring_accounts, "user_id", "left")
        .groupBy("repo_id")
        .agg(
            expr("count(*) AS stars_total"),
            expr("count_if(in_ring IS NULL) AS stars_restated"),
        )
    )


def ring_targets(stargazers: DataFrame, ring_stars: DataFrame) -> DataFrame:
    """Return one row per ring and target repository, with that repository's restated total."""
    targets = ring_stars.groupBy("ring_id", "repo_id").agg(
        count("*").alias("lockstep_stars"),
        F.min("starred_at").alias("first_star"),
        F.max("starred_at").alias("last_star"),
    )
    sizes = (
        ring_members(ring_stars)
        .groupBy("ring_id")
        .agg(count("*").alias("ring_accounts"))
    )
    totals = restated_totals(stargazers, ring_stars)
    return lookup(lookup(targets, sizes, "ring_id"), totals, "repo_id").select(
        *sizes.columns, *targets.columns[1:], *totals.columns[1:]
    )


def _find_candidate_windows(
    stargazers: DataFrame, thresholds: LockstepThresholds
) -> DataFrame:
    """Return the stars in repository windows that reach ``min_accounts``, with window totals."""
    bucket = time_bucket("starred_at", thresholds.window_hours * SECONDS_PER_HOUR // 2)
    stars = stargazers.withColumn("window", explode(array(bucket - 1, bucket)))
    window_counts = stars.groupBy(_REPO_WINDOW_KEYS).agg(count("*").alias("all_stars"))
    return keep(
        lookup(
            stars,
            window_counts.filter(col("all_stars") >= thresholds.min_accounts),
            _REPO_WINDOW_KEYS,
        )
    )


def _prune_to_dense_core(
    core: DataFrame, account_keys: list[str], thresholds: LockstepThresholds
) -> DataFrame:
    min_stars = (
        f"greatest({thresholds.min_accounts}, {thresholds.min_share} * all_stars)"
    )
    previous_size = None
    while True:
        repo_counts = core.groupBy(account_keys).agg(
            count_distinct("repo_id").alias("count")
        )
        candidate_accounts = repo_counts.filter(
            f"count >= {thresholds.min_repositories}"
        )
        core = lookup(core, candidate_accounts, account_keys, "left_semi")
        dense_windows = (
            core.groupBy(*_REPO_WINDOW_KEYS, "all_stars")
            .count()
            .filter(f"count >= {min_stars}")
        )
        core, observation = observe_metrics(
            lookup(core, dense_windows, _REPO_WINDOW_KEYS, "left_semi"), size=count("*")
        )
        core = keep_as_table(core)
        if observation.get["size"] in (0, previous_size):
            return core
        previous_size = observation.get["size"]
