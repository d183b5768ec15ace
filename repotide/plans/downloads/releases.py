"""Repository activity before and after each release."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
    zeroifnull,
)

from repotide.functions.time import (
    MICROS_PER_DAY,
    ONE_DAY,
    SECONDS_PER_DAY,
    timestamp_literal,
    time_bucket,
)
from repotide.operators.joins import lookup
from repotide.operators.series import union
from repotide.plans.selections import (
    human_stars,
    payload_assets,
    ready_pull_requests,
    true_issues,
)
from repotide.sources.store import Tables

_RELEASE_TIME_KEYS = ["repo_id", "first_seen"]


def release_impact(tables: Tables, as_of: date, days: int) -> DataFrame:
    """Count new stargazers, issues and pull requests in the ``days`` before and after each release.

    A release is dated by its first snapshot. Releases in a repository's initial snapshot are
    excluded because their age is unknown. A release is ``complete`` if its post-release window has
    ended by ``as_of``. To bound the range join, events are matched only to releases in the same or
    an adjacent time bucket.
    """
    all_releases = payload_assets(tables["assets"]).groupBy("repo_id", "release_name")
    all_releases = all_releases.agg(F.min("fetched_at").alias("first_seen"))
    first_snapshots = all_releases.groupBy("repo_id").agg(
        F.min("first_seen").alias("earliest")
    )
    releases = lookup(all_releases, first_snapshots, "repo_id").filter(
        "first_seen > earliest"
    )

    sources = {
        "stars": human_stars(tables["stars"], tables["users"])[
            "repo_id", "user_id", "starred_at"
        ],
        "issues": true_issues(tables["issues"])["repo_id", "id", "created_at"],
        "pr": ready_pull_requests(tables["pull_requests"])[
            "repo_id", "id", "created_at"
        ],
    }
    events = union(
        df.toDF("repo_id", "item", "time").withColumn("kind", lit(kind))
        for kind, df in sources.items()
    ).withColumn("slot", time_bucket("time", days * SECONDS_PER_DAY))
    bucket = time_bucket("first_seen", days * SECONDS_PER_DAY)
    release_buckets = releases.select(_RELEASE_TIME_KEYS).distinct()
    release_buckets = release_buckets.withColumn(
        "slot", explode(sequence(bucket - 1, bucket + 1))
    )

    window_micros = days * MICROS_PER_DAY
    offset_micros = unix_micros("time") - unix_micros("first_seen")
    count_exprs = {
        f"{kind}_{side}": count_if((col("kind") == kind) & (col("side") == side))
        for kind in sources
        for side in ("before", "after")
    }
    counts = (
        lookup(events, release_buckets, ["repo_id", "slot"])
        .filter((offset_micros >= -window_micros) & (offset_micros < window_micros))
        .withColumn("side", when(offset_micros < 0, "before").otherwise("after"))
        .select(*_RELEASE_TIME_KEYS, "kind", "item", "side")
        .distinct()
        .groupBy(_RELEASE_TIME_KEYS)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    is_complete = unix_micros("first_seen") + window_micros <= unix_micros(
        timestamp_literal(as_of + ONE_DAY)
    )
    return lookup(releases, counts, _RELEASE_TIME_KEYS, "left").select(
        *all_releases.columns,
        *[zeroifnull(name).alias(name) for name in count_exprs],
        is_complete.alias("complete"),
    )
