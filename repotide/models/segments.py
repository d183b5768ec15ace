"""Repository segmentation by volume and mix of activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
)

from repotide.operators.series import fill_metric_defaults, union_and_sum
from repotide.plans.selections import true_issues
from repotide.scratch import keep, observe_metrics
from repotide.sources.store import Tables

NUM_SEGMENTS = 6

_SEED = 7


def lifetime_counts(tables: Tables) -> DataFrame:
    """Count distinct commits, committers, issues, pull requests and stargazers per known repo."""
    metric_sources = {
        "commits": (tables["commits"], "sha"),
        "committers": (tables["commits"], "raw_author"),
        "issues": (true_issues(tables["issues"]), "id"),
        "pull_requests": (tables["pull_requests"], "id"),
        "stargazers": (tables["stars"], "user_id"),
    }
    metric_dfs = [
        df.select("repo_id", column)
        .dropna()
        .distinct()
        .selectExpr("repo_id", f"1 AS {name}")
        for name, (df, column) in metric_sources.items()
    ]
    known_repos = tables["repos"].selectExpr("id AS repo_id", "1 AS known")
    totals = (
        union_and_sum([*metric_dfs, known_repos], ["repo_id"])
        .filter("known > 0")
        .drop("known")
    )
    return fill_metric_defaults(totals, list(metric_sources))


def assign_segments(counts: DataFrame) -> DataFrame:
    """Add a ``segment`` to :func:`lifetime_counts`, numbered from least to most active.

    k-means runs on standardised log counts, so that neither the largest repositories nor the
    metric with the largest scale dominates the clustering.
    """
    metrics = [name for name in counts.columns if name != "repo_id"]
    counts, observation = observe_metrics(
        counts,
        rows=count("*"),
        **{f"{name}_mean": avg(log1p(name)) for name in metrics},
        **{f"{name}_spread": stddev_pop(log1p(name)) for name in metrics},
    )
    counts, stats = keep(counts), observation.get
    if not stats["rows"]:
        return counts.withColumn("segment", lit(0))
    scaled_features = [
        (log1p(name) - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        for name in metrics
    ]
    vectors = counts.select(array_to_vector(array(*scaled_features)).alias("features"))
    centroids = sorted(
        KMeans(k=NUM_SEGMENTS, seed=_SEED, tol=0.01).fit(vectors).clusterCenters(),
        key=sum,
    )
    distances = array(
        *[
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in centroids
        ]
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return counts.withColumn("segment", nearest.cast("int"))
