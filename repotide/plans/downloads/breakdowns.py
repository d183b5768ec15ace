"""Downloads by asset, platform and release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    stack,
    try_divide,
    when,
)

from repotide.functions.text import first_matching_token
from repotide.functions.time import MICROS_PER_DAY
from repotide.operators.calendar import MONTHLY, WEEKLY
from repotide.operators.joins import lookup
from repotide.plans.downloads import COUNTER_KEYS
from repotide.plans.selections import payload_assets
from repotide.scratch import keep

# Operating system and CPU architecture tokens used in release file names.
OPERATING_SYSTEMS = ("linux", "darwin", "windows", "freebsd")
ARCHITECTURES = ("amd64", "arm64", "arm", "386")


def asset_peak_downloads(assets: DataFrame) -> DataFrame:
    """Return each asset name's peak count per week and month, with its share of the period total.

    Both grains come from one scan. Totals are joined back instead of computed over a window
    because the number of assets per repository is unbounded.
    """
    periods = stack(
        lit(2),
        lit(WEEKLY.name),
        WEEKLY.period_of("fetched_at"),
        lit(MONTHLY.name),
        MONTHLY.period_of("fetched_at"),
    )
    period_keys = ["repo_id", "grain", "period"]
    peaks = keep(
        payload_assets(assets)
        .select("*", periods.alias("grain", "period"))
        .groupBy(*period_keys, "asset_name")
        .agg(expr("max(struct(download_count AS downloads, id, release_name)) AS peak"))
    )
    totals = peaks.groupBy(*period_keys).agg(F.sum("peak.downloads").alias("total"))
    label = when(col("grain") == WEEKLY.name, WEEKLY.label("period"))
    return lookup(peaks, totals, period_keys).select(
        "repo_id",
        "grain",
        label.otherwise(MONTHLY.label("period")).alias("period"),
        "asset_name",
        "peak.downloads",
        "peak.release_name",
        try_divide("peak.downloads", "total").alias("share"),
    )


def sum_downloads_by_platform(assets: DataFrame) -> DataFrame:
    """Sum lifetime downloads by the operating system and architecture parsed from asset names."""
    fallback = lit("other")
    repo_total = F.sum("downloads").over(Window.partitionBy("repo_id"))
    return (
        payload_assets(assets)
        .groupBy(*COUNTER_KEYS)
        .agg(F.max("download_count").alias("peak"))
        .groupBy(
            "repo_id",
            coalesce(
                first_matching_token("asset_name", OPERATING_SYSTEMS), fallback
            ).alias("os"),
            coalesce(first_matching_token("asset_name", ARCHITECTURES), fallback).alias(
                "arch"
            ),
        )
        .agg(count("*").alias("counters"), F.sum("peak").alias("downloads"))
        .withColumn("share", try_divide("downloads", repo_total))
    )


def release_adoption(
    assets: DataFrame, milestone_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Return each release's downloads at each of ``milestone_days`` and at its latest snapshot.

    A milestone uses the last snapshot within that many days of the release's first. It is null
    until the repository has been fetched at or after the cutoff, since the count could still grow.
    """
    release_keys = ["repo_id", "release_name"]
    totals = keep(
        payload_assets(assets)
        .groupBy(*COUNTER_KEYS, "fetched_at")
        .agg(F.max("download_count").alias("peak"))
        .groupBy(*release_keys, "fetched_at")
        .agg(F.sum("peak").alias("total"))
    )
    first_seen = totals.groupBy(*release_keys).agg(
        F.min("fetched_at").alias("first_seen")
    )
    last_fetch = totals.groupBy("repo_id").agg(F.max("fetched_at").alias("last_fetch"))

    def build_age_expr(timestamp_col: str) -> str:
        return f"unix_micros({timestamp_col}) - unix_micros(first_seen)"

    age_limits = {f"downloads_{days}": days * MICROS_PER_DAY for days in milestone_days}
    milestones = (
        lookup(totals, first_seen, release_keys)
        .groupBy(*release_keys, "first_seen")
        .agg(
            *[
                expr(
                    f"max_by(total, fetched_at) FILTER (WHERE {build_age_expr('fetched_at')} <= {limit})"
                ).alias(name)
                for name, limit in age_limits.items()
            ],
            max_by("total", "fetched_at").alias("downloads_latest"),
        )
    )
    return lookup(milestones, last_fetch, "repo_id").selectExpr(
        *release_keys,
        "first_seen",
        *[
            f"if({build_age_expr('last_fetch')} >= {limit}, {name}, NULL) AS {name}"
            for name, limit in age_limits.items()
        ],
        "downloads_latest",
    )
