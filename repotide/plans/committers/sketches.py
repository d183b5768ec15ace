"""Approximate distinct committer counts at any grain from stored daily sketches.

Distinct counts are not additive, but HyperLogLog sketches are mergeable, so one small sketch per
repository and day can be rolled up to any coarser grain without rescanning the commits.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from repotide.operators.calendar import DAILY
from repotide.operators.series import union
from repotide.plans.selections import authored_commits
from repotide.sources.schemas import DATE, LONG, build_struct

# 2^14 registers give a standard error below 1% in at most 16 KB, far less at low cardinality.
SKETCH_PRECISION = 14

SUMMARY_SCHEMA = build_struct(repo_id=LONG, day=DATE, authors=BinaryType())

_ROLLUP_PERIODS_EXPR = """stack(4,
    'month', date_format(day, 'yyyy-MM'),
    'quarter', concat(date_format(day, 'yyyy'), '-Q', quarter(day)),
    'year', date_format(day, 'yyyy'),
    'all', 'all') AS (grain, period)"""


def build_daily_sketches(commits: DataFrame, start: date, as_of: date) -> DataFrame:
    """Build a HyperLogLog sketch of authors for each repository and day with commits."""
    return (
        authored_commits(commits, start, as_of, DAILY)
        .groupBy("repo_id", col("period").alias("day"))
        .agg(hll_sketch_agg(xxhash64("raw_author"), SKETCH_PRECISION).alias("authors"))
    )


def committer_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Count active days and estimate distinct authors by month, quarter, year and overall.

    Rows with a null ``repo_id`` aggregate across all repositories.
    """
    global_sketches = daily_sketches.groupBy("day").agg(
        hll_union_agg("authors").alias("authors")
    )
    return (
        union([daily_sketches, global_sketches])
        .selectExpr("repo_id", "authors", _ROLLUP_PERIODS_EXPR)
        .groupBy("repo_id", "grain", "period")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("committers"),
        )
    )
