"""Exact set similarity join that avoids an all-pairs comparison.

Candidate pairs come from a self-join on members, so one member of a million sets would pair them
all. However, a set that needs k shared members can exclude k - 1 from the join without missing a
match (prefix filtering; Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each set's most frequent members therefore form a suffix, which is checked only
for the candidate pairs generated from the remaining members, the prefix.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, least

from repotide.operators.joins import lookup
from repotide.operators.series import union_and_sum
from repotide.scratch import keep

# A member of at most this many sets adds so few candidates that it always stays in the prefix.
LOW_FREQUENCY_THRESHOLD = 32

_TILE_SIZE = 256
_PAIR_COLUMNS = ["small", "large", "small_size", "large_size"]


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_size: int = 1,
) -> DataFrame:
    """Return all set pairs meeting the size and overlap thresholds, with exact ``shared`` counts.

    ``memberships`` holds distinct pairs of ``set_id`` and ``member``. The result has ``set_a`` <
    ``set_b``, their sizes, and their ``jaccard`` similarity.
    """
    threshold = _OverlapThreshold(min_shared, min_jaccard)
    entries = _with_suffix_cutoffs(
        _build_index_entries(memberships, max(min_size, min_shared)), threshold
    )

    # Any shared member missed by the prefix join is in the suffix with the lower frequency
    # cutoff, so only that suffix has to be checked.
    max_overlap = "(shared + zeroifnull(reserve.held))"
    candidates = keep(
        _match_prefixes(entries)
        .filter(threshold.is_met("small_size", "large_size"))
        .groupBy(
            *_PAIR_COLUMNS, least("small_reserve", "large_reserve").alias("reserve")
        )
        .agg(count("*").alias("shared"))
        .filter(
            threshold.is_met(max_overlap, f"small_size + large_size - {max_overlap}")
        )
    )
    union_size = "small_size + large_size - shared"
    return (
        union_and_sum(
            [candidates.drop("reserve"), _match_suffixes(candidates, entries)],
            _PAIR_COLUMNS,
        )
        .filter(threshold.is_met("shared", union_size))
        .selectExpr(
            "least(small, large) AS set_a",
            "greatest(small, large) AS set_b",
            "if(small < large, small_size, large_size) AS size_a",
            "if(small < large, large_size, small_size) AS size_b",
            "shared",
            f"shared / ({union_size}) AS jaccard",
        )
    )


@dataclass(frozen=True)
class _OverlapThreshold:
    shared: int
    jaccard: Fraction

    def is_met(self, overlap: str, union_size: str) -> str:
        """Build the threshold's SQL predicate with integer arithmetic to avoid rounding errors."""
        meets_jaccard = f"{self.jaccard.denominator} * {overlap} >= {self.jaccard.numerator} * ({union_size})"
        return f"({overlap} >= {self.shared} AND {meets_jaccard})"


def _build_index_entries(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add set ``size`` and member frequency (``reach``); drop small sets and unshared members."""
    memberships = keep(memberships)
    set_sizes = memberships.groupBy("set_id").agg(count("*").alias("size"))
    member_frequencies = memberships.groupBy("member").agg(count("*").alias("reach"))
    eligible_memberships = lookup(
        memberships, set_sizes.filter(f"size >= {min_size}"), "set_id"
    )
    return keep(
        lookup(eligible_memberships, member_frequencies.filter("reach > 1"), "member")
    )


def _with_suffix_cutoffs(entries: DataFrame, threshold: _OverlapThreshold) -> DataFrame:
    """Add the frequency at which each set's suffix starts, as a pair's smaller and larger set.

    The smaller set can have a longer suffix, since the other is known to be at least as large.
    """

    def cutoff_sql(min_union_size: str) -> str:
        below_threshold = f"NOT {threshold.is_met('held', min_union_size)}"
        return f"min(struct(reach, held, set_id)) FILTER (WHERE {below_threshold})"

    frequency_window = Window.partitionBy("set_id").orderBy(desc("reach"))
    cutoffs = (
        entries.filter(f"reach > {LOW_FREQUENCY_THRESHOLD}")
        .groupBy("set_id", "size", "reach")
        .count()
        .withColumn("held", F.sum("count").over(frequency_window))
        .groupBy("set_id")
        .agg(
            expr(cutoff_sql("2 * size - held")).alias("small_reserve"),
            expr(cutoff_sql("size")).alias("large_reserve"),
        )
    )
    return lookup(entries, cutoffs, "set_id", "left")


def _match_prefixes(entries: DataFrame) -> DataFrame:
    """Return one row per set pair and member that appears in both prefixes.

    To limit skew, the rows of a frequent prefix member are split into tiles. Each tile has its own
    join key, which distributes the member's pairs across tasks.
    """
    sides = ("small", "large")
    in_prefix = {side: f"(reach >= {side}_reserve.reach) IS NOT TRUE" for side in sides}
    tile_count_aggs = [
        expr(f"ceil(count_if({in_prefix[side]}) / {_TILE_SIZE}) AS {side}_tiles")
        for side in sides
    ]
    tile_counts = (
        entries.filter(f"reach > {_TILE_SIZE}").groupBy("member").agg(*tile_count_aggs)
    )
    tiled = keep(
        lookup(entries.filter(in_prefix["large"]), tile_counts, "member", "left")
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return tiled.filter(in_prefix[side]).selectExpr(
            "member",
            f"set_id AS {side}",
            f"size AS {side}_size",
            f"{side}_reserve",
            f"pmod(xxhash64(set_id), greatest({side}_tiles, 1)) AS {side}_tile",
            f"explode(sequence(0, greatest({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
        )

    # Force a sort-merge join: Spark's size estimates ignore tiling and could trigger a broadcast.
    small = build_join_side("small", "large")
    large = build_join_side("large", "small").hint("merge")
    return small.join(large, ["member", "small_tile", "large_tile"]).filter(
        "if(small_size = large_size, small < large, small_size < large_size)"
    )


def _match_suffixes(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per candidate pair and suffix member that is also in the other set."""
    pairs_with_suffix = candidates.filter("reserve IS NOT NULL").selectExpr(
        *_PAIR_COLUMNS,
        "reserve.reach AS from_reach",
        "reserve.set_id AS holder",
        "if(reserve.set_id = small, large, small) AS set_id",
    )
    frequent_entries = entries.filter(f"reach > {LOW_FREQUENCY_THRESHOLD}")
    suffix_entries = frequent_entries.filter("reach >= small_reserve.reach").selectExpr(
        "set_id holder", "member", "reach"
    )
    probes = lookup(pairs_with_suffix, suffix_entries, "holder").filter(
        "reach >= from_reach"
    )
    matches = lookup(
        probes,
        frequent_entries.select("set_id", "member"),
        ["set_id", "member"],
        "left_semi",
    )
    return matches.selectExpr(*_PAIR_COLUMNS, "1 AS shared")
