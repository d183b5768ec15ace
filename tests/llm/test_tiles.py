"""Partitioning a group into tiles preserves every required pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

from repotide.llm.batches import column
from repotide.llm.tiles import connect_within_groups, assign_to_tiles
from tests.helpers import rows_of


def test_each_pair_with_non_core_member_is_compared_exactly_once(spark):
    members_df = spark.range(60).selectExpr(
        "0L AS group", "id", "0.1D AS load", "id < 35 AS core"
    )
    tiles = defaultdict(list)
    for row in assign_to_tiles(members_df).orderBy("id").collect():
        tiles[row.low, row.high].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for (low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.slice != b.slice
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if pair[1] >= 35
    )


def test_finds_single_edge_in_large_group(spark):
    def build_adjacency(batch, row_indices):
        is_endpoint = column(batch, "id")[row_indices] % 199 == 0
        return is_endpoint[:, :, None] & is_endpoint[:, None, :]

    members_df = spark.range(200).selectExpr("0L AS group", "id", "0.1D AS load")
    actual = rows_of(
        connect_within_groups(members_df, spark.range(200), build_adjacency)
    )
    assert actual in ([(0, 0), (199, 0)], [(0, 199), (199, 199)])
