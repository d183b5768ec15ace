"""Tests for set and text similarity joins against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from repotide.operators.edits import find_similar_text_pairs
from repotide.operators.overlap import find_overlapping_sets
from repotide.plans.identities import queries
from tests.helpers import rows_of, run_sql


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    mismatch_index = next(
        (n for n, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), None
    )
    if mismatch_index is None:
        return abs(len(a) - len(b)) <= max_edits
    a, b = a[mismatch_index:], b[mismatch_index:]
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def brute_force_similar_pairs(texts) -> list[tuple]:
    pairs = combinations(sorted(texts), 2)
    return [
        (a, b, 1 if is_within_edit_distance(a, b, 1) else 2)
        for a, b in pairs
        if is_within_edit_distance(a, b, 2)
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_size"),
    [
        (2, Fraction(0), 1),
        (4, Fraction(0), 1),
        (1, Fraction(3, 10), 6),
        (1, Fraction(2, 3), 1),
    ],
)
def test_overlaps_are_exact_with_multiple_high_frequency_members(
    spark, min_shared, min_jaccard, min_size
):
    rng = random.Random(7)
    hub_probabilities = {-1: 0.95, -2: 0.75, -3: 0.3, -4: 0.12, -5: 0.12}
    sets = {
        set_id: {
            *rng.sample(range(150), rng.randrange(9)),
            *[
                hub
                for hub, probability in hub_probabilities.items()
                if rng.random() < probability
            ],
            *([-6, -7] if set_id < 40 else []),
        }
        for set_id in range(400)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= min_size
        and len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    memberships = [(set_id, member) for set_id in sets for member in sets[set_id]]
    memberships_df = spark.createDataFrame(memberships, "set_id long, member long")
    result_df = find_overlapping_sets(memberships_df, min_shared, min_jaccard, min_size)
    assert expected
    assert rows_of(result_df, "set_a", "set_b", "shared") == expected


def test_member_shared_by_all_sets_does_not_cause_join_explosion(spark):
    sets_df = spark.range(300_000).selectExpr(
        "id AS set_id", "explode(array(-1, id div 2)) AS member"
    )
    assert find_overlapping_sets(sets_df, min_shared=2).count() == 150_000


def test_universal_members_reaching_min_overlap_do_not_cause_join_explosion(spark):
    pair_members_expr = "transform(sequence(0, 5), n -> 6 * (id div 2) + n)"
    members_expr = (
        f"explode(concat(array(-1L, -2L, -3L, -4L), {pair_members_expr})) AS member"
    )
    sets_df = spark.range(60_000).selectExpr("id AS set_id", members_expr)
    assert find_overlapping_sets(sets_df, min_jaccard=Fraction(3, 10)).count() == 30_000


def test_similar_text_pairs_match_brute_force_for_short_and_long_texts(spark):
    rng, alphabet = random.Random(8), "ab é😀"
    texts = {"", "a"}
    for length in [3, 10, 17, *range(62, 69), 300]:
        original = rng.choices(alphabet, k=length)
        for _ in range(14):
            chars = list(original)
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(chars) + 1)
                inserted = rng.sample(alphabet, rng.randrange(2))
                chars[position : position + rng.randrange(2)] = inserted
            texts.add("".join(chars))
    result_df = find_similar_text_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string")
    )
    assert rows_of(result_df) == brute_force_similar_pairs(texts)


def test_long_common_prefix_and_suffix_do_not_cause_join_explosion(spark):
    infix_expr = "left(md5(string(id div 2)), 20 + 2 * (id % 2))"
    texts_df = spark.range(20_000).selectExpr(
        f"concat(repeat('a', 32), {infix_expr}, repeat('z', 20)) text"
    )
    assert find_similar_text_pairs(texts_df).groupBy("distance").count().collect() == [
        (2, 10_000)
    ]


@pytest.mark.parametrize("store", ["sample", "awkward"])
def test_similar_author_names_match_brute_force(spark, request, store):
    store_dir = request.getfixturevalue(store)
    name_rows = rows_of(
        run_sql(store_dir, "SELECT name FROM raw_authors WHERE length(name) >= 10")
    )
    name_counts = Counter(name for (name,) in name_rows)
    expected = [
        (a, b, distance, name_counts[a], name_counts[b])
        for a, b, distance in brute_force_similar_pairs(name_counts)
    ]
    assert expected
    assert rows_of(queries.similar_author_names(spark, store_dir)) == expected
