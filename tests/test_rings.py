"""Tests that synthetic star rings are detected and similar organic activity is not flagged."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from repotide.plans.stars import queries
from tests.helpers import at, make_records, rows_of, write_store

# Account 1,019 belongs to both rings.
FIRST_RING = range(1_000, 1_020)
SECOND_RING = range(1_019, 1_029)
POPULAR_REPO_IDS = (1, 2, 3)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(10)

    def generate_stars(accounts, repo_ids, start: str, hours: int) -> list[tuple]:
        return [
            (account, repo_id, at(start) + timedelta(minutes=rng.randrange(60 * hours)))
            for account in accounts
            for repo_id in repo_ids
        ]

    stars = [
        *generate_stars(FIRST_RING, (10, 11, 12), "2024-03-01T19:00", hours=10),
        *generate_stars(FIRST_RING[8:], (13, 14, 15), "2024-09-01", hours=3),
        *generate_stars(
            FIRST_RING[:5], (1,), "2024-06-01", hours=2_000
        ),  # Camouflage stars
        *generate_stars(SECOND_RING, (20, 21, 22), "2024-03-01T19:00", hours=2) * 2,
        *generate_stars([7], (10,), "2024-03-01T20:00", hours=1),  # Unrelated account
        *generate_stars(
            range(200), (30,), "2024-04-01", hours=5
        ),  # Organic spike from publicity
        *generate_stars(
            range(40), (31, 32, 33), "2024-01-01", hours=8_000
        ),  # Shared interests over a year
        *generate_stars(
            range(300, 310), POPULAR_REPO_IDS, "2024-05-01", hours=6
        ),  # Front-page traffic
        *[
            star
            for repo_id in POPULAR_REPO_IDS
            for star in generate_stars(
                range(50 * repo_id, 50 * repo_id + 40), (repo_id,), "2024-05-01", 6
            )
        ],
        (7, 11, None),
        (9_999, 10, "2024-03-01T20:00"),
    ]
    user_records = make_records(
        "id", *zip({*range(400), *FIRST_RING, *SECOND_RING}), type="User"
    )
    star_records = make_records("user_id repo_id starred_at", *stars)
    return write_store(
        tmp_path_factory.mktemp("rings"), users=user_records, stars=star_records
    )


def group_by_ring(df) -> list[list[tuple]]:
    rings = groupby(rows_of(df), lambda row: row[0])
    return sorted([row[1:] for row in rows] for _, rows in rings)


def test_ring_members_match_synthetic_rings_exactly(spark, folder):
    assert group_by_ring(queries.star_ring_members(spark, folder)) == [
        [(account, 3 if account < 1_008 else 6) for account in FIRST_RING],
        [(account, 3) for account in SECOND_RING],
    ]


def test_restated_target_totals_exclude_ring_stars(spark, folder):
    targets_df = queries.coordinated_star_groups(spark, folder).drop(
        "first_star", "last_star"
    )
    assert group_by_ring(targets_df) == [
        [(10, repo_id, 10, 10, 0) for repo_id in (20, 21, 22)],
        [
            (20, 10, 20, 21, 1),
            *[(20, repo_id, 20, 20, 0) for repo_id in (11, 12)],
            *[(20, repo_id, 12, 12, 0) for repo_id in (13, 14, 15)],
        ],
    ]


def test_restated_totals_exclude_camouflage_and_keep_organic_stars(spark, folder):
    totals_df = queries.restated_star_totals(spark, folder).filter(
        "repo_id IN (1, 2, 30, 31)"
    )
    assert rows_of(totals_df) == [
        (1, 55, 50),
        (2, 50, 50),
        (30, 200, 200),
        (31, 40, 40),
    ]


def test_detects_ring_that_stars_one_repository_per_day(spark, tmp_path):
    stars = [
        (user, day, f"2024-03-{day}T12:00")
        for user in range(50)
        for day in range(10, 20)
    ]
    store_dir = write_store(
        tmp_path,
        users=make_records("id", *zip(range(50)), type="User"),
        stars=make_records("user_id repo_id starred_at", *stars),
    )
    assert group_by_ring(queries.star_ring_members(spark, store_dir)) == [
        [(user, 10) for user in range(50)]
    ]
