"""Test calendar, interval, ranking and run operators against plain Python equivalents."""

import random
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from repotide.operators.calendar import (
    DAILY,
    GRAINS,
    WEEKLY,
    Calendar,
    day_spine,
    weeks,
)
from repotide.operators.changes import diff_rows
from repotide.operators.expand import repeat_rows
from repotide.operators.intervals import interval_stock, with_lifecycle
from repotide.operators.joins import lookup
from repotide.operators.presence import (
    actor_presence,
    calendar_activity_status,
    with_activity_status,
)
from repotide.operators.ranking import exact_percentiles
from repotide.operators.runs import merge_sessions, build_state_intervals
from tests.helpers import assert_results_equal, at, sort_rows, rows_of

NEW_YEAR = at("2025-01-01")
DAYS = st.dates(date(2016, 1, 1), date(2030, 12, 31))
TIMES = st.none() | st.integers(-500, 500).map(
    lambda hours: NEW_YEAR + timedelta(hours=hours)
)


@given(start=DAYS, length=st.integers(-5, 400))
def test_calendar_contains_exactly_the_weeks_in_date_range(start, length):
    calendar = weeks(start, start + timedelta(days=length))
    labels = {f"{start + timedelta(days=n):%Y-%W}" for n in range(max(length, 0) + 1)}
    assert [f"{period:%Y-%W}" for period in calendar.periods] == sorted(labels)
    assert f"{calendar.last_day:%Y-%W}" in labels
    assert f"{calendar.last_day + timedelta(days=1):%Y-%W}" not in labels
    assert f"{calendar.opening:%Y-%W}" not in labels


@pytest.mark.parametrize("grain", GRAINS.values(), ids=list(GRAINS))
def test_spark_and_python_period_boundaries_match(spark, grain):
    calendar = Calendar(grain, date(2016, 12, 29), date(2024, 1, 3))
    days = day_spine(spark.range(1), lit(calendar.start), lit(calendar.end))
    actual = rows_of(days.select(grain.start("day")).distinct())
    assert tuple(period for (period,) in actual) == calendar.periods


def test_day_spine_returns_only_start_when_end_precedes_start(spark):
    days = day_spine(spark.range(1), lit(date(2030, 1, 5)), lit(date(2030, 1, 1)))
    assert rows_of(days, "day") == [(date(2030, 1, 5),)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(items=st.lists(st.tuples(TIMES, TIMES), min_size=10, max_size=60))
def test_interval_stock_matches_brute_force_counts(spark, items):
    calendar = weeks(date(2024, 12, 18), date(2025, 1, 8))
    df = spark.createDataFrame(items, "created_at timestamp, closed_at timestamp")
    period_ends = [*calendar.periods[1:], calendar.last_day + timedelta(days=1)]

    def is_before(timestamp, end):
        return timestamp is not None and timestamp.date() < end

    assert rows_of(interval_stock(with_lifecycle(df, WEEKLY), [], calendar)) == [
        (
            period,
            sum(
                is_before(created, end) and not is_before(closed, end)
                for created, closed in items
            ),
            sum(is_before(closed, end) for _, closed in items),
        )
        for period, end in zip(calendar.periods, period_ends)
    ]


def test_bitmap_and_window_activity_status_match(spark):
    calendar = Calendar(DAILY, date(2024, 1, 1), date(2024, 7, 10))
    events = spark.range(3_000).selectExpr(
        "nullif(id % 9, 0) AS actor",
        "date_add(DATE '2024-01-01', int(pmod(xxhash64(id), 200) - id % 9 + 4)) AS period",
    )
    window_df = (
        with_activity_status(actor_presence(events, [], "actor"), [], "actor", DAILY)
        .filter(calendar.holds("period"))
        .withColumn(
            "is_recurrent", col("is_recurrent") & (col("period") > calendar.first)
        )
    )
    assert calendar.length == 3 * 64
    assert_results_equal(
        calendar_activity_status(events, [], "actor", calendar),
        window_df.drop("first_period"),
    )


def test_exact_percentiles_match_numpy_across_blocks_and_ties(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([0, 7, rng.randint(-(10**6), 10**7)]) for _ in range(size)]
        for size in (1, 2, 11, 101, 2_000)
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k long, v long"
    )
    percentiles = {f"p{percent}": percent for percent in (0, 50, 90, 99, 100)}
    actual = rows_of(exact_percentiles(df, ["k"], "v", percentiles))
    assert [row[:2] for row in actual] == [(size, size) for size in groups]
    for key, _, *values in actual:
        assert values == pytest.approx(
            np.percentile(groups[key], list(percentiles.values()))
        )


def test_state_intervals_are_merged_across_days(spark):
    rng = random.Random(4)
    observations = [
        (key, NEW_YEAR + timedelta(hours=hour), rng.choice("aaab"))
        for key in range(20)
        for hour in sorted(rng.sample(range(200), 3 * key + 1))
    ]
    run_starts = [
        next(run) for _, run in groupby(observations, lambda row: (row[0], row[2]))
    ]
    expected = []
    for _, group in groupby(run_starts, lambda row: row[0]):
        intervals = list(group)
        ends = [*(row[1] for row in intervals[1:]), None]
        expected += [
            (*row, n, end) for n, (row, end) in enumerate(zip(intervals, ends), 1)
        ]
    df = spark.createDataFrame(observations, "id long, time timestamp, state string")
    assert rows_of(build_state_intervals(df, "id", "time", "state")) == sort_rows(
        expected
    )


def test_sessions_split_only_when_gap_exceeds_threshold(spark):
    def at_minute(n):
        return NEW_YEAR + timedelta(minutes=n)

    spans = [(0, 0), (60, 60), (121, 400), (200, 200), (460, 460), (521, 521)]
    partial_sessions = spark.createDataFrame(
        [(1, at_minute(start), at_minute(end), 1) for start, end in spans],
        "k long, session_start timestamp, session_end timestamp, events long",
    )
    assert rows_of(
        merge_sessions(partial_sessions, ["k"], 3_600, "events").drop("k")
    ) == [
        (at_minute(0), at_minute(60), 2),
        (at_minute(121), at_minute(460), 3),
        (at_minute(521), at_minute(521), 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    facts = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, f string"
    )
    dimension = spark.createDataFrame(
        [(1, "x"), (3, "y"), (None, "z")], "k long, d string"
    )
    assert rows_of(lookup(facts, dimension, "k", how)) == rows_of(
        facts.join(dimension, "k", how)
    )


def test_lookup_matches_int_and_long_join_keys(spark):
    int_keys_df = spark.range(2).selectExpr("int(id) AS id")
    assert rows_of(lookup(spark.range(3), int_keys_df, "id")) == [(0,), (1,)]


def test_repeat_rows_is_exact_at_chunk_boundaries(spark):
    counts = [1, 4_095, 4_096, 4_097, 10_000]
    df = spark.createDataFrame([(n, n) for n in counts], "k long, times long")
    expected = [(n, copy_index) for n in counts for copy_index in range(n)]
    assert rows_of(repeat_rows(df, "times"), "k", "copy") == expected


def test_diff_rows_distinguishes_null_values_from_missing_rows(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, 3), (4, 4)], "k long, v long"
    )
    new_df = spark.createDataFrame(
        [(1, None), (3, None), (4, 4), (5, 5)], "k long, v long"
    )
    changes = diff_rows(old_df, new_df, ["k"]).selectExpr(
        "k", "old IS NULL AS a", "new IS NULL AS b"
    )
    assert rows_of(changes) == [(2, False, True), (3, False, False), (5, True, False)]
