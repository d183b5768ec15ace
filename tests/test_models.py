"""Test model accuracy on held-out data and check for data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from repotide.catalog import QUERIES
from repotide.defaults import FORECAST_START, TRAINING_CUTOFF
from repotide.functions.time import timestamp_literal
from repotide.models import (
    account_matching,
    bots,
    churn,
    forecast,
    pull_requests,
    queries,
)
from repotide.plans.sql import PAYLOAD_ASSETS, STARGAZERS
from repotide.sources.store import Store
from tests.helpers import (
    at,
    make_records,
    rows_of,
    run_sql,
    get_reference_sql,
    write_store,
)

# Reference queries for the non-prediction columns of each model's output.
REFERENCE_SQL = {
    "merge_prediction": """
        SELECT DISTINCT id, repo_id,
               CASE WHEN merged_at IS NOT NULL THEN true WHEN closed_at IS NOT NULL THEN false END
        FROM pull_requests WHERE created_at >= '2025-01-01'""",
    "merge_time_prediction": """
        SELECT DISTINCT id, repo_id, CASE WHEN took >= 0 THEN took / 3600 END
        FROM (SELECT *, floor(epoch(merged_at)) - floor(epoch(created_at)) AS took
              FROM pull_requests)
        WHERE created_at >= '2025-01-01'""",
    "committer_churn_prediction": """
        SELECT repo_id, raw_author, count(DISTINCT sha) FILTER (quarter = '2024-10-01') AS recent,
               count(*) FILTER (quarter = '2025-01-01') = 0
        FROM (SELECT *, date_trunc('quarter', author_date) AS quarter FROM commits)
        WHERE raw_author IS NOT NULL GROUP BY ALL HAVING recent > 0""",
    "download_forecast": f"""
        SELECT repo_id, release_name, asset_name, day::DATE,
               arg_max(download_count, (fetched_at::DATE, download_count))
                   FILTER (strftime(fetched_at, '%Y-%m') = '2025-02') AS last_known,
               max(download_count) FILTER (fetched_at::DATE = day)
        FROM {PAYLOAD_ASSETS}, range(DATE '2025-03-01', DATE '2025-03-29', INTERVAL 1 DAY) AS d(day)
        GROUP BY ALL HAVING last_known IS NOT NULL""",
    "bot_account_detection": """
        SELECT user_id, type = 'Bot', count(DISTINCT sha)
        FROM commits JOIN users ON id = user_id WHERE type IN ('Bot', 'User') GROUP BY ALL""",
    "repository_segments": """
        SELECT id, (SELECT count(DISTINCT sha) FROM commits WHERE repo_id = r.id),
               (SELECT count(DISTINCT raw_author) FROM commits WHERE repo_id = r.id),
               (SELECT count(DISTINCT id) FROM issues WHERE repo_id = r.id AND type = 'issue'),
               (SELECT count(DISTINCT id) FROM pull_requests WHERE repo_id = r.id),
               (SELECT count(DISTINCT user_id) FROM stars WHERE repo_id = r.id)
        FROM repos r""",
}


def compute_auc(labeled_scores: list[tuple]) -> float:
    positive = np.array([score for label, score in labeled_scores if label is True])[
        :, None
    ]
    negative = np.array([score for label, score in labeled_scores if label is False])
    return float((positive > negative).mean() + (positive == negative).mean() / 2)


def assert_same_predictions(left, right, *columns: str) -> None:
    left, right = rows_of(left, *columns), rows_of(right, *columns)
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-6
    )


def split_stars_by_user(folder: str) -> tuple[dict, dict]:
    train_stars = defaultdict(set)
    test_stars = defaultdict(set)
    for repo_id, user_id, starred_at in rows_of(run_sql(folder, f"FROM {STARGAZERS}")):
        (train_stars if starred_at < at("2025-01-01") else test_stars)[user_id].add(
            repo_id
        )
    return train_stars, test_stars


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_edge_case_rows_have_valid_predictions(spark, awkward, name):
    result = QUERIES[name](spark, awkward)
    actual = rows_of(result)
    upper_bound = {"probability": 1, "segment": 5}.get(result.columns[-1], math.inf)
    assert [row[:-1] for row in actual] == rows_of(
        run_sql(awkward, REFERENCE_SQL[name])
    )
    assert all(math.isfinite(row[-1]) and 0 <= row[-1] <= upper_bound for row in actual)


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [
        ("merge_prediction", "merged", 0.7),
        ("committer_churn_prediction", "churned", 0.7),
        ("bot_account_detection", "is_bot", 0.85),
    ],
)
def test_classifiers_meet_minimum_auc_on_held_out_rows(
    spark, large_sample, name, label, least
):
    labeled_scores = rows_of(QUERIES[name](spark, large_sample), label, "probability")
    assert compute_auc(labeled_scores) >= least


def test_merge_time_model_outperforms_median_baseline(spark, large_sample):
    median_sql = """
        SELECT median(epoch(merged_at - created_at) / 3600)
        FROM (SELECT DISTINCT * FROM pull_requests)
        WHERE merged_at >= created_at AND merged_at < '2025-01-01'"""
    [(median,)] = rows_of(run_sql(large_sample, median_sql))
    merged_df = queries.merge_time_prediction(spark, large_sample).dropna()
    actual, predicted = np.log1p(
        rows_of(merged_df, "actual_hours", "predicted_hours")
    ).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.9 * np.abs(actual - np.log1p(median)).mean()
    )


def test_median_forecast_error_is_small_relative_to_growth(spark, large_sample):
    observed_df = queries.download_forecast(spark, large_sample).dropna()
    last_known, actual, predicted = np.array(
        rows_of(observed_df, "last_known", "actual", "forecast")
    ).T
    assert (
        np.median(
            np.abs(predicted - actual) / np.maximum(1, np.abs(actual - last_known))
        )
        <= 0.2
    )


def test_segments_explain_most_of_the_variance(spark, large_sample):
    rows = np.array(rows_of(queries.repository_segments(spark, large_sample)))
    log_counts = np.log1p(rows[:, 1:-1])
    segment = rows[:, -1]
    scaled_features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    clusters = [scaled_features[segment == segment_id] for segment_id in range(6)]
    inertia = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert inertia <= 0.35 * (scaled_features**2).sum()
    assert clusters[0].mean() < clusters[-1].mean()


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    train_stars, test_stars = split_stars_by_user(large_sample)
    star_counts = Counter(
        repo_id for repos in train_stars.values() for repo_id in repos
    )
    popular = sorted(star_counts, key=lambda repo_id: (-star_counts[repo_id], repo_id))
    baseline_hits = sum(
        not test_stars[user].isdisjoint(
            [repo for repo in popular if repo not in train_stars[user]][:10]
        )
        for user in train_stars.keys() & test_stars.keys()
    )
    recs = rows_of(
        queries.repository_recommendations(spark, large_sample), "user_id", "repo_id"
    )
    assert (
        len({user for user, repo_id in recs if repo_id in test_stars[user]})
        >= 1.4 * baseline_hits
    )


@pytest.mark.parametrize("store", ["sample", "awkward"])
def test_recommends_ten_unstarred_repositories_per_user_when_available(
    spark, request, store
):
    folder = request.getfixturevalue(store)
    train_stars, _ = split_stars_by_user(folder)
    known_repos = set().union(*train_stars.values())
    recs_by_user = defaultdict(list)
    for user_id, *rec in rows_of(queries.repository_recommendations(spark, folder)):
        recs_by_user[user_id].append(rec)
    assert recs_by_user.keys() == {
        user for user, starred in train_stars.items() if known_repos - starred
    }
    for user_id, recs in recs_by_user.items():
        ranks, repos, scores = map(list, zip(*recs))
        eligible = known_repos - train_stars[user_id]
        assert ranks == list(range(1, min(10, len(eligible)) + 1))
        assert len(eligible.intersection(repos)) == len(repos)
        assert scores == sorted(scores, reverse=True)


def test_account_matching_recovers_held_out_links(spark, large_sample):
    tables = dict(Store(spark, large_sample))
    is_held_out = col("raw_author") < "2"
    held_out_df = tables["commits"].filter(is_held_out & isnotnull("user_id"))
    ground_truth = dict(rows_of(held_out_df.select("raw_author", "user_id").distinct()))
    masked_user_id = when(~is_held_out, col("user_id"))
    tables["commits"] = tables["commits"].withColumn("user_id", masked_user_id)
    matches = dict(
        rows_of(account_matching.match_accounts(tables), "raw_author", "user_id")
    )
    is_correct = [
        matches[author] == account
        for author, account in ground_truth.items()
        if matches[author]
    ]
    assert sum(is_correct) >= 0.9 * len(ground_truth)
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_account_matching_handles_majority_links_shared_names_and_unknown_authors(
    spark, tmp_path
):
    # The authors are synthetic test data.
    authors, commits = [], []

    def add_author_commits(
        author_id: str, name: str, repo_id: int, hour: int, accounts: list
    ) -> None:
        authors.append({"id": author_id, "name": name})
        author_date = f"2024-05-01T{hour:02d}:00"
        rows = [(f"{author_id}-{n}", account) for n, account in enumerate(accounts)]
        common_fields = {
            "raw_author": author_id,
            "repo_id": repo_id,
            "author_date": author_date,
        }
        commits.extend(make_records("sha user_id", *rows, **common_fields))

    for repo_id, letter in enumerate("abcdefghijkl"):
        for account, hour in ((100 + repo_id, 3), (200 + repo_id, 15)):
            for machine in ("home", "office"):
                add_author_commits(
                    f"{account} at {machine}",
                    f"Sam {letter}",
                    repo_id,
                    hour,
                    [account] * 3,
                )
    add_author_commits("early", "Sam a", 0, 4, [None] * 2)
    add_author_commits("late", "Sam a", 0, 14, [None] * 2)
    add_author_commits("linked", "Robin Oak", 50, 9, [9] * 99 + [1])
    commits.extend(commits[-1:] * 500)
    add_author_commits("twin", "Robin Oak", 50, 9, [None])
    add_author_commits("stranger", "Kim Elm", 50, 9, [None])
    for i in range(300):
        add_author_commits(f"root {i}", "root", 1_000 + i, i % 24, [1_000 + i])
    add_author_commits("some root", "root", 60, 9, [None])

    store = Store(spark, write_store(tmp_path, raw_authors=authors, commits=commits))
    matches = dict(
        rows_of(account_matching.match_accounts(store), "raw_author", "user_id")
    )
    assert matches == {
        "early": 100,
        "late": 200,
        "twin": 9,
        "stranger": None,
        "some root": None,
    }


def test_matches_least_active_of_three_accounts_with_same_name(
    spark, tmp_path, monkeypatch
):
    # The authors are synthetic test data.
    authors, commits = {}, []

    def add_author_commits(
        author_id: str, name: str | None, repo_id: int, accounts: list
    ) -> None:
        authors[author_id] = name
        rows = [
            (f"{author_id}-{repo_id}-{n}", account)
            for n, account in enumerate(accounts)
        ]
        common_fields = {
            "raw_author": author_id,
            "repo_id": repo_id,
            "author_date": "2024-05-01T09:00",
        }
        commits.extend(make_records("sha user_id", *rows, **common_fields))

    for repo_id, letter in enumerate("abcdef"):
        for account, count in (
            (100 + repo_id, 30),
            (200 + repo_id, 20),
            (300 + repo_id, 1),
        ):
            add_author_commits(
                f"{account} at home", f"Lee {letter}", repo_id, [account] * count
            )
            for side_repo_id in range(10 * account, 10 * account + 6):
                add_author_commits(f"{account} unnamed", None, side_repo_id, [account])
                linked_account = None if side_repo_id == 3_000 else account
                for commit_repo_id in (repo_id, side_repo_id):
                    add_author_commits(
                        f"on {side_repo_id}",
                        f"Lee {letter}",
                        commit_repo_id,
                        [linked_account],
                    )

    monkeypatch.setattr(account_matching, "_ROWS_PER_SLICE", 2)
    author_records = make_records("id name", *authors.items())
    store = Store(
        spark, write_store(tmp_path, raw_authors=author_records, commits=commits)
    )
    matches = rows_of(account_matching.match_accounts(store), "raw_author", "user_id")
    assert matches == [("on 3000", 300)]


@pytest.mark.parametrize(
    "model", [pull_requests.merge_probability, pull_requests.merge_hours]
)
def test_pull_request_outcome_does_not_leak_into_prediction(spark, sample, model):
    original_df = Store(spark, sample)["pull_requests"]
    closed_before_cutoff = coalesce("merged_at", "closed_at") < timestamp_literal(
        TRAINING_CUTOFF
    )
    outcome_cols = ("merged_at", "closed_at", "updated_at", "draft", "merge_commit_sha")
    masked_df = original_df.withColumns(
        {name: when(closed_before_cutoff, col(name)) for name in outcome_cols}
    )
    expected = model(original_df, TRAINING_CUTOFF)
    actual = model(masked_df, TRAINING_CUTOFF)
    assert_same_predictions(expected, actual, "id", expected.columns[-1])


def test_future_commits_do_not_leak_into_churn_prediction(spark, sample):
    commits = Store(spark, sample)["commits"]
    history_df = commits.filter(col("author_date") < timestamp_literal(TRAINING_CUTOFF))
    results = [
        churn.churn_probability(df, TRAINING_CUTOFF) for df in (commits, history_df)
    ]
    assert_same_predictions(*results, "repo_id", "raw_author", "probability")


def test_future_snapshots_do_not_leak_into_forecast(spark, sample):
    assets = Store(spark, sample)["assets"]
    history_df = assets.filter(col("fetched_at") < timestamp_literal(FORECAST_START))
    results = [
        forecast.download_forecast(df, FORECAST_START) for df in (assets, history_df)
    ]
    assert_same_predictions(
        *results, "repo_id", "release_name", "asset_name", "day", "forecast"
    )


def test_account_label_does_not_leak_into_its_bot_score(spark, sample):
    store = Store(spark, sample)
    scores = bots.bot_probability(store["commits"], store["users"])
    bot_id = scores.filter("is_bot").first().user_id
    relabeled_users = store["users"].withColumn(
        "type", expr(f"if(id = {bot_id}, 'User', type)")
    )
    results = [scores, bots.bot_probability(store["commits"], relabeled_users)]
    account_scores = [result.filter(f"user_id = {bot_id}") for result in results]
    assert_same_predictions(*account_scores, "user_id", "probability")
