"""Bot detection from commit behaviour."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    expr,
    get,
    length,
    log1p,
    sin,
    substring_index,
    weekday,
    xxhash64,
)

from repotide.functions.time import (
    SECONDS_PER_HOUR,
    cyclical_time_angle,
    elapsed_seconds,
    utc_day,
)
from repotide.models.linear import fit_logistic
from repotide.plans.selections import BOT, HUMAN
from repotide.scratch import keep
from repotide.session import run_concurrently

NUM_FOLDS = 4


def bot_probability(commits: DataFrame, users: DataFrame) -> DataFrame:
    """Predict the probability that each committing account is a bot, using only its commits.

    Labels come from the registered account type. Predictions are out-of-fold, so a bot that is
    registered as a person still scores high.
    """
    labels = users.filter(col("type").isin(BOT, HUMAN)).selectExpr(
        "id AS user_id", f"type = '{BOT}' AS is_bot"
    )
    account_features = _build_account_features(commits)
    features = [
        name
        for name in account_features.columns
        if name not in ("user_id", "commits", "fold")
    ]
    accounts = keep(account_features.join(labels, "user_id"))
    models = run_concurrently(
        commits.sparkSession,
        *[
            partial(
                fit_logistic, accounts.filter(col("fold") != fold), "is_bot", features
            )
            for fold in range(NUM_FOLDS)
        ],
    )
    probability = get(array(*[model.probability() for model in models]), "fold")
    return accounts.select(
        "user_id", "is_bot", "commits", probability.alias("probability")
    )


def _build_account_features(commits: DataFrame) -> DataFrame:
    """Build behavioural features per account, reducing messages to numbers before any shuffle."""
    cycle_angles = {
        "day": cyclical_time_angle("author_date"),
        "hour": cyclical_time_angle("author_date", SECONDS_PER_HOUR),
    }
    commit_features = {
        "on_weekend": weekday(utc_day("author_date")) >= 5,
        "applied_at_once": elapsed_seconds("author_date", "committer_date") == 0,
        "names_a_version": col("message").rlike(r"\d\.\d"),
        "has_body": col("message").contains("\n"),
        "log_length": log1p(length("message")),
    }
    numeric_features = {
        **{name: feature.cast("double") for name, feature in commit_features.items()},
        **{f"{cycle}_x": cos(angle) for cycle, angle in cycle_angles.items()},
        **{f"{cycle}_y": sin(angle) for cycle, angle in cycle_angles.items()},
    }
    linked_commits = commits.filter("user_id IS NOT NULL")
    distinct_commits = linked_commits.groupBy("user_id", "sha").agg(
        F.min("repo_id").alias("repo_id"),
        F.min(xxhash64(substring_index("message", " ", 1))).alias("opening_word"),
        *[F.min(feature).alias(name) for name, feature in numeric_features.items()],
    )
    # Mean pairwise cosine similarity of commit times: 0 if random, near 1 if scheduled.
    regularity_features = [
        expr(
            f"(pow(sum({cycle}_x), 2) + pow(sum({cycle}_y), 2) - count({cycle}_x))"
            f" / pow(count(*), 2) AS same_time_of_{cycle}"
        )
        for cycle in cycle_angles
    ]
    return distinct_commits.groupBy("user_id").agg(
        expr("count(*) AS commits"),
        expr(f"int(pmod(min(xxhash64(sha)), {NUM_FOLDS})) AS fold"),
        expr("ln(count(*)) AS log_commits"),
        expr("ln(approx_count_distinct(repo_id, 0.15)) AS log_repositories"),
        expr("ln(approx_count_distinct(opening_word, 0.15)) AS log_opening_words"),
        *[avg(name).alias(name) for name in commit_features],
        *regularity_features,
    )
