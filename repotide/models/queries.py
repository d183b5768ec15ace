"""Entry points that train and apply each model on the data in a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import FORECAST_START, TRAINING_CUTOFF
from repotide.models import (
    account_matching,
    bots,
    churn,
    forecast,
    pull_requests,
    recommendations,
    segments,
)
from repotide.plans.selections import stargazers
from repotide.sources.store import Store


def merge_prediction(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each new pull request will be merged."""
    return pull_requests.merge_probability(
        Store(spark, folder)["pull_requests"], cutoff
    )


def merge_time_prediction(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict how long each new pull request will take to merge."""
    return pull_requests.merge_hours(Store(spark, folder)["pull_requests"], cutoff)


def committer_churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each active committer will not commit in the next quarter."""
    return churn.churn_probability(Store(spark, folder)["commits"], cutoff)


def download_forecast(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast each download counter's daily value for the next four weeks."""
    return forecast.download_forecast(Store(spark, folder)["assets"], cutoff)


def repository_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster repositories into six segments for peer comparison."""
    return segments.assign_segments(segments.lifetime_counts(Store(spark, folder)))


def repository_recommendations(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend to each stargazer ten repositories that they have not starred yet."""
    store = Store(spark, folder)
    return recommendations.recommend_repositories(
        stargazers(store["stars"], store["users"]), cutoff
    )


def bot_account_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the bot probability of each committing account, regardless of its registered type."""
    store = Store(spark, folder)
    return bots.bot_probability(store["commits"], store["users"])


def unlinked_identity_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each unlinked commit identity to its most likely account."""
    return account_matching.match_accounts(Store(spark, folder))
