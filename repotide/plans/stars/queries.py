"""Star analyses over a store folder."""

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import WEEKS
from repotide.operators.calendar import Calendar
from repotide.plans.selections import stargazers
from repotide.plans.stars import conversion, growth, rings
from repotide.scratch import keep
from repotide.sources.store import Store


def star_growth(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Compute cumulative distinct stargazers and weekly growth, filling in missing weeks."""
    return growth.star_growth(_load_stargazers(spark, folder), calendar)


def star_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a repository gained far more stargazers than its trailing daily mean."""
    return growth.star_bursts(_load_stargazers(spark, folder))


def trending_repositories(
    spark: SparkSession, folder: str, calendar: Calendar = WEEKS
) -> DataFrame:
    """Return each week's top ten repositories by new stars, with their previous week's rank."""
    return growth.rank_trending_repositories(Store(spark, folder), calendar)


def stargazer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stargazers in each monthly cohort who became contributors."""
    return conversion.stargazer_conversion(Store(spark, folder))


def coordinated_star_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return lockstep rings with their target repositories and the targets' restated totals."""
    stargazers_df = keep(_load_stargazers(spark, folder))
    return rings.ring_targets(stargazers_df, rings.lockstep_stars(stargazers_df))


def star_ring_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member accounts of each lockstep ring."""
    return rings.ring_members(
        rings.lockstep_stars(keep(_load_stargazers(spark, folder)))
    )


def restated_star_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each repository's stargazers with and without lockstep ring accounts."""
    stargazers_df = keep(_load_stargazers(spark, folder))
    return rings.restated_totals(stargazers_df, rings.lockstep_stars(stargazers_df))


def _load_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, folder)
    return stargazers(store["stars"], store["users"])
