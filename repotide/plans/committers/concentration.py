"""Concentration of a repository's commits among its most active authors."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, year, zeroifnull

from repotide.functions.time import month_label
from repotide.operators.calendar import DAILY, MONTHLY
from repotide.operators.joins import lookup
from repotide.operators.ranking import top_n_per_key
from repotide.plans.selections import authored_commits, commits_by_author


def top_committers(
    commits: DataFrame, authors: DataFrame, start: date, as_of: date, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` authors per repository and month, with their share of its commits."""
    month_keys = ["repo_id", "period"]
    counts = commits_by_author(authored_commits(commits, start, as_of, MONTHLY))
    top_authors = top_n_per_key(
        counts, month_keys, [desc("commits"), "raw_author"], top_n
    )
    totals = counts.groupBy(*month_keys).agg(F.sum("commits").alias("total"))
    author_names = authors.selectExpr("id AS raw_author", "name")
    return lookup(
        top_authors.join(totals, month_keys), author_names, "raw_author", "left"
    ).select(
        "repo_id",
        month_label("period").alias("month"),
        "place",
        "raw_author",
        "name",
        "commits",
        expr("commits / total AS share"),
    )


def commit_concentration(commits: DataFrame, since: date, as_of: date) -> DataFrame:
    """Compute the bus factor, top author's share and Gini coefficient per repository and year.

    Authors with equal commit counts are interchangeable, so all metrics use a histogram of the
    counts. It has at most sqrt(2n) rows for n commits and avoids a pairwise self-join of authors.
    """
    commits_with_year = authored_commits(commits, since, as_of, DAILY).withColumn(
        "year", year("period")
    )
    histogram = (
        commits_by_author(commits_with_year, "year")
        .groupBy("repo_id", "year", col("commits").alias("each"))
        .agg(count("*").alias("authors"), F.sum("commits").alias("made"))
    )
    year_window = Window.partitionBy("repo_id", "year").orderBy(desc("each"))
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "authors_above": zeroifnull(F.sum("authors").over(preceding_window)),
            "made_above": zeroifnull(F.sum("made").over(preceding_window)),
            "all_authors": F.sum("authors").over(full_window),
            "all_made": F.sum("made").over(full_window),
        }
    )
    authors_to_reach_half = "(all_made - 2 * made_above + 2 * each - 1) div (2 * each)"
    # Weight each count by the number of authors with fewer commits minus the number with more.
    gini_weight = "all_authors - authors - 2 * authors_above"
    return ranked.groupBy("repo_id", "year").agg(
        expr("sum(made) AS commits"),
        expr("sum(authors) AS committers"),
        expr(
            f"sum(greatest(0, least(authors, {authors_to_reach_half}))) AS bus_factor"
        ),
        expr("max(each) / sum(made) AS top_share"),
        expr(f"sum(double(made) * ({gini_weight})) / sum(authors) / sum(made) AS gini"),
    )
