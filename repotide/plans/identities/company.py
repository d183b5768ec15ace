"""Match commit identities to a company by email pattern and compute its share of commits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from repotide.functions.text import email_domain, like_any
from repotide.operators.calendar import MONTHLY
from repotide.operators.expand import repeat_rows
from repotide.operators.graph import find_nearest_sources
from repotide.operators.joins import lookup
from repotide.plans.identities.people import build_link_edges, with_link_keys
from repotide.plans.selections import commits_between, commits_by_author
from repotide.scratch import keep

# A domain is frequent if it accounts for at least 1/N of the commit rows, where N is this value.
MIN_DOMAIN_SHARE_DENOMINATOR = 200


def authors_by_email(authors: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the identities whose email matches any of the LIKE patterns, ignoring ASCII case."""
    return authors.filter(like_any("email", patterns))


def expand_aliases(
    authors: DataFrame, seeds: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return the identities whose name exactly matches a seed's name.

    Each identity appears once per matching seed, or only once if ``distinct`` is set. Seeds are
    pre-aggregated by name to avoid join fan-out.
    """
    seed_counts = seeds.groupBy("name").agg(count("*").alias("seeds"))
    aliases = lookup(authors, seed_counts, "name")
    return (aliases if distinct else repeat_rows(aliases, "seeds")).select(
        authors.columns
    )


def alias_closure(authors: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the matching identities and all those transitively linked to them by name or email.

    ``seed_id`` is the nearest match and ``hops`` is the distance to it. They help spot false
    positives, as a long path more likely reflects a placeholder value than a company affiliation.
    """
    keyed_authors = with_link_keys(authors).withColumn(
        "is_seed", like_any("email", patterns)
    )
    author_nodes = keyed_authors.selectExpr(
        "id", "is_seed", "explode(array_compact(array(name_link, email_link))) AS node"
    )
    seed_nodes = author_nodes.filter("is_seed").selectExpr("node", "id AS source")
    aliases = (
        lookup(
            author_nodes.filter("NOT is_seed"),
            find_nearest_sources(build_link_edges(keyed_authors), seed_nodes),
            "node",
        )
        .groupBy("id")
        .agg(expr("min(struct(hops + 1 AS hops, source AS seed_id)) AS nearest"))
        .select("id", "nearest.*")
    )
    seeds = keyed_authors.filter("is_seed").selectExpr(
        "id", "0 AS hops", "id AS seed_id"
    )
    return seeds.unionByName(aliases)


def commit_share(
    commits: DataFrame,
    authors: DataFrame,
    patterns: Sequence[str],
    start: date,
    as_of: date,
) -> DataFrame:
    """Compute the monthly share of commits by matching identities and their same-name aliases."""
    seeds = authors_by_email(authors, patterns)
    company_authors = (
        expand_aliases(authors, seeds, distinct=True)
        .unionByName(seeds.filter("name IS NULL"))
        .selectExpr("id AS raw_author", "true AS inside")
    )
    author_counts = commits_by_author(commits_between(commits, start, as_of, MONTHLY))
    return (
        lookup(author_counts, company_authors, "raw_author", "left")
        .groupBy("repo_id", "period")
        .agg(
            expr("sum(commits) AS commits"),
            expr("sum(if(inside, commits, 0)) AS company_commits"),
            expr("sum(if(inside, commits, 0)) / sum(commits) AS company_share"),
            expr("count(inside) AS company_committers"),
            expr("count(raw_author) - count(inside) AS other_committers"),
        )
        .transform(MONTHLY.relabel, "month")
    )


def frequent_domains(commits: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the email domains that account for at least 0.5% of commit rows with a known domain.

    Commits are pre-aggregated by author before the join to identities. Both aggregations can spill
    to disk, so the counts are exact without holding all domains in memory.
    """
    author_counts = commits.groupBy("raw_author").count()
    domains = authors.select(
        col("id").alias("raw_author"), email_domain("email").alias("domain")
    )
    domain_counts = keep(
        author_counts.join(domains.filter("domain IS NOT NULL"), "raw_author")
        .groupBy("domain")
        .agg(F.sum("count").alias("commit_rows"))
    )
    total_rows = domain_counts.agg(F.sum("commit_rows")).scalar()
    return domain_counts.withColumn("total_rows", total_rows).filter(
        f"commit_rows * {MIN_DOMAIN_SHARE_DENOMINATOR} >= total_rows"
    )
