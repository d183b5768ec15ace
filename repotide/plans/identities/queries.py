"""Query entry points that run the identity analyses on a store folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repotide.defaults import AS_OF, COMPANY_EMAILS, START
from repotide.plans.identities import company, people
from repotide.scratch import keep
from repotide.sources.store import Store


def authors_by_email(
    spark: SparkSession, folder: str, patterns: Sequence[str] = COMPANY_EMAILS
) -> DataFrame:
    """Return the commit identities with a company email."""
    return company.authors_by_email(Store(spark, folder)["raw_authors"], patterns)


def author_alias_expansion(
    spark: SparkSession, folder: str, patterns: Sequence[str] = COMPANY_EMAILS
) -> DataFrame:
    """Return each identity once per company identity with the same name."""
    authors = Store(spark, folder)["raw_authors"]
    return company.expand_aliases(authors, company.authors_by_email(authors, patterns))


def expand_aliases(
    spark: SparkSession, folder: str, patterns: Sequence[str] = COMPANY_EMAILS
) -> DataFrame:
    """Return the distinct identities that share a name with a company identity."""
    authors = Store(spark, folder)["raw_authors"]
    seeds = company.authors_by_email(authors, patterns)
    return company.expand_aliases(authors, seeds, distinct=True)


def company_alias_closure(
    spark: SparkSession, folder: str, patterns: Sequence[str] = COMPANY_EMAILS
) -> DataFrame:
    """Return every identity reachable from a company identity, with its hop count."""
    return company.alias_closure(Store(spark, folder)["raw_authors"], patterns)


def company_commit_share(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = COMPANY_EMAILS,
    start: date = START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the company's share of commits per repository and month."""
    store = Store(spark, folder)
    return company.commit_share(
        store["commits"], store["raw_authors"], patterns, start, as_of
    )


def frequent_commit_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent commit email domains, as candidates for company patterns."""
    store = Store(spark, folder)
    return company.frequent_domains(store["commits"], store["raw_authors"])


def author_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group commit identities into people by transitively matching names and emails."""
    return people.identity_groups(
        keep(people.persons(Store(spark, folder)["raw_authors"]))
    )


def committers_by_person(
    spark: SparkSession, folder: str, start: date = START, as_of: date = AS_OF
) -> DataFrame:
    """Count monthly committers after merging each person's aliases."""
    store = Store(spark, folder)
    person_mapping = people.persons(store["raw_authors"])
    return people.committers_by_person(store["commits"], person_mapping, start, as_of)


def similar_author_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely aliases missed by exact matching: names with an edit distance of 1 or 2."""
    return people.similar_names(Store(spark, folder)["raw_authors"])
