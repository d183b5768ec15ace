"""Resolve commit identities into people.

Identities are linked if they share a name (exact match) or an email (ignoring ASCII case). Names
and emails are the graph nodes, and each identity is an edge between its name and its email. This
keeps the edge count linear rather than quadratic when many identities share a name like ``root``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
)

from repotide.functions.text import ascii_lower, blank_to_null
from repotide.operators.calendar import MONTHLY
from repotide.operators.edits import find_similar_text_pairs
from repotide.operators.graph import connected_components
from repotide.operators.joins import lookup
from repotide.operators.presence import actor_presence, with_activity_status
from repotide.plans.selections import authored_commits

# Shorter names produce too many false positives within an edit distance of 2.
MIN_NAME_LENGTH = 10


def with_link_keys(authors: DataFrame) -> DataFrame:
    """Add the graph node keys ``name_link`` and ``email_link``, which are null for blank values."""
    return authors.withColumns(
        {
            "name_link": concat(lit("name:"), blank_to_null("name")),
            "email_link": concat(lit("email:"), ascii_lower(blank_to_null("email"))),
        }
    )


def build_link_edges(keyed_authors: DataFrame) -> DataFrame:
    """Build the name-to-email edge list from the output of :func:`with_link_keys`."""
    return keyed_authors.selectExpr("name_link AS a", "email_link AS b")


def persons(authors: DataFrame) -> DataFrame:
    """Return each identity's ``id``, ``email_link`` and a ``person`` key shared by its aliases."""
    keyed_authors = with_link_keys(authors)
    author_nodes = keyed_authors.selectExpr(
        "id", "email_link", "coalesce(name_link, email_link, concat('id:', id)) AS node"
    )
    return lookup(
        author_nodes,
        connected_components(build_link_edges(keyed_authors)),
        "node",
        "left",
    ).selectExpr("id", "email_link", "coalesce(component, node) AS person")


def identity_groups(person_mapping: DataFrame) -> DataFrame:
    """Return the group's minimum id, size and distinct email count for each :func:`persons` row."""
    groups = person_mapping.groupBy("person").agg(
        F.min("id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("email_link").alias("emails"),
    )
    return lookup(person_mapping, groups, "person").select(
        "id", "group_id", "group_size", "emails"
    )


def committers_by_person(
    commits: DataFrame, person_mapping: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Count identities and active, new and recurrent :func:`persons` per repository and month."""
    repo_keys = ["repo_id"]
    author_presence = actor_presence(
        authored_commits(commits, start, as_of, MONTHLY), repo_keys, "raw_author"
    )
    person_presence = (
        lookup(
            author_presence,
            person_mapping.selectExpr("id AS raw_author", "person"),
            "raw_author",
            "left",
        )
        .withColumn("person", expr("coalesce(person, concat('id:', raw_author))"))
        .groupBy("repo_id", "person", "period")
        .agg(count("*").alias("identities"))
    )
    return (
        with_activity_status(person_presence, repo_keys, "person", MONTHLY)
        .groupBy("repo_id", "period")
        .agg(
            F.sum("identities").alias("identities"),
            count("*").alias("persons"),
            count_if("is_new").alias("persons_new"),
            count_if("is_recurrent").alias("persons_recurrent"),
        )
        .transform(MONTHLY.relabel, "month")
    )


def similar_names(authors: DataFrame) -> DataFrame:
    """Return name pairs with an edit distance of 1 or 2, with the identity count for each name."""
    name_counts = (
        authors.filter(length("name") >= MIN_NAME_LENGTH)
        .groupBy(col("name").alias("text"))
        .count()
    )
    pairs = find_similar_text_pairs(name_counts.select("text")).toDF(
        "name_a", "name_b", "distance"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            name_counts.toDF(f"name_{side}", f"identities_{side}"),
            f"name_{side}",
        )
    return pairs.select("name_a", "name_b", "distance", "identities_a", "identities_b")
