"""Merge probability and time-to-merge models for new pull requests.

Both models train only on pull requests resolved before the cutoff. Later pull requests are scored
using only the information available when they are opened.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    log1p,
    weekday,
    when,
)

from repotide.functions.time import elapsed_hours, timestamp_literal, utc_day
from repotide.models.linear import fit_least_squares, fit_logistic
from repotide.operators.joins import lookup
from repotide.plans.selections import deduplicate_items
from repotide.scratch import keep, observe_metrics

_ASSOCIATIONS = ("OWNER", "MEMBER", "CONTRIBUTOR", "NONE")

# Target encoding smoothing: at this many pull requests, group and global means have equal weight.
_PRIOR_STRENGTH = 20

_MAX_HOURS = 24 * 365 * 100


def merge_probability(pull_requests: DataFrame, cutoff: date) -> DataFrame:
    """Return the merge probability and outcome of pull requests opened on or after ``cutoff``."""
    outcome = expr(
        "CASE WHEN merged_at IS NOT NULL THEN 1 WHEN closed_at IS NOT NULL THEN 0 END"
    )
    resolved_at = coalesce("merged_at", "closed_at")
    examples, features = _build_examples(
        pull_requests, cutoff, resolved_at, actual=outcome, label=outcome
    )
    model = fit_logistic(examples.filter("NOT is_new"), "label", features)
    return examples.filter("is_new").select(
        "id",
        "repo_id",
        col("actual").cast("boolean").alias("merged"),
        model.probability().alias("probability"),
    )


def merge_hours(pull_requests: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual hours to merge for pull requests opened on or after ``cutoff``.

    Merge times are heavy-tailed, so the label is log-transformed.
    """
    hours = elapsed_hours("created_at", "merged_at")
    actual = when(hours >= 0, hours)
    resolved_at = col("merged_at")
    examples, features = _build_examples(
        pull_requests, cutoff, resolved_at, actual, label=log1p(actual)
    )
    model = fit_least_squares(examples.filter("NOT is_new"), "label", features)
    predicted = least(greatest(expm1(model.value()), lit(0.0)), lit(_MAX_HOURS))
    return examples.filter("is_new").select(
        "id",
        "repo_id",
        col("actual").alias("actual_hours"),
        predicted.alias("predicted_hours"),
    )


def _build_examples(
    pull_requests: DataFrame,
    cutoff: date,
    resolved_at: Column,
    actual: Column,
    label: Column,
) -> tuple[DataFrame, list[str]]:
    """Return pre-cutoff training rows and post-cutoff scoring rows, plus the feature names.

    Features are the pull request's own attributes and leave-one-out target encodings of its
    repository and author: the smoothed deviation of their labels from the global mean.
    """
    base_features = {
        **{
            f"by_{name.lower()}": col("author_association") == name
            for name in _ASSOCIATIONS
        },
        "log_lines": log1p(greatest("changed_lines", lit(0))),
        "lines_unknown": isnull("changed_lines"),
        "log_title_length": log1p(length("title")),
        "on_weekend": weekday(utc_day("created_at")) >= 5,
    }
    is_new = col("created_at") >= timestamp_literal(cutoff)
    known_label = when(~is_new & (resolved_at < timestamp_literal(cutoff)), label)
    columns = {
        **base_features,
        "is_new": is_new,
        "actual": actual,
        "label": known_label,
    }
    eligible = pull_requests.withColumns(columns).filter("is_new OR label IS NOT NULL")
    deduplicated, observation = observe_metrics(
        deduplicate_items(eligible, "user_id", *columns),
        mean=expr("zeroifnull(avg(label))"),
    )
    deduplicated = keep(deduplicated).withColumn(
        "deviation", col("label") - observation.get["mean"]
    )

    encoding_keys = {"repo_record": "repo_id", "author_record": "user_id"}
    target_encoding = f"(deviations - zeroifnull(deviation)) / (cases - int(NOT is_new) + {_PRIOR_STRENGTH})"
    examples = deduplicated
    for name, key in encoding_keys.items():
        group_stats = deduplicated.groupBy(key).agg(
            F.sum("deviation").alias("deviations"), count("deviation").alias("cases")
        )
        examples = lookup(examples, group_stats, key, "left").withColumn(
            name, expr(target_encoding)
        )
        examples = examples.drop("deviations", "cases")
    return examples, [*base_features, *encoding_keys]
