"""Entity resolution for commit identities that have no commits linked to an account.

Candidates are generated from match keys (the ``clue`` column): an email address, normalized name or
normalized email local part that also occurs in an account's login or linked identities, globally or
within one repository. A model scores them on key rarity, shared repositories and working hours.
Each linked identity is used for training twice: once with its own link masked, and once with its
account excluded. The latter provides negative examples for authors who have no account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    cos,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sin,
    substring_index,
    when,
    xxhash64,
)

from repotide.functions.text import ascii_lower, normalize_letters, blank_to_null
from repotide.functions.time import cyclical_time_angle
from repotide.models.linear import fit_logistic
from repotide.operators.joins import lookup
from repotide.operators.ranking import first_per_key
from repotide.operators.series import union
from repotide.plans.selections import deduplicate_commits
from repotide.scratch import keep, keep_as_table
from repotide.sources.store import Tables

MIN_PROBABILITY = 0.5

_CLUES = ("address", "name", "mailbox")
_FEATURES = [
    *[f"{prefix}_{key_type}" for prefix in ("same", "rare") for key_type in _CLUES],
    "rare_here",
    "shared_repositories",
    "same_hours",
]
_WORK = ("commits", "clock_x", "clock_y")
_ROWS_PER_SLICE = 256


def match_accounts(tables: Tables) -> DataFrame:
    """Return each unlinked identity with its best match, or nulls if none meets the threshold."""
    angle = cyclical_time_angle("author_date")
    authored_commits = tables["commits"].filter("raw_author IS NOT NULL")
    links = keep_as_table(
        deduplicate_commits(authored_commits, "raw_author", "user_id", "author_date")
        .groupBy("raw_author", "repo_id", col("user_id").alias("account"))
        .agg(
            count("*").alias("commits"),
            F.sum(cos(angle)).alias("clock_x"),
            F.sum(sin(angle)).alias("clock_y"),
        )
    )
    link_totals = _aggregate_activity(
        links.filter("account IS NOT NULL"), "raw_author", "account"
    )
    accounts = first_per_key(
        link_totals, ["raw_author"], [desc("commits"), "account"]
    ).drop(*_WORK)
    activity = _aggregate_activity(links, "raw_author", "repo_id")
    activity = keep_as_table(lookup(activity, accounts, "raw_author", "left"))
    identities = tables["raw_authors"].withColumnRenamed("id", "raw_author")
    authors = activity.select("raw_author", "account").distinct()
    identities = keep_as_table(identities.join(authors, "raw_author", "full"))
    users = tables["users"].selectExpr("id AS user_id", "login")

    candidates = keep(
        _with_activity_similarity(
            keep(
                _find_candidate_accounts(
                    _build_match_keys(identities, activity), users, activity
                )
            ),
            activity,
        )
    )
    model = fit_logistic(
        candidates.filter("account IS NOT NULL"), "account = user_id", _FEATURES
    )
    scored = candidates.filter("account IS NULL").withColumn(
        "probability", model.probability()
    )
    above_threshold = scored.filter(col("probability") >= MIN_PROBABILITY)
    order_by = [desc("probability"), desc("same_hours"), "user_id"]
    top_candidates = first_per_key(above_threshold, ["raw_author"], order_by)
    evidence = concat_ws(
        ", ", *[when(col(f"same_{key_type}"), key_type) for key_type in _CLUES]
    )
    matches = lookup(top_candidates, users, "user_id", "left").select(
        "raw_author", "user_id", "login", "probability", evidence.alias("evidence")
    )
    return (
        identities.filter("account IS NULL")
        .drop("account")
        .join(matches, "raw_author", "left")
    )


def _aggregate_activity(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _WORK])


def _build_match_keys(identities: DataFrame, activity: DataFrame) -> DataFrame:
    """Build each identity's match keys, both global and scoped to each repository it commits to."""
    local_part = substring_index(substring_index("email", "@", 1), "+", 1)
    values = (
        ascii_lower(blank_to_null("email")),
        normalize_letters("name"),
        normalize_letters(local_part),
    )
    keys_by_type = map_from_arrays(lit(list(_CLUES)), array(*values))
    global_keys = identities.select(
        "raw_author", "account", explode(keys_by_type).alias("kind", "clue")
    )
    global_keys = keep_as_table(global_keys.filter("clue IS NOT NULL"))
    repo_keys = lookup(
        activity.select("raw_author", "repo_id"), global_keys, "raw_author"
    ).withColumn("clue", concat_ws(" in ", "clue", "repo_id"))
    return union([global_keys, repo_keys])


def _find_candidate_accounts(
    match_keys: DataFrame, users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Find the accounts that share a match key with each identity.

    Keys that an account has only through that same identity are excluded to avoid label leakage.
    A key's rarity is the inverse of the number of accounts that have it.
    """
    logins = users.select(
        col("user_id").alias("account"),
        lit("").alias("raw_author"),
        normalize_letters("login").alias("clue"),
    )
    account_keys = keep_as_table(
        union([match_keys.filter("account IS NOT NULL"), logins])
        .groupBy("clue", "account")
        .agg(
            expr("if(min(raw_author) = max(raw_author), min(raw_author), '') AS source")
        )
    )
    candidate_keys = account_keys.selectExpr("clue", "account AS user_id", "source")
    # Don't count an identity's own account if that identity is its only source for the key.
    identity_keys = lookup(match_keys, account_keys, ["clue", "account"], "left")
    identity_keys = identity_keys.withColumn(
        "alone", expr("source <=> raw_author")
    ).drop("source")
    rarity = "1 / (holders - int(hidden OR alone))"
    return (
        _join_in_tiles(keep_as_table(identity_keys), candidate_keys)
        .filter("source <> raw_author")
        .selectExpr(
            "*",
            "explode(if(account <> user_id, array(false, true), array(false))) hidden",
        )
        .groupBy("raw_author", "account", "user_id", "hidden")
        .agg(
            *[
                expr(f"bool_or(kind = '{key_type}') AS same_{key_type}")
                for key_type in _CLUES
            ],
            *[
                expr(
                    f"max(if(kind = '{key_type}' AND repo_id IS NULL, {rarity}, 0)) AS rare_{key_type}"
                )
                for key_type in _CLUES
            ],
            expr(f"max(if(repo_id IS NULL, 0, {rarity})) AS rare_here"),
        )
    )


def _join_in_tiles(identity_keys: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Join identities to accounts on the match key, adding its account count as ``holders``.

    Each side is salted into buckets and replicated across the other side's buckets. This spreads
    a skewed key such as ``root`` over many tasks while producing each pair exactly once.
    """
    key_counts = candidate_keys.groupBy("clue").agg(count("*").alias("holders"))
    key_counts = key_counts.join(
        identity_keys.groupBy("clue").agg(count("*").alias("seekers")), "clue"
    )
    key_counts = keep_as_table(key_counts)
    join_keys = ["clue", "seekers_slice", "holders_slice"]

    def salt_and_replicate(
        rows: DataFrame, key: str, this_side: str, other_side: str
    ) -> DataFrame:
        num_buckets, num_other_buckets = (
            ceil(col(side) / _ROWS_PER_SLICE) for side in (this_side, other_side)
        )
        return (
            lookup(rows, key_counts, "clue")
            .withColumn(f"{this_side}_slice", pmod(xxhash64(key), num_buckets))
            .withColumn(
                f"{other_side}_slice", explode(sequence(lit(0), num_other_buckets - 1))
            )
            .repartition(*join_keys)
        )

    salted_identities = salt_and_replicate(
        identity_keys, "raw_author", "seekers", "holders"
    ).drop("seekers", "holders")
    return salted_identities.join(
        salt_and_replicate(candidate_keys, "user_id", "holders", "seekers").drop(
            "seekers"
        ),
        join_keys,
    )


def _with_activity_similarity(candidates: DataFrame, activity: DataFrame) -> DataFrame:
    """Add repository overlap and time-of-day similarity with the account's other identities."""
    account_activity = activity.groupBy(col("account").alias("user_id"), "repo_id").agg(
        *[F.sum(name).alias(f"all_{name}") for name in _WORK]
    )
    pair_keys = ["raw_author", "user_id"]
    other_totals = [
        f"all_{name} - if(account = user_id, {name}, 0) AS other_{name}"
        for name in _WORK
    ]
    time_similarity = (
        "try_divide(clock_x * other_clock_x + clock_y * other_clock_y, other_commits)"
    )
    identity_activity = lookup(
        activity, candidates.select(pair_keys).distinct(), "raw_author"
    )
    similarity = (
        lookup(identity_activity, account_activity, ["user_id", "repo_id"], "left")
        .selectExpr("*", *other_totals)
        .groupBy(pair_keys)
        .agg(
            expr("count_if(other_commits > 0) / count(*) AS shared_repositories"),
            expr(f"sum({time_similarity}) / sum(commits) AS same_hours"),
        )
    )
    return candidates.join(similarity, pair_keys, "left")
