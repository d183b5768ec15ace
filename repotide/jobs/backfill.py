"""Build the crawler's backfill list of records that are referenced but missing from the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from repotide.operators.series import union
from repotide.sources.schemas import LONG, STRING, build_struct
from repotide.sources.store import Store, Tables
from repotide.sources.table import Table

_SCHEMA = build_struct(
    kind=STRING,
    repo_id=LONG,
    record_key=STRING,
    referrers=LONG,
    repositories=LONG,
    stars=LONG,
)


def write_backfill_list(store: Store) -> Table:
    """Overwrite the backfill table with the records currently missing from the store."""
    backfill_table = store.table("crawl_backfill", _SCHEMA)
    backfill_table.replace(find_missing_records(store))
    return backfill_table


def find_missing_records(tables: Tables) -> DataFrame:
    """Return reference counts for each missing account, identity, merge commit or pull request."""

    def select_references(df: DataFrame, foreign_key: str, stars: int = 0) -> DataFrame:
        return df.selectExpr("repo_id", f"{foreign_key} AS key", f"{stars} AS stars")

    def find_missing_keys(
        kind: str, references: DataFrame, *key_columns: str
    ) -> DataFrame:
        """Anti-join references to existing keys, aggregating first to avoid skew from hot keys."""
        existing_keys = (
            tables[kind].select(*key_columns).withColumnRenamed(key_columns[-1], "key")
        )
        return (
            references.filter("key IS NOT NULL")
            .groupBy(existing_keys.columns)
            .agg(
                count("*").alias("referrers"),
                count_distinct("repo_id").alias("repositories"),
                F.sum("stars").alias("stars"),
            )
            .join(existing_keys, existing_keys.columns, "left_anti")
            .selectExpr(
                f"'{kind}' AS kind", "string(key) AS record_key", "* EXCEPT (key)"
            )
        )

    user_refs = union(
        select_references(tables[name], "user_id", stars=int(name == "stars"))
        for name in ("commits", "issues", "pull_requests", "stars")
    )
    merge_commit_refs = select_references(tables["pull_requests"], "merge_commit_sha")
    pull_request_refs = select_references(
        tables["issues"].filter("type = 'pull'"), "number"
    )
    return union(
        [
            find_missing_keys("users", user_refs, "id"),
            find_missing_keys(
                "raw_authors", select_references(tables["commits"], "raw_author"), "id"
            ),
            find_missing_keys("commits", merge_commit_refs, "repo_id", "sha"),
            find_missing_keys("pull_requests", pull_request_refs, "repo_id", "number"),
        ]
    )
