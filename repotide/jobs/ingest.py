"""Ingest external files into the store: JSON Lines exports and SQLite crawl databases."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull

from repotide.operators.series import union
from repotide.scratch import keep
from repotide.session import run_concurrently
from repotide.sources import exports
from repotide.sources.schemas import KINDS, LONG, TIMESTAMP, RecordKind, extend_schema
from repotide.sources.sqlite import read_sqlite
from repotide.sources.store import Store
from repotide.sources.table import Table


def ingested(store: Store, kind: RecordKind) -> Table:
    """Return the typed table for a record kind, with one row per accepted line."""
    schema = extend_schema(
        kind.schema, repo_id=LONG, fetched_at=TIMESTAMP, line_id=LONG
    )
    return store.table(f"ingested/{kind.name}", schema)


def quarantine_table(store: Store) -> Table:
    """Return the table of lines rejected during ingestion."""
    return store.line_quarantine("ingested")


def ingest_activity_json(store: Store, landing_path: str) -> None:
    """Overwrite the typed tables and the quarantine table from the files in a landing folder."""
    lines_df = exports.read_json_lines(store.spark, landing_path)

    def filter_section(name: str) -> DataFrame:
        return lines_df.filter(isnull("section") | (col("section") == name))

    def ingest_kind(kind: RecordKind) -> DataFrame:
        decoded_df = keep(exports.decode_lines(filter_section(kind.name), kind))
        ingested(store, kind).replace(
            decoded_df.filter(col("outcome") == exports.ACCEPTED)
        )
        return exports.get_rejected_lines(decoded_df)

    rejected_dfs = run_concurrently(
        store.spark, *[partial(ingest_kind, kind) for kind in KINDS.values()]
    )
    unknown_kind_df = exports.get_unknown_kind_lines(
        filter_section(exports.UNKNOWN_KIND)
    )
    quarantine_table(store).replace(union([*rejected_dfs, unknown_kind_df]))


def summarize_ingestion(store: Store) -> DataFrame:
    """Count lines and distinct keys in the written tables by repository, kind and outcome."""
    accepted_dfs = [
        ingested(store, kind)
        .read()
        .selectExpr(
            "repo_id",
            f"'{kind.name}' AS kind",
            f"'{exports.ACCEPTED}' AS outcome",
            f"string({kind.key_field.name}) AS key",
        )
        for kind in KINDS.values()
    ]
    rejected_df = quarantine_table(store).read().select("repo_id", "kind", "outcome")
    return (
        union([*accepted_dfs, rejected_df])
        .groupBy("repo_id", "kind", "outcome")
        .agg(count("*").alias("line_count"), count_distinct("key").alias("key_count"))
    )


def import_sqlite(store: Store, database_paths: Sequence[str]) -> None:
    """Import SQLite databases as the store's Parquet dumps. Fails if a dump already exists."""
    table_names = (*KINDS, "repos", "assets")
    table_dfs = {
        name: read_sqlite(store.spark, database_paths, name) for name in table_names
    }
    run_concurrently(
        store.spark,
        *[
            partial(df.write.parquet, store.dump_path(name))
            for name, df in table_dfs.items()
        ],
    )
