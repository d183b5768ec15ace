"""A directory-backed catalog of the activity tables."""

import copy
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from repotide.scratch import new_scratch_path
from repotide.sources import files
from repotide.sources.schemas import (
    KINDS,
    LONG,
    SCHEMAS,
    STRING,
    TIMESTAMP,
    extend_schema,
)
from repotide.sources.table import Table

# Input tables for queries: a Store, or any mapping from table name to DataFrame.
Tables = Mapping[str, DataFrame]

# Sentinels for data unchanged from the dump: a row's origin and a download reading's response_id.
KEPT = "kept"
NO_RESPONSE = -(2**63)

_CROSS_REPO_KINDS = [name for name in KINDS if "repo_id" not in SCHEMAS[name].names]


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not in the store."""


class Store(Mapping[str, DataFrame]):
    """Activity tables by name, always read with their declared schemas.

    A table starts as a read-only Parquet dump, ``<dumps>/<name>.parquet``. Once a loader has run,
    the table at ``<folder>/<name>`` supersedes it. An explicit ``dumps`` directory must therefore
    contain dumps: a load that started from an empty table would shadow them permanently.
    """

    def __init__(
        self, spark: SparkSession, folder: "str | Store", dumps: str | None = None
    ):
        self.spark = spark
        if isinstance(folder, Store):
            self.folder = folder.folder
            self.dumps = folder.dumps
            self.repo_ids = folder.repo_ids
            return
        self.folder = str(folder).rstrip("/")
        self.dumps = str(dumps or folder).rstrip("/")
        self.repo_ids: list[int] | None = None
        if dumps and not any(map(self.has_dump, SCHEMAS)):
            raise MissingTableError(f"no dumps in {self.dumps}")

    def __getitem__(self, name: str) -> DataFrame:
        loaded_table = self.loaded(name)
        if loaded_table.exists():
            return self.own(loaded_table.read().select(SCHEMAS[name].names))
        return self.own(self.dump(name))

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and (self.has_dump(name) or self.loaded(name).exists())

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def only(self, full_name: str) -> "Store":
        """Return a store scoped to one repository, which analyses accept in place of a path."""
        repo_df = self["repos"].filter(col("full_name") == full_name)
        scoped_store = copy.copy(self)
        scoped_store.repo_ids = sorted(repo_df.agg(collect_set("id")).first()[0])
        return scoped_store

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to the selected repository, if any, retaining shared accounts and identities."""
        if self.repo_ids is None:
            return df
        if "full_name" in df.columns:
            return df.filter(col("id").isin(self.repo_ids))
        if "repo_id" not in df.columns:
            return df
        is_shared = (
            col("kind").isin(_CROSS_REPO_KINDS) if "kind" in df.columns else lit(False)
        )
        return df.filter(col("repo_id").isin(self.repo_ids) | is_shared)

    def require(self, *names: str) -> None:
        """Check that the tables exist, raising an error that lists all missing ones."""
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingTableError(f"missing in {self.folder}: {', '.join(missing)}")

    def dump_path(self, name: str) -> str:
        """Return the path of a table's Parquet dump."""
        return f"{self.dumps}/{name}.parquet"

    def has_dump(self, name: str) -> bool:
        """Return whether a table's Parquet dump exists."""
        return files.exists(self.spark, self.dump_path(name))

    def dump(self, name: str) -> DataFrame:
        """Read a table's Parquet dump, which is its state before any load."""
        if not self.has_dump(name):
            raise MissingTableError(f"missing in {self.dumps}: {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.dump_path(name))

    def loaded(self, name: str) -> Table:
        """Return the loaders' target table, with lineage columns identifying the source crawl."""
        schema, key, lineage_defaults = SCHEMAS[name], (), {}
        if name in KINDS:
            schema = extend_schema(
                schema, fetched_at=TIMESTAMP, line_id=LONG, origin=STRING
            )
            key, lineage_defaults = KINDS[name].key, {"origin": lit(KEPT)}
        elif name == "assets":
            schema, lineage_defaults = extend_schema(schema, response_id=LONG), {
                "response_id": lit(NO_RESPONSE)
            }

        def read_dump() -> DataFrame | None:
            return (
                self.dump(name).withColumns(lineage_defaults)
                if self.has_dump(name)
                else None
            )

        group = ["repo_id"] if "repo_id" in schema.names else []
        return Table(
            self.spark, f"{self.folder}/{name}", schema, key, group, base=read_dump
        )

    def line_quarantine(self, name: str) -> Table:
        """Return the quarantine table for rejected export lines, with the reason in ``outcome``."""
        schema = extend_schema(SCHEMAS["activity_exports"], outcome=STRING)
        return self.table(f"quarantine/{name}", schema, ["line_id"])

    def response_quarantine(self) -> Table:
        """Return the quarantine table for release responses, with ``outcome`` and ``message``."""
        schema = extend_schema(SCHEMAS["api_responses"], outcome=STRING, message=STRING)
        return self.table("quarantine/api_responses", schema, ["response_id"])

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        group: Sequence[str] = (),
    ) -> Table:
        """Return a writable table in the store's directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key, group)


def create_scratch_store(spark: SparkSession, dumps: str) -> Store:
    """Create a store under the shared checkpoint directory, seeded from the given dumps."""
    return Store(spark, new_scratch_path(spark, "store"), dumps)
