"""Declared schemas of the stored tables and the raw crawl data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with ``fields`` appended; existing fields are overridden in position."""
    return build_struct(
        **{**{field.name: field.dataType for field in schema}, **fields}
    )


SCHEMAS = {
    "repos": build_struct(
        id=LONG, full_name=STRING, owner_id=LONG, parent_id=LONG, created_at=TIMESTAMP
    ),
    "users": build_struct(id=LONG, login=STRING, type=STRING),
    "raw_authors": build_struct(id=STRING, name=STRING, email=STRING),
    "commits": build_struct(
        repo_id=LONG,
        sha=STRING,
        raw_author=STRING,
        user_id=LONG,
        author_date=TIMESTAMP,
        committer_date=TIMESTAMP,
        message=STRING,
    ),
    "issues": build_struct(
        id=LONG,
        repo_id=LONG,
        number=LONG,
        type=STRING,
        user_id=LONG,
        title=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        closed_at=TIMESTAMP,
    ),
    "pull_requests": build_struct(
        id=LONG,
        repo_id=LONG,
        number=LONG,
        user_id=LONG,
        title=STRING,
        author_association=STRING,
        draft=BOOLEAN,
        changed_lines=LONG,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        closed_at=TIMESTAMP,
        merged_at=TIMESTAMP,
        merge_commit_sha=STRING,
    ),
    "stars": build_struct(repo_id=LONG, user_id=LONG, starred_at=TIMESTAMP),
    "contributors": build_struct(repo_id=LONG, user_id=LONG, contributions=LONG),
    "assets": build_struct(
        id=LONG,
        repo_id=LONG,
        release_name=STRING,
        asset_name=STRING,
        download_count=LONG,
        fetched_at=TIMESTAMP,
    ),
    "activity_exports": build_struct(
        line_id=LONG, repo_id=LONG, kind=STRING, fetched_at=TIMESTAMP, payload=STRING
    ),
    "api_responses": build_struct(
        response_id=LONG, repo_id=LONG, fetched_at=TIMESTAMP, status=INT, body=STRING
    ),
}

# The "data" field of a release query response; field names match the hosting API.
_ASSET_SCHEMA = build_struct(name=STRING, downloadCount=LONG)
_RELEASE_SCHEMA = build_struct(
    name=STRING, releaseAssets=build_struct(nodes=ArrayType(_ASSET_SCHEMA))
)
RELEASE_DATA_SCHEMA = build_struct(
    repository=build_struct(releases=build_struct(nodes=ArrayType(_RELEASE_SCHEMA)))
)


@dataclass(frozen=True)
class RecordKind:
    """A kind of crawled record, named after its target table.

    ``key`` is the table's primary key; its last column comes from the payload. Deduplication keeps
    the record with the highest ``version``, breaking ties by the latest crawl.
    """

    name: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The schema of the target table."""
        return SCHEMAS[self.name]

    @property
    def key_field(self) -> StructField:
        """The required payload key field; lines without it are rejected."""
        return self.schema[self.key[-1]]

    @property
    def precedence(self) -> tuple[str, ...]:
        """The ordering columns for deduplication, ranked descending with nulls last."""
        return (*self.version, "fetched_at", "line_id")


KINDS = {
    kind.name: kind
    for kind in (
        RecordKind("commits", ("repo_id", "sha")),
        RecordKind("issues", ("id",), ("updated_at",)),
        RecordKind("pull_requests", ("id",), ("updated_at",)),
        RecordKind("stars", ("repo_id", "user_id"), ("starred_at",)),
        RecordKind("users", ("id",)),
        RecordKind("raw_authors", ("id",)),
        RecordKind("contributors", ("repo_id", "user_id")),
    )
}
