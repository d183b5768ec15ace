"""Crawl exports: one line per record, with the record as a JSON string in ``payload``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from repotide.functions.json import parse_object, get_typed_value
from repotide.sources.schemas import KINDS, SCHEMAS, STRING, RecordKind, extend_schema

ACCEPTED = "accepted"
UNKNOWN_KIND = "unknown_kind"

_LINE_COLUMNS = SCHEMAS["activity_exports"].names
_JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def write_json_lines(lines_df: DataFrame, path: str) -> None:
    """Write export lines as JSON Lines files, with one ``section`` partition per known kind."""
    section = when(_is_known_kind(), col("kind")).otherwise(UNKNOWN_KIND)
    output_df = lines_df.withColumn("section", section)
    output_df.write.options(**_JSON_LINES_OPTIONS).partitionBy("section").json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON Lines files; filtering on ``section`` prunes partitions.

    A malformed envelope fails the read because it has no line ID to track it by.
    """
    schema = extend_schema(SCHEMAS["activity_exports"], section=STRING)
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_LINES_OPTIONS)
        .json(path)
    )


def decode_lines(lines_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse the payloads of one record kind into typed columns and add an ``outcome``.

    The outcome is ``malformed`` unless the payload is one complete JSON object, ``no_key`` if the
    key field is missing, null or of the wrong type, and otherwise ``accepted``. Any other field
    that cannot be parsed becomes null. Only rejected lines retain their raw payload.
    """
    payload_schema = StructType(
        [field for field in kind.schema if field.name != "repo_id"]
    )
    typed_columns = {
        field.name: get_typed_value(col(f"_record.{field.name}"), field.dataType)
        for field in payload_schema
    }
    outcome = (
        when(isnull("_record"), "malformed")
        .when(isnull(kind.key_field.name), "no_key")
        .otherwise(ACCEPTED)
    )
    return (
        lines_df.filter(col("kind") == kind.name)
        .select(
            *_LINE_COLUMNS, parse_object("payload", payload_schema).alias("_record")
        )
        .withColumns(typed_columns)
        .withColumns(
            {"outcome": outcome, "payload": when(outcome != ACCEPTED, col("payload"))}
        )
        .drop("_record")
    )


def get_accepted_records(decoded_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the accepted typed records with their crawl timestamp and source line ID."""
    accepted_df = decoded_df.filter(col("outcome") == ACCEPTED)
    return accepted_df.select(*kind.schema.names, "fetched_at", "line_id")


def get_rejected_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected lines in their raw form, with their ``outcome``."""
    return decoded_df.filter(col("outcome") != ACCEPTED).select(
        *_LINE_COLUMNS, "outcome"
    )


def get_unknown_kind_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines with a null or unknown kind, in the schema of :func:`get_rejected_lines`."""
    return lines_df.filter(~_is_known_kind()).select(
        *_LINE_COLUMNS, lit(UNKNOWN_KIND).alias("outcome")
    )


def _is_known_kind() -> Column:
    return isnotnull("kind") & col("kind").isin(*KINDS)
