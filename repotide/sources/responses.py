"""Validate raw release API responses and flatten them into download count readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    forall,
    get,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from repotide.functions import json
from repotide.sources.schemas import RELEASE_DATA_SCHEMA, STRING, build_struct

OK = "ok"
HTTP_OK = 200

_ENVELOPE_SCHEMA = build_struct(
    data=RELEASE_DATA_SCHEMA, errors=ArrayType(build_struct(message=STRING))
)
_RELEASES_PATH = "data.repository.releases.nodes"


def parse_api_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, its error ``message`` and, if it is valid, its ``data``.

    The outcome is the first that applies:

    - ``bad_status``: the HTTP status is not 200, regardless of the body;
    - ``undecodable``: the body is not one JSON object, or its errors are not a list of objects;
    - ``api_error``: errors are present, even with partial data; the first provides the message;
    - ``no_data``: data is null or missing;
    - ``bad_data``: data contains a value of the wrong type, such as a string for a count;
    - ``ok``.
    """
    data = col("_envelope.data")
    errors = col("_envelope.errors")
    error_list = json.elements(errors)
    errors_well_formed = json.is_missing(errors) | forall(error_list, json.is_object)
    outcome = (
        when(~col("status").eqNullSafe(HTTP_OK), "bad_status")
        .when(isnull("_envelope") | ~errors_well_formed.eqNullSafe(True), "undecodable")
        .when(array_size(error_list) > 0, "api_error")
        .when(json.is_missing(data), "no_data")
        .when(~json.conforms_to_schema(data, RELEASE_DATA_SCHEMA), "bad_data")
        .otherwise(OK)
    )
    message = coalesce(
        json.get_typed_value(json.member(get(error_list, 0), "message"), STRING),
        lit(""),
    )
    return (
        responses_df.withColumn(
            "_envelope", json.parse_object("body", _ENVELOPE_SCHEMA)
        )
        # Wrap the outcome in a generator so it is evaluated once, not in every downstream filter.
        .withColumn("outcome", explode(array(outcome)))
        .withColumns(
            {
                "message": when(col("outcome") == "api_error", message),
                "data": when(col("outcome") == OK, data.cast(RELEASE_DATA_SCHEMA)),
            }
        )
        .drop("_envelope")
    )


def with_release_counts(parsed_df: DataFrame) -> DataFrame:
    """Add ``release_count`` and ``asset_count``; both are null for invalid responses."""
    sum_assets_sql = (
        "(total, item) -> total + zeroifnull(array_size(item.releaseAssets.nodes))"
    )
    count_exprs = {
        "release_count": f"bigint(array_size({_RELEASES_PATH}))",
        "asset_count": f"aggregate({_RELEASES_PATH}, 0L, {sum_assets_sql})",
    }
    return parsed_df.withColumns(
        {
            name: expr(f"if(outcome = '{OK}', zeroifnull({count_expr}), NULL)")
            for name, count_expr in count_exprs.items()
        }
    )


def flatten_release_assets(parsed_df: DataFrame) -> DataFrame:
    """Explode ``data`` into one row per release asset, with a zero-based ``position``.

    Missing names default to an empty string and missing counts to 0. Releases without assets and
    invalid responses produce no rows.
    """
    readings_sql = f"""flatten(transform(
        filter({_RELEASES_PATH}, item -> item.releaseAssets.nodes IS NOT NULL),
        item -> transform(item.releaseAssets.nodes, asset -> named_struct(
            'release_name', coalesce(item.name, ''),
            'asset_name', coalesce(asset.name, ''),
            'download_count', coalesce(asset.downloadCount, 0L)))))"""
    return (
        parsed_df.selectExpr("*", f"posexplode({readings_sql}) AS (position, _reading)")
        .select("*", "_reading.*")
        .drop("data", "_reading")
    )
