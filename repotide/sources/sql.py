"""DuckDB SQL fragments that parse the raw JSON, shared by the ``sql`` modules."""

from repotide.sources.schemas import BOOLEAN, KINDS, LONG, STRING, TIMESTAMP

_JSON_TYPES = {STRING: "'VARCHAR'", LONG: "'BIGINT', 'UBIGINT'", BOOLEAN: "'BOOLEAN'"}
_RFC3339 = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"

PARSED_LINES = """(
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                   THEN try_cast(payload AS JSON) END AS record
    FROM activity_exports)"""


def field(kind: str, name: str) -> str:
    """Build a SQL expression that extracts a typed field from ``record``."""
    data_type = KINDS[kind].schema[name].dataType
    raw_value = f"(record ->> '{name}')"
    if data_type == TIMESTAMP:
        is_valid = f"regexp_full_match(upper({raw_value}), '{_RFC3339}')"
        return (
            f"CASE WHEN {is_valid} THEN try_cast(upper({raw_value}) AS TIMESTAMPTZ) END"
        )
    is_valid = f"json_type(record, '$.{name}') IN ({_JSON_TYPES[data_type]})"
    return f"CASE WHEN {is_valid} THEN try_cast({raw_value} AS {data_type.simpleString()}) END"


def build_crawled_records_sql(kind: str, predicate: str = "true") -> str:
    """Build a subquery for the valid records of one kind from lines matching ``predicate``."""
    names = KINDS[kind].schema.names
    columns = [
        name if name == "repo_id" else f"{field(kind, name)} AS {name}"
        for name in names
    ]
    return f"""(
    SELECT {", ".join(columns)}, fetched_at, line_id FROM {PARSED_LINES}
    WHERE kind = '{kind}' AND {predicate} AND {field(kind, KINDS[kind].key_field.name)} IS NOT NULL)"""


def _build_type_mismatch_sql(value: str, path: str, expected_types: str) -> str:
    return f"coalesce(json_type({value}, '{path}') NOT IN ('NULL', {expected_types}), false)"


_OBJECT, _ARRAY = "'OBJECT'", "'ARRAY'"

CLASSIFIED_RESPONSES = f"""(
    WITH parsed AS (SELECT *, try_cast(body AS JSON) AS doc FROM api_responses),
    opened AS (
        SELECT *, json_extract(doc, '$.data.repository.releases.nodes[*]') AS releases,
               json_extract(doc, '$.data.repository.releases.nodes[*].releaseAssets.nodes[*]')
                   AS files
        FROM parsed)
    SELECT *, CASE
        WHEN status <> 200 THEN 'bad_status'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR {_build_type_mismatch_sql("doc", "$.errors", _ARRAY)}
            OR list_bool_or([kind <> 'OBJECT' FOR kind IN json_type(doc, '$.errors[*]')])
            THEN 'undecodable'
        WHEN json_array_length(doc, '$.errors') > 0 THEN 'api_error'
        WHEN coalesce(json_type(doc, '$.data'), 'NULL') = 'NULL' THEN 'no_data'
        WHEN {_build_type_mismatch_sql("doc", "$.data", _OBJECT)}
            OR {_build_type_mismatch_sql("doc", "$.data.repository", _OBJECT)}
            OR {_build_type_mismatch_sql("doc", "$.data.repository.releases", _OBJECT)}
            OR {_build_type_mismatch_sql("doc", "$.data.repository.releases.nodes", _ARRAY)}
            OR list_bool_or([
                {_build_type_mismatch_sql("r", "$", _OBJECT)} OR {_build_type_mismatch_sql("r", "$.name", _JSON_TYPES[STRING])}
                OR {_build_type_mismatch_sql("r", "$.releaseAssets", _OBJECT)}
                OR {_build_type_mismatch_sql("r", "$.releaseAssets.nodes", _ARRAY)} FOR r IN releases])
            OR list_bool_or([
                {_build_type_mismatch_sql("f", "$", _OBJECT)} OR {_build_type_mismatch_sql("f", "$.name", _JSON_TYPES[STRING])}
                OR {_build_type_mismatch_sql("f", "$.downloadCount", _JSON_TYPES[LONG])} FOR f IN files])
            THEN 'bad_data'
        ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'api_error' THEN coalesce(doc ->> '$.errors[0].message', '') END
            AS message
    FROM opened)"""

LANDED_READINGS = f"""(
    SELECT response_id, repo_id, coalesce(item ->> 'name', '') AS release_name,
           coalesce(file ->> 'name', '') AS asset_name,
           coalesce((file ->> 'downloadCount')::BIGINT, 0) AS download_count,
           date_trunc('second', fetched_at) AS fetched_at
    FROM (
        SELECT *, unnest(json_extract(item, '$.releaseAssets.nodes[*]')) AS file
        FROM (SELECT response_id, repo_id, fetched_at, unnest(releases) AS item
              FROM {CLASSIFIED_RESPONSES} WHERE outcome = 'ok')))"""
