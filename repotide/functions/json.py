"""Strictly typed JSON parsing and field access, built on Spark's VARIANT type.

``from_json`` is too permissive for validating crawl data: it coerces numbers into string fields,
accepts single quotes and ignores content after the first value. A variant preserves the JSON type
of every value, so type mismatches can be detected.
"""

import operator
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    forall,
    is_variant_null,
    isnotnull,
    isnull,
    schema_of_variant,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from repotide.functions.time import parse_rfc3339

_END_MARKER = "_end_of_document"

# Accept only standard JSON, with the parser's size limits lifted.
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
# Capture a string as its first 500 characters and the remainder. The parser's limit on field name
# length is not configurable, so the remainder of a field name is matched but not captured.
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_JSON_STRING_PATTERN = rf"""(?s)"({_JSON_CHAR_PATTERN}{{0,500}}+)(?:{_JSON_CHAR_PATTERN}*+(?="\s*+:))?((?:[^"\\]|\\.)*+"?)"""
# Sentinel for a value of the wrong type; safe because no schema declares a fractional type.
_TYPE_MISMATCH_SENTINEL = "0.5::variant"


def parse_object(column_name: str, schema: StructType) -> Column:
    """Parse a JSON object into one struct per row, with the schema's fields as variants.

    The struct is null unless the text is exactly one object. The parser stops after the first
    value, so the text is wrapped in an array that ends with the text's hash: trailing content
    either invalidates the array or displaces the hash. Fields outside the schema are ignored
    regardless of size, and duplicate keys use the last value. The result is a generator
    expression, which prevents Catalyst from inlining the parse into every downstream filter.
    """
    wrapped_sql = (
        f"""concat('[', `{column_name}`, ',{{"{_END_MARKER}":"', mark, '"}}]')"""
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in schema.names)
    schema_ddl = f"array<struct<{fields_ddl}, {_END_MARKER}: string>>"
    parse_sql = f"try_variant_get(try_parse_json({wrapped_sql}), '$', '{schema_ddl}')"
    ends_with_brace = (
        f"endswith(btrim(`{column_name}`, chr(9) || chr(10) || chr(13) || ' '), '}}')"
    )
    single_object_sql = f"""CASE
        WHEN get(items, 1).{_END_MARKER} = mark THEN get(items, 0)
        WHEN items IS NULL AND {ends_with_brace} THEN {_build_fallback_parse_sql(wrapped_sql, schema)} END"""
    result_sql = _bind_once(
        "mark",
        f"sha2(`{column_name}`, 256)",
        _bind_once("items", parse_sql, single_object_sql),
    )
    return expr(f"explode(array({result_sql}))")


def member(value: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def is_missing(value: Column) -> Column:
    """Check whether a value is missing or JSON null."""
    return isnull(value) | is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def get_typed_value(value: Column, scalar_type: DataType) -> Column:
    """Return the value if its JSON type matches ``scalar_type``, otherwise null.

    Types are not coerced: ``"5"`` and ``5.0`` are not integers. Timestamps are RFC 3339 strings.
    """
    if isinstance(scalar_type, TimestampType):
        return parse_rfc3339(value.try_cast("string"))
    return when(
        schema_of_variant(value) == _variant_type_pattern(scalar_type),
        value.try_cast(scalar_type),
    )


def conforms_to_schema(value: Column, schema: DataType) -> Column:
    """Check whether every non-null value covered by a nested schema has the declared JSON type.

    Recursive validation costs ten times as much as parsing, so it runs only if the document's
    inferred schema shows a possible type mismatch.
    """
    field_mismatch_pattern = "|".join(
        f"{f.name}: (?!VOID|{_variant_type_pattern(f.dataType)})"
        for f in _iter_nested_fields(schema)
    )
    mismatch_pattern = (
        f"^(?!VOID|{_variant_type_pattern(schema)})|[< ](?:{field_mismatch_pattern})"
    )
    inferred_schema_matches = ~schema_of_variant(value).rlike(mismatch_pattern)
    return when(inferred_schema_matches, True).otherwise(_matches_type(value, schema))


def _build_fallback_parse_sql(wrapped_sql: str, schema: StructType) -> str:
    """Build SQL to parse a wrapped object that has duplicate keys or exceeds variant limits.

    ``from_json`` skips fields outside its schema, however large or deeply nested. All scalars are
    read as strings here, so every JSON string and field name is prefixed with an underscore to
    distinguish actual strings from other types.
    """
    prefixed_sql = f"""concat('{{"items":', regexp_replace({wrapped_sql}, r'{_JSON_STRING_PATTERN}', '"_$1$2'), '}}')"""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _JSON_PARSER_OPTIONS.items()
    )

    def build_from_json_sql(*fields: StructField) -> str:
        fields_ddl = ", ".join(
            [*map(_to_string_schema, fields), f"_{_END_MARKER}: string"]
        )
        schema_ddl = f"items array<struct<{fields_ddl}>>, failure string"
        return f"from_json({prefixed_sql}, '{schema_ddl}', map({options}))"

    def build_field_sql(field: StructField) -> str:
        if field in scalar_fields:
            return _build_restore_variants_sql(f"texts.`_{field.name}`", field.dataType)
        restored_sql = _build_restore_variants_sql(
            f"get(found.items, 0).`_{field.name}`", field.dataType
        )
        variant_sql = f"nvl2(found.failure, {_TYPE_MISMATCH_SENTINEL}, to_variant_object({restored_sql}))"
        return _bind_once("found", build_from_json_sql(field), variant_sql)

    scalar_fields = [
        field
        for field in schema
        if not isinstance(field.dataType, StructType | ArrayType)
    ]
    is_single_object = f"""found.failure IS NULL AND get(found.items, 0) IS NOT NULL
        AND endswith(get(found.items, 1)._{_END_MARKER}, mark)"""
    fields_sql = ", ".join(
        f"{build_field_sql(field)} AS `{field.name}`" for field in schema
    )
    struct_sql = f"struct({fields_sql}, mark AS {_END_MARKER})"
    struct_sql = (
        _bind_once(
            "texts", f"get({build_from_json_sql(*scalar_fields)}.items, 0)", struct_sql
        )
        if scalar_fields
        else struct_sql
    )
    return f"if({_bind_once('found', build_from_json_sql(), is_single_object)}, {struct_sql}, NULL)"


def _to_string_schema(declared: DataType) -> str:
    """Return DDL with prefixed names and string scalars for :func:`_build_fallback_parse_sql`."""
    if isinstance(declared, StructField):
        return f"`_{declared.name}`: {_to_string_schema(declared.dataType)}"
    if isinstance(declared, StructType):
        return f"struct<{', '.join(map(_to_string_schema, declared))}>"
    is_array = isinstance(declared, ArrayType)
    return f"array<{_to_string_schema(declared.elementType)}>" if is_array else "string"


def _build_restore_variants_sql(value: str, declared: DataType) -> str:
    """Build SQL to restore a fallback-parsed value's field names and cast its scalars to variants."""
    if isinstance(declared, ArrayType):
        return f"transform({value}, item -> {_build_restore_variants_sql('item', declared.elementType)})"
    if isinstance(declared, StructType):
        field_exprs = [
            f"'{f.name}', {_build_restore_variants_sql(f'{value}.`_{f.name}`', f.dataType)}"
            for f in declared
        ]
        return f"if({value} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    return f"""CASE
        WHEN startswith({value}, '_') THEN substr({value}, 2)::variant
        WHEN {value} IN ('true', 'false') THEN {value}::boolean::variant
        WHEN {value} IS NOT NULL THEN coalesce(try_cast({value} AS long)::variant, {_TYPE_MISMATCH_SENTINEL})
        END"""


def _bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _matches_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_checks = [
            _matches_type(member(value, field.name), field.dataType)
            for field in data_type
        ]
        type_matches = reduce(operator.and_, field_checks, is_object(value))
    elif isinstance(data_type, ArrayType):
        all_elements_match = forall(
            elements(value), lambda item: _matches_type(item, data_type.elementType)
        )
        type_matches = all_elements_match.eqNullSafe(True)
    else:
        type_matches = schema_of_variant(value) == _variant_type_pattern(data_type)
    return is_missing(value) | type_matches


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _iter_nested_fields(field.dataType)


def _variant_type_pattern(data_type: DataType) -> str:
    """Return a regex matching the start of the ``schema_of_variant`` output for this type."""
    if isinstance(data_type, ArrayType):
        return f"ARRAY<(?:VOID|{_variant_type_pattern(data_type.elementType)})"
    return (
        "OBJECT"
        if isinstance(data_type, StructType)
        else data_type.simpleString().upper()
    )
