"""Strict parsing of JSON bodies.

`from_json` is fast but lenient: it coerces the number 7 to the string "7" and ignores trailing
content after the first value. The feed must detect such records, so the `from_json` result is used
only when it can be verified. The few remaining bodies are reparsed with Spark's variant type,
which preserves the JSON type of every value but is about ten times slower.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from repotide.functions.times import UTC_INSTANT_PATTERN

# Output column for the body parsed by `with_json`.
JSON_COLUMN = "json"

# The variant type that a JSON value must have to be read as each Spark type.
_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}

# Fields whose JSON key in the feed differs from their column name.
_JSON_KEYS = {"oid": "$oid"}

# Matches strings that `from_json` may have coerced from a non-string value.
_MAYBE_NON_STRING_PATTERN = r'(?s)\A(?:[-0-9][-+.0-9eE]*+|true|false|[\[{"].*[\]}"])\z'

# String fields that always look numeric. They are parsed as variants on the first pass.
_QUOTED_NUMBER_FIELDS = ("id",)

# Each body is parsed as the first element of an array, followed by a sentinel that any trailing
# content corrupts or displaces. A body cannot forge the sentinel without knowing this random key.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# The parser rejects keys of 50,000 characters, numbers of 1,000 digits and 1,000 levels of nesting.
# Such values never contain a declared field, so they are truncated and the body is reparsed.
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'("{_CHARACTER}{{9999}}+){_CHARACTER}++(")(?=\s*+:)'
_KEY_STRING_OR_DIGITS = rf"{_LONG_KEY}|({JSON_STRING}?+)|([0-9]{{99}})[0-9]++"
_BRACKET_OR_BETWEEN = rf'(?:{JSON_STRING}|[^"\[\]{{}}]++)++|.'
_MAX_DEPTH = 32


def with_json(
    records: DataFrame, schema: StructType | str, body: Column | str = "body"
) -> DataFrame:
    """Parse `body` with `schema` into a `json` struct; null unless it is exactly one JSON object.

    Fields that are missing or have the wrong JSON type are null. Timestamps must be valid and
    formatted like `2024-03-01T09:30:00Z`.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_schema = _get_source_type(target_schema).add(_SENTINEL, BooleanType())
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(source_schema)).add("fault", StringType())
    )

    fast_path_sql = f"get(parsed.{_SENTINEL}, 0)"
    is_valid_sql = f"""
        parsed.fault is null and get(parsed.{_SENTINEL}, 1).{_SENTINEL}
        and {_maybe_coerced_sql(fast_path_sql, source_schema)} is not true
    """
    fallback_sql = f"""
        get(transform(array({_parse_variant_sql("_marked")}), tree -> if(
            try_variant_get(tree, '$.{_SENTINEL}[1].{_SENTINEL}', 'boolean'),
            {_extract_typed_value_sql("tree", f"$.{_SENTINEL}[0]", source_schema)},
            null
        )), 0)
    """
    selected_sql = f"transform(array(_parsed), parsed -> if({is_valid_sql}, {fast_path_sql}, {fallback_sql}))"
    converted_sql = f"transform({selected_sql}, body -> {_convert_value_sql('body', source_schema, target_schema)})"
    parsed = records.withColumns(
        {
            "_marked": wrapped_body,
            "_parsed": F.from_json(wrapped_body, wrapper_schema, _PARSER_OPTIONS),
        }
    )
    # The generator blocks predicate pushdown, so downstream filters do not each reparse the body.
    return parsed.select(
        *records.columns, F.explode(F.expr(converted_sql)).alias(JSON_COLUMN)
    )


def merged_schema(one: StructType, other: StructType) -> StructType:
    """Recursively merge the fields of two struct schemas."""
    field_types = {field.name: field.dataType for field in one}
    for field in other:
        existing_type = field_types.get(field.name)
        is_struct = isinstance(existing_type, StructType)
        field_types[field.name] = (
            merged_schema(existing_type, field.dataType)
            if is_struct
            else field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _parse_variant_sql(json_sql: str) -> str:
    """Build SQL that parses JSON of any size or depth as a variant, or yields null if invalid."""
    is_valid_sql = """from_json(short, 'fault string, other boolean', map(
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'fault', 'maxNestingDepth', '2147483647')).fault is null"""
    depth_sql = "read.depth + int(token in ('[', '{')) - int(token in (']', '}'))"
    depth_limited_sql = f"""aggregate(
        regexp_extract_all(short, r'{_BRACKET_OR_BETWEEN}', 0),
        named_struct('depth', 0, 'text', ''),
        (read, token) -> named_struct('depth', {depth_sql}, 'text',
            if(least(read.depth, {depth_sql}) < {_MAX_DEPTH}, read.text || token, read.text)),
        read -> read.text)"""
    maybe_too_deep_sql = r"regexp_count(short, r'[\[{]') > 900"
    return f"""coalesce(try_parse_json({json_sql}), get(transform(
        array(regexp_replace({json_sql}, r'{_KEY_STRING_OR_DIGITS}', '$1$2$3$4')),
        short -> try_parse_json(if({maybe_too_deep_sql} and {is_valid_sql}, {depth_limited_sql}, short))), 0))"""


def _get_source_type(target_type: DataType, field_name: str = "") -> DataType:
    """Return the source type to parse for `target_type`, using the feed's JSON keys."""
    if isinstance(target_type, StructType):
        return StructType(
            [
                StructField(
                    _JSON_KEYS.get(key, key),
                    _get_source_type(target_type[key].dataType, key),
                )
                for key in target_type.names
            ]
        )
    if isinstance(target_type, ArrayType):
        return ArrayType(_get_source_type(target_type.elementType))
    if isinstance(target_type, StringType) and field_name in _QUOTED_NUMBER_FIELDS:
        return VariantType()
    return StringType() if isinstance(target_type, TimestampType) else target_type


def _convert_value_sql(value: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL that converts the parsed `value` from `source_type` to `target_type`."""
    if source_type == target_type:
        return value
    if isinstance(target_type, StructType):
        fields = (
            f"'{target.name}', {_convert_value_sql(f'{value}.`{source.name}`', source.dataType, target.dataType)}"
            for source, target in zip(source_type, target_type)
        )
        return f"if({value} is null, null, named_struct({', '.join(fields)}))"
    if isinstance(target_type, ArrayType):
        element_sql = _convert_value_sql(
            "item", source_type.elementType, target_type.elementType
        )
        return f"transform({value}, item -> {element_sql})"
    if isinstance(target_type, TimestampType):
        return f"try_cast(regexp_extract({value}, r'{UTC_INSTANT_PATTERN}', 0) as timestamp)"
    return _extract_typed_value_sql(value, "$", target_type)


def _maybe_coerced_sql(value: str, data_type: DataType) -> str:
    """Build SQL that checks if any string in `value` may have been coerced from another type."""
    if isinstance(data_type, StructType):
        predicates = (
            _maybe_coerced_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return f"({' or '.join(predicates)})"
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_maybe_coerced_sql('item', data_type.elementType)})"
    return (
        f"{value} rlike r'{_MAYBE_NON_STRING_PATTERN}'"
        if isinstance(data_type, StringType)
        else "false"
    )


def _extract_typed_value_sql(variant: str, path: str, data_type: DataType) -> str:
    """Build SQL that extracts `path` from `variant`, yielding null unless it is of `data_type`."""

    def variant_get_sql(sql_type: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{sql_type}')"

    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_extract_typed_value_sql(variant, f'{path}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"if({variant_get_sql('struct<_:variant>')} is null, null, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        element_sql = _extract_typed_value_sql("item", "$", data_type.elementType)
        return f"transform({variant_get_sql('array<variant>')}, item -> {element_sql})"
    if isinstance(data_type, VariantType):
        return variant_get_sql("variant")
    type_name = data_type.simpleString()
    return f"if(schema_of_variant({variant_get_sql('variant')}) = '{_VARIANT_TYPES[type_name]}', {variant_get_sql(type_name)}, null)"
