"""Detect schema drift by tracking the fields and JSON types seen per routing key over time."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.json_values import JSON_COLUMN, JSON_STRING, with_json
from repotide.plans.shipping import ships_with_tasks

# From the end of the previous match, match punctuation, literals and keys, then one string or number.
_UP_TO_NEXT_VALUE = (
    rf'\G((?:[^"0-9-]++|{JSON_STRING}\s*+:)*+)(?:(?=(")){JSON_STRING}|[-+.0-9eE]++)'
)

# Match a key, value or bracket in a shape. A value's first character determines its type.
_TOKEN_PATTERN = re.compile(rf'({JSON_STRING})\s*:|"0"|true|false|null|[0\[\]{{}}]')
_JSON_TYPES = {"{": "object", "[": "array", '"': "string", "0": "number", "n": "null"}


def body_shape(body: Column | str) -> Column:
    """Normalize valid JSON to its shape: replace string values with `"0"` and numbers with `0`."""
    return F.regexp_replace(body, _UP_TO_NEXT_VALUE, r"$1$2\0$2")


def shape_fields(shape: str) -> list[tuple[str, str]]:
    """Return the distinct (path, JSON type) pairs of all values in the JSON object `shape`."""
    fields, key_path = set(), ""
    # One (path prefix, is_array) entry per open object or array. Nested prefixes end in `.` or `[]`.
    stack: list[tuple[str, bool]] = [("", False)]
    for token in _TOKEN_PATTERN.finditer(shape, shape.index("{") + 1):
        first_char = token[0][0]
        if token[1]:
            key_path = (
                stack[-1][0] + json.loads(token[1]).encode(errors="replace").decode()
            )
        elif first_char in "]}":
            stack.pop()
        else:
            path = stack[-1][0] if stack[-1][1] else key_path
            fields.add((path, _JSON_TYPES.get(first_char, "boolean")))
            if first_char in "[{":
                stack.append(
                    (f"{path}[]", True) if first_char == "[" else (f"{path}.", False)
                )
    return sorted(fields)


@ships_with_tasks
def _extract_fields(shapes: pd.Series) -> pd.Series:
    return shapes.map(shape_fields)


def build_field_inventory(feed: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival per routing key, path and JSON type.

    There are far fewer distinct shapes than bodies, so records are pre-aggregated by shape in the
    JVM and the pandas UDF parses each distinct shape only once.
    """
    json_records = with_json(feed, "type string").dropna(
        subset=["routing_key", JSON_COLUMN]
    )
    shapes = json_records.groupBy("routing_key", body_shape("body").alias("shape")).agg(
        F.count("*").alias("records"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    extract_fields_udf = F.pandas_udf(
        _extract_fields, "array<struct<path: string, json_type: string>>"
    )
    return (
        shapes.select("*", F.inline(extract_fields_udf("shape")))
        .groupBy("routing_key", "path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
