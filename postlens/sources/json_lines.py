"""Strict parsing of lines that should each be one JSON object."""

import json
import sys
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from postlens.operators.frames import with_column_computed_once


def with_parsed_json(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each `line` into the struct column `json`, which is null unless the line is exactly one object.

    Keys are case-sensitive, and the last of any duplicate keys wins, at any depth.

    Spark ignores trailing content after a value, so the line is parsed as the first of two array elements,
    the second being a random sentinel. Spark also rejects duplicate keys. Only the lines that it rejects
    fall back to a strict Python parser, which re-serialises the valid ones.
    """
    sentinel = uuid.uuid4().hex
    wrapped_df = with_column_computed_once(
        lines, "json", try_parse_json(concat(lit("["), "line", lit(f',"{sentinel}"]')))
    )
    is_single_value = try_variant_get("json", "$[1]", "string") == sentinel
    fallback_json = arrow_udf(_deduplicate_json_keys, "string")(
        when(isnull("json"), col("line"))
    )
    document = when(is_single_value, col("json")).otherwise(
        try_parse_json(fallback_json)
    )
    return with_column_computed_once(
        wrapped_df, "json", try_variant_get(document, "$[0]", f"struct<{schema}>")
    )


def _deduplicate_json_keys(lines: pa.Array) -> pa.Array:
    """Re-serialise each valid line as a single-element JSON array without duplicate keys; invalid lines become null."""

    def parse_clamped_float(number: str) -> float:
        return max(min(float(number), sys.float_info.max), -sys.float_info.max)

    def reserialise(line: str) -> str | None:
        try:
            return json.dumps(
                [json.loads(line, parse_float=parse_clamped_float)], allow_nan=False
            )
        except (ValueError, RecursionError):
            return None

    return pa.array(
        [
            reserialise(line) if line else None
            for line in lines.to_numpy(zero_copy_only=False)
        ],
        pa.string(),
    )
