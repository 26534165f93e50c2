"""Typed accessors for JSON read as `variant`, which preserves types and distinguishes null from absent values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    is_variant_null,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)


def get_field(value: Column, key: str) -> Column:
    """Return the value for a key, or null if the key is absent or `value` is not an object."""
    return try_variant_get(value, f"$['{key}']", "variant")


def is_missing(value: Column) -> Column:
    """Check whether a value is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return value.try_cast("map<string, variant>").isNotNull()


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_strings(value: Column) -> Column:
    """Return the string elements of a JSON array, or null if the value is not an array."""
    return array_compact(transform(as_list(value), as_string))


def as_long(value: Column) -> Column:
    """Return a JSON integer that fits in a signed 64-bit long, or null otherwise."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_digits(value: Column) -> Column:
    """Return a JSON integer as an exact decimal string, even beyond 64 bits, or null for any other type."""
    is_integer = schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))")
    return when(is_integer, value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(
        schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
