"""Reader for Extended JSON dumps of a document database, with one document per line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from postlens.functions import times, variants
from postlens.functions.messages import COMMENT, MEASURES, POST, result
from postlens.operators.frames import with_column_computed_once
from postlens.sources.files import (
    HIDDEN,
    Source,
    find_files,
    escape_glob,
    ensure_readable,
)
from postlens.sources.json_lines import with_parsed_json

# The fields that the message schema requires.
REQUIRED_FIELDS = ("_id", "metadata", "message", "author", "reports")
REQUIRED_METADATA = ("type", "message_words", "source", "source_import")
# The report fields that a definition can update.
REPORT_FIELDS = ("enabled", "type", "mode", "parameters")

_MESSAGE_SCHEMA = (
    "_id variant, message string, author string, reports variant, metadata struct<date variant, url variant, "
    "type string, source string, source_import string, lang string, message_words variant>"
)


def read_dump(spark: SparkSession, source: Source, ordered: bool = False) -> DataFrame:
    """Read UTF-8 dump files into a `line` column; if `ordered`, add an `order` sort key of file path and position."""
    paths = [source] if isinstance(source, str) else list(source)
    if hidden_paths := [path for path in paths if re.search(HIDDEN, f"/{path}")]:
        copy_paths = [
            escape_glob(file.path)
            for file in ensure_readable(spark, find_files(spark, hidden_paths))
        ]
        paths = [path for path in paths if path not in hidden_paths] + copy_paths
    lines_df = spark.read.text(paths)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("no"),
    )
    return lines_df.select(
        col("value").alias("line"), *([sort_key.alias("order")] if ordered else [])
    )


def parse_reports(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a report definition's `name`, `_id` and fields, with a rejection `reason` if it is invalid.

    Each of `REPORT_FIELDS` is null if the line omits it, and otherwise a struct with a nullable `value`.
    The reason is 'malformed', or the first field that has the wrong type.
    """
    raw_fields = {name: col(f"json.{name}") for name in ("name", "_id", *REPORT_FIELDS)}
    words = variants.as_strings(raw_fields["parameters"])
    typed_fields = {
        "name": variants.as_string(raw_fields["name"]),
        "_id": _parse_object_id(raw_fields["_id"]),
        "enabled": variants.as_boolean(raw_fields["enabled"]),
        "type": variants.as_string(raw_fields["type"]),
        "mode": variants.as_string(raw_fields["mode"]),
        "parameters": when(
            array_size(words) == array_size(variants.as_list(raw_fields["parameters"])),
            words,
        ),
    }
    reason = when(isnull("json"), "malformed").when(isnull("name"), "name")
    for name, value in raw_fields.items():
        reason = reason.when(isnull(name) & ~variants.is_missing(value), name)
    updates = {
        name: when(raw_fields[name].isNotNull(), struct(col(name).alias("value")))
        for name in REPORT_FIELDS
    }
    parsed_df = with_parsed_json(
        lines_df, ", ".join(f"{name} variant" for name in raw_fields)
    )
    return (
        parsed_df.withColumns(typed_fields)
        .withColumns({"reason": reason, **updates})
        .drop("json")
    )


def parse_messages(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a typed `record` and add a rejection `reason`, which is null for a valid line.

    A line is rejected only if it is not a JSON object, or has no parseable `_id` or url. Any other field
    that cannot be parsed becomes null.
    """
    record = struct(
        _parse_object_id(col("json._id")).alias("_id"),
        "json.message",
        "json.author",
        struct(
            _parse_date(col("json.metadata.date")).alias("date"),
            _parse_url(col("json.metadata.url")).alias("url"),
            *(
                f"json.metadata.{name}"
                for name in ("type", "source", "source_import", "lang")
            ),
            variants.as_strings(col("json.metadata.message_words")).alias(
                "message_words"
            ),
        ).alias("metadata"),
        transform(variants.as_list(col("json.reports")), _parse_result).alias(
            "reports"
        ),
    )
    reason = (
        when(isnull("json"), "malformed")
        .when(isnull("record._id"), "_id")
        .when(isnull("record.metadata.url"), "metadata.url")
    )
    return (
        with_column_computed_once(
            with_parsed_json(lines_df, _MESSAGE_SCHEMA), "record", record
        )
        .withColumn("reason", reason)
        .drop("json")
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records of the lines that passed validation."""
    return parsed_df.filter(col("reason").isNull()).select("record.*")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).drop("record")


def find_schema_violations(lines_df: DataFrame) -> DataFrame:
    """Return one row per line and `violation` of the message schema; a valid line produces no rows."""
    document = col("json")
    meta = document["metadata"]
    entries = variants.as_list(document["reports"])
    message_type = variants.get_field(meta, "type")
    is_known_type = coalesce(
        variants.as_string(message_type).isin(POST, COMMENT), lit(False)
    )
    checks = {
        **{
            f"missing:{name}": variants.is_missing(document[name])
            for name in REQUIRED_FIELDS
        },
        **{
            f"missing:metadata.{name}": variants.is_missing(
                variants.get_field(meta, name)
            )
            & variants.is_object(meta)
            for name in REQUIRED_METADATA
        },
        "bad_type": ~variants.is_missing(message_type) & ~is_known_type,
        "entry_id": exists(
            entries,
            lambda entry: variants.as_string(variants.get_field(entry, "id")).isNull(),
        ),
        "entry_score": exists(
            entries,
            lambda entry: variants.as_number(
                variants.get_field(entry, "score")
            ).isNull(),
        ),
    }
    failed_checks = array(*(when(failed, name) for name, failed in checks.items()))
    violations = when(document.isNull(), lit(["malformed"])).otherwise(
        array_compact(failed_checks)
    )
    schema = ", ".join(f"{name} variant" for name in REQUIRED_FIELDS)
    return (
        with_parsed_json(lines_df, schema)
        .withColumn("violation", explode(violations))
        .drop("json")
    )


def _parse_object_id(value: Column) -> Column:
    return variants.as_string(coalesce(variants.get_field(value, "$oid"), value))


def _parse_url(value: Column) -> Column:
    unwrapped = coalesce(variants.get_field(value, "$numberLong"), value)
    return coalesce(variants.as_string(unwrapped), variants.as_digits(value))


def _parse_date(value: Column) -> Column:
    date_field = variants.get_field(value, "$date")
    return coalesce(
        times.from_epoch_millis(variants.as_long(date_field)),
        times.parse_iso_timestamp(variants.as_string(date_field)),
        times.parse_plain_timestamp(variants.as_string(value)),
    )


def _parse_result(entry: Column) -> Column:
    measures = {
        name: variants.as_number(variants.get_field(entry, name)) for name in MEASURES
    }
    words = variants.as_strings(variants.get_field(entry, "scored_words"))
    typed_result = result(
        variants.as_string(variants.get_field(entry, "id")),
        scored_words=words,
        **measures,
    )
    return when(~variants.is_missing(entry), typed_result)
