"""Validate, upsert and audit report definitions, and map them to analysers."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    forall,
    isnotnull,
    lit,
    sort_array,
    when,
)

from postlens.functions.messages import deterministic_id

WORDVEC, NLP, AGE = "wordvec", "nlp", "age"

# The default report for new installations. Its parameters are Dutch illness-related seed words.
ILLNESS_REPORT = {
    "name": "Word vectoring",
    "enabled": True,
    "parameters": [
        "ziek",
        "griep",
        "verkouden",
        "keelpijn",
        "spierpijn",
        "koorts",
        "hoesten",
    ],
}

# Every message gets one result per enabled report, so exceeding this limit indicates a misconfiguration.
MAX_REPORTS = 10_000

_FIELD_TYPES = {
    "_id": str,
    "name": str,
    "enabled": bool,
    "type": str,
    "mode": str,
    "parameters": list | tuple,
}


def analyser_name() -> Column:
    """Return the name of a report's analyser, or null if the report is not enabled or has no analyser."""
    report_type = coalesce("type", lit(WORDVEC))
    return when(col("enabled") & report_type.isin(WORDVEC, NLP), report_type)


def collect_enabled_reports(reports: DataFrame, analyser: str) -> list[Row]:
    """Collect a snapshot of an analyser's enabled reports, ordered by id."""
    rows = (
        reports.filter(analyser_name() == analyser).orderBy("_id").take(MAX_REPORTS + 1)
    )
    if len(rows) > MAX_REPORTS:
        raise ValueError(
            f"More than {MAX_REPORTS} {analyser} reports are enabled; run them in groups."
        )
    return rows


def validate_definition(definition: Mapping[str, Any]) -> None:
    """Raise `ValueError` if a user-supplied definition has no name, an unknown field or a value of the wrong type."""
    if not isinstance(definition, Mapping) or definition.get("name") is None:
        raise ValueError(f"A report needs a name: {definition}")
    for field, value in definition.items():
        if field not in _FIELD_TYPES or not isinstance(
            value, _FIELD_TYPES[field] | None
        ):
            raise ValueError(
                f"Report {definition['name']!r} cannot have {field} = {value!r}."
            )


def upsert_reports(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` by name. Non-null fields overwrite existing values; other fields and existing ids are kept."""
    joined = reports.alias("old").join(updates.alias("new"), "name", "full")
    fields = [name for name in reports.columns if name not in ("_id", "name")]
    return joined.select(
        coalesce("old._id", "new._id", deterministic_id("name")).alias("_id"),
        "name",
        *(coalesce(f"new.{name}", f"old.{name}").alias(name) for name in fields),
    )


def check_reports(reports: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each report's analyser, schema validity, seed word vocabulary coverage and whether it can run."""
    seeds = reports.select("_id", explode_outer("parameters").alias("word"))
    flagged_seeds = seeds.join(
        vectors.select("word", lit(True).alias("known")), "word", "left"
    )
    unknown_seeds = collect_set(when(col("known").isNull(), col("word")))
    seed_coverage = flagged_seeds.groupBy("_id").agg(
        count("known").alias("known_seeds"),
        array_join(sort_array(unknown_seeds), "|").alias("unknown_seeds"),
    )
    is_schema_valid = (
        col("enabled").isNotNull()
        & col("parameters").isNotNull()
        & forall("parameters", isnotnull)
        & coalesce("type", lit(WORDVEC)).isin(WORDVEC, AGE)
    )
    analyser = analyser_name()
    is_runnable = analyser.eqNullSafe(NLP) | (
        analyser.eqNullSafe(WORDVEC) & (col("known_seeds") > 0)
    )
    return reports.join(seed_coverage, "_id").select(
        col("_id").alias("report_id"),
        "name",
        analyser.alias("analyser"),
        is_schema_valid.alias("schema_valid"),
        "known_seeds",
        "unknown_seeds",
        is_runnable.alias("runnable"),
    )
