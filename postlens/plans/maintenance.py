"""Maintenance jobs for the report table and the message store. Each job is safe to rerun.

Imports can run concurrently: new results are ordinary upserts, and compaction leaves the old files
readable. Given a `source` table of stored messages, a job processes that table and merges it into the store.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    from_json,
    inline,
    lit,
    size,
    to_json,
    trim,
)

from postlens import schemas
from postlens.functions.messages import (
    append_results,
    select_metadata_fields,
    result_count,
)
from postlens.operators import rescoring
from postlens.operators.frames import from_records, union_all, with_column_computed_once
from postlens.operators.merge import with_arrival_from_id
from postlens.operators.reports import (
    ILLNESS_REPORT,
    MAX_REPORTS,
    validate_definition,
    upsert_reports,
)
from postlens.operators.topics import TopicAnalyser
from postlens.session import checkpoint, materialise
from postlens.sinks.store import MessageStore
from postlens.sinks.versioned import VersionedTable
from postlens.sources import dumps
from postlens.sources.files import Source


def initialize_reports(
    spark: SparkSession,
    path: str,
    definitions: Sequence[Mapping[str, Any]] = (),
    initial_reports: DataFrame | None = None,
) -> DataFrame:
    """Upsert the illness report and then the user's `definitions` by name, and return the written table.

    If the table does not exist yet, it is seeded from `initial_reports` when provided.
    """
    definitions_by_name: dict[str, dict[str, Any]] = {}
    for definition in (ILLNESS_REPORT, *definitions):
        validate_definition(definition)
        definitions_by_name.setdefault(definition["name"], {}).update(definition)
    updates = from_records(spark, list(definitions_by_name.values()), schemas.REPORT)
    table = VersionedTable(spark, path, schemas.REPORT)
    current_reports = (
        table.read() if initial_reports is None or table.exists() else initial_reports
    )
    return table.replace(upsert_reports(current_reports, updates))


def read_definitions(spark: SparkSession, source: Source) -> list[dict[str, Any]]:
    """Read report definitions from plain or Extended JSON Lines files, each with only the fields it specifies."""
    lines = (
        dumps.read_dump(spark, source).filter(trim("line") != "").take(MAX_REPORTS + 1)
    )
    if len(lines) > MAX_REPORTS:
        raise ValueError(f"{source} holds more than {MAX_REPORTS} report definitions.")
    return [
        json.loads(row.line, object_hook=lambda fields: fields.get("$oid", fields))
        for row in lines
    ]


def compact(store: MessageStore, source: DataFrame | None = None) -> DataFrame:
    """Rewrite the store deduplicated by URL and partitioned by day, and return a per-day summary.

    The output is validated before it is committed.
    """
    daily_summary = None

    def validate_output(input_df: DataFrame, output_df: DataFrame) -> None:
        nonlocal daily_summary
        daily_summary = checkpoint(_summarise_by_day(input_df, output_df))
        if not daily_summary.filter("NOT is_sound").isEmpty():
            raise RuntimeError(
                f"Compacting {store.path} would lose a url or hold one twice; the store is unchanged."
            )

    store.compact(
        validate_output, None if source is None else with_arrival_from_id(source)
    )
    return daily_summary.drop("is_sound")


def rescore(
    store: MessageStore, analyser: TopicAnalyser, source: DataFrame | None = None
) -> DataFrame:
    """Append current results alongside the existing ones, and return the changes per message and report."""
    return _upsert_results(
        rescoring.rescore(store.read() if source is None else source, analyser),
        store,
        source is None,
    )


def fill_missing(
    store: MessageStore, analyser: TopicAnalyser, source: DataFrame | None = None
) -> DataFrame:
    """Backfill missing results and return the ones that were added."""
    scored = rescoring.backfill_missing_results(
        store.read() if source is None else source, analyser
    )
    return _upsert_results(scored, store, source is None)


def _summarise_by_day(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    before = input_df.select("metadata.url", lit(False).alias("written"))
    after = output_df.select(
        "metadata.url", "post_day", "_id", result_count().alias("size")
    )
    after = after.withColumn("written", lit(True))
    url_stats = (
        union_all([before, after])
        .groupBy("url")
        .agg(
            count_if(~col("written")).alias("read"),
            count_if("written").alias("written"),
            *(F.max(name).alias(name) for name in ("post_day", "_id", "size")),
        )
    )
    return url_stats.groupBy("post_day").agg(
        count("*").alias("messages"),
        F.sum(col("read") - 1).alias("merged_away"),
        F.sum("size").alias("entries"),
        F.min("_id").alias("first_id"),
        every(col("written") == 1).alias("is_sound"),
    )


def _upsert_results(
    scored: DataFrame, store: MessageStore, is_stored: bool
) -> DataFrame:
    """Upsert `new_results` and return the changes. Full messages are written only if not already stored."""
    if is_stored:
        # The record already exists, so the upsert only needs its URL as the merge key.
        key_metadata = from_json(
            to_json(select_metadata_fields("url")), schemas.TOKENISED_METADATA
        ).alias("metadata")
        null_columns = (
            lit(None).cast("string").alias(name) for name in ("message", "author")
        )
        changed = with_column_computed_once(scored, "changes", col("changes")).filter(
            size("changes") > 0
        )
        updates = materialise(
            changed.select(
                "_id",
                *null_columns,
                key_metadata,
                col("new_results").alias("reports"),
                "changes",
            ),
            "new",
        )
        store.upsert(with_arrival_from_id(updates.filter(size("reports") > 0)))
    else:
        updates = materialise(
            scored.withColumn("reports", append_results(col("new_results"))).drop(
                "new_results"
            ),
            "scored",
        )
        store.upsert(with_arrival_from_id(updates))
    return updates.select(col("_id").alias("message_id"), inline("changes"))
