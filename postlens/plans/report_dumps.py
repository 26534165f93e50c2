"""Upsert a dump of report definitions of any size into the report table, keyed by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from postlens import schemas
from postlens.functions.messages import deterministic_id
from postlens.operators.frames import union_all
from postlens.operators.joins import lookup_join, shuffle_join
from postlens.session import materialise
from postlens.sinks.quarantine import quarantine_table
from postlens.sinks.versioned import VersionedTable
from postlens.sources import dumps
from postlens.sources.files import Source


def import_report_dump(
    spark: SparkSession, source: Source, path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert Extended JSON lines, in order, into the report table at `path` and return the updated contents.

    Fields present in a line overwrite the stored values, even when null; absent fields are preserved.
    Existing ids never change. A new report takes the id of its first line, unless the table or an
    earlier line already uses it; `fresh_id` in the result flags generated ids. Invalid lines are
    quarantined under `path`. If the table does not exist yet, it is seeded with the `initial` reports.
    The import is idempotent.
    """
    table = VersionedTable(spark, path, schemas.REPORT)
    current = table.read() if initial is None or table.exists() else initial
    parsed = materialise(
        dumps.parse_reports(dumps.read_dump(spark, source, ordered=True)), "definitions"
    )
    quarantine_table(spark, path, "report_lines").append(
        parsed.dropna(subset="reason").select("line", "reason")
    )
    valid = parsed.filter(isnull("reason"))

    latest_cols = (
        max_by(name, when(isnotnull(name), col("order"))).alias(name)
        for name in dumps.REPORT_FIELDS
    )
    updates = valid.groupBy("name").agg(
        F.min(struct("order", "_id")).alias("first"), *latest_cols
    )
    joined = shuffle_join(current.alias("old"), updates.alias("new"), "name", "full")
    merged = joined.select(
        col("old._id").alias("old_id"),
        "name",
        *map(_merge_field, dumps.REPORT_FIELDS),
        "first.*",
    )

    id_occurrences = union_all(
        [valid.select("_id", "order"), current.select("_id")]
    ).dropna(subset="_id")
    first_order = when(count("*") == count("order"), F.min("order")).alias(
        "first_claim"
    )
    distinct_ids = materialise(
        id_occurrences.groupBy("_id").agg(first_order), "report-ids"
    )
    # Salt generated ids with a hash of all known ids, so an input line cannot specify one in advance and collide.
    salt = distinct_ids.agg(bit_xor(xxhash64("_id"))).first()[0]
    retained_id = coalesce(
        "old_id", when(col("order") == col("first_claim"), col("_id"))
    )
    reports = lookup_join(
        materialise(merged, "reports"), distinct_ids, "_id", "left"
    ).select(
        coalesce(retained_id, deterministic_id(concat("name", lit(f" {salt}")))).alias(
            "_id"
        ),
        "name",
        *dumps.REPORT_FIELDS,
        retained_id.isNull().alias("fresh_id"),
    )
    table.replace(reports.drop("fresh_id"))
    return reports


def _merge_field(name: str) -> Column:
    return (
        when(isnull(f"new.{name}"), col(f"old.{name}"))
        .otherwise(col(f"new.{name}.value"))
        .alias(name)
    )
