"""Queries over raw source data: export rows, archive lines, live statuses and dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from postlens.analytics import intake
from postlens.operators.sampling import LARGE_ANALYSIS_STEP, sample_files
from postlens.plans.imports import rejected_lines_table
from postlens.plans.purge import purge_deleted
from postlens.session import new_temp_path
from postlens.sources import archives, dumps, live
from postlens.sources.tables import read_table


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the archive lines that cannot be imported and return them with their rejection reasons."""
    quarantine = rejected_lines_table(spark, new_temp_path(spark, "rejects"))
    quarantine.append(
        archives.filter_rejected(
            archives.parse_posts(_read_archive_lines(spark, folder))
        )
    )
    return quarantine.read().drop("line")


def systematic_sample(
    spark: SparkSession, folder: str, step: int = LARGE_ANALYSIS_STEP
) -> DataFrame:
    """Sample every `step`-th record of each export and archive file."""
    exports = read_table(spark, folder, "export_rows").select(
        lit("export"), "file_name", "row_no", "bericht_tekst"
    )
    lines = read_table(spark, folder, "archive_lines").select(
        lit("archive"), "file_name", "line_no", "line"
    )
    records = exports.union(lines).toDF("kind", "file_name", "order", "content")
    sample = sample_files(records, ["kind", "file_name"], "order", step)
    return sample.select("kind", "file_name", "record_no", "content")


def import_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the source files, whether each is selected for import, and its record counts."""
    return intake.file_manifest(
        read_table(spark, folder, "export_rows"), _read_archive_lines(spark, folder)
    )


def archive_locale_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive's daily locale distribution and whether each locale passes the language filter."""
    return intake.locale_distribution(_read_archive_lines(spark, folder))


def cross_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the posts that appear in more than one source."""
    exports = read_table(spark, folder, "export_rows")
    statuses = read_table(spark, folder, "live_statuses")
    return intake.source_overlap(exports, _read_archive_lines(spark, folder), statuses)


def purge_deleted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store and raw tables without posts that have a delete notice, and report the rows removed per post."""
    return purge_deleted(spark, folder, new_temp_path(spark, "purged"))


def region_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live posts in the monitored region and whether each matched by point or by place bounding box."""
    posts = live.filter_by_region(read_table(spark, folder, "live_statuses")).select(
        "id", "received_at", *live.coordinate_columns()
    )
    matched_by = when(col("lon").isNull(), "place").otherwise("point")
    return posts.select(
        "id", "received_at", matched_by.alias("matched_by"), "lon", "lat"
    )


def validate_message_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each dump line against the message schema and return all violations."""
    return dumps.find_schema_violations(
        read_table(spark, folder, "dump_lines", spread=True)
    ).select("line_id", "violation")


def _read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_lines", spread=True)
