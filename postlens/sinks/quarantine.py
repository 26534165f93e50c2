"""Quarantine (dead-letter) tables that retain invalid input without failing the job."""

from pyspark.sql import SparkSession

from postlens.sinks.versioned import VERSION, VersionedTable


def quarantine_table(
    spark: SparkSession, job_dir: str, category: str, schema: str | None = None
) -> VersionedTable:
    """Return a job's quarantine table for one category of rejected input. Rows are deduplicated on read.

    Rejected lines are stored verbatim, so they may contain cleartext names: restrict access to `quarantine/`.
    """
    return VersionedTable(
        spark,
        f"{job_dir}/quarantine/{category}",
        schema,
        lambda df: df.drop(VERSION).distinct(),
    )
