"""Batch imports that load files into a table of pseudonymised messages or directly into the store.

Every job is idempotent: rerunning it, even after an interruption, produces the same content.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.functions.geo import NETHERLANDS, Region
from postlens.functions.locales import DUTCH
from postlens.operators.analysers import Chain
from postlens.operators.ingest import ingest, union_sources
from postlens.operators.merge import with_arrival_from_id
from postlens.session import cached
from postlens.sinks.quarantine import quarantine_table
from postlens.sinks.store import MessageStore
from postlens.sinks.versioned import VersionedTable, read_current
from postlens.sources import archives, dumps, exports, live
from postlens.sources.exports import DateFormat
from postlens.sources.files import Source

_FILE_MESSAGE_SCHEMA = (
    "arrival struct<file_name string, folder string, record_no bigint>, message string, author string, "
    f"metadata {schemas.METADATA}, reports {schemas.RESULTS}"
)


def imported_messages_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the staging table of pseudonymised messages that a file import writes for the cleaning stage."""
    return VersionedTable(spark, f"{folder}/imported", _FILE_MESSAGE_SCHEMA)


def rejected_lines_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the quarantine table of archive lines rejected by imports into this folder or store."""
    return quarantine_table(
        spark, folder, "archive_lines", f"{schemas.ARCHIVE_LINE}, reason string"
    )


def import_exports(
    spark: SparkSession,
    source: Source,
    folder: str,
    secret: str,
    step: int = 1,
    dates: DateFormat = DateFormat(),
) -> DataFrame:
    """Write the messages from export files to `folder`, overwriting any previous import, and return them."""
    messages = exports.exports_to_messages(
        exports.read_exports(spark, source, step), dates
    )
    return imported_messages_table(spark, folder).replace(ingest(messages, secret))


def import_archives(
    spark: SparkSession,
    source: Source,
    folder: str,
    secret: str,
    step: int = 1,
    language: str = DUTCH,
) -> DataFrame:
    """Write the messages from archives to `folder`, overwriting any previous import, and return them."""
    messages = read_valid_posts(spark, source, folder, step)
    return imported_messages_table(spark, folder).replace(
        ingest(messages, secret, language)
    )


def store_imported(folder: str, store: MessageStore, pipeline: Chain) -> None:
    """Clean, analyse and upsert the messages that a batch or streaming import wrote to `folder`."""
    store.upsert(pipeline.after_ingest(read_current(store.spark, f"{folder}/imported")))


def load_into_store(
    store: MessageStore,
    pipeline: Chain,
    export_files: Source | None = None,
    archive_files: Source | None = None,
    statuses: DataFrame | None = None,
    earlier: DataFrame | None = None,
    step: int = 1,
    region: Region = NETHERLANDS,
    dates: DateFormat = DateFormat(),
) -> None:
    """Run any of the three sources through the pipeline and upsert them into the store with a single shuffle.

    The merge order is: existing store records, `earlier` messages from another store (not cleaned or
    scored again), exports, archives, then recorded live statuses. `step` samples every n-th record of
    each file. `dates` is the date format of the export files.
    """
    spark, sources = store.spark, []
    if export_files is not None:
        records = exports.read_exports(spark, export_files, step, from_zero=False)
        sources.append(exports.exports_to_messages(records, dates))
    if archive_files is not None:
        sources.append(read_valid_posts(spark, archive_files, store.path, step))
    if statuses is not None:
        sources.append(live.statuses_to_messages(statuses, region, pipeline.language))
    if not sources:
        raise ValueError("Name at least one source.")
    analysed = pipeline(union_sources(*sources))
    store.upsert(
        analysed
        if earlier is None
        else union_sources(with_arrival_from_id(earlier), analysed)
    )
    store.records.settle()


def import_dump(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Write the messages from an Extended JSON dump to `folder` as a typed table, and return them."""
    with cached(dumps.parse_messages(dumps.read_dump(spark, source))) as parsed:
        quarantine_table(spark, folder, "dump_lines").append(
            dumps.select_rejected_lines(parsed)
        )
        return VersionedTable(spark, f"{folder}/dumped").replace(
            dumps.select_valid_records(parsed)
        )


def read_valid_posts(
    spark: SparkSession, source: Source, folder: str, step: int = 1
) -> DataFrame:
    """Parse archives once, quarantine rejected lines under `folder`, and return the valid ones as raw messages."""
    parsed = archives.read_archives(spark, source, step)
    rejected_lines_table(spark, folder).append(archives.filter_rejected(parsed))
    return archives.to_raw_messages(parsed)
