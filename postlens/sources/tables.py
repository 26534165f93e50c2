"""Readers for a data folder, which holds one Parquet file or folder per table, named `<table>.parquet`."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.sources.files import content_size, escape_glob

TABLES = {
    "annotations": schemas.ANNOTATION,
    "archive_lines": schemas.ARCHIVE_LINE,
    "dump_lines": schemas.DUMP_LINE,
    "export_rows": schemas.EXPORT_ROW,
    "glossary": schemas.GLOSSARY_WORD,
    "incoming_messages": schemas.INCOMING_MESSAGE,
    "live_statuses": schemas.LIVE_STATUS,
    "report_defs": schemas.REPORT,
    "report_dump_lines": schemas.DUMP_LINE,
    "save_queue": schemas.DELIVERY,
    "sentiment_lexicon": schemas.LEXICON_WORD,
    "stored_messages": schemas.STORED_MESSAGE,
    "wiki_pages": schemas.WIKI_PAGE,
    "word_vectors": schemas.WORD_VECTOR,
}

# Composite keys that identify a table's rows; other tables are repartitioned by their first column.
_REPARTITION_KEYS = {
    "archive_lines": ["file_name", "line_no"],
    "export_rows": ["file_name", "row_no"],
    "live_statuses": ["id", "received_at"],
}
_MIN_REPARTITION_BYTES = 2**19
_ROW_GROUP_BYTES = 128 * 2**20


class FolderWith(str):
    """The path of a data folder in which some tables are overridden by DataFrames, such as from a message store."""

    def __new__(cls, folder: str, **tables: DataFrame) -> Self:
        path = super().__new__(cls, folder)
        path.tables = tables
        return path


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, folder: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its fixed schema.

    Set `spread` before expensive per-row work. It repartitions a table that is too small to give every
    core a row group; a larger table is never shuffled.
    """
    if isinstance(folder, FolderWith) and table_name in folder.tables:
        return folder.tables[table_name]
    df = spark.read.schema(TABLES[table_name]).parquet(
        escape_glob(get_table_path(folder, table_name))
    )
    return repartition_small_table(df, folder, table_name) if spread else df


def stream_table(
    spark: SparkSession, folder: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table's files as a stream with a single micro-batch; see `read_table` for `spread`."""
    # The streaming file source accepts a single file only through a glob pattern.
    pattern = f"{escape_glob(folder.rstrip('/'))}/{{{table_name}.parquet}}"
    stream_df = read_stream(spark, pattern, TABLES[table_name])
    return (
        repartition_small_table(stream_df, folder, table_name) if spread else stream_df
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder's files, oldest first. `files_per_batch` limits the micro-batch size; None means no limit."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files that are a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").load(path)


def repartition_small_table(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Repartition a table whose files are too few and too small to give every core a row group."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = content_size(
        df.sparkSession, get_table_path(folder, table_name)
    )
    needs_repartition = (
        num_files < num_cores
        and _MIN_REPARTITION_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES
    )
    return (
        df.repartition(num_cores, *_REPARTITION_KEYS.get(table_name, df.columns[:1]))
        if needs_repartition
        else df
    )
