"""Utilities for listing input files on any Hadoop file system and numbering their records."""

import logging
import math
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
)

from postlens.operators.frames import empty_frame, from_records, union_all
from postlens.operators.joins import lookup_join
from postlens.operators.sampling import sample_every_nth
from postlens.session import materialise, new_temp_path

log = logging.getLogger(__name__)

# A folder, a file, or a list of either.
Source = str | Sequence[str]

# Matches the paths that Spark's readers skip as hidden.
HIDDEN = r"/[._][^/]*$|\._COPYING_$"

_SMALLEST_SHARE = 2**20
_LARGEST_SHARE = 64 * 2**20
_HEAD_BYTES, _COPY_BYTES = 2**16, 2**22
_FILE_SYSTEM = r"^[^/]*(//[^/]*)?"
_COPIES = "copies"
_COPY = rf"^.*/postlens-{_COPIES}-[0-9a-f]{{32}}(.*/)copy-([^/]*)-copy[^/]*$"


class InputFile(NamedTuple):
    """A file's full path and its size in bytes."""

    path: str
    size: int


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a full Hadoop path; unlike Hadoop's, these work on executors."""
    uri_prefix, location = re.fullmatch(
        r"([a-z][a-z0-9+.-]*:(?://[^/]*)?)?(.*)", path, re.DOTALL
    ).groups()
    if not uri_prefix or uri_prefix.startswith("file:"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", uri_prefix) + quote(location)
    )


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or ()
    ]


def write_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file from the driver."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path)) as file:
        file.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_small_file`; return an empty string if it is missing or still being written."""
    file_system, jvm_path = hadoop_path(spark, path)
    try:
        return read_head(spark, path) if file_system.exists(jvm_path) else ""
    except Py4JJavaError as error:
        if not re.search(
            "(FileNotFound|EOF|Checksum)Exception", error.java_exception.toString()
        ):
            raise
        return ""


def read_head(spark: SparkSession, path: str) -> str:
    """Read the start of a UTF-8 file, decompressing it if needed."""
    file_system, jvm_path = hadoop_path(spark, path)
    codec_factory = _jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(jvm_path)
    with closing(
        codec.createInputStream(file_system.open(jvm_path))
        if codec
        else file_system.open(jvm_path)
    ) as file:
        return file.readNBytes(_HEAD_BYTES).decode("utf-8-sig", errors="replace")


def content_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a path and their total size in bytes."""
    file_system, jvm_path = hadoop_path(spark, path)
    summary = file_system.getContentSummary(jvm_path)
    return summary.getFileCount(), summary.getLength()


def find_files(
    spark: SparkSession, source: Source, marker: str = ""
) -> list[InputFile]:
    """List the given files, plus those in each given folder (non-recursively) whose name contains `marker`."""
    sizes_by_path = {}
    for path in [source] if isinstance(source, str) else source:
        file_system, jvm_path = hadoop_path(spark, path)
        if not file_system.exists(jvm_path):
            raise FileNotFoundError(f"No such file or folder: {path}")
        is_folder = file_system.getFileStatus(jvm_path).isDirectory()
        for status in file_system.listStatus(jvm_path):
            file_path = status.getPath().toString()
            if (
                not is_folder or marker in file_path.rpartition("/")[2]
            ) and status.isFile():
                sizes_by_path[file_path] = status.getLen()
    if not sizes_by_path:
        log.warning("Found no file like *%s* in %s.", marker, source)
    return [InputFile(*entry) for entry in sorted(sizes_by_path.items())]


def ensure_readable(
    spark: SparkSession, files: Sequence[InputFile], extension: str = ""
) -> list[InputFile]:
    """Return the files, substituting a temporary copy for each that Spark would skip or, lacking `extension`, misread.

    Tasks stream the copies to shared storage, so there is no size limit. `read_numbered` restores the original names.
    """
    unreadable_paths = {
        file.path
        for file in files
        if re.search(HIDDEN, file.path) or not file.path.endswith(extension)
    }
    copies = (
        _copy_files(spark, sorted(unreadable_paths), extension)
        if unreadable_paths
        else {}
    )
    return sorted(
        {InputFile(copies.get(file.path, file.path), file.size) for file in files}
    )


def record_origin_columns() -> list[Column]:
    """Return the file path and row id columns that `read_numbered` needs; they must be selected directly from the scan."""
    return [
        col("_metadata.file_path").alias("_file"),
        monotonically_increasing_id().alias("_count"),
    ]


def read_numbered(
    spark: SparkSession,
    files: Sequence[InputFile],
    read_fn: Callable[[list[str]], DataFrame],
    schema: str,
    position_col: str,
    step: int = 1,
    transform_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read every `step`-th record of non-splittable files, adding `file_name`, `folder` and a zero-based `position_col`.

    `read_fn` must return `record_origin_columns` and the columns of `schema`; `transform_fn` runs once on the
    sampled records. The result is materialised in shared storage, so it is cheap to read twice. One task reads
    each file sequentially, so a position is the row id minus the file's minimum row id, which needs no shuffle.
    """

    def add_positions(records_df: DataFrame) -> DataFrame:
        materialised_df = materialise(records_df, "records")
        offsets_df = (
            materialised_df.groupBy("_file")
            .agg(F.min("_count").alias("_first"))
            .withColumns(name_columns := _file_name_columns())
        )
        position = (col("_count") - col("_first")).alias(position_col)
        data_columns = materialised_df.drop("_file", "_count").columns
        return lookup_join(
            materialised_df, offsets_df, "_file", size=len(files)
        ).select(*name_columns, position, *data_columns)

    records_df = _read_balanced(spark, files, read_fn, schema)
    if step == 1 and transform_fn:
        return add_positions(transform_fn(records_df))
    sampled_df = sample_every_nth(add_positions(records_df), position_col, step)
    return (
        materialise(transform_fn(sampled_df), "sample") if transform_fn else sampled_df
    )


def read_in_order(
    spark: SparkSession,
    files: Sequence[InputFile],
    read_fn: Callable[[list[str]], DataFrame],
    schema: str,
    position_col: str,
) -> DataFrame:
    """Read all records like `read_numbered`, without materialising them; `position_col` is only a sort key within a file."""
    records_df = _read_balanced(spark, files, read_fn, schema)
    return (
        records_df.withColumns(_file_name_columns())
        .withColumnRenamed("_count", position_col)
        .drop("_file")
    )


def record_arrival_key(position_col: str) -> Column:
    """Build the `arrival` sort key for numbered records. The folder breaks ties between files with the same name."""
    return struct("file_name", "folder", col(position_col).alias("record_no")).alias(
        "arrival"
    )


def _copy_files(
    spark: SparkSession, paths: list[str], extension: str
) -> dict[str, str]:
    """Copy each file in its own task and map its path to the copy. If PyArrow fails, the driver copies it with Hadoop."""

    def unique_copy_path(path: str) -> str:
        # Every task attempt writes its own file, so a lost task cannot corrupt the copy that is used.
        folder, _, name = re.sub(_FILE_SYSTEM, "", path).rpartition("/")
        suffix = extension or "".join(re.findall(r"[.][a-z0-9]+$", name))
        return (
            f"{staging_folder}{folder}/copy-{name}-copy{uuid.uuid4().hex[:8]}{suffix}"
        )

    def copy_with_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                _stream_copy(path, copy := unique_copy_path(path))
            except (OSError, pa.ArrowException) as error:
                log.warning(
                    "PyArrow cannot copy %s, so it is left to Hadoop: %s", path, error
                )
            else:
                yield pa.record_batch({"path": [path], "copy": [copy]})

    def copy_with_hadoop(path: str) -> tuple[str, str]:
        source, target = hadoop_path(spark, path), hadoop_path(
            spark, copy := unique_copy_path(path)
        )
        _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
            *source, *target, False, source[0].getConf()
        )
        return path, copy

    file_system, jvm_path = hadoop_path(spark, new_temp_path(spark, _COPIES))
    staging_folder = file_system.makeQualified(jvm_path).toString()
    paths_df = from_records(
        spark, [{"path": path} for path in paths], "path string"
    ).repartition(len(paths))
    copies = dict(
        paths_df.mapInArrow(copy_with_arrow, "path string, copy string").collect()
    )
    with ThreadPoolExecutor() as pool:
        return copies | dict(pool.map(copy_with_hadoop, set(paths) - copies.keys()))


def _stream_copy(path: str, copy: str) -> None:
    (source_fs, source), (target_fs, target) = arrow_path(path), arrow_path(copy)
    with source_fs.open_input_stream(source, compression=None) as input_stream:
        target_fs.create_dir(target.rpartition("/")[0])
        with target_fs.open_output_stream(target, compression=None) as output_stream:
            shutil.copyfileobj(input_stream, output_stream, _COPY_BYTES)


def _file_name_columns() -> dict[str, Column]:
    """Derive the `file_name` and `folder` columns from `_file`, resolving a temporary copy to its original path."""
    path = url_decode(replace("_file", lit("+"), lit("%2B")))
    path = regexp_replace(regexp_replace(path, _COPY, "$1$2"), _FILE_SYSTEM, "")
    return {
        "file_name": substring_index(path, "/", -1),
        "folder": regexp_replace(path, r"/[^/]*\z", ""),
    }


def _read_balanced(
    spark: SparkSession,
    files: Sequence[InputFile],
    read_fn: Callable[[list[str]], DataFrame],
    schema: str,
) -> DataFrame:
    """Read the files, repartitioning those far above the target partition size to avoid skew; the rest are not shuffled."""
    bytes_per_core = (
        sum(file.size for file in files) / spark.sparkContext.defaultParallelism
    )
    partition_bytes = min(max(bytes_per_core, _SMALLEST_SHARE), _LARGEST_SHARE)
    large_files = [file for file in files if file.size > 2 * partition_bytes]
    small_files = [file for file in files if file.size <= 2 * partition_bytes]
    dfs = [read_fn([file.path for file in small_files])] if small_files else []
    if large_files:
        num_partitions = math.ceil(
            sum(file.size for file in large_files) / partition_bytes
        )
        dfs.append(
            read_fn([file.path for file in large_files]).repartition(num_partitions)
        )
    return (
        union_all(dfs)
        if dfs
        else empty_frame(spark, f"_file string, _count bigint, {schema}")
    )


def _jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)
