"""File writes and byte-range reads from Spark tasks, in a folder shared by all executors.

Each task attempt writes uniquely named files and reports them as rows. Spark commits those rows as the
folder's manifest, so files from failed or duplicate attempts are never read, and no renames are needed.
"""

import time
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from postlens.sources.files import arrow_path, hadoop_path, escape_glob

_GAP_BYTES, _REQUEST_BYTES = 2**16, 2**22


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its fully qualified URI. Fail if it already has a manifest."""
    file_system, manifest = hadoop_path(spark, _manifest_path(folder))
    if file_system.exists(manifest):
        raise FileExistsError(f"{folder} has been written to before.")
    file_system.mkdirs(manifest.getParent())
    return file_system.makeQualified(manifest.getParent()).toString()


def write_manifest(files_df: DataFrame, folder: str) -> None:
    """Run the job that writes the files and commit its rows as the manifest; `file` is relative to the folder."""
    files_df.write.parquet(_manifest_path(folder))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the committed files with their full `path`, resolved on read so that the folder can be moved."""
    file_system, location = hadoop_path(spark, folder)
    files_df = spark.read.parquet(escape_glob(_manifest_path(folder)))
    return files_df.withColumn(
        "path",
        concat(lit(f"{file_system.makeQualified(location).toString()}/"), "file"),
    )


def unique_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current task attempt and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}-{time.time_ns()}-{uuid.uuid4().hex[:12]}{suffix}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, location = arrow_path(path)
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access with `read_at`."""
    file_system, location = arrow_path(path)
    return file_system.open_input_file(location)


def read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[memoryview]:
    """Yield the bytes of each (offset, length) range, coalescing nearby reads. Offsets must be ascending."""
    pending = []
    for offset, length in ranges:
        if pending and (
            offset - sum(pending[-1]) > _GAP_BYTES
            or offset + length - pending[0][0] > _REQUEST_BYTES
        ):
            yield from _read_coalesced_ranges(file, pending)
            pending = []
        pending.append((offset, length))
    if pending:
        yield from _read_coalesced_ranges(file, pending)


def _read_coalesced_ranges(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[memoryview]:
    start, end = ranges[0][0], max(map(sum, ranges))
    data = memoryview(file.read_at(end - start, start))
    if len(data) < end - start:
        raise ValueError("the file ends before the range that was asked for")
    return (data[offset - start : offset - start + length] for offset, length in ranges)


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"
