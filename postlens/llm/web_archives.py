"""Read and write web archives packaged as WACZ (ZIP) files.

A package holds WARC files under `archive/`, stored without ZIP compression, and indexes under
`indexes/`. Packages are read in place, without extraction, in two steps. The first loads each
package's directory and indexes into a DataFrame of byte ranges, which can be filtered as usual.
The second partitions those ranges across tasks and reads only the requested bytes.
"""

import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from postlens.llm import storage, warc_records, zip_directory
from postlens.llm.batches import arrow_schema, iter_rows, to_record_batches
from postlens.operators.joins import lookup_join
from postlens.session import materialise

_PACKAGE_SCHEMA = "file string, records bigint"
_INDEX_ENTRY_SCHEMA = (
    "path string, member string, url string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, record_id string, refers_to_record string, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)
_TASK_BYTES = 2**26
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdx"
_ARCHIVE_NAME = re.compile(r"\.warc(\.gz)?$")
_INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")


def write_web_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = 2**27,
) -> DataFrame:
    """Write one WARC record per page to WACZ packages in a new folder and return each package's `path`.

    `pages` needs the columns `page_id`, `url` and `html`. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is written as a response record and the others as revisit
    records. Only digests are shuffled to find duplicates. Records are dated `captured_at` (default: now).

    A null `html` becomes an empty payload, and long payloads are not truncated. A null or empty `url`
    becomes `about:blank`, and invalid URL characters are percent-encoded. Null ids sort last, ties are
    broken by URL, and an exact duplicate of a response row is also written as a response. Other columns
    are ignored, and empty input produces no packages.
    """
    spark, captured_at = pages.sparkSession, (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)
    output_uri = storage.create_output_folder(spark, folder)
    manifest_schema = arrow_schema(_PACKAGE_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        manifest_rows = (
            _write_package(output_uri, chain([first], rows), captured_at, package_bytes)
            for first in rows
        )
        return to_record_batches(manifest_rows, manifest_schema)

    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    sort_key = struct(isnull("page_id").alias("unknown"), "page_id", "url")
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(F.min(sort_key).alias("first"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    joined = lookup_join(
        payloads, materialise(originals, "responses"), "digest", "left"
    )
    original = when(col("first") != sort_key, col("first")).alias("original")
    storage.write_manifest(
        joined.select("page_id", "url", "payload", original).mapInArrow(
            write_partition, _PACKAGE_SCHEMA
        ),
        folder,
    )
    return storage.read_manifest(spark, folder)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of each `.wacz` or `.zip` file in the matching folders, without reading its content.

    For a folder written by `write_web_archives`, use its manifest instead, which excludes files from failed tasks.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(pattern)
        .select("path")
    )


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return the `url`, `member`, `offset` and `length` of each record indexed by the packages at `path`.

    Offsets are relative to the package. Indexes may be CDXJ or CDX, and stored, deflated or gzipped.
    Null paths are skipped and duplicate paths are read once. A corrupt package, or one whose archives
    are ZIP-compressed or not indexed, fails the job with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (
                entry
                for package in iter_rows(batches)
                for entry in _read_index_entries(package["path"])
            ),
            schema,
        )

    schema = arrow_schema(_INDEX_ENTRY_SCHEMA)
    paths = packages.select("path").dropna()
    return (
        paths.repartition(max(paths.count(), 1), "path")
        .distinct()
        .mapInArrow(read_partition, _INDEX_ENTRY_SCHEMA)
    )


def read_records(entries: DataFrame, range_bytes: int = 2**22) -> DataFrame:
    """Read the WARC headers and `payload` for each index entry from `read_indexes`.

    Entries are partitioned into offset ranges of `range_bytes`, so a large package is read by many tasks.
    A revisit record has no payload but carries the original's `payload_bytes` and base32 `payload_digest`.
    `page_id` and `refers_to` are null in third-party archives. A corrupt record fails the job with an
    error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_by_path = groupby(iter_rows(batches), itemgetter("path"))
        records = (
            record
            for path, group in entries_by_path
            for record in _read_package_records(path, group)
        )
        return to_record_batches(
            records, schema, lambda record: len(record["payload"] or b"")
        )

    schema = arrow_schema(_RECORD_SCHEMA)
    ranges = materialise(entries.select("path", "offset", "length").dropna(), "ranges")
    # Spark would size the partitions by these narrow rows rather than by the bytes they reference.
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES,
        2 * ranges.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = ranges.repartition(
        num_partitions, "path", floor(col("offset") / range_bytes)
    )
    return partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    try:
        with storage.open_random_access(path) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"{path} cannot be read: {error}") from error


def _read_index_entries(path: str) -> Iterator[dict]:
    with _open_package(path) as file:
        members = zip_directory.read_directory(file)
        archives, indexes = (
            [member for member in members if pattern.search(member.name)]
            for pattern in (_ARCHIVE_NAME, _INDEX_NAME)
        )
        if archives and not indexes:
            raise ValueError("it has no index")
        if any(archive.method != zip_directory.STORED for archive in archives):
            raise ValueError(
                "its archives are compressed as a whole, so no record can be read by itself"
            )
        data_offsets = {
            archive: zip_directory.data_offset(file, archive) for archive in archives
        }
        by_name = {archive.name.rpartition("/")[2]: archive for archive in archives}
        by_name |= {
            name: archive
            for archive in archives
            for name in (archive.name.removeprefix("archive/"), archive.name)
        }
        lines = (line for index in indexes for line in _iter_member_lines(file, index))
        for url, name, offset, length in filter(
            None, map(warc_records.parse_index_line, lines)
        ):
            archive = by_name.get(name)
            if not archive or not 0 <= offset <= archive.size - length:
                raise ValueError(f"its index has a record that is not in {name}")
            byte_range = {"offset": data_offsets[archive] + offset, "length": length}
            yield {"path": path, "member": archive.name, "url": url} | byte_range


def _iter_member_lines(
    file: pa.NativeFile, member: zip_directory.ZipMember
) -> Iterator[bytes]:
    chunks = zip_directory.iter_member_chunks(file, member)
    remainder = b""
    for chunk in (
        zip_directory.inflate(chunks, warc_records.GZIP)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_package_records(path: str, entries: Iterator[dict]) -> Iterator[dict]:
    with _open_package(path) as file:
        raw_records = storage.read_ranges(
            file, map(itemgetter("offset", "length"), entries)
        )
        yield from map(warc_records.parse_record, raw_records)


def _write_package(
    folder: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> dict:
    name, index_lines, size, digest = (
        storage.unique_file_name(".wacz"),
        [],
        0,
        hashlib.sha256(),
    )
    with storage.create(f"{folder}/{name}") as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                record, entry = warc_records.format_record(page, captured_at)
                compressed = zlib.compress(record, 1, warc_records.GZIP)
                location = {
                    "length": len(compressed),
                    "offset": size,
                    "filename": _ARCHIVE.removeprefix("archive/"),
                }
                index_lines.append(
                    warc_records.format_cdxj_line(entry | location, captured_at)
                )
                size += archive.write(compressed)
                digest.update(compressed)
                if size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, 1)
        resources = [
            {
                "name": path.rpartition("/")[2],
                "path": path,
                "hash": f"sha256:{checksum.hexdigest()}",
                "bytes": length,
            }
            for path, checksum, length in [
                (_ARCHIVE, digest, size),
                (_INDEX, hashlib.sha256(index), len(index)),
            ]
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return {"file": name, "records": len(index_lines)}
