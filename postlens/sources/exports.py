"""Reader for the semicolon-separated CSV exports of a media-monitoring service."""

import csv
import io
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from postlens.functions import times
from postlens.functions.locales import DUTCH, LOCALES
from postlens.functions.messages import metadata
from postlens.operators.frames import union_all
from postlens.sources import files

IMPORTER = "coosto"
FILE_MARKER = ".csv"
# The header names of the required columns: date, URL, type, author and text.
HEADERS = ("datum", "url", "type", "auteur", "bericht tekst")

_COLUMNS = {header: header.replace(" ", "_") for header in HEADERS}
_SCHEMA = ", ".join(f"{name} string" for name in _COLUMNS.values())
# Without `charToEscapeQuoteEscaping`, the parser treats NUL as the character that escapes the escape character.
_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "multiLine": True,
}


class DateFormat(NamedTuple):
    """How an export writes its dates: in which zone, and by which Spark patterns if not as 'yyyy-MM-dd HH:mm:ss'."""

    zone: str = "UTC"
    patterns: Sequence[str] = ()

    def read(self, date_string: Column) -> Column:
        """Parse a timestamp with the first pattern that matches exactly, or return null."""
        if self.zone == "UTC" and not self.patterns:
            return times.parse_plain_timestamp(date_string)
        return coalesce(
            *(
                times.parse_timestamp(date_string, pattern, self.zone)
                for pattern in self.patterns or [times.PLAIN_TIMESTAMP_FORMAT]
            )
        )


def read_exports(
    spark: SparkSession, source: files.Source, step: int = 1, from_zero: bool = True
) -> DataFrame:
    """Read every `step`-th record of the export files, adding `file_name`, `folder` and a zero-based `row_no`.

    If only the order of the records matters, pass `from_zero=False` to avoid materialising them.

    Spark would apply one file's header to all files, and would alter line breaks in values unless the
    line separator is set explicitly. The files are therefore first grouped by header and line separator.
    """

    def read_file_group(
        header: tuple[str, ...], line_sep: str, paths: list[str]
    ) -> DataFrame:
        # Spark rejects a schema with empty or duplicate column names, compared case-insensitively.
        name_counts = Counter(name.lower() for name in header)
        names = [
            name if name and name_counts[name.lower()] == 1 else f"{name} ({index})"
            for index, name in enumerate(header)
        ]
        schema = StructType([StructField(name, StringType()) for name in names])
        csv_df = spark.read.csv(paths, schema, lineSep=line_sep, **_CSV_OPTIONS)
        required_columns = [
            col(names[header.index(name)]).alias(column)
            for name, column in _COLUMNS.items()
        ]
        return csv_df.select(*files.record_origin_columns(), *required_columns)

    def read_files(paths: list[str]) -> DataFrame:
        paths_by_layout = defaultdict(list)
        with ThreadPoolExecutor() as pool:
            for path, layout in zip(
                paths, pool.map(partial(_detect_csv_layout, spark), paths)
            ):
                paths_by_layout[layout].append(files.escape_glob(path))
        return union_all(
            [
                read_file_group(*layout, group_paths)
                for layout, group_paths in paths_by_layout.items()
            ]
        )

    exports = files.ensure_readable(spark, files.find_files(spark, source, FILE_MARKER))
    if step == 1 and not from_zero:
        return files.read_in_order(spark, exports, read_files, _SCHEMA, "row_no")
    return files.read_numbered(spark, exports, read_files, _SCHEMA, "row_no", step)


def extract_post_id(url: Column | str) -> Column:
    """Extract the id after the first '/status/' in a URL, or return null."""
    return regexp_extract(url, r"/status/([0-9]*)", 1).try_cast("bigint")


def exports_to_messages(
    records_df: DataFrame, date_format: DateFormat = DateFormat()
) -> DataFrame:
    """Convert the records with non-empty text to raw messages. A date that cannot be parsed becomes null."""
    date = date_format.read(col("datum"))
    return records_df.filter(col("bericht_tekst") != "").select(
        files.record_arrival_key("row_no"),
        col("bericht_tekst").alias("message"),
        col("auteur").alias("author"),
        metadata(date, col("url"), col("type"), IMPORTER, lit(LOCALES[DUTCH])),
    )


def _detect_csv_layout(spark: SparkSession, path: str) -> tuple[tuple[str, ...], str]:
    """Return a file's header and the line separator that ends it."""
    head = io.StringIO(files.read_head(spark, path), newline="")
    header = tuple(
        next(filter(None, csv.reader(head, delimiter=_CSV_OPTIONS["sep"])), HEADERS)
    )
    if missing_columns := [name for name in HEADERS if name not in header]:
        raise ValueError(f"The header of {path} lacks: {', '.join(missing_columns)}")
    return header, re.search(r"\r?\n?\Z", head.getvalue()[: head.tell()])[0] or "\n"
