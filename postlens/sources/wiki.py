"""Reader for encyclopedia XML dumps, the training corpus for word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_xml,
    inline,
    lit,
    regexp_instr,
    substr,
    when,
)

from postlens.sources.files import Source, find_files, escape_glob, ensure_readable

_PAGE_SCHEMA = "id bigint, title string, ns int, redirect struct<_title string>, revision struct<text string>"
_XML_OPTIONS = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}


def read_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the pages of a plain or bz2-compressed dump; a malformed page fails the read.

    Spark's XML source reads each file in a single task. Reading it as text split on `</page>` lets even
    a single compressed dump be read in parallel.
    """
    files = ensure_readable(
        spark, [file for file in find_files(spark, source) if file.size]
    )
    if not files:
        raise FileNotFoundError(f"No encyclopedia dump in {source}")
    fragments_df = spark.read.text(
        [escape_glob(file.path) for file in files], lineSep="</page>"
    )
    page_start = regexp_instr("value", lit(r"<page[\s>]"))
    page = from_xml(
        concat(substr("value", page_start), lit("</page>")), _PAGE_SCHEMA, _XML_OPTIONS
    )
    pages_df = fragments_df.filter(page_start > 0).select(inline(array(page)))
    redirect_target = when(
        col("redirect").isNotNull(), coalesce("redirect._title", lit(""))
    )
    return pages_df.withColumn("redirect", redirect_target)
