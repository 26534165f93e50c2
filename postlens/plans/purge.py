"""Apply the delete notices in the archives, so that later imports cannot restore a deleted post."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from postlens.functions import variants
from postlens.operators.frames import union_all
from postlens.operators.joins import lookup_join
from postlens.session import materialise
from postlens.sources import archives
from postlens.sources.exports import extract_post_id
from postlens.sources.json_lines import with_parsed_json
from postlens.sources.tables import read_table, get_table_path


def count_delete_notices(lines: DataFrame) -> DataFrame:
    """Count the delete `notices` per `post_id` in archive lines."""
    # Pre-filter before parsing: the JSON key appears either literally or with Unicode escapes.
    candidates = lines.filter(
        col("line").contains("delete") | col("line").contains("\\u")
    )
    parsed = with_parsed_json(candidates, "delete struct<status struct<id variant>>")
    deleted_ids = parsed.select(
        variants.as_long(col("json.delete.status.id")).alias("post_id")
    ).dropna()
    return deleted_ids.groupBy("post_id").agg(count("*").alias("notices"))


def purge_deleted(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Copy the store and the three raw tables from `source_dir` to `target_dir`, excluding deleted posts.

    A delete notice applies whether it arrived before or after its post. All other rows, including the
    notices, are unchanged, so a rerun on `target_dir` removes nothing. Returns one row per deleted
    `post_id`, with its number of `notices` and the number of rows removed from each table.
    """
    stored_messages = read_table(spark, source_dir, "stored_messages")
    exports = read_table(spark, source_dir, "export_rows")
    statuses = read_table(spark, source_dir, "live_statuses")
    lines = read_table(spark, source_dir, "archive_lines", spread=True)
    notices = materialise(count_delete_notices(lines), "notices")
    deleted_ids = notices.select("post_id")
    num_ids = notices.count()
    valid_post_id = when(isnull("reason"), col("post.id")).alias("post_id")
    parsed = materialise(
        archives.parse_posts(lines).select(*lines.columns, valid_post_id), "lines"
    )
    tables_to_purge = {
        ("stored_messages", "stored_removed"): stored_messages.withColumn(
            "post_id", _stored_post_id(col("metadata.url"))
        ),
        ("export_rows", "export_removed"): exports.withColumn(
            "post_id", extract_post_id("url")
        ),
        ("archive_lines", "archive_removed"): parsed,
        ("live_statuses", "live_removed"): statuses.withColumn("post_id", col("id")),
    }
    count_dfs = [notices]
    for (table_name, count_column), df in tables_to_purge.items():
        lookup_join(df, deleted_ids, "post_id", "anti", num_ids).drop(
            "post_id"
        ).write.parquet(get_table_path(target_dir, table_name))
        count_dfs.append(
            lookup_join(
                df.select("post_id", lit(1).alias(count_column)),
                deleted_ids,
                "post_id",
                "semi",
                num_ids,
            )
        )
    counts = union_all(count_dfs)
    return counts.groupBy("post_id").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )


def _stored_post_id(url: Column) -> Column:
    return when(url.rlike(r"\A[0-9]+\z"), url.try_cast("bigint")).otherwise(
        extract_post_id(url)
    )
